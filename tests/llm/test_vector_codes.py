import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from stationflow.llm import plans
from stationflow.llm.hadamard import nearest_entries, sequency_transform
from stationflow.llm.vector_codes import ProductQuantizer, with_group_error
from tests.llm.corpus import to_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def find_nearest_centroid(subvector, centroids):
    return min(
        (sum((x - y) ** 2 for x, y in zip(subvector, centroid)), index)
        for index, centroid in enumerate(centroids)
    )


def reference_quantization(rows):
    """Compute the expected ``vector_codes`` output in plain Python using brute-force search."""
    rows = sorted(
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    )
    width = len(rows[0][1]) // 16
    codebooks = []
    matches = []
    for start in range(0, 16 * width, width):
        subvectors = [
            [math.floor(256 * x) for x in vector[start : start + width]]
            for _, vector, _ in rows
        ]
        codebook = subvectors[:64]
        for _ in range(2):
            assignments = [
                find_nearest_centroid(subvector, codebook)[1]
                for subvector in subvectors
            ]
            for index in set(assignments):
                members = [
                    subvector
                    for subvector, cluster in zip(subvectors, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(components) // len(members) for components in zip(*members)
                ]
        codebooks.append(codebook)
        matches.append(
            [find_nearest_centroid(subvector, codebook) for subvector in subvectors]
        )
    digest = hashlib.sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    encoded, label_errors = [], Counter()
    for (vec_id, _, label), row_matches in zip(rows, zip(*matches)):
        encoded.append(
            (
                vec_id,
                bytes(index for _, index in row_matches).hex(),
                sum(error for error, _ in row_matches),
                label,
            )
        )
        label_errors[label] += encoded[-1][2]
    return [(*row, label_errors[label], digest) for *row, label in encoded]


@pytest.mark.parametrize("size", [1, 2, 4, 8, 32])
def test_transform_is_orthogonal_and_sequency_ordered(size):
    walsh = sequency_transform(np.eye(size, dtype=np.int64))
    assert (walsh @ walsh.T == size * np.eye(size)).all()
    assert np.count_nonzero(np.diff(walsh), axis=1).tolist() == list(range(size))


@pytest.mark.parametrize("width", [1, 3, 4, 6, 17])
@pytest.mark.parametrize(
    "reach", [2, 300, 2**62], ids=["many ties", "ordinary", "beyond 64 bits"]
)
def test_pruned_search_matches_brute_force(width, reach):
    subvectors, centroids = (
        np.random.default_rng(n).integers(-reach, reach, (n, width)) for n in (200, 40)
    )
    nearest, distances = nearest_entries(subvectors, centroids)
    assert list(zip(distances, nearest)) == [
        find_nearest_centroid(subvector, centroids.tolist())
        for subvector in subvectors.tolist()
    ]


def test_sample_embedding_codes_match_reference(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = [
        tuple(row.values())
        for row in pq.read_table(data_dir / "embeddings.parquet").to_pylist()
    ]
    assert sorted(
        plans.vector_codes(spark, str(data_dir)).collect()
    ) == reference_quantization(rows)


@pytest.mark.parametrize("n_vectors", [3, 150])
def test_drops_invalid_vectors_and_handles_ties_duplicates_and_null_labels(
    spark, tmp_path, n_vectors
):
    rng = np.random.default_rng(0)
    rows = [
        (n // 2, (rng.integers(-3, 3, 48) / 512).tolist(), n % 3 or None)
        for n in range(n_vectors)
    ]
    rows += [rows[1], (999, [1e6] * 48, 7)]
    rows += [
        (-1, None, 1),
        *((-1, [0.0] * 47 + [invalid], 1) for invalid in (None, math.nan, -math.inf)),
    ]
    spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert to_sorted_tuples(
        plans.vector_codes(spark, str(tmp_path)).collect()
    ) == to_sorted_tuples(reference_quantization(rows))


def test_error_equals_squared_distance_to_decoded_vector(spark):
    vectors = spark.createDataFrame(
        [(n, [n / 8, n % 3 / 4, -n / 256], 0) for n in range(30)], EMBEDDINGS_SCHEMA
    )
    codebooks = ProductQuantizer(n_parts=3, n_entries=4).fit(vectors)
    for row in (
        codebooks.encode(vectors)
        .withColumn("decoded", codebooks.decode("code"))
        .collect()
    ):
        assert row.error == sum(
            (256 * (x - y)) ** 2
            for x, y in zip(row.embedding, row.decoded, strict=True)
        )


def test_centroid_means_are_exact_for_large_components(spark):
    vectors = spark.createDataFrame(
        [(n, [2.0**54], 0) for n in range(9)], EMBEDDINGS_SCHEMA
    ).coalesce(1)
    assert ProductQuantizer(n_parts=1, n_entries=1).fit(vectors).entries.tolist() == [
        [[2**62]]
    ]


def test_handles_edge_case_inputs(spark):
    rows = [
        (1, [], 1),
        (2, [1.0], 1),
        (None, [1.0, 0.0, 3e38], 2),
        (None, [1.0, 0.0, 0.0], 2),
    ]
    vectors = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS code", "2 AS `group`", "3 AS `a.b`"
    )
    quantizer = ProductQuantizer(n_parts=2, n_entries=2, iterations=0)
    encoded = with_group_error(quantizer.fit(vectors).encode(vectors))
    assert encoded.columns == [*vectors.columns, "error", "label_error"]
    assert to_sorted_tuples(
        encoded.selectExpr("hex(code)", "error", "label_error").collect()
    ) == to_sorted_tuples(
        [("0000", 0, 0), ("0100", 0, 0), ("0100", None, None), ("0100", 0, None)]
    )
    assert (
        with_group_error(
            quantizer.fit(vectors.limit(0)).encode(vectors.limit(0))
        ).collect()
        == []
    )
    with pytest.raises(Exception, match="a vector has 3 components"):
        quantizer.fit(vectors.filter("label = 1")).encode(vectors).collect()
