"""Compute token counts and topics for unlabelled corpora, using spherical k-means over all documents.

Each text is read once and reduced to a short vector by feature hashing its token counts. The per-language mean is
projected out, since documents would otherwise cluster by language. Vectors and their sums are integers, so the topics
do not depend on partitioning or task retries.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_list,
    lit,
    min_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from stationflow.llm.bpe import Vocabulary
from stationflow.llm.runtime import (
    broadcast,
    or_empty,
    pack_columns,
    apply_batch_udf,
    unpack_columns,
)
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

DIMENSIONS = 128
_MAX_COMPONENT = 127
_N_BYTE_TOKENS = 256
# Initial centres come from the best of several k-means runs on a sample, and are then refined on the full corpus.
_SEED_VECTORS = 2048
_SEED_DRAWS = 8
_SEED_ROUNDS = 10


def profile(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_tokens``, the full encoded length of ``text``, and ``terms``, its int8 feature vector.

    Tokens are weighted by the logarithms of their count and their id, since BPE merges rare tokens later. Null and
    empty texts have no tokens and an all-zero vector. Returns one row per input row, without a shuffle.
    """
    vocab_broadcast = broadcast(docs.sparkSession, Vocabulary(vocabulary.ranks))
    vocab_size = max(vocabulary.ranks.values()) + 1

    def profile_batch(texts: pa.Array) -> pa.Array:
        encoded = vocab_broadcast.value.encode_batch(texts)
        lengths = encoded.value_lengths().to_numpy()
        row_idx = np.repeat(np.arange(len(encoded)), lengths)
        packed_keys, counts = np.unique(
            row_idx << 32 | encoded.flatten().to_numpy(), return_counts=True
        )
        row_idx = packed_keys >> 32
        token_ids = packed_keys & 0xFFFFFFFF
        dims, weights = _projection(vocab_size)
        sums = np.bincount(
            row_idx * DIMENSIONS + dims[token_ids],
            weights[token_ids] * np.log1p(counts),
            len(encoded) * DIMENSIONS,
        )
        vectors = _to_bytes(_quantize(sums.reshape(-1, DIMENSIONS)))
        return pa.StructArray.from_arrays(
            [pa.array(lengths), vectors], ["n_tokens", "terms"]
        )

    df = pack_columns(docs).withColumn(
        "profile",
        apply_batch_udf(
            profile_batch, "n_tokens long, terms binary", or_empty("row.text")
        ),
    )
    return unpack_columns(
        df, n_tokens=col("profile.n_tokens"), terms=col("profile.terms")
    )


@dataclass(frozen=True)
class Topics:
    """A fitted topic model: cluster ``centres`` and a working table of the mean term vector per ``within`` value."""

    within: str
    means: DataFrame
    centres: np.ndarray

    @classmethod
    def fit(
        cls,
        profiles: DataFrame,
        n_topics: int = 8,
        within: str = "lang",
        rounds: int = 4,
    ) -> "Topics":
        """Cluster the output of ``profile``. The input is scanned twice, so it should be materialized first.

        Each iteration processes all rows, including duplicates, and collects one vector per topic. Null is treated as
        a separate language. A corpus with fewer distinct texts than ``n_topics`` yields fewer topics, and an empty
        corpus yields a single topic.
        """
        if n_topics < 1:
            raise ValueError("there must be at least one topic")
        df = profiles.select(_stratum(within), "terms")
        means = materialize(_stratum_means(df), "means")
        residual = apply_batch_udf(
            lambda terms, mean: _to_bytes(_project_out_mean(terms, mean)),
            "binary",
            "terms",
            "mean",
        )
        vectors = materialize(
            look_up(df, means, "stratum").select(residual.alias("terms")), "vectors"
        )

        centres = _initialise_centres(_sample_seed_vectors(vectors), n_topics)
        for _ in range(rounds):
            centres = _run_lloyd_iteration(vectors, centres)
        return cls(within, means, centres)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add or replace ``topic``, the index of the nearest centre (lowest on ties), or null for all-zero ``terms``.

        Returns one row per input row. No mean is projected out for languages not seen during fitting.
        """
        centres = self.centres

        def predict_batch(terms: pa.Array, mean: pa.Array) -> pa.Array:
            return pa.array(
                _assign_to_centres(_project_out_mean(terms, mean), centres),
                pa.int32(),
                mask=~_from_bytes(terms).any(axis=1),
            )

        df = look_up(
            pack_columns(profiles).select("row", _stratum(f"row.{self.within}")),
            self.means,
            "stratum",
            "left",
        )
        mean = coalesce("mean", array_repeat(lit(0).cast("float"), DIMENSIONS))
        return unpack_columns(
            df.withColumn(
                "topic", apply_batch_udf(predict_batch, "int", "row.terms", mean)
            ),
            topic=col("topic"),
        )


def _stratum(column: str) -> Column:
    return xxhash64(column).alias("stratum")


def _has_terms(column: str) -> Column:
    return col(column) != lit(bytes(DIMENSIONS))


def _stratum_means(df: DataFrame) -> DataFrame:
    sums = _group_sums(df, lambda batch, _: batch["stratum"].to_numpy())
    components = collect_list(
        struct("dimension", (col("total") / col("n")).cast("float").alias("mean"))
    )
    return sums.groupBy(col("group").alias("stratum")).agg(
        sort_array(components)["mean"].alias("mean")
    )


def _run_lloyd_iteration(vectors: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm over ``vectors`` and return the updated centres."""
    sums = np.zeros_like(centres)
    for row in _group_sums(
        vectors, lambda _, matrix: _assign_to_centres(matrix, centres)
    ).collect():
        sums[row.group, row.dimension] = row.total
    return _update_centres(centres, sums)


def _group_sums(
    df: DataFrame, key_func: Callable[[pa.RecordBatch, np.ndarray], np.ndarray]
) -> DataFrame:
    """Sum non-zero vectors into ``group, dimension, n, total`` rows, pre-aggregating each batch before the shuffle."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _from_bytes(batch["terms"])
            groups, group_idx, counts = np.unique(
                key_func(batch, matrix), return_inverse=True, return_counts=True
            )
            sums = np.add.reduceat(
                matrix[np.argsort(group_idx)], counts.cumsum() - counts
            ).astype(np.int64)
            yield pa.record_batch({"group": groups, "n": counts, "sums": list(sums)})

    return (
        df.filter(_has_terms("terms"))
        .mapInArrow(compute_partial_sums, "group long, n long, sums array<long>")
        .select("group", "n", posexplode("sums").alias("dimension", "total"))
        .groupBy("group", "dimension")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )


def _sample_seed_vectors(vectors: DataFrame) -> np.ndarray:
    """Sample up to ``_SEED_VECTORS`` distinct vectors by hashing into that many buckets and taking one per bucket."""
    vector_hash = xxhash64("terms")
    buckets = vectors.filter(_has_terms("terms")).groupBy(
        pmod(vector_hash, _SEED_VECTORS).alias("lot")
    )
    return _from_bytes(
        buckets.agg(min_by("terms", vector_hash).alias("terms"))
        .toArrow()
        .sort_by("lot")["terms"]
    )


def _initialise_centres(sample: np.ndarray, n_topics: int) -> np.ndarray:
    """Return the best centres of several runs on ``sample``, seeded by k-means++ (Arthur and Vassilvitskii, 2007)."""
    if not len(sample):
        return np.zeros((1, DIMENSIONS))
    sample, rng = _l2_normalise(sample), np.random.default_rng(0)

    def run_kmeans() -> np.ndarray:
        centres = sample[[rng.integers(len(sample))]]
        while len(centres) < min(n_topics, len(sample)):
            distances = np.maximum(1 - (sample @ centres.T).max(axis=1), 1e-12)
            centres = np.vstack(
                [centres, rng.choice(sample, p=distances / distances.sum())]
            )
        for _ in range(_SEED_ROUNDS):
            centres = _update_centres(
                centres,
                np.eye(len(centres))[_assign_to_centres(sample, centres)].T @ sample,
            )
        return centres

    return max(
        (run_kmeans() for _ in range(_SEED_DRAWS)),
        key=lambda centres: (sample @ centres.T).max(axis=1).sum(),
    )


def _update_centres(centres: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Set each centre to the normalised sum of its members. Empty clusters keep their previous centre."""
    return np.where(sums.any(axis=1, keepdims=True), _l2_normalise(sums), centres)


def _assign_to_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    # Both operands are integer-valued, so the dot products are exact regardless of batch boundaries.
    return np.einsum("vd,cd->vc", vectors, np.rint(centres * 2**20)).argmax(axis=1)


def _projection(vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the target dimension and signed weight for each token id. Single-byte tokens have zero weight."""
    rng = np.random.default_rng(0)
    rarity = np.log(np.maximum(np.arange(vocab_size) / _N_BYTE_TOKENS, 1))
    return rng.integers(DIMENSIONS, size=vocab_size), rarity * rng.choice(
        [-1, 1], vocab_size
    )


def _project_out_mean(terms: pa.Array, means: pa.Array) -> np.ndarray:
    """Return each vector's component orthogonal to its mean. Subtracting the mean would cluster texts by length."""
    vectors = _from_bytes(terms)
    unit_means = _l2_normalise(
        means.flatten().to_numpy().astype(float).reshape(-1, DIMENSIONS)
    )
    return _quantize(
        np.rint(
            vectors - unit_means * (vectors * unit_means).sum(axis=1, keepdims=True)
        )
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _quantize(vectors: np.ndarray) -> np.ndarray:
    return np.rint(_l2_normalise(vectors) * _MAX_COMPONENT)


def _to_bytes(vectors: np.ndarray) -> pa.Array:
    return pa.array(
        [vector.tobytes() for vector in vectors.astype(np.int8)], pa.binary()
    )


def _from_bytes(terms: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        np.frombuffer(b"".join(terms.to_pylist()), np.int8)
        .reshape(-1, DIMENSIONS)
        .astype(float)
    )
