import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, first

from stationflow.llm import linking
from stationflow.llm.fuzzy_lines import FuzzyLineDeduplicator
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    to_sorted_tuples,
    reference_component_ids,
    reference_cluster_ids,
    generate_text,
)
from tests.support import configured, plans_written


def shingles(line: str, width: int) -> set:
    padding = "\n" * (width - 1)
    padded = padding + " ".join(line.lower().split()) + padding
    return {padded[i : i + width] for i in range(len(padded) - width + 1)}


def similarity(a: str, b: str, width: int) -> float:
    return len(shingles(a, width) & shingles(b, width)) / len(
        shingles(a, width) | shingles(b, width)
    )


def brute_force_similar_pairs(sets: list[set]) -> list[tuple[int, int]]:
    """Return all pairs with Jaccard similarity of at least 0.8, counting intersections with an inverted index."""
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    postings = {
        shingle: np.array(set_ids) for shingle, set_ids in inverted_index.items()
    }
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    pairs = []
    for i, shingle_set in enumerate(sets):
        overlaps = np.bincount(
            np.concatenate([postings[shingle] for shingle in shingle_set]),
            minlength=len(sets),
        )
        pairs += [
            (i, j)
            for j in np.flatnonzero(
                5 * overlaps >= 4 * (sizes + len(shingle_set) - overlaps)
            ).tolist()
        ]
    return pairs


def test_line_with_one_word_changed_is_near_duplicate(spark):
    # Synthetic test sentence.
    line = "heavy showers will cross the northern hills before dawn and clear by late morning"
    variant = line.replace("hills", "coast")
    assert similarity(line, variant, 7) < 0.8 <= similarity(line, variant, 5)
    docs_df = spark.createDataFrame([(1, line), (2, variant)], DOCUMENTS_SCHEMA)
    assert sorted(FuzzyLineDeduplicator().deduplicate(docs_df).collect()) == [
        (1, line, 1, []),
        (2, "", 0, [0]),
    ]


@pytest.mark.parametrize("width", [5, 7])
def test_matches_all_pairs_comparison(spark, width):
    lines = [replace_random_words(generate_text(-1, 40), n, n % 6) for n in range(120)]
    lines += [
        replace_random_words(generate_text(n // 3 + 10, 30), n, n % 3)
        for n in range(90)
    ]
    lines += [
        "Chapter 1",
        "Chapter 12",
        " CHAPTER\t 1\r",
        "😀" * 30,
        "😀" * 31,
        *["a stock phrase"] * 85,
    ]
    random.Random(0).shuffle(lines)
    cluster_ids = reference_cluster_ids(
        {i: shingles(line, width) for i, line in enumerate(lines)}
    )

    docs = [(n, "\n".join(lines[n : n + 5])) for n in range(0, len(lines), 5)]
    kept_lines = {
        n: [lines[i] for i in range(n, n + 5) if cluster_ids[i] == i] for n, _ in docs
    }
    expected = [
        (
            n,
            "\n".join(kept_lines[n]),
            len(kept_lines[n]),
            [i for i in range(5) if cluster_ids[n + i] < n + i],
        )
        for n in kept_lines
    ]
    assert (
        sorted(
            FuzzyLineDeduplicator(width)
            .deduplicate(spark.createDataFrame(docs, DOCUMENTS_SCHEMA))
            .collect()
        )
        == expected
    )


def test_matches_exact_search_on_sample_documents(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    texts = sorted(docs_df.select("doc_id", "text").dropna().collect())
    lines = {
        (doc_id, i): line
        for doc_id, text in texts
        for i, line in enumerate(text.split("\n"))
        if line.strip()
    }
    cluster_ids = reference_component_ids(
        range(len(lines)),
        brute_force_similar_pairs([shingles(line, 5) for line in lines.values()]),
    )
    removed_lines = (
        FuzzyLineDeduplicator()
        .deduplicate(docs_df)
        .select("doc_id", explode("removed_lines"))
        .collect()
    )
    assert len(removed_lines) > 1000
    assert sorted(removed_lines) == [
        line_key for n, line_key in enumerate(lines) if cluster_ids[n] < n
    ]


def test_non_bmp_code_point_counts_as_one_character(spark):
    def generate_line(seed: int) -> str:
        return "".join(chr(0x4E00 + 100 * seed + i) for i in range(32 + seed))

    pairs = [(generate_line(n) + "😀😁", generate_line(n) + "🙂🙃") for n in range(30)]
    docs_df = spark.createDataFrame(
        [(n, "\n".join(pair)) for n, pair in enumerate(pairs)], DOCUMENTS_SCHEMA
    )
    expected = [n for n, pair in enumerate(pairs) if similarity(*pair, 5) >= 0.8]
    assert 0 < len(expected) < len(pairs)
    assert (
        sorted(
            row.doc_id
            for row in FuzzyLineDeduplicator().deduplicate(docs_df).collect()
            if row.removed_lines
        )
        == expected
    )


@pytest.mark.parametrize("width, words_per_edit", [(5, 14), (7, 18)])
def test_lsh_bands_find_pairs_just_above_threshold(spark, width, words_per_edit):
    texts = [generate_text(n, 20 + n % 60) for n in range(3000)]
    pairs = [
        (text, replace_random_words(text, n, (20 + n % 60) // words_per_edit))
        for n, text in enumerate(texts)
    ]
    pairs = [(a, b) for a, b in pairs if 0.8 <= similarity(a, b, width) < 0.83]
    lines_df = spark.createDataFrame(
        [(n, side, pair[side]) for n, pair in enumerate(pairs) for side in (0, 1)]
    )
    rows = sorted(
        FuzzyLineDeduplicator(width)
        .buckets(lines_df.toDF("pair", "side", "line"))
        .collect()
    )
    false_negatives = sum(
        set(a.buckets).isdisjoint(b.buckets)
        for a, b in zip(rows[::2], rows[1::2], strict=True)
    )
    assert len(pairs) > 500
    assert false_negatives <= 0.005 * len(pairs)


def test_sketch_filter_accepts_similar_lines_of_any_length_and_rejects_unrelated(spark):
    texts = [generate_text(n, 4 + n % 40) for n in range(20_000)]
    similar_pairs = [
        (text, text[: len(text) * (84 + n % 16) // 100]) for n, text in enumerate(texts)
    ]
    similar_pairs = [
        (a, b.strip()) for a, b in similar_pairs if 0.8 <= similarity(a, b, 5) < 0.84
    ]
    pairs = [*similar_pairs, *zip(texts[:500], texts[40:])]
    lines_df = spark.createDataFrame(
        [(n, side, pair[side]) for n, pair in enumerate(pairs) for side in (0, 1)]
    )
    sketches = (
        FuzzyLineDeduplicator()
        .buckets(lines_df.toDF("pair", "side", "line"))
        .groupBy("pair")
        .pivot("side", [0, 1])
    )
    candidates_df = sketches.agg(first("sketch")).filter(
        FuzzyLineDeduplicator().plausible(col("0"), col("1"))
    )
    assert len(similar_pairs) > 3000
    assert sorted(row.pair for row in candidates_df.collect()) == list(
        range(len(similar_pairs))
    )


def test_passthrough_columns_are_preserved_with_same_signatures(spark):
    rows = [
        (n, -n if n % 3 else None, n % 2 == 0, generate_text(n, n) or "a")
        for n in range(20)
    ]
    lines_df = spark.createDataFrame(
        rows, "id long, place int, even boolean, line string"
    )
    assert sorted(
        FuzzyLineDeduplicator().buckets(lines_df, ["place", "even"]).collect()
    ) == sorted(FuzzyLineDeduplicator().buckets(lines_df).collect())


def test_repeated_shingles_count_once_above_and_below_threshold(spark):
    pairs = [
        (
            " ".join([generate_text(n, 40)] * (1 + n % 3)),
            replace_random_words(generate_text(n, 40), n, 1 + n % 4),
        )
        for n in range(36)
    ]
    docs_df = spark.createDataFrame(
        [(n, "\n".join(pair)) for n, pair in enumerate(pairs)], DOCUMENTS_SCHEMA
    )
    expected = [n for n, pair in enumerate(pairs) if similarity(*pair, 5) >= 0.8]
    assert 0 < len(expected) < len(pairs)
    assert (
        sorted(
            row.doc_id
            for row in FuzzyLineDeduplicator().deduplicate(docs_df).collect()
            if row.removed_lines
        )
        == expected
    )


@pytest.mark.parametrize(
    "kind, ids, n_keys", [("long", [-1, 2, None], 3), ("string", ["a", "b", None], 4)]
)
def test_shingle_grouping_key_includes_id_only_if_non_numeric(spark, kind, ids, n_keys):
    texts = [
        generate_text(0, 40),
        replace_random_words(generate_text(0, 40), 0, 1),
        generate_text(1, 40),
    ]
    docs_df = spark.createDataFrame(
        list(zip(ids, texts)), f"doc_id {kind}, text string"
    )
    with plans_written() as plans:
        removed_lines = {
            row.doc_id: row.removed_lines
            for row in FuzzyLineDeduplicator().deduplicate(docs_df).collect()
        }
    assert removed_lines == dict(zip(ids, [[], [0], []]))
    (signature_plan,) = (plan for path, plan in plans if "/signatures-" in path)
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[([^]]*)], functions=\[partial_min", signature_plan
    )
    assert [names.count("#") for names in grouping_keys] == [n_keys]
    assert (
        spark.conf.get("spark.sql.codegen.aggregate.fastHashMap.capacityBit", None)
        is None
    )


@pytest.mark.parametrize(
    "partition_bytes, join", [("64m", "ShuffledHashJoin"), ("1b", "SortMergeJoin")]
)
def test_uses_sort_merge_join_only_for_large_shared_buckets(
    spark, monkeypatch, partition_bytes, join
):
    plans = {}
    original_materialize = linking.materialize

    def capture_plan_and_materialize(df, label):
        df.collect()
        plans[label] = (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("Initial Plan")[0]
        )
        return original_materialize(df, label)

    monkeypatch.setattr(linking, "materialize", capture_plan_and_materialize)
    entries_df = spark.range(5000).selectExpr(
        "id AS node", "xxhash64(id % 4990) AS bucket"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
    }
    with configured(spark, settings):
        _, members_df = linking._shared_buckets(entries_df)
    expected = [(node, 2, node % 4990) for node in (*range(10), *range(4990, 5000))]
    assert sorted(members_df.select("node", "members", "anchor").collect()) == expected
    assert join in plans["members"]
    assert (
        spark.conf.get("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", None)
        is None
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "\n \n"),
        (4, "a"),
        (4, "a"),
        (4, "b"),
        (5, long_text),
    ]
    rows += [(6, f"{long_text}!\n"), (None, "a\n\nc")]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 as lines", "2 as row", "3 as removed_lines"
    )
    result_df = FuzzyLineDeduplicator().deduplicate(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_kept_lines"]
    assert to_sorted_tuples(
        result_df.select("doc_id", "text", "removed_lines").collect()
    ) == to_sorted_tuples(
        [*((*row, []) for row in rows[:7]), (6, "", [0]), (None, "\nc", [0])]
    )
    assert FuzzyLineDeduplicator().deduplicate(docs_df.limit(0)).collect() == []
