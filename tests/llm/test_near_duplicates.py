import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from stationflow.llm.linking import find_cluster_representatives, join_pair_contents
from stationflow.llm.near_duplicates import NearDuplicateDetector
from stationflow.llm.odd_sketch import OddSketch
from stationflow.llm.union_find import find_roots
from stationflow.operators.joins import look_up
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_random_words,
    to_sorted_tuples,
    reference_component_ids,
    reference_cluster_ids,
    generate_text,
)


def shingles(text: str) -> set:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))}


def test_union_find_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((199, n) for n in range(100, 200))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    expected = {
        node: root
        for node, root in reference_component_ids(range(300), edges).items()
        if node != root
    }
    assert sorted(
        find_roots(spark.createDataFrame(edges * 2, "a long, b long")).collect()
    ) == sorted(expected.items())


def test_odd_sketch_similarity_estimate_and_lower_tail_bound(spark):
    sketch = OddSketch(252)
    rng = np.random.default_rng(0)
    left, noise = rng.integers(2**64, size=(2, 3000, 252), dtype=np.uint64)
    right = np.where(rng.random(left.shape) < 0.8, left, noise)
    pairs = [
        (sketch.fold(a).tolist(), sketch.fold(b).tolist())
        for a, b in zip(left, right, strict=True)
    ]
    df = spark.createDataFrame(pairs, "a array<long>, b array<long>")
    estimates = np.array(df.select(sketch.similarity(col("a"), col("b"))).collect())
    assert estimates.mean() == pytest.approx(0.8, abs=0.003)
    assert 0.01 < (estimates < sketch.lowest_estimate(0.8, 0.02)).mean() < 0.028


def test_components_match_brute_force(spark):
    texts = [replace_random_words(generate_text(-1, 120), n, n % 7) for n in range(150)]
    texts += [
        replace_random_words(generate_text(n // 3 + 10, 60), n, n % 3)
        for n in range(60)
    ]
    for step in range(8):
        texts.append(replace_random_words(texts[-1], 1000 + step, 1))
    words = generate_text(5, 53).split()
    texts += [
        " ".join(words),
        " ".join(words[:43]),
        " ".join(words[11:]),
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
    ]
    random.Random(1).shuffle(texts)

    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in reference_cluster_ids(shingle_sets).items()
    ]
    result = NearDuplicateDetector(shingle_words=4).components(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    )
    assert sorted(result.collect()) == expected


def test_large_bucket_needs_few_comparisons(spark):
    """One bucket holds 600 variants of a set. Those with up to 11 of 100 tokens changed are similar to the original."""
    token_sets = [
        [*range(n % 30, 100), *range(-100 * n - n % 30, -100 * n)] for n in range(600)
    ]
    items = spark.createDataFrame(
        [(n, n, [0], token_sets[n]) for n in range(600)],
        ["node", "rank", "buckets", "tokens"],
    )
    pair_counts = []

    def verify(pairs, contents):
        pair_counts.append(pairs.count())
        is_similar = "5 * size(array_intersect(left, right)) >= 4 * size(array_union(left, right))"
        return join_pair_contents(pairs, contents, "tokens").filter(is_similar)

    representatives = find_cluster_representatives(
        items, lambda df: df.select("node", "tokens"), col("tokens"), verify, 80
    )
    assert dict(representatives.collect()) == {n: 0 for n in range(600) if n % 30 <= 11}
    assert sum(pair_counts) < 1200


def test_no_pair_is_compared_twice(spark):
    """The bucket's minimum node has no match, so the two similar sets are compared only after both fail to match it."""
    token_sets = [[*range(10)], [*range(20, 30)], [*range(20, 31)], [*range(40, 50)]]
    items = spark.createDataFrame(
        [(n, n, [0], token_sets[n]) for n in range(4)],
        ["node", "rank", "buckets", "tokens"],
    )
    compared_pairs = []

    def verify(pairs, contents):
        compared_pairs.extend(pairs.collect())
        is_similar = "5 * size(array_intersect(left, right)) >= 4 * size(array_union(left, right))"
        return join_pair_contents(pairs, contents, "tokens").filter(is_similar)

    representatives = find_cluster_representatives(
        items, lambda df: df.select("node", "tokens"), col("tokens"), verify, 80
    )
    assert dict(representatives.collect()) == {1: 1, 2: 1}
    assert sorted(compared_pairs) == [(a, b) for a in range(4) for b in range(a + 1, 4)]


def test_rare_tokens_link_variants_without_a_join(spark, monkeypatch):
    """Each of 200 sets has 70 common tokens, one unique token, and 30 tokens shared with three other sets."""
    token_sets = [
        [*range(70), 100 + n, *range(-30 * (n // 4 + 1), -30 * (n // 4))]
        for n in range(200)
    ]
    items = spark.createDataFrame(
        [(n, n, [0], token_sets[n]) for n in range(200)],
        ["node", "rank", "buckets", "tokens"],
    )
    join_row_counts = []

    def spy_look_up(df, lookup_df, keys, how="inner"):
        joined = look_up(df, lookup_df, keys, how)
        if "token" in keys:
            join_row_counts.append(joined.count())
        return joined

    def verify(pairs, contents):
        is_similar = "5 * size(array_intersect(left, right)) >= 4 * size(array_union(left, right))"
        return join_pair_contents(pairs, contents, "tokens").filter(is_similar)

    monkeypatch.setattr("stationflow.llm.linking.look_up", spy_look_up)
    representatives = find_cluster_representatives(
        items, lambda df: df.select("node", "tokens"), col("tokens"), verify, 80
    )
    assert dict(representatives.collect()) == {n: n - n % 4 for n in range(200)}
    assert join_row_counts == [0]


def test_templated_documents_produce_few_false_positive_candidates(spark):
    """The template has ten slots with ten possible values each, so about two thirds of document pairs share a value."""
    rng = random.Random(0)
    words = generate_text(0, 200).split()
    texts = [
        " ".join(
            f"{word}{rng.randrange(10)}" if i % 20 == 10 else word
            for i, word in enumerate(words)
        )
        for _ in range(900)
    ]
    pair_counts = []

    class CountingDetector(NearDuplicateDetector):
        def _verify(self, pairs, contents):
            pair_counts.append(pairs.count())
            return super()._verify(pairs, contents)

    result = CountingDetector(shingle_words=4).components(
        spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA)
    )
    expected = reference_cluster_ids(dict(enumerate(map(shingles, texts))))
    assert dict(result.select("doc_id", "component_id").collect()) == expected
    assert sum(pair_counts) < 2 * len(texts)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "a"),
        (4, "a"),
        (None, "a"),
        (None, "b"),
        (5, long_text),
        (6, long_text + " x"),
    ]
    docs = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(rows)], f"{DOCUMENTS_SCHEMA}, document int"
    )
    assert to_sorted_tuples(
        NearDuplicateDetector().components(docs).drop("n_shingles").collect()
    ) == to_sorted_tuples(
        [
            *((n, n, True) for n in (1, 2, 3, 4, 4, None, 5)),
            (None, 4, False),
            (6, 5, False),
        ]
    )
    assert sorted(
        row.document for row in NearDuplicateDetector().deduplicate(docs).collect()
    ) == [0, 1, 2, 3, 6, 7]
    assert NearDuplicateDetector().deduplicate(docs.limit(0)).collect() == []
