import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from stationflow.llm import spelling
from stationflow.llm.count_trie import CountTrie, WordBatch
from stationflow.llm.spelling import SpellingVariants, extract_words
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    to_sorted_tuples,
    one_edit_apart,
    brute_force_variants,
)


def occurrences(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "word string, n int")
    return df.selectExpr("explode(array_repeat(word, n)) AS word")


def random_words(seed, n, alphabet, lengths):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices(alphabet, k=rng.choice(lengths))) for _ in range(n)}
    )


def find_word_pairs(words):
    trie = CountTrie(WordBatch(words), np.ones((2, len(words)), bool))
    pair_batches = trie.near_pairs(np.arange(len(words)))
    return {
        frozenset((words[a], words[b]))
        for left_ids, right_ids in pair_batches
        for a, b in zip(left_ids, right_ids)
    }


@pytest.mark.parametrize(
    ("alphabet", "lengths"),
    [
        ("amybé😀", range(1, 6)),
        ("abcdefghijkl", (2, 3)),
        ("a" * 30 + "bm", (15, 16, 17, 18, 32, 33)),
    ],
    ids=["letters of one group", "all groups", "counts that wrap"],
)
def test_trie_pairs_match_brute_force(alphabet, lengths):
    words = random_words(0, 900, alphabet, lengths)
    assert find_word_pairs(words) == {
        frozenset((a, b)) for a in words for b in words if one_edit_apart(a, b)
    }


def test_anagrams_do_not_cause_quadratic_comparisons(monkeypatch):
    verify, pair_counts = WordBatch.one_edit_apart, []
    monkeypatch.setattr(
        WordBatch,
        "one_edit_apart",
        lambda *args: pair_counts.append(len(args[1])) or verify(*args),
    )
    words = [*map("".join, permutations("abcdefgh")), "abcdefg"]
    assert len(find_word_pairs(words)) == 8
    assert sum(pair_counts) < 50 * len(words)


@pytest.mark.parametrize(
    ("words_per_range", "visitors_per_word"), [(10**6, 16), (60, 16), (200, 1)]
)
def test_groups_match_brute_force_regardless_of_trie_partitioning(
    spark, monkeypatch, words_per_range, visitors_per_word
):
    monkeypatch.setattr(spelling, "_VISITORS_PER_WORD", visitors_per_word)
    rng = random.Random(1)
    words = [
        *random_words(1, 700, "abcmé", (3, 4, 5)),
        *map("".join, permutations("abcmé")),
    ]
    counts = {word: rng.choice([1, 2, 2, 2, 3, 6, 6, 20, 70]) for word in words}
    grouped = SpellingVariants(4, 2, 3, words_per_range).group(
        occurrences(spark, counts)
    )
    assert to_sorted_tuples(grouped.collect()) == to_sorted_tuples(
        brute_force_variants(counts, 4, 2, 3)
    )


def test_handles_chains_ties_and_frequency_ratio_boundary(spark):
    chain_counts = {"spelling": 2000, "speling": 200, "spelinj": 20, "spelinjs": 2}
    tie_counts = {
        "colourz": 30,
        "colouré": 30,
        "colourb": 3,
        "colourc": 4,
        "colours": 1,
        "colour": 900,
    }
    assert sorted(
        SpellingVariants()
        .group(occurrences(spark, chain_counts | tie_counts))
        .collect()
    ) == [
        ("colourb", "colourz", "colourz", 3, 3, 30),
        ("colourc", None, "colourc", 4, 3, None),
        ("colourz", None, "colourz", 30, 3, None),
        ("colouré", None, "colouré", 30, 3, None),
        ("speling", "spelling", "spelling", 200, 2, 2000),
        ("spelinj", "speling", "spelling", 20, 2, 200),
        ("spelinjs", "spelinj", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 2000, 1, None),
    ]


def test_extracts_whole_words_and_lowercases_only_ascii(spark):
    docs = spark.createDataFrame(
        [(1, "ÉCOLE, l'été×2 naïve_Ab ćma"), (2, None), (3, ""), (None, "Word")],
        DOCUMENTS_SCHEMA,
    )
    expected = [(1, "École"), (1, "été×"), (1, "naïve"), (None, "word")]
    assert to_sorted_tuples(
        extract_words(docs.selectExpr("*", "1 AS word"), 3).collect()
    ) == to_sorted_tuples(expected)


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 300_000
    df = occurrences(
        spark,
        Counter({None: 5, "": 5, long_word: 20, long_word[:999] + long_word[1000:]: 2}),
    )
    df = df.selectExpr("*", "1 AS n", "2 AS form", "3 AS `a.b`")
    grouped = (
        SpellingVariants()
        .group(df)
        .selectExpr("length(word)", "length(root)", "n", "n_near")
    )
    assert sorted(grouped.collect()) == [
        (599_999, 600_000, 2, 1),
        (600_000, 600_000, 20, 1),
    ]
    assert SpellingVariants().group(df.limit(0)).collect() == []
