import math

import numpy as np
import pandas as pd
import pytest

from stationflow.llm import plans, quality
from stationflow.llm.quality import (
    LENIENCY_LEVELS,
    QualityRules,
    binomial_upper_bound,
    measure,
)
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text

LABELS_SCHEMA = "doc_id long, quality int"
EIGHT_WORDS = "a b c d e f g h"


def test_measure_returns_expected_counts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        " \n \n ": (0, 0, 0, 0, 0),
        "é\xa0😀\x0b#<a>\x1c": (2, 8, 3, 0, 0),
        "x\n\nx\nx \n\nx": (4, 4, 0, 2, 0),
        f"{EIGHT_WORDS} x {EIGHT_WORDS} y": (18, 18, 0, 0, 16),
        f"{EIGHT_WORDS} x h g f e d c b a": (17, 17, 0, 0, 0),
        "z " * 8: (8, 8, 0, 0, 0),
        "z " * 9 + "y": (10, 10, 0, 0, 9),
        "z " * 300_000: (300_000, 300_000, 0, 0, 300_000),
    }
    docs = spark.createDataFrame(enumerate(cases), DOCUMENTS_SCHEMA)
    docs = docs.selectExpr("*", "'x' as n_words", "1 as counts", "2 as row")
    rows = sorted(
        measure(docs)
        .select("doc_id", *quality.COUNT_COLUMNS[:5], "counts", "row")
        .collect()
    )
    assert [row[1:] for row in rows] == [(*counts, 1, 2) for counts in cases.values()]


@pytest.mark.parametrize("failures, trials", [(0, 59), (3, 100), (40, 700)])
def test_upper_bound_inverts_binomial_cdf(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)


def test_false_rejection_bound_holds_when_junk_favours_a_strict_cutoff():
    rng = np.random.default_rng(0)
    levels = np.arange(len(LENIENCY_LEVELS) + 1)
    # Each leniency level rejects another 0.6% of clean documents, so the ninth is the first to exceed 5%.
    probabilities = [0.006] * len(LENIENCY_LEVELS) + [1 - 0.006 * len(LENIENCY_LEVELS)]
    histograms = (
        pd.DataFrame(
            {
                "stratum": "",
                "rungs_passed": levels,
                "clean": rng.multinomial(1000, probabilities),
                "junk": 100,
            }
        )
        for _ in range(100)
    )
    selected_levels = np.array(
        [
            LENIENCY_LEVELS.index(
                quality._select_cutoff(histogram, 0.05, 0.05).iloc[0, 3]
            )
            for histogram in histograms
        ]
    )
    assert (selected_levels >= 8).mean() <= 0.05
    assert selected_levels.mean() > 4


def test_strata_are_calibrated_separately_with_bonferroni_correction(spark):
    # With no false rejections, one stratum needs 59 clean labels to meet the bound, but three strata need 80 each.
    clean_counts = {"en": 80, "fr": 79, None: 80}
    rows = [
        (lang, generate_text(n, 40), 1)
        for lang, count in clean_counts.items()
        for n in range(count)
    ]
    rows += [
        (lang, generate_text(0, 40).replace(" ", "### "), 0) for lang in clean_counts
    ]
    rows += [
        ("unlabelled", generate_text(0, 40).replace(" ", "### "), None),
        ("en", None, 1),
        ("en", "too short", 1),
    ]
    doc_rows = [(n, text, lang) for n, (lang, text, _) in enumerate(rows)]
    docs = spark.createDataFrame(doc_rows, f"{DOCUMENTS_SCHEMA}, lang string")
    labels = spark.createDataFrame(
        [(n, row[2]) for n, row in enumerate(rows)] * 2 + [(None, 1), (0, 0)],
        LABELS_SCHEMA,
    )

    rules = QualityRules()
    metrics_df = measure(docs.union(docs).selectExpr("*", "0 as leniency", "0 as kept"))
    result = rules.judge(metrics_df, rules.calibrate(metrics_df, labels)).collect()
    assert len(result) == 2 * len(rows)
    assert {
        (row.lang, row.base_failed, row.failed_rule) for row in result if not row.kept
    } == {
        ("en", False, "symbols"),
        (None, False, "symbols"),
        ("en", True, None),
    }
    assert {row.lang for row in result if row.false_rejection_bound is None} == {
        "fr",
        "unlabelled",
    }
    assert (
        rules.judge(
            metrics_df.limit(0), rules.calibrate(metrics_df.limit(0), labels.limit(0))
        ).collect()
        == []
    )


def test_filtering_matches_brute_force_cutoff_search(spark):
    rng = np.random.default_rng(0)
    langs = rng.choice(["en", "de"], 700).tolist()
    is_clean = (rng.random(700) < 0.7).tolist()
    symbol_counts = [int(rng.exponential(3 if clean else 9)) for clean in is_clean]
    texts = [
        " ".join(
            word + "#" * (i < count)
            for i, word in enumerate(generate_text(0, 47).split())
        )
        for count in symbol_counts
    ]
    severity = [text.count("#") / 47 / 0.1 for text in texts]

    def find_cutoff(lang: str) -> float:
        doc_ids = [n for n in range(700) if langs[n] == lang]
        trials = sum(is_clean[n] for n in doc_ids)
        errors = {}
        for level in LENIENCY_LEVELS:
            false_rejections = sum(is_clean[n] and severity[n] > level for n in doc_ids)
            if (
                sum(
                    math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
                    for k in range(false_rejections + 1)
                )
                > 0.05 / 2
            ):
                break
            errors[level] = sum(is_clean[n] == (severity[n] > level) for n in doc_ids)
        best_levels = [
            level for level in errors if errors[level] == min(errors.values())
        ]
        return best_levels[(len(best_levels) - 1) // 2]

    cutoffs = {lang: find_cutoff(lang) for lang in set(langs)}
    metrics_df = measure(
        spark.createDataFrame(
            zip(range(700), texts, langs), f"{DOCUMENTS_SCHEMA}, lang string"
        )
    )
    labels = spark.createDataFrame(enumerate(map(int, is_clean)), LABELS_SCHEMA)
    rules = QualityRules(rules=quality.RULES[:1])
    actual = dict(
        rules.judge(metrics_df, rules.calibrate(metrics_df, labels))
        .select("doc_id", "kept")
        .collect()
    )
    assert actual == {n: severity[n] <= cutoffs[langs[n]] for n in range(700)}


def test_accuracy_on_held_out_labels(spark, data_root):
    docs, labels = (
        plans.read(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    rules = QualityRules()
    metrics_df = measure(docs.join(labels, "doc_id").drop("toxic"))
    result = rules.judge(
        metrics_df.where("doc_id % 2 = 1"),
        rules.calibrate(metrics_df, labels.where("doc_id % 2 = 0")),
    )
    predictions = result.where("not base_failed").selectExpr("quality", "int(kept)")
    pass_rates = dict(predictions.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.99
    assert pass_rates[0] < 0.05
