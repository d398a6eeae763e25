"""Quality filters with cutoffs calibrated to bound the false rejection rate on clean documents.

Each rule sets a threshold on one ratio, such as symbols per word. A *leniency* multiplier scales all nominal thresholds
together, giving a sequence of increasingly strict levels. The levels are not fitted to the data, so every labelled
document is held out for testing them (Learn then Test: Angelopoulos et al., 2021). Within each stratum, levels are
tested from most to least lenient using the exact binomial bound, stopping at the first failure. Fixed-sequence testing
needs no multiple-testing correction across levels, and a Bonferroni correction is applied across strata.
"""

import operator
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    lit,
    size,
    struct,
    to_json,
    when,
)

from stationflow.llm.runtime import (
    materialize_with_cleanup,
    pack_columns,
    apply_scalar_udf,
    unpack_columns,
    utf8_bytes,
)
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_exclamations",
    "n_stutters",
)
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
# Multipliers for the nominal thresholds, from 16x down to 0.25x.
LENIENCY_LEVELS = tuple(2 ** (step / 4) for step in range(16, -9, -1))

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_CUTOFFS_SCHEMA = "stratum string, n_clean long, n_junk long, leniency double, false_rejection_bound double"


@dataclass(frozen=True)
class Rule:
    """A ratio threshold. At leniency 1, a document fails if ``count`` divided by ``per`` exceeds ``nominal``."""

    name: str
    count: str
    per: str
    nominal: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("long_words", "word_chars", "n_words", 10),
    Rule("capitals", "n_capitals", "word_chars", 0.15),
    Rule("exclamations", "n_exclamations", "n_words", 0.1),
    Rule("stutter", "n_stutters", "n_words", 0.1),
)


def measure(docs: DataFrame) -> DataFrame:
    """Add or replace the ``COUNT_COLUMNS`` metrics, computed over each full text. All are 0 for null text.

    Words are split on ASCII whitespace. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts words in any 8-word window that occurs more than once. ``n_stutters`` counts words equal
    to the preceding word.
    """
    counts = apply_scalar_udf(
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        utf8_bytes("row.text"),
    )
    return unpack_columns(
        pack_columns(docs).withColumn("counts", counts),
        **{name: col("counts")[name] for name in COUNT_COLUMNS},
    )


@dataclass(frozen=True)
class QualityRules:
    """Rejects at most ``max_false_rejection`` of clean texts in all ``strata`` jointly, with the given ``confidence``.

    The guarantee assumes the labelled documents are a random sample of their stratum, and only covers documents that
    pass the two fixed base rules: at least 20 words, with at most 30 percent of them in repeated windows. Null is
    treated as its own stratum. If there are too few labels to validate any leniency level, only the base rules apply.
    Empty input produces empty output.
    """

    strata: Sequence[str] = ("lang",)
    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[Rule] = RULES

    def calibrate(self, metrics_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        """Return ``stratum, n_clean, n_junk, leniency, false_rejection_bound`` for each stratum with labels.

        ``labels_df`` has ``doc_id`` and ``quality`` (1 for clean, 0 for junk). Other values and null ids are ignored.
        Duplicate rows count once, and conflicting labels resolve to clean. Among the validated leniency levels, the one
        with the fewest classification errors is selected; ties resolve to the middle one.
        """
        return materialize_with_cleanup(
            metrics_df.sparkSession,
            "cutoffs",
            lambda: self._cutoffs(metrics_df, labels_df),
        )

    def judge(self, metrics_df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
        """Add or replace ``base_failed``, ``kept``, ``failed_rule`` and ``false_rejection_bound`` on every row."""
        packed_df = metrics_df.select(
            struct("*").alias("row"),
            self._stratum(),
            self._worst().alias("worst"),
            _fails_base_rules().alias("base"),
        )
        exceeds_cutoff = coalesce(col("worst.severity") > col("leniency"), lit(False))
        return unpack_columns(
            look_up(packed_df, cutoffs_df, "stratum", "left"),
            base_failed=col("base"),
            kept=~col("base") & ~exceeds_cutoff,
            failed_rule=when(exceeds_cutoff, col("worst.rule")),
            false_rejection_bound=col("false_rejection_bound"),
        )

    def _cutoffs(self, metrics_df: DataFrame, labels_df: DataFrame) -> DataFrame:
        ground_truth_df = (
            labels_df.where(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.max("quality").alias("clean"))
        )
        n_levels_passed = size(
            F.filter(
                lit(list(LENIENCY_LEVELS)), lambda leniency: col("severity") <= leniency
            )
        )
        label_counts_df = materialize(
            metrics_df.where(~_fails_base_rules())
            .select(
                "doc_id", self._stratum(), self._worst()["severity"].alias("severity")
            )
            .distinct()
            .join(ground_truth_df, "doc_id")
            .groupBy("stratum", n_levels_passed.alias("rungs_passed"))
            .agg(F.sum("clean").alias("clean"), F.sum(1 - col("clean")).alias("junk")),
            "tally",
        )
        alpha = (1 - self.confidence) / max(
            label_counts_df.select("stratum").distinct().count(), 1
        )
        max_false_rejection = self.max_false_rejection
        return label_counts_df.groupBy("stratum").applyInPandas(
            lambda pdf: _select_cutoff(pdf, max_false_rejection, alpha), _CUTOFFS_SCHEMA
        )

    def _stratum(self) -> Column:
        return to_json(struct(*self.strata)).alias("stratum")

    def _worst(self) -> Column:
        """Return the rule with the highest ``severity``, the minimum leniency at which the document passes it."""
        severities = (
            col(rule.count) / greatest(rule.per, lit(1)) / rule.nominal
            for rule in self.rules
        )
        rule_severities = zip(
            severities, (lit(rule.name) for rule in self.rules), strict=True
        )
        return array_max(
            array(
                *(
                    struct(severity.alias("severity"), name.alias("rule"))
                    for severity, name in rule_severities
                )
            )
        )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the failure rate at which ``P(X <= failures)`` equals ``alpha``."""
    if failures >= trials:
        return 1.0
    k = np.arange(failures + 1)
    log_binomial_coeffs = np.concatenate(
        [[0], np.cumsum(np.log(trials - k[:-1]) - np.log(k[1:]))]
    )
    low, high = 0.0, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        log_cdf = np.logaddexp.reduce(
            log_binomial_coeffs + k * np.log(rate) + (trials - k) * np.log1p(-rate)
        )
        low, high = (rate, high) if log_cdf > np.log(alpha) else (low, rate)
    return high


def _select_cutoff(
    label_counts: pd.DataFrame, max_false_rejection: float, alpha: float
) -> pd.DataFrame:
    """Select one stratum's cutoff from its label counts, which have at most one row per leniency level."""
    clean_cumsum, junk_cumsum = (
        np.bincount(
            label_counts["rungs_passed"], label_counts[label], len(LENIENCY_LEVELS) + 1
        )
        .cumsum()
        .astype(int)
        for label in ("clean", "junk")
    )
    bounds = []
    for n_rejected in clean_cumsum[:-1]:
        if (
            bound := binomial_upper_bound(n_rejected, clean_cumsum[-1], alpha)
        ) > max_false_rejection:
            break
        bounds.append(bound)
    cutoff = (None, None)
    if bounds:
        errors = (clean_cumsum + junk_cumsum[-1] - junk_cumsum)[: len(bounds)]
        best_indices = np.flatnonzero(errors == errors.min())
        level_index = best_indices[(len(best_indices) - 1) // 2]
        cutoff = (LENIENCY_LEVELS[level_index], bounds[level_index])
    return pd.DataFrame(
        [(label_counts["stratum"].iloc[0], clean_cumsum[-1], junk_cumsum[-1], *cutoff)]
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _compute_text_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    word_bytes = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(word_bytes.decode(errors="replace")),
        len(word_bytes) - len(word_bytes.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _words_in_repeated_windows(words),
        len(lines),
        len(word_bytes) - len(word_bytes.translate(None, _CAPITALS)),
        word_bytes.count(b"!"),
        sum(map(operator.eq, words, words[1:])),
    )


def _words_in_repeated_windows(words: list[bytes]) -> int:
    n_windows = len(words) - REPEAT_WINDOW + 1
    if n_windows < 2:
        return 0
    # Identical windows have the same sum of word hashes, so only windows with matching sums need an exact comparison.
    prefix_sums = np.cumsum(
        np.fromiter(map(hash, [b"", *words]), np.int64, len(words) + 1)
    )
    window_hashes = prefix_sums[REPEAT_WINDOW:] - prefix_sums[:n_windows]
    sorted_hashes = np.sort(window_hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidate_starts = np.flatnonzero(np.isin(window_hashes, duplicate_hashes))
    windows = [
        b" ".join(words[start : start + REPEAT_WINDOW])
        for start in candidate_starts.tolist()
    ]
    window_counts = Counter(windows)
    duplicate_starts = candidate_starts[
        [window_counts[window] > 1 for window in windows]
    ]
    return int(
        np.minimum(np.diff(duplicate_starts, append=len(words)), REPEAT_WINDOW).sum()
    )
