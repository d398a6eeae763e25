"""Group rare spellings under frequent words at edit distance 1.

The vocabulary is indexed in a trie of letter counts (see ``count_trie``), which is partitioned into ranges with roughly
equal numbers of words. Each word is routed to every range its search can reach. Each task aggregates its matching pairs
to one row per word, so the pairs are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    length,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from stationflow.llm.count_trie import HEAD, CountTrie, WordBatch, expand_runs
from stationflow.llm.runtime import materialize_with_cleanup, lower_ascii
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

# ASCII letters and the upper quarter of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"

# These two limit the size of the sample used to plan ranges, and of the plan sent to each task.
MAX_RANGES = 2**15
_SAMPLE_PER_RANGE = 32
# Skew threshold: a range with more than this many queries per indexed word is split across multiple tasks.
_VISITORS_PER_WORD = 16
_ROUTING_BATCH = 10_000
_FOUND = "word string, n long, n_near long, best string, best_n long"


def extract_words(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """Return ``doc_id, word`` per maximal run of ``LETTERS`` in ``text``, lowercasing A-Z. Null text yields no rows."""
    words = regexp_extract_all(
        "text", lit(f"(?<!{LETTERS}){LETTERS}{{{min_length},}}+"), 0
    )
    return docs.select("doc_id", explode(words).alias("word")).withColumn(
        "word", lower_ascii(col("word"))
    )


@dataclass(frozen=True)
class SpellingVariants:
    """Groups words that have at least ``min_length`` code points and occur at least ``min_count`` times.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word is a variant of
    its most frequent neighbour if that neighbour occurs at least ``ratio`` times as often. Ties go to the first
    neighbour in code point order. ``words_per_range`` only controls task size and does not affect results.
    """

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10
    words_per_range: int = 25_000

    def __post_init__(self):
        if self.min_length < 1 or self.min_count < 1 or self.ratio < 2:
            raise ValueError(
                "words need at least one letter and one occurrence, and the ratio must be 2 or more"
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Aggregate ``word`` occurrences to one row per word and resolve its canonical spelling.

        - ``form`` and ``form_n``: the word it is a variant of, and that word's count; both null if there is none.
        - ``root``: the last word in the chain of forms, or the word itself if it has no form.
        - ``n`` and ``n_near``: its occurrence count and neighbour count.

        Null and empty words are skipped, duplicate rows count as separate occurrences, and other columns are ignored.
        There is no maximum word length. Empty input produces empty output.
        """

        def compute() -> DataFrame:
            word_counts = occurrences.groupBy("word").agg(
                count_if(length("word") >= self.min_length).alias("n")
            )
            neighbours = self.neighbours(
                materialize(
                    word_counts.filter(col("n") >= self.min_count), "vocabulary"
                )
            )
            is_variant = col("best_n") >= self.ratio * col("n")
            form_cols = {
                "form": when(is_variant, col("best")),
                "form_n": when(is_variant, col("best_n")),
            }
            words = materialize(
                neighbours.withColumns(form_cols).drop("best", "best_n"), "forms"
            )
            with_roots = words.join(_resolve_roots(words), "word", "left").withColumn(
                "root", coalesce("root", "word")
            )
            return with_roots.select("word", "form", "root", "n", "n_near", "form_n")

        return materialize_with_cleanup(occurrences.sparkSession, "variants", compute)

    def neighbours(self, vocabulary: DataFrame) -> DataFrame:
        """Add neighbour count ``n_near`` and most frequent neighbour ``best, best_n`` to distinct ``word, n`` rows."""
        ranges = _Ranges.plan(vocabulary, self.words_per_range)
        partial_results = (
            vocabulary.select("word", "n")
            .mapInArrow(ranges.route, "word string, n long, task int, searches boolean")
            .repartitionById(ranges.n_tasks(), "task")
            .groupBy("task")
            .applyInArrow(lambda table: ranges.search(table), _FOUND)
        )
        best = F.min(when(col("n_near") > 0, struct(-col("best_n"), "best", "best_n")))
        merged = partial_results.groupBy("word", "n").agg(
            F.sum("n_near").alias("n_near"), best.alias("nearest")
        )
        return merged.select("word", "n", "n_near", "nearest.best", "nearest.best_n")


@dataclass(frozen=True)
class _Ranges:
    """Trie partitioning: range ``i`` starts at ``fences[i - 1]`` and its queries are salted over ``shares[i]`` tasks.

    Both are estimated from a sample of words and only affect task assignment. A boundary can fall inside a large leaf.
    """

    fences: np.ndarray
    shares: np.ndarray

    @classmethod
    def plan(cls, vocabulary: DataFrame, words_per_range: int) -> "_Ranges":
        n_words = vocabulary.count()
        n_ranges = min(ceil(n_words / words_per_range), MAX_RANGES)
        if n_ranges <= 1:
            return cls(np.zeros(0, np.int64), np.ones(1, np.int64))
        sample_modulus = ceil(n_words / (n_ranges * _SAMPLE_PER_RANGE))
        sample = (
            vocabulary.filter(pmod(xxhash64("word"), sample_modulus) == 0)
            .toArrow()["word"]
            .to_pylist()
        )
        positions = np.sort(WordBatch(sample).places(), axis=None)
        boundaries = np.unique(
            positions[2 * _SAMPLE_PER_RANGE :: 2 * _SAMPLE_PER_RANGE]
        )

        query_counts = np.zeros(len(boundaries) + 1, np.int64)
        for start in range(0, len(sample), _ROUTING_BATCH):
            np.add.at(
                query_counts,
                _assign_to_ranges(
                    WordBatch(sample[start : start + _ROUTING_BATCH]), boundaries
                )[1],
                1,
            )
        return cls(
            boundaries, query_counts // (_VISITORS_PER_WORD * _SAMPLE_PER_RANGE) + 1
        )

    def n_tasks(self) -> int:
        return int(self.shares.sum())

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each word to all tasks of the ranges indexing it, and query it in one task per reachable range."""
        task_offsets = np.cumsum(self.shares) - self.shares
        for batch in batches:
            words = WordBatch(batch["word"].to_pylist())
            word_idx, range_idx = _assign_to_ranges(words, self.fences)
            is_indexed = (
                np.searchsorted(self.fences, words.places(), "right")[:, word_idx]
                == range_idx
            ).any(axis=0)
            query_salt = (words.halves[1].sum(axis=0) >> 1).astype(np.int64)[
                word_idx
            ] % self.shares[range_idx]
            pair_idx, salt = expand_runs(
                np.where(is_indexed, self.shares[range_idx], 1)
            )
            salt = np.where(is_indexed[pair_idx], salt, query_salt[pair_idx])
            task_ids = pa.array(task_offsets[range_idx[pair_idx]] + salt, pa.int32())
            is_query = pa.array(salt == query_salt[pair_idx])
            yield batch.take(word_idx[pair_idx]).append_column(
                "task", task_ids
            ).append_column("searches", is_query)

    def search(self, table: pa.Table) -> pa.Table:
        """Compute one task's partial neighbour statistics. A word's owning task emits it even if it has no matches."""
        range_idx = np.searchsorted(
            np.cumsum(self.shares), table["task"][0].as_py(), "right"
        )
        # Sort so that the best neighbour is the one with the lowest row index.
        table = table.sort_by([("n", "descending"), ("word", "ascending")])
        words = WordBatch(table["word"].to_pylist())
        is_query = table["searches"].to_numpy()
        is_indexed = np.searchsorted(self.fences, words.places(), "right") == range_idx
        paths = words.paths()

        n_near = np.zeros(len(table), np.int64)
        best_idx = np.full(len(table), len(table))
        for query_idx, match_idx in CountTrie(words, is_indexed).near_pairs(
            np.flatnonzero(is_query)
        ):
            # Matching within a leaf uses no edit budget, so those pairs are already found in both directions.
            is_one_way = paths[query_idx] != paths[match_idx]
            for word_idx, neighbour_idx in (
                (query_idx, match_idx),
                (match_idx[is_one_way], query_idx[is_one_way]),
            ):
                np.add.at(n_near, word_idx, 1)
                np.minimum.at(best_idx, word_idx, neighbour_idx)

        best_neighbours = table.take(pa.array(best_idx, mask=n_near == 0))
        stats = {
            "n_near": n_near,
            "best": best_neighbours["word"],
            "best_n": best_neighbours["n"],
        }
        return pa.table({"word": table["word"], "n": table["n"]} | stats).filter(
            (n_near > 0) | (is_indexed[HEAD] & is_query)
        )


def _assign_to_ranges(
    words: WordBatch, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (word index, reachable range index) pairs as two parallel arrays."""
    reachable_ranges = np.sort(
        np.searchsorted(boundaries, words.reachable_places(), "right").T.astype(
            np.int32
        )
    )
    word_idx, col_idx = np.nonzero(np.diff(reachable_ranges, prepend=-1))
    return word_idx, reachable_ranges[word_idx, col_idx]


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Return ``word, root`` per variant. Counts grow geometrically along a chain, so pointer jumping converges fast."""
    pointers = words.filter(col("form").isNotNull()).select(
        "word", col("form").alias("root")
    )
    while True:
        jumped = look_up(pointers, pointers.toDF("root", "further"), "root", "left")
        jumped = materialize(jumped, "roots")
        pointers = jumped.select("word", coalesce("further", "root").alias("root"))
        if jumped.filter(col("further").isNotNull()).isEmpty():
            return pointers
