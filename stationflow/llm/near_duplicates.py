"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies them.

Signatures are computed map-side. Exact duplicates then collapse into one node, and only texts that share an LSH bucket
are retained for comparison. At a similarity of exactly 0.8, the false negative rate is 3e-6 for banding and 1e-7 for
the sketch filter. At 0.85 both are below 1e-8. Pairs below the threshold are never linked.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    first,
    min_by,
    monotonically_increasing_id,
    to_json,
)

from stationflow.llm.linking import (
    CROWD,
    PARITY_WORDS,
    find_cluster_representatives,
    join_pair_contents,
)
from stationflow.llm.odd_sketch import OddSketch
from stationflow.llm.runtime import (
    materialize_with_cleanup,
    document_key,
    pack_columns,
    apply_batch_udf,
    apply_scalar_udf,
    unpack_columns,
    utf8_bytes,
)
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

_SKETCH_FALSE_NEGATIVE_RATE = 1e-7
# Number of shingles permuted per block, so the working set fits in the CPU cache regardless of text length.
_BLOCK_SIZE = 512
# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_SCHEMA = (
    "digest binary, n_shingles long, buckets array<long>, sketch array<long>"
)


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle becomes a single shingle.
    Null or blank texts have no shingles and are never linked. Lowering ``percent`` requires more ``bands`` or fewer
    ``rows`` to maintain recall. Texts are never truncated, and empty input produces empty output.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows: int = 6
    crowd: int = CROWD

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, kept`` for every row. Other columns are ignored.

        ``component_id`` is the minimum id in the connected component, and identifies the document to keep. Each row is
        evaluated on its own text, so duplicate rows get the same result. A null id is kept only if its component has
        no other id.
        """
        return self._verdicts(docs).drop("document")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return each component's representative row with all its columns, breaking ties by the smallest row JSON."""
        representatives_df = (
            self._verdicts(docs).filter("kept").groupBy("document").count()
        )
        packed_df = look_up(
            pack_columns(docs).withColumn(
                "document", document_key("row.doc_id", "row.text")
            ),
            representatives_df,
            "document",
        )
        if not representatives_df.filter("count > 1").isEmpty():
            # Order by JSON because the row struct may contain types that are not orderable.
            packed_df = packed_df.groupBy("document").agg(
                min_by("row", to_json("row")).alias("row")
            )
        return unpack_columns(packed_df)

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        texts_df = docs.select(
            document_key("doc_id", "text").alias("document"),
            utf8_bytes("text").alias("text"),
        )
        assignments_df = materialize_with_cleanup(
            docs.sparkSession, "near-duplicates", lambda: self._leaders(texts_df)
        )
        return assignments_df.select(
            "document",
            col("document.id").alias("doc_id"),
            "n_shingles",
            col("leader.id").alias("component_id"),
            (col("document") == col("leader")).alias("kept"),
        )

    def _leaders(self, texts_df: DataFrame) -> DataFrame:
        shingle_size = self.shingle_words
        signature = apply_scalar_udf(
            _make_signature_fn(shingle_size, self.bands, self._sketch),
            _SIGNATURE_SCHEMA,
            "text",
        )
        signatures_df = materialize(
            texts_df.select("document", signature.alias("p")).select("document", "p.*"),
            "profiles",
        )
        nodes_df = materialize(
            signatures_df.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min("document").alias("rank"),
                *(first(name).alias(name) for name in ("buckets", "sketch")),
            )
            .withColumn("node", monotonically_increasing_id()),
            "distinct",
        )

        def fetch_contents(candidates_df: DataFrame) -> DataFrame:
            return (
                candidates_df.join(texts_df, col("rank") == col("document"))
                .select("node", "sketch", "text")
                .distinct()
            )

        tokens = apply_scalar_udf(
            lambda text: _hashes(_words(text), shingle_size).view(np.int64),
            "array<long>",
            "text",
        )
        representatives_df = find_cluster_representatives(
            nodes_df,
            fetch_contents,
            tokens,
            self._verify,
            self.percent,
            self.crowd,
            parity=_parity_sketch,
        )

        representative = coalesce("leader", "rank").alias("leader")
        digest_lookup_df = nodes_df.join(representatives_df, "node", "left").select(
            "digest", representative
        )
        return look_up(signatures_df, digest_lookup_df, "digest", "left").select(
            "document", "n_shingles", coalesce("leader", "document").alias("leader")
        )

    def _verify(self, pairs_df: DataFrame, contents_df: DataFrame) -> DataFrame:
        shingle_size = self.shingle_words
        threshold_percent = self.percent

        def meets_threshold(left: bytes, right: bytes) -> bool:
            left_shingles = _shingles(_words(left), shingle_size)
            right_shingles = _shingles(_words(right), shingle_size)
            return (100 + threshold_percent) * len(
                left_shingles & right_shingles
            ) >= threshold_percent * (len(left_shingles) + len(right_shingles))

        min_estimate = self._sketch.lowest_estimate(
            threshold_percent / 100, _SKETCH_FALSE_NEGATIVE_RATE
        )
        estimate = self._sketch.similarity(col("left"), col("right"))
        candidates_df = join_pair_contents(pairs_df, contents_df, "sketch").filter(
            estimate >= min_estimate
        )
        verified_df = join_pair_contents(candidates_df, contents_df, "text").filter(
            apply_scalar_udf(meets_threshold, "boolean", "left", "right")
        )
        return verified_df.select("a", "b")

    @property
    def _sketch(self) -> OddSketch:
        return OddSketch(self.bands * self.rows)


def _make_signature_fn(shingle_size: int, bands: int, sketch: OddSketch):
    rng = np.random.default_rng(0)
    permutations = rng.integers(2**32, size=sketch.samples, dtype=np.uint32) | 1
    salts = rng.integers(2**64, size=sketch.samples, dtype=np.uint64) | 1

    def compute_signature(text: bytes) -> tuple:
        if not (words := _words(text)):
            return None, 0, None, None
        hashes = (_hashes(words, shingle_size) >> 32).astype(np.uint32) | 1
        min_hashes = np.full(sketch.samples, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _BLOCK_SIZE):
            np.minimum(
                min_hashes,
                (hashes[start : start + _BLOCK_SIZE, None] * permutations).min(axis=0),
                out=min_hashes,
            )
        samples = min_hashes * salts
        buckets = samples.reshape(bands, -1).sum(axis=1).view(np.int64)
        return (
            hashlib.blake2b(b" ".join(words), digest_size=16).digest(),
            len(hashes),
            buckets,
            sketch.fold(samples),
        )

    return compute_signature


def _parity_sketch(tokens: Column) -> Column:
    """Build an odd sketch from the full set of shingle hashes instead of MinHash samples."""

    def sketch_batch(hash_sets: pa.Array) -> pa.Array:
        hash_arrays = (row.values.to_numpy().view(np.uint64) for row in hash_sets)
        return pa.array(
            [
                OddSketch(len(hashes), PARITY_WORDS).fold(hashes)
                for hashes in hash_arrays
            ],
            pa.list_(pa.int64()),
        )

    return apply_batch_udf(sketch_batch, "array<long>", tokens)


def _words(text: bytes) -> list[bytes]:
    return text.lower().split()


def _shingles(words: list[bytes], shingle_size: int) -> set[tuple[bytes, ...]]:
    return set(
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words)))))
    )


def _hashes(words: list[bytes], shingle_size: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes. ``words`` must not be empty."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    n_shingles = max(len(words) - shingle_size + 1, 1)
    hashes = word_hashes[:n_shingles] * _GOLDEN_RATIO_64
    for offset in range(1, min(shingle_size, len(words))):
        hashes = (
            (hashes ^ (hashes >> 32)) + word_hashes[offset : offset + n_shingles]
        ) * _GOLDEN_RATIO_64
    hashes.sort()
    return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
