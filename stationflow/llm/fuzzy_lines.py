"""Corpus-wide fuzzy line deduplication in pure Spark SQL: remove lines that are near duplicates of an earlier line.

A line's shingles are hashed into ``rows`` bins, as in one-permutation MinHash (Li, Owen and Zhang, 2012). An LSH band
holds the minimum hash of every bin under one permutation. Each shingle is therefore permuted once per band rather than
once per sample, and lines with Jaccard similarity J match on a band with probability about J ** rows. With the
defaults, the false negative rate is about 2 in 1,000 at a similarity of exactly 0.8, and 1 in 10,000 at 0.85. Lines
with the same prefix or suffix are compared regardless of their bands, so that rate only applies to near duplicates that
differ at both ends.

Unrelated lines often collide on one band of common shingles, but differ in most other samples. A sketch of a few bits
per sample filters out these false positives before their text is fetched.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from math import comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode_outer,
    expr,
    first,
    get,
    inline,
    length,
    lit,
    lower,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, IntegralType

from stationflow.llm.linking import (
    CROWD,
    meets_jaccard_threshold,
    find_cluster_representatives,
    join_pair_contents,
)
from stationflow.llm.runtime import (
    by_default,
    materialize_with_cleanup,
    document_key,
    let,
    pack_columns,
    unpack_columns,
)
from stationflow.operators.joins import look_up
from stationflow.session import parallelism
from stationflow.sources.workspace import materialize

# ASCII whitespace that can occur within a line, excluding the space character.
_CONTROL_WHITESPACE = "\t\x0b\f\r"
# Shingles are sliced from UTF-32, whose fixed width allows constant-time character indexing.
_CHAR_BYTES = 4
_BITMAP_WORDS = 32
# Bitmaps are aggregated in blocks, since each shingle updates every word in its group. Both sizes must be powers of 2.
_BLOCK_WORDS = 4
# Prefix and suffix length. Unrelated lines rarely start or end with the same five or so words.
_END_CHARS = 32
_SKETCH_FALSE_NEGATIVE_RATE = 1e-9
# Spark's fast aggregation hash map holds 2 ** 16 groups (13,000 lines). Beyond that, each shingle costs two lookups.
_FAST_HASH_MAP_CAPACITY_CONF = (
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit",
    "18",
)


@dataclass(frozen=True)
class FuzzyLineDeduplicator:
    """Clusters lines whose ``shingle_chars``-character shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on line feeds, and lines are lowercased with ASCII whitespace trimmed and collapsed. Both ends are
    padded so that every character appears in the same number of shingles and "Chapter 1" does not match "Chapter 12".
    Longer shingles reduce recall, since an edit changes more of them. Shorter ones increase run time: unrelated lines
    share them, and the number of random collisions grows quadratically with corpus size.
    """

    shingle_chars: int = 5
    percent: int = 80
    bands: int = 16
    rows: int = 5
    crowd: int = CROWD

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep only the first line of each near-duplicate cluster, ordered by ``doc_id`` (nulls last) and position.

        Returns one row per input row with the deduplicated ``text`` and all other columns. Adds or replaces
        ``n_kept_lines`` and ``removed_lines`` (zero-based positions). Blank lines are always kept but not counted.
        Null text stays null, and texts and lines are never truncated for comparison. Rows with the same id and text
        are treated as one document and get the same result. Empty input produces empty output.
        """
        kept_lines = materialize_with_cleanup(
            docs.sparkSession, "kept-lines", lambda: self._survivors(docs)
        )
        df = pack_columns(docs).withColumn(
            "document", document_key("row.doc_id", "row.text")
        )
        df = look_up(df, kept_lines, "document", "left").withColumn(
            "lines", split("row.text", "\n")
        )

        kept_positions = coalesce("firsts", array())
        blank_positions = transform(
            "lines",
            lambda line, i: when(ltrim(line, lit(f" {_CONTROL_WHITESPACE}")) == "", i),
        )
        return unpack_columns(
            df.withColumn(
                "kept",
                sort_array(concat(kept_positions, array_compact(blank_positions))),
            ),
            text=array_join(transform("kept", lambda i: get("lines", i)), "\n"),
            n_kept_lines=size(kept_positions),
            removed_lines=coalesce(
                array_except(sequence(lit(0), size("lines") - 1), "kept"), array()
            ),
        )

    def buckets(self, lines: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
        """Replace each normalised ``line`` with its LSH ``buckets`` (band hashes) and its ``sketch``.

        The sketch has one long per bin, packing the low bits of that bin's samples. ``carried`` names numeric
        pass-through columns, which are copied once per line instead of being hashed once per shingle. The remaining
        columns form the grouping key and must uniquely identify each row.
        """
        keys = [name for name in lines.columns if name not in ("line", *carried)]
        # Rotating a hash changes its most significant bits, giving a new permutation in one machine instruction.
        shifts = [band * 64 // self.bands for band in range(self.bands)]
        rotated = (
            shiftleft("hash", shift).bitwiseOR(shiftrightunsigned("hash", 64 - shift))
            for shift in shifts
        )
        # Branchless equivalent of pmod, whose sign check causes branch mispredictions.
        remainder = col("hash") % self.rows
        bin_index = remainder + shiftright(remainder, 63).bitwiseAND(self.rows)
        samples = (
            self._hashes(lines)
            .groupBy(*keys, bin_index.alias("part"))
            .agg(
                *(
                    F.min(value).alias(f"least_{band}")
                    for band, value in enumerate(rotated)
                ),
                *(
                    expr(f"max(`{name}`) FILTER (WHERE start = 1)").alias(name)
                    for name in carried
                ),
            )
        )
        band_hashes = (bit_xor(f"least_{band}") for band in range(self.bands))
        bits = self._sample_bits
        bit_fields = (
            shiftleft(pmod(f"least_{band}", 1 << bits), band * bits)
            for band in range(self.bands)
        )
        sketch = (
            bit_or(when(col("part") == part, col("digits")).otherwise(0))
            for part in range(self.rows)
        )
        per_line = samples.withColumn(
            "digits", reduce(Column.bitwiseOR, bit_fields)
        ).groupBy(*keys)
        carried_cols = (F.max(name).alias(name) for name in carried)
        return per_line.agg(
            *carried_cols,
            array(*band_hashes).alias("buckets"),
            array(*sketch).alias("sketch"),
        )

    def plausible(self, left: Column, right: Column) -> Column:
        """Check if two sketches could be from similar lines, with a miss rate up to ``_SKETCH_FALSE_NEGATIVE_RATE``."""
        bits = self._sample_bits
        n = self.bands * self.rows
        p_mismatch = 1 - self.percent / 100
        tail_probs = accumulate(
            comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
            for k in range(n, -1, -1)
        )
        max_mismatches = n - sum(
            prob <= _SKETCH_FALSE_NEGATIVE_RATE for prob in tail_probs
        )
        low_bit_mask = reduce(
            Column.bitwiseOR,
            (expr(f"shiftleft(1L, {band * bits})") for band in range(self.bands)),
        )

        def count_mismatches(difference: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(difference, bit) for bit in range(bits)),
            )
            return bit_count(folded.bitwiseAND(low_bit_mask))

        return (
            sum(
                count_mismatches(left[part].bitwiseXOR(right[part]))
                for part in range(self.rows)
            )
            <= max_mismatches
        )

    @property
    def _sample_bits(self) -> int:
        return min(64 // self.bands, 8)

    def _survivors(self, docs: DataFrame) -> DataFrame:
        """Return ``document, firsts``: the positions of lines that rank first in their connected component."""
        texts = docs.select(document_key("doc_id", "text").alias("document"), "text")
        lines = texts.select(
            "document", transform(split("text", "\n"), _normalise_line).alias("lines")
        )
        lines = lines.select(
            "document", posexplode_outer("lines").alias("position", "line")
        ).filter("line != ''")
        # Deduplicate on a 128-bit hash. Both halves stay in the grouping key, so signatures need no second shuffle.
        unique_lines = (
            lines.groupBy(
                xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
            )
            .agg(
                F.min(struct("document.*", "position")).alias("first"),
                first("line").alias("line"),
            )
            .select("high", "low", "first.*", "line")
        )
        rank = struct(
            struct(*texts.select("document.*").columns).alias("document"), "position"
        ).alias("rank")
        prefix_hash, suffix_hash = (
            xxhash64(slice_fn("line", lit(_END_CHARS)))
            for slice_fn in (F.left, F.right)
        )
        unique_lines = unique_lines.withColumns(
            {"head": prefix_hash, "tail": bitwise_not(suffix_hash)}
        )
        numeric_cols = (
            f.name
            for f in unique_lines.schema
            if isinstance(f.dataType, BooleanType | IntegralType)
        )
        signatures = self.buckets(
            unique_lines,
            carried=[name for name in numeric_cols if name not in ("high", "low")],
        )
        buckets = concat("buckets", array("head", "tail")).alias("buckets")
        node = monotonically_increasing_id().alias("node")
        with by_default(docs.sparkSession, *_FAST_HASH_MAP_CAPACITY_CONF):
            items = materialize(
                signatures.select(node, rank, buckets, "sketch"), "signatures"
            )

        fetch = partial(self._contents, texts)
        tokens = self._hash_set(col("line"))
        representatives = find_cluster_representatives(
            items, fetch, tokens, self._verify, self.percent, self.crowd, self.plausible
        )
        return (
            items.join(representatives, "node", "left")
            .filter(coalesce("leader", "rank") == col("rank"))
            # collect_list uses sort-based aggregation, which is much faster with a numeric key before the struct.
            .groupBy("rank.document.variant", "rank.document")
            .agg(collect_list("rank.position").alias("firsts"))
            .drop("variant")
        )

    def _contents(self, texts: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``node, line, outline``, where ``outline`` holds the shingle bitmap and count (including repeats)."""
        lines = materialize(_fetch_lines(candidates, texts), "lines").repartition(
            parallelism(texts.sparkSession), "node"
        )
        word = shiftright("hash", 6).bitwiseAND(_BITMAP_WORDS - 1)
        bit = expr("shiftleft(1L, int(hash & 63))")
        shingle_bits = self._hashes(lines).select(
            "node", word.alias("word"), bit.alias("bit")
        )
        word_offset = col("word").bitwiseAND(_BLOCK_WORDS - 1)
        # The mask is all ones for the shingle's word and zero for the others, which avoids a branch per word.
        masks = (
            shiftright(word_offset.bitwiseXOR(i) - 1, 63) for i in range(_BLOCK_WORDS)
        )
        words = array(*(bit_or(col("bit").bitwiseAND(mask)) for mask in masks))
        blocks = shingle_bits.groupBy(
            "node", (col("word") - word_offset).alias("block")
        )
        blocks = blocks.agg(words.alias("words"), count("*").alias("n"))
        bitmap = (
            bit_or(when(col("block") == block, col("words")[i]).otherwise(0))
            for block in range(0, _BITMAP_WORDS, _BLOCK_WORDS)
            for i in range(_BLOCK_WORDS)
        )
        shingle_summary = struct(
            array(*bitmap).alias("bitmap"), F.sum("n").alias("n")
        ).alias("outline")
        return lines.join(blocks.groupBy("node").agg(shingle_summary), "node")

    def _verify(self, pairs: DataFrame, contents: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the Jaccard threshold.

        A bitmap filter rejects most false positives cheaply: each differing bit implies a shingle unique to one line.
        """

        def is_similar(shingles: Column) -> Column:
            left_shingles = shingles[0]
            right_shingles = shingles[1]

            def meets_threshold(overlap: Column) -> Column:
                # Most near duplicates pass even when repeated shingles inflate the sizes, which skips the union.
                passes_bound = meets_jaccard_threshold(
                    overlap,
                    size(left_shingles).cast("long") + size(right_shingles),
                    self.percent,
                )
                union_size = size(array_union(left_shingles, right_shingles)).cast(
                    "long"
                )
                return passes_bound | meets_jaccard_threshold(
                    overlap, overlap + union_size, self.percent
                )

            return let(
                size(array_intersect(left_shingles, right_shingles)), meets_threshold
            )

        # Each match captures a shingle in a lookahead, then consumes one full code point.
        shingle_regex = lit(f"(?s)(?=(.{{{self.shingle_chars}}})).")
        pair_shingles = array(
            *(
                regexp_extract_all(self._padded(col(side)), shingle_regex)
                for side in ("left", "right")
            )
        )
        left = col("left.bitmap")
        right = col("right.bitmap")
        hamming = sum(
            bit_count(left[i].bitwiseXOR(right[i])) for i in range(_BITMAP_WORDS)
        )
        passes_filter = (100 + self.percent) * hamming <= (100 - self.percent) * (
            col("left.n") + col("right.n")
        )
        pairs = (
            join_pair_contents(pairs, contents, "outline")
            .filter(passes_filter)
            .select("a", "b")
        )
        # Pairs are small but expensive to verify, so AQE would otherwise coalesce too many into one task.
        pairs = pairs.repartition(parallelism(pairs.sparkSession), "a", "b")
        return (
            join_pair_contents(pairs, contents, "line")
            .filter(let(pair_shingles, is_similar))
            .select("a", "b")
        )

    def _hashes(self, lines: DataFrame) -> DataFrame:
        """Explode each ``line`` into one ``start, hash`` row per shingle, using expressions that support codegen."""
        return (
            lines.withColumn("wide", self._wide(col("line")))
            .withColumn("start", explode_outer(self._starts(col("wide"))))
            .withColumn("hash", xxhash64(self._shingle(col("wide"), col("start"))))
            .drop("line", "wide")
        )

    def _hash_set(self, line: Column) -> Column:
        def hash_shingles(encoded: Column) -> Column:
            return transform(
                self._starts(encoded),
                lambda start: xxhash64(self._shingle(encoded, start)),
            )

        return array_distinct(let(self._wide(line), hash_shingles))

    def _padded(self, line: Column) -> Column:
        padding = lit("\n" * (self.shingle_chars - 1))
        return concat(padding, line, padding)

    def _wide(self, line: Column) -> Column:
        return encode(self._padded(line), "UTF-32")

    def _starts(self, encoded: Column) -> Column:
        return sequence(
            lit(1),
            length(encoded) - self.shingle_chars * _CHAR_BYTES + 1,
            lit(_CHAR_BYTES),
        )

    def _shingle(self, encoded: Column, start: Column) -> Column:
        return substring(encoded, start, self.shingle_chars * _CHAR_BYTES)


def _normalise_line(line: Column) -> Column:
    # Substring checks are much faster than the regex, which most lines do not need.
    needs_regex = reduce(
        operator.or_, (line.contains(space) for space in ("  ", *_CONTROL_WHITESPACE))
    )
    return lower(
        trim(when(needs_regex, regexp_replace(line, r"\s+", " ")).otherwise(line))
    )


def _fetch_lines(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``node, line`` for each candidate, reading the line from its first occurrence."""
    locations = candidates.groupBy("rank.document").agg(
        collect_list(struct("node", "rank.position")).alias("places")
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "places",
            lambda loc: struct(
                loc["node"], _normalise_line(get(lines, loc["position"]))
            ),
        )

    extracted = look_up(texts, locations, "document").select(
        inline(let(split("text", "\n"), extract_lines))
    )
    return extracted.toDF("node", "line").distinct()
