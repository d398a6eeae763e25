"""Byte-level BPE tokenisation that splits long texts into overlapping chunks for parallel processing.

Merges never cross a pre-token boundary, so a text can be split at any such boundary. A scan that starts mid-text may
get its first boundaries wrong. However, the split pattern has no lookbehind, so once the scan shares a boundary with
the previous chunk's scan, all later boundaries match. That boundary is the split point (the ``seam`` column).
"""

import base64
import os
import unicodedata
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    lag,
    left,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
)

from stationflow.llm.runtime import (
    broadcast,
    or_empty,
    apply_batch_udf,
    apply_scalar_udf,
)

# The split pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_PRE_TOKEN = regex.compile(SPLIT_PATTERN)
# Truncation only affects boundaries within this many characters: the length of the pattern's longest contraction.
_SPLIT_CONTEXT_CHARS = 3
# tiktoken's regex engine overflows its stack on a few hundred thousand consecutive whitespace characters. The regex
# below matches the pre-token that the split pattern would produce for such a run.
_LONG_WHITESPACE_CHARS = 10_000
_WHITESPACE_PRE_TOKEN = regex.compile(
    rf"(?<!\p{{WSpace}})(\p{{WSpace}}{{{_LONG_WHITESPACE_CHARS},}})(?!\P{{WSpace}})"
)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to token ids. Lower ids are merged first."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Read a rank file, by default the multilingual one in ``TOKENIZER_DIR``. Only the driver needs the file."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Very long whitespace runs are split off first; tiktoken splits the rest."""
        if len(text) < _LONG_WHITESPACE_CHARS:
            return _encode_text(text, self._splitting)
        parts = enumerate(_WHITESPACE_PRE_TOKEN.split(text))
        return np.concatenate(
            [
                _encode_text(part, self._merging if i % 2 else self._splitting)
                for i, part in parts
            ]
        )

    def encode_batch(self, texts: pa.Array) -> pa.LargeListArray:
        """Encode a batch of texts, tokenising each distinct word only once. Null texts produce empty lists.

        A space before a visible ASCII character always starts a pre-token, so splitting there does not change the ids.
        """
        encoded = [(text or "").encode() for text in texts.to_pylist()]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        text_offsets = np.cumsum([0, *map(len, encoded)])
        is_split = np.zeros(len(data) + 1, bool)
        is_split[text_offsets] = True
        is_split[:-2] |= (
            (data[:-1] == ord(" "))
            & (data[1:] > ord(" "))
            & (data[1:] <= ord("~"))
            & ~is_split[1:-1]
        )
        offsets = np.flatnonzero(is_split)

        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        text_starts = np.searchsorted(offsets, text_offsets)
        first_word_indices = words.indices.to_numpy()[
            text_starts[text_starts < len(words)]
        ]
        ids = self._encode_words(words.dictionary, first_word_indices).take(
            words.indices
        )
        return pa.LargeListArray.from_arrays(ids.offsets.take(text_starts), ids.values)

    def _encode_words(
        self, words: pa.Array, first_word_indices: np.ndarray
    ) -> pa.LargeListArray:
        """Encode concatenated words and split the ids by word length. Only a text's first word needs a new segment."""
        starts = np.union1d(first_word_indices, [0, len(words)])
        segments = pc.binary_join(
            pa.LargeListArray.from_arrays(starts, words), pa.scalar(b"", words.type)
        )
        ids = np.concatenate(
            [self.encode(segment.decode()) for segment in [b"", *segments.to_pylist()]]
        )
        token_ends = pc.binary_length(self._spellings.take(ids)).to_numpy().cumsum()
        word_ends = np.append(0, pc.binary_length(words).to_numpy().cumsum())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, word_ends, "right"), ids
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        token_bytes = self._spellings.take(pc.if_else(in_range, flat_ids, None))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pieces",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _merging(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "pre-tokens",
            pat_str="(?s).+",
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )


class Tokenizer:
    """Encodes and decodes text in DataFrames. The vocabulary is bounded by its rank file and is broadcast once."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: Vocabulary,
        chunk_chars: int = CHUNK_CHARS,
        overlap: int = OVERLAP_CHARS,
    ):
        if not _SPLIT_CONTEXT_CHARS < overlap <= chunk_chars:
            raise ValueError(
                f"the overlap must be over {_SPLIT_CONTEXT_CHARS} characters and at most one chunk"
            )
        self._vocabulary = broadcast(spark, Vocabulary(vocabulary.ranks))
        self._chunk_chars = chunk_chars
        self._overlap = overlap

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenise the full text of each row in ``docs``, without special tokens, and return ``doc_id, token_ids``.

        Null or empty texts produce no tokens. Rows with null or duplicate ids are preserved, and other columns are
        ignored. Texts that fit in one chunk need no split points, so they are encoded without a shuffle.
        Empty input returns an empty DataFrame.
        """
        texts = docs.select("doc_id", or_empty("text").alias("text"))
        fits_one_chunk = octet_length("text") <= self._chunk_chars
        short_docs = texts.filter(fits_one_chunk).select(
            "doc_id", self._ids(col("text")).alias("token_ids")
        )
        long_docs = (
            self.pieces(texts.filter(~fits_one_chunk))
            .select("document", "piece", "copies", self._ids(col("text")).alias("ids"))
            .groupBy("document", "copies")
            .agg(flatten(_collect_ordered("piece", "ids")).alias("token_ids"))
            .select(
                explode(array_repeat("document.doc_id", col("copies"))).alias("doc_id"),
                "token_ids",
            )
        )
        return short_docs.unionByName(long_docs)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode ids to raw bytes, which may end mid-character. Null input gives empty bytes; unknown ids give null."""
        vocabulary = self._vocabulary
        return apply_batch_udf(
            lambda ids: vocabulary.value.decode(ids), "binary", token_ids
        )

    def pieces(self, texts: DataFrame) -> DataFrame:
        """Split texts into pieces that can be encoded independently, and return ``document, copies, piece, text``.

        Chunks whose overlap falls inside a single pre-token have no split point and are merged into the same piece.
        """
        size = self._chunk_chars
        with_boundaries = self._chunks(texts).withColumn(
            "ends",
            apply_scalar_udf(
                _make_boundary_finder(size, self._overlap),
                "head array<int>, tail array<int>",
                "chunk",
            ),
        )
        doc_window = Window.partitionBy("document").orderBy("number")
        with_splits = with_boundaries.withColumn(
            "seam",
            array_min(array_intersect(lag("ends.tail").over(doc_window), "ends.head")),
        ).withColumn("seams", count("seam").over(doc_window))

        offset = coalesce("seam", lit(0))
        before = struct(
            (col("seams") - 1).alias("piece"), left("chunk", offset).alias("text")
        )
        after = struct(
            col("seams").alias("piece"),
            substring("chunk", offset + 1, size - offset).alias("text"),
        )
        return (
            with_splits.select(
                "document", "copies", "number", inline(array(before, after))
            )
            .filter(col("text") != "")
            .repartition("document", "piece")
            .groupBy("document", "copies", "piece")
            .agg(array_join(_collect_ordered("number", "text"), "").alias("text"))
        )

    def _chunks(self, texts: DataFrame) -> DataFrame:
        """Split texts into overlapping chunks and shuffle them across tasks, collapsing duplicates into ``copies``."""
        # The possessive quantifier prevents recursion in Java's regex engine.
        blocks = texts.select(
            struct("doc_id", md5("text").alias("digest")).alias("document"),
            regexp_extract_all(
                "text", lit(f"(?s).{{1,{self._chunk_chars}}}+"), 0
            ).alias("blocks"),
        )
        overlapping_chunks = transform(
            "blocks",
            lambda block, i: concat_ws(
                "", block, left(get("blocks", i + 1), lit(self._overlap))
            ),
        )
        return (
            blocks.select(
                "document", posexplode(overlapping_chunks).alias("number", "chunk")
            )
            .groupBy("document", "number", "chunk")
            .agg(count("*").cast("int").alias("copies"))
        )

    def _ids(self, text_col: Column) -> Column:
        vocabulary = self._vocabulary
        return apply_scalar_udf(
            lambda text: vocabulary.value.encode(text), "array<int>", text_col
        )


def _encode_text(text: str, encoding: tiktoken.Encoding) -> np.ndarray:
    return encoding.encode_to_numpy(text, disallowed_special=()).view(np.int32)


def _make_boundary_finder(size: int, overlap: int):
    def find_boundaries(chunk: str) -> tuple[list[int], list[int]]:
        """Return the pre-token end offsets in the leading and trailing overlaps, relative to each overlap's start."""
        max_end = len(chunk) - _SPLIT_CONTEXT_CHARS
        ends = accumulate(map(len, _PRE_TOKEN.findall(chunk)))
        safe_ends = [
            end
            for end in ends
            if not overlap < end <= size
            and end <= max_end
            and _is_safe_split(chunk, end)
        ]
        return [end for end in safe_ends if end <= overlap], [
            end - size for end in safe_ends if end > size
        ]

    return find_boundaries


def _is_safe_split(text: str, offset: int) -> bool:
    """Check that a split neither follows whitespace nor touches an unassigned code point.

    Whitespace is split differently at the end of a piece, and regex engines may disagree on new Unicode characters.
    """
    return not text[offset - 1].isspace() and "Cn" not in map(
        unicodedata.category, text[offset - 1 : offset + 1]
    )


def _collect_ordered(order_col: str, value_col: str) -> Column:
    """Collect one document's values, sorted by ``order_col``. A group is never larger than its source row."""
    return sort_array(collect_list(struct(order_col, value_col)))[value_col]
