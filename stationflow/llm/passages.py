"""Deduplicate passages across a corpus by hashing paragraphs, lines, or sentences within lines."""

import hashlib
import re
import unicodedata
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    when,
)

from stationflow.llm.runtime import (
    materialize_with_cleanup,
    document_key,
    or_empty,
    pack_columns,
    apply_scalar_udf,
    unpack_columns,
)
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

# Segment delimiters. A separator and any blank lines after it belong to the preceding segment and are removed with it.
LINE_SEPARATOR = r"\n(?:[^\S\n]*\n)*"
PARAGRAPH_SEPARATOR = r"\n(?:[^\S\n]*\n)+"
# When a line holds a whole paragraph, sentence splitting is needed to detect passages that start or end mid-line.
SENTENCE_SEPARATOR = (
    rf"""{LINE_SEPARATOR}|[.!?…]["'’”»)\]]*+[^\S\n]++(?!\n)|[。！？](?!\n)"""
)

_PASSAGES_SCHEMA = (
    "array<struct<start: int, end: int, n_words: int, digest: binary, text_words: int>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    separator: str = LINE_SEPARATOR,
    min_words: int = 1,
    rank: Column | None = None,
) -> DataFrame:
    """Keep the first occurrence of each segment in the corpus and remove its duplicates from ``text``.

    Segments are compared after NFKC normalization, case folding and whitespace collapsing; blank ones are ignored.
    Occurrences are ordered by ``rank`` (an expression over ``docs``, nulls first), then ``doc_id`` (nulls last), then
    offset. Consecutive duplicate segments form a passage, which is removed if it has at least ``min_words`` words or
    spans the whole text. A higher minimum therefore preserves common phrases shared by unrelated texts while still
    removing full copies of short texts.

    Returns one row per input row, preserving its other columns and adding or replacing:

    - ``n_removed_chars``;
    - ``removed``: for each removed segment, its ``start`` and ``end`` in the original text (zero-based code point
      offsets, end exclusive), and the ``kept_id`` and ``kept_start`` of the retained occurrence.

    Null and empty texts are unchanged, and long texts are processed in full. Rows with the same id and text are treated
    as one document and get the same result. Empty input produces empty output.
    """
    segments_df = docs.select(
        (lit(0) if rank is None else rank).alias("rank"),
        document_key("doc_id", "text").alias("document"),
        posexplode_outer(
            apply_scalar_udf(
                partial(_split_passages, re.compile(separator)),
                _PASSAGES_SCHEMA,
                or_empty("text"),
            )
        ),
    ).select("rank", "document", col("pos").alias("number"), "col.*")
    spans_df = materialize_with_cleanup(
        docs.sparkSession,
        "cuts",
        lambda: _find_duplicate_spans(materialize(segments_df, "units"), min_words),
    )

    packed_df = look_up(
        pack_columns(docs).withColumn(
            "document", document_key("row.doc_id", "row.text")
        ),
        spans_df,
        "document",
        "left",
    )
    removed_spans = coalesce("removed", array())
    affected_text = when(col("removed").isNotNull(), col("row.text"))
    return unpack_columns(
        packed_df,
        text=coalesce(
            apply_scalar_udf(
                _remove_spans,
                "string",
                affected_text,
                removed_spans["start"],
                removed_spans["end"],
            ),
            "row.text",
        ),
        n_removed_chars=aggregate(
            removed_spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed=removed_spans,
    )


def _find_duplicate_spans(segments_df: DataFrame, min_words: int) -> DataFrame:
    """Return ``document, removed`` for each document with spans to remove.

    Only digests and offsets are shuffled, and the first shuffle is freed before the second one is written.
    """
    segments_df = segments_df.filter(col("digest").isNotNull())
    first_occurrences_df = (
        segments_df.groupBy("digest")
        .agg(
            F.min(struct("rank", "document", "start")).alias("kept"),
            count("*").alias("occurrences"),
        )
        .filter(col("occurrences") > 1)
    )
    span = struct(
        "start",
        "end",
        col("kept.document.id").alias("kept_id"),
        col("kept.start").alias("kept_start"),
    )
    duplicates_df = (
        look_up(segments_df, materialize(first_occurrences_df, "earliest"), "digest")
        .filter(
            (col("document") != col("kept.document"))
            | (col("start") != col("kept.start"))
        )
        .select("document", "number", "n_words", "text_words", span.alias("unit"))
        .distinct()
    )
    passage_id = col("number") - row_number().over(
        Window.partitionBy("document").orderBy("number")
    )
    return (
        duplicates_df.withColumn("passage", passage_id)
        .withColumn(
            "passage_words",
            F.sum("n_words").over(Window.partitionBy("document", "passage")),
        )
        .filter(col("passage_words") >= least(lit(min_words), "text_words"))
        .groupBy("document")
        .agg(sort_array(collect_list("unit")).alias("removed"))
    )


def _split_passages(
    separator: re.Pattern, text: str
) -> list[tuple[int, int, int, bytes, int]]:
    boundaries = [0, *(match.end() for match in separator.finditer(text)), len(text)]
    segments = []
    for start, end in zip(boundaries, boundaries[1:]):
        if words := unicodedata.normalize("NFKC", text[start:end]).casefold().split():
            segments.append(
                (
                    start,
                    end,
                    len(words),
                    hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest(),
                )
            )
    total_words = sum(n_words for _, _, n_words, _ in segments)
    return [(*segment, total_words) for segment in segments]


def _remove_spans(text: str | None, starts: list[int], ends: list[int]) -> str | None:
    return text and "".join(
        text[keep_start:keep_end]
        for keep_start, keep_end in zip([0, *ends], [*starts, len(text)], strict=True)
    )
