"""Compute exact token statistics from a histogram of encoded lengths.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths, so the histogram stays small even for a large corpus.
Totals, quantiles and truncation statistics are derived from its suffix sums without rescanning the text.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, size, when

from stationflow.llm.bpe import Tokenizer
from stationflow.llm.runtime import materialize_with_cleanup
from stationflow.operators import ordered


def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct encoded length ``n_tokens`` in ``docs``, with:

    - ``n_docs`` and ``docs_at_most``: the number of documents of exactly, and of at most, that length.
    - ``docs_at_least`` and ``tokens_at_least``: suffix sums, equal to the corpus totals at the shortest length.
    - ``quantile``: the fraction of documents that fit in a context window of that length.
    - ``truncated_total``: the tokens remaining after truncating every document to that length.

    All rows are counted, including duplicates, and only ``text`` is read. Null and empty texts have length 0. Empty
    input produces an empty histogram.
    """
    encoded = tokenizer.encode(docs.select(lit(0).alias("doc_id"), "text"))
    lengths = encoded.groupBy(size("token_ids").cast("long").alias("n_tokens")).agg(
        count("*").alias("n_docs")
    )
    counts = materialize_with_cleanup(
        docs.sparkSession, "lengths", lambda: lengths.withColumn("corpus", lit(0))
    )

    length = col("n_tokens")
    n_docs = col("n_docs")
    cumulative = ordered.scan(
        counts,
        ["corpus"],
        ["n_tokens"],
        docs_at_most=ordered.running_sum(n_docs),
        tokens_at_most=ordered.running_sum(n_docs * length),
        docs_at_least=ordered.running_sum(n_docs, backwards=True),
        tokens_at_least=ordered.running_sum(n_docs * length, backwards=True),
    )
    n_longer_docs = col("docs_at_least") - n_docs
    return cumulative.select(
        "n_tokens",
        "n_docs",
        "docs_at_most",
        "docs_at_least",
        "tokens_at_least",
        (col("docs_at_most") / (col("docs_at_most") + n_longer_docs)).alias("quantile"),
        (col("tokens_at_most") + n_longer_docs * length).alias("truncated_total"),
    )


def length_quantiles(histogram: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Return ``share, n_tokens``: the minimum length fitting at least that share of documents. Empty if no input."""
    if not all(0 <= share <= 1 for share in shares):
        raise ValueError("shares lie between 0 and 1")
    # Use decimals because 0.07 * 100 is slightly greater than 7 in binary floating point.
    decimal_shares = array(*(lit(Decimal(str(share))) for share in shares)).cast(
        "array<decimal(16, 15)>"
    )
    total_docs = col("docs_at_most") + col("docs_at_least") - col("n_docs")
    return (
        histogram.withColumn("share", explode(decimal_shares))
        .filter(col("docs_at_most") >= col("share") * total_docs)
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_report(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``context_limit, docs_cut, tokens_cut, tokens_left`` for each limit. An empty corpus yields no rows."""
    limit = col("context_limit")
    exceeds_limit = col("n_tokens") > limit
    suffix_sums = (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            F.max("tokens_at_least").alias("total"),
            F.max(when(exceeds_limit, col("docs_at_least")).otherwise(0)).alias(
                "docs_cut"
            ),
            F.max(when(exceeds_limit, col("tokens_at_least")).otherwise(0)).alias(
                "tokens_beyond"
            ),
        )
    )
    tokens_cut = col("tokens_beyond") - col("docs_cut") * limit
    return suffix_sums.select(
        limit,
        "docs_cut",
        tokens_cut.alias("tokens_cut"),
        (col("total") - tokens_cut).alias("tokens_left"),
    )
