"""Predefined pipelines that run the corpus operators on a directory of Parquet tables."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    lower,
    sha2,
    size,
    transform,
)

from stationflow.llm import (
    extraction,
    hash_index,
    mixing,
    passages,
    quality,
    quotations,
    token_counts,
    topics,
)
from stationflow.llm.bpe import Tokenizer, Vocabulary
from stationflow.llm.fuzzy_lines import FuzzyLineDeduplicator
from stationflow.llm.near_duplicates import NearDuplicateDetector
from stationflow.llm.runtime import apply_batch_udf
from stationflow.llm.secret_scan import RANDOM_KIND, SECRET_PATTERNS, SecretScanner
from stationflow.llm.spelling import SpellingVariants, extract_words
from stationflow.llm.vector_codes import ProductQuantizer, with_group_error
from stationflow.sources.workspace import materialize

# Sample half the tokens, rebalancing sources and topics more strongly than languages.
MIX_EXPONENTS = {"topic": 0.5, "lang": 0.7, "source": 0.5}
MIX_SHARE = 0.5
# Half of a 50-word passage may fall in its two boundary sentences, which won't match as their remaining text differs.
PASSAGE_WORDS = 25


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using per-language cutoffs calibrated on the labels."""
    metrics_df = quality.measure(read(spark, data_dir)).select(
        "doc_id", "lang", *quality.COUNT_COLUMNS
    )
    metrics_df = materialize(metrics_df, "measured")
    rules = quality.QualityRules()
    return rules.judge(
        metrics_df, rules.calibrate(metrics_df, read(spark, data_dir, "labels"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rule",
        "false_rejection_bound",
    )


def quoted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quoted text from each message, and add its parent turn and position in reply order."""
    return quotations.build_conversations(read(spark, data_dir, "conversations"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    tokenizer = Tokenizer(spark, Vocabulary.load())
    return tokenizer.encode(read(spark, data_dir)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        apply_batch_udf(_ids_sha256, "string", "token_ids").alias("ids_sha256"),
        sha2(tokenizer.decode("token_ids"), 256).alias("decoded_sha256"),
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and flag the one to keep in each cluster."""
    return NearDuplicateDetector(shingle_words=4).components(read(spark, data_dir))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus from each document and report their locations."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return passages.remove_repeated_passages(
        docs, passages.SENTENCE_SEPARATOR, PASSAGE_WORDS
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and flag the one to keep in each group."""
    return hash_index.exact_duplicates(read(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and sampled flag, rebalancing sources, languages and topics."""
    profiles_df = topics.profile(
        read(spark, data_dir).select("doc_id", "source", "lang", "text"),
        Vocabulary.load(),
    )
    profiles_df = materialize(profiles_df.drop("text"), "profiles")
    metadata_df = (
        topics.Topics.fit(profiles_df)
        .assign(profiles_df)
        .select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    metadata_df = materialize(metadata_df, "described")
    mixture = mixing.rake(
        metadata_df, mixing.tempered_targets(metadata_df, MIX_EXPONENTS), MIX_SHARE
    )
    return mixture.sample(metadata_df).withColumn("target_miss", lit(mixture.miss))


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document and report the removed lines."""
    return FuzzyLineDeduplicator().deduplicate(
        read(spark, data_dir).select("doc_id", "text")
    )


def main_text(spark: SparkSession, data_dir: str, labelled_df: DataFrame) -> DataFrame:
    """Extract each page's main content using a model trained on the ``html`` and main ``text`` of ``labelled_df``."""
    pages_df = read(spark, data_dir, "pages")
    return extraction.extract(pages_df, extraction.train(labelled_df)).select(
        "page_id", "url", "text", "n_chars"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return the document count, quantile, and tokens retained at that context length."""
    return token_counts.length_histogram(
        read(spark, data_dir), Tokenizer(spark, Vocabulary.load())
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word to a much more frequent word at edit distance 1, and to the root of that chain."""
    variants = SpellingVariants()
    return variants.group(extract_words(read(spark, data_dir), variants.min_length))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to 16 bytes and report the quantization error per vector and per label."""
    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks = ProductQuantizer().fit(vectors_df)
    codes_df = materialize(codebooks.encode(vectors_df).drop("embedding"), "codes")
    return with_group_error(codes_df, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the findings that match known patterns."""

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings,
                lambda finding: concat_ws(
                    ":", finding["kind"], finding["start"], finding["end"]
                ),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned_df = SecretScanner().scan(
        read(spark, data_dir).select("doc_id", "text"), Vocabulary.load()
    )
    return scanned_df.select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        sha2(
            format_findings(
                F.filter("secrets", lambda finding: finding["kind"] != RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
        count_findings(RANDOM_KIND),
    )


def _ids_sha256(token_ids: pa.ListArray) -> pa.Array:
    """Return the SHA-256 of each row's token ids, encoded as little-endian unsigned 32-bit integers."""
    flat_ids = token_ids.values.to_numpy().astype("<u4")
    offsets = token_ids.offsets.to_pylist()
    return pa.array(
        [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in zip(offsets, offsets[1:])
        ],
        pa.string(),
    )
