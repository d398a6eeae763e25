"""Pipeline from raw documents to token ids: filter, deduplicate lines and documents, mix, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables, and processes the
full output of the previous stage. All stages but the last preserve their input columns, including any extra ones.
Empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from stationflow.llm import mixing, plans, quality, topics
from stationflow.llm.bpe import Tokenizer, Vocabulary
from stationflow.llm.fuzzy_lines import FuzzyLineDeduplicator
from stationflow.llm.near_duplicates import NearDuplicateDetector
from stationflow.llm.runtime import (
    materialize_with_cleanup,
    pack_columns,
    unpack_columns,
)
from stationflow.sources.workspace import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    labels = plans.read(spark, sf_dir, "labels")
    rules = quality.QualityRules()
    packed = _pack_with_columns(docs, "doc_id", "text", "lang")
    labelled = packed.drop("row").join(labels, "doc_id", "left_semi")
    return unpack_columns(
        rules.judge(
            quality.measure(packed), rules.calibrate(quality.measure(labelled), labels)
        ).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and update ``n_chars``. Drop rows that have no words or become too short.

    Null and empty texts have no words. For identical lines, the first one in the document with the lowest id is kept.
    """
    is_too_short = (size("removed_lines") > 0) & ~col("text").rlike(
        rf"\A(?:\s*+\S++){{{quality.MIN_WORDS}}}"
    )
    deduplicated = (
        FuzzyLineDeduplicator()
        .deduplicate(_pack_with_columns(docs, "doc_id", "text"))
        .filter((col("n_kept_lines") > 0) & ~is_too_short)
    )
    return unpack_columns(
        deduplicated, text=col("text"), n_chars=length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Texts without words never count as duplicates."""
    return NearDuplicateDetector().deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing sources, languages and the topics learned from ``docs``.

    Null is treated as its own class. Duplicate rows are all counted, and either all or none of them are sampled.
    """
    profiles = topics.profile(
        _pack_with_columns(docs, "doc_id", "text", "source", "lang"), Vocabulary.load()
    )
    profiles = materialize(profiles.drop("text"), "profiles")
    topic_model = topics.Topics.fit(profiles)
    classes = materialize(
        topic_model.assign(profiles.drop("row")).select(
            "n_tokens", *plans.MIX_EXPONENTS
        ),
        "classes",
    )
    mixture = mixing.rake(
        classes, mixing.tempered_targets(classes, plans.MIX_EXPONENTS), plans.MIX_SHARE
    )
    return unpack_columns(
        mixture.sample(topic_model.assign(profiles)).filter("sampled")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, token_ids, n_tokens`` for each row, with the SHA-256 of the decoded text.

    Null and empty texts have no tokens, long texts are not truncated, and duplicate rows are preserved.
    """
    tokenizer = Tokenizer(spark, Vocabulary.load())
    return tokenizer.encode(docs).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2(tokenizer.decode("token_ids"), 256),
        }
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``, materializing each result in the shared directory."""
    docs = plans.read(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, name, partial(stage, spark, docs, sf_dir)
        )
    return docs


def _pack_with_columns(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct that protects the original row from columns an operator adds."""
    return pack_columns(docs).select(
        "row", *(col("row")[name].alias(name) for name in columns)
    )
