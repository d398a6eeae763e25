"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

A text's *key* is a 64-bit hash, and a *bucket* holds all keys with a given bit prefix. A bucket that exceeds its byte
capacity is split on the next bit. The *directory* has one slot per prefix at the global depth, so it doubles whenever
the deepest bucket splits. Splitting cannot separate duplicates of the same text, so a bucket that remains over capacity
is salted across several *pages*.

Each text is shuffled once, to the partition for its page. Each task sorts its key range, compares texts with equal keys
byte for byte, and resolves hash collisions by chaining. For multi-page buckets, only one copy of each text per page is
shuffled again for comparison across pages.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stationflow.llm.runtime import or_empty
from stationflow.session import parallelism
from stationflow.sources.folders import Folder
from stationflow.sources.workspace import materialize, working_folder, working_scope

MAX_PAGE_BYTES = 64 << 20
MIN_PAGE_BYTES = 16 << 10
# The directory is broadcast, so it is capped at 2**21 slots. Beyond 128 TB of text, buckets get more pages instead.
MAX_DEPTH = 21
_PAGES_PER_TASK = 8
# Per-row overhead in addition to the text, so that empty texts also count towards page capacity.
_ROW_BYTES = 64


@dataclass(frozen=True)
class HashIndex:
    """An index stored as ``directory`` and ``entries`` tables in ``folder``. ``(key, chain)`` identifies a text."""

    folder: Folder

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: Folder,
        page_bytes: int | None = None,
        key: Column | None = None,
    ) -> "HashIndex":
        """Index the ``doc_id`` and full ``text`` of every row in a new ``folder`` accessible to all executors.

        The default page size is 64 MB, reduced if that would leave tasks idle. ``key`` overrides the hash of ``text``.
        A poor hash hurts performance, but never causes different texts to be treated as duplicates.
        """
        df = docs.select("doc_id", or_empty("text").alias("text"))
        df = df.withColumn("key", xxhash64("text") if key is None else key.cast("long"))
        index = cls(folder)
        with working_scope(docs.sparkSession):
            directory, global_depth = _grow_directory(df, page_bytes)
            directory.write.parquet((folder / "directory").path)
        bucketed = df.withColumn("slot", _prefix("key", global_depth)).join(
            broadcast(index.directory()), "slot"
        )
        paged = bucketed.withColumn("page", pmod(xxhash64("doc_id", "key"), "pages"))
        _resolve_hash_collisions(paged.repartition("bucket", "page")).write.parquet(
            (folder / "entries").path
        )
        return index

    def directory(self) -> DataFrame:
        """Return ``slot, bucket, local_depth, pages`` for the slots in use. A bucket's id is its first slot."""
        return self.folder.spark.read.parquet((self.folder / "directory").path)

    def entries(self) -> DataFrame:
        """Return one row per document, with the maximum id and count of identical texts within its page."""
        return self.folder.spark.read.parquet((self.folder / "entries").path)

    def groups(self) -> DataFrame:
        """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for every indexed row."""
        entries = self.entries()
        join_keys = ["bucket", "page", "key", "chain"]
        representatives = entries.filter(col("head").isNotNull())
        totals = representatives.groupBy("key", "head").agg(
            F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        cross_page_totals = representatives.select(*join_keys, "head").join(
            totals, ["key", "head"]
        )
        merged = (
            entries.filter("overflows")
            .drop("keep_id", "group_size", "head")
            .join(cross_page_totals, join_keys)
        )
        is_kept = col("first") & col("doc_id").eqNullSafe(col("keep_id"))
        return (
            entries.filter(~col("overflows"))
            .unionByName(merged)
            .select(
                "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
            )
        )


def exact_duplicates(docs: DataFrame, page_bytes: int | None = None) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` per row, marking the highest id per text as kept.

    Texts of any length are compared byte for byte, and null is treated as empty. Exactly one row per group is kept,
    even if that row is itself duplicated. A null id is kept only if its group has no non-null id. Other columns are
    ignored, and empty input produces empty output.
    """
    return HashIndex.build(
        docs, working_folder(docs.sparkSession, "hash-index"), page_bytes
    ).groups()


def _prefix(key: str, bits: int) -> Column:
    return shiftrightunsigned(key, 64 - bits)


def _grow_directory(df: DataFrame, page_bytes: int | None) -> tuple[DataFrame, int]:
    """Compute the directory and global depth that inserting all rows would produce, from the bytes per key prefix."""
    histogram = materialize(
        df.groupBy(_prefix("key", MAX_DEPTH).alias("cell")).agg(
            F.sum(octet_length("text").cast("long") + _ROW_BYTES).alias("load")
        ),
        "census",
    )
    total_bytes = histogram.agg(F.sum("load")).first()[0] or 1
    target_page_bytes = total_bytes // (_PAGES_PER_TASK * parallelism(df.sparkSession))
    capacity = page_bytes or min(max(target_page_bytes, MIN_PAGE_BYTES), MAX_PAGE_BYTES)
    # At an average load factor of 25%, buckets still over capacity hold duplicates, which splitting cannot separate.
    depth_limit = min(
        max(math.ceil(math.log2(total_bytes / capacity)), 0) + 2, MAX_DEPTH
    )

    cells = histogram.groupBy(
        shiftright("cell", MAX_DEPTH - depth_limit).alias("cell")
    ).agg(F.sum("load").alias("load"))
    prefixes = (
        cells.withColumn("local_depth", explode(sequence(lit(1), lit(depth_limit))))
        .groupBy(
            "local_depth",
            expr(f"cell >> ({depth_limit} - local_depth)").alias("prefix"),
        )
        .agg(F.sum("load").alias("load"))
        .withColumn(
            "parent_load",
            F.sum("load").over(
                Window.partitionBy("local_depth", shiftright("prefix", 1))
            ),
        )
    )
    bucket_exists = (col("parent_load") > capacity) | (col("local_depth") == 1)
    needs_split = (col("load") > capacity) & (col("local_depth") < depth_limit)
    buckets = materialize(prefixes.filter(bucket_exists & ~needs_split), "buckets")

    global_depth = buckets.agg(F.max("local_depth")).first()[0] or 1
    first_slot, next_slot = (
        expr(f"(prefix + {offset}) << ({global_depth} - local_depth)")
        for offset in (0, 1)
    )
    directory = buckets.select(
        explode(sequence(first_slot, next_slot - 1)).alias("slot"),
        first_slot.alias("bucket"),
        "local_depth",
        ceil(col("load") / capacity).alias("pages"),
    )
    return directory, global_depth


def _resolve_hash_collisions(pages: DataFrame) -> DataFrame:
    """Assign a chain index to each distinct text per page and key, retaining text only for cross-page comparison."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("text")
    text_window = Window.partitionBy("bucket", "page", "key", "text").orderBy(
        desc("doc_id")
    )
    duplicates_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
    overflows = col("pages") > 1
    return pages.withColumn("first", row_number().over(text_window) == 1).select(
        "bucket",
        "page",
        "key",
        dense_rank().over(key_window).alias("chain"),
        "doc_id",
        "first",
        F.max("doc_id").over(duplicates_window).alias("keep_id"),
        count("*").over(duplicates_window).alias("group_size"),
        sha2("text", 256).alias("text_sha256"),
        overflows.alias("overflows"),
        when(overflows & col("first"), col("text")).alias("head"),
    )
