"""Streaming aggregations whose groups are finalized by a watermark on the feed's arrival time.

Keyed state sends all rows for a key to a single task. To avoid skew, raw rows only enter Spark's state store through
aggregations, which partially aggregate a hot station's rows before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    explode_outer,
    spark_partition_id,
    struct,
    when,
)

from stationflow.functions.times import next_tick
from stationflow.streaming.running import MILLISECOND


def with_arrival_watermark(stream: DataFrame, condition: Column) -> DataFrame:
    """Filter by ``condition``, with a watermark on ``arrival`` that all input rows advance, including heartbeats."""
    # A non-deterministic term blocks predicate pushdown, which would otherwise drop rows before the watermark.
    nondeterministic_false = spark_partition_id() < 0
    watermarked_df = stream.withColumn("arrival", col("received_at")).withWatermark(
        "arrival", "0 seconds"
    )
    return watermarked_df.filter(condition | nondeterministic_false)


def with_close_deadline(stream: DataFrame, deadline: Column) -> DataFrame:
    """Add ``deadline`` as ``closes_at``, dropping nulls. Groups keyed on it close when the watermark reaches it.

    Deadlines come from station clocks, so watermarking them would let one fast clock close every station's groups. The
    watermark is on arrival time instead, and its event-time metadata is copied to ``closes_at``, as ``window`` does.
    """
    df = with_arrival_watermark(
        stream.withColumn("closes_at", deadline), col("closes_at").isNotNull()
    )
    return df.withMetadata("closes_at", df.schema["arrival"].metadata).drop("arrival")


def extend_deadline(df: DataFrame, deadline: Column) -> DataFrame:
    """Set a new ``deadline`` on closed groups for a chained aggregation. It must not precede the original deadline."""
    return df.withColumn("closes_at", deadline).withMetadata(
        "closes_at", df.schema["closes_at"].metadata
    )


def aggregate_with_side_output(
    stream: DataFrame,
    is_side_output: Column,
    deadline: Column,
    keys: Sequence[Column | str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """In one pass, emit aggregated groups as ``closed`` and rows excluded from the aggregation as ``aside``.

    Each side-output row forms its own group, which closes as soon as the watermark advances.
    """
    side_row = col("aside")
    immediate_deadline = next_tick("received_at", MILLISECOND)
    tagged_df = stream.withColumn("aside", when(is_side_output, struct("*")))
    aggregated_df = (
        with_close_deadline(
            tagged_df, when(is_side_output, immediate_deadline).otherwise(deadline)
        )
        .groupBy(*keys, "aside", "closes_at")
        .agg(*aggregates, count("aside").cast("int").alias("copies"))
    )
    closed_group = struct(*aggregated_df.drop("aside", "closes_at", "copies").columns)
    return aggregated_df.select(
        when(side_row.isNull(), closed_group).alias("closed"),
        explode_outer(array_repeat(side_row, "copies")).alias("aside"),
    )
