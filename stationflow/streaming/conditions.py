"""Streaming aggregations over readings: interval summaries and the latest values per station."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.functions.times import QUARTER_HOUR, shift_time, next_tick
from stationflow.operators.horizons import INTERVAL_MEANS
from stationflow.operators.rain import RAIN_COUNTER_COLUMN, latest_non_null
from stationflow.operators.summary import (
    MODULATION,
    enrich_summary,
    merge_measures,
    partial_measures,
)
from stationflow.session import run_concurrently
from stationflow.sources.folders import Folder, ManagedFolder
from stationflow.sources.table import Table
from stationflow.sources.warehouse import ArchiveTarget
from stationflow.streaming.feed import Feed
from stationflow.streaming.running import LATENESS, Outputs, start, start_split
from stationflow.streaming.state import aggregate_with_side_output

LATEST_MEASURES = (*INTERVAL_MEANS, RAIN_COUNTER_COLUMN, "device_battery_status")
LATEST_CONDITIONS_SCHEMA = StructType(
    [
        *schemas.columns(
            ("device_id", schemas.LONG),
            ("last_ts", schemas.TIMESTAMP),
            ("n_readings", schemas.LONG),
        ),
        *(schemas.READINGS[name] for name in LATEST_MEASURES),
    ]
)


def stream_interval_summary(
    readings: Feed,
    archive: ArchiveTarget,
    late_readings: Table,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    interval: timedelta = QUARTER_HOUR,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append each interval's final summary when it closes. Readings that arrive later go to ``late_readings``.

    The state store holds open intervals as sums and counts. Both tables are written from a single scan of each batch.
    """
    tick = next_tick("ts", interval)
    deadline = shift_time(tick, lateness)
    keys = ["device_id", tick.alias("ts"), MODULATION]
    is_late = col("received_at") >= deadline
    intervals = aggregate_with_side_output(
        readings.stream(), is_late, deadline, keys, partial_measures()
    )

    def write_batch(outputs: Outputs) -> None:
        def build_summaries() -> DataFrame:
            return enrich_summary(merge_measures(outputs["closed"]))

        run_concurrently(
            checkpoint.spark,
            lambda: "closed" in outputs
            and archive.add(build_summaries(), load=outputs.load),
            lambda: "aside" in outputs
            and late_readings.append(outputs["aside"], outputs.load),
        )

    return start_split(intervals, write_batch, checkpoint, trigger_interval)


def stream_latest_conditions(
    readings: Feed,
    table: Table,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
) -> StreamingQuery:
    """Maintain one row per device with the latest non-null value of each measure. Late readings are never dropped.

    The state store holds these rows, and each batch publishes them as a new table version. Nearly every station appears
    in every batch, so writing only changed rows would save little and force readers to merge them.
    """
    latest = (
        readings.stream()
        .filter(readings.is_row())
        .groupBy("device_id")
        .agg(
            F.max("ts").alias("last_ts"),
            count("*").alias("n_readings"),
            *(latest_non_null(name).alias(name) for name in LATEST_MEASURES),
        )
    )
    published_versions: list[ManagedFolder] = []

    def publish_snapshot(batch_df: DataFrame, _: str) -> None:
        published_versions.append(table.replace(batch_df))
        # Retain the previous version for readers that are still using it.
        if len(published_versions) > 2:
            published_versions.pop(0).remove()

    return start(
        latest, publish_snapshot, checkpoint, trigger_interval, mode="complete"
    )
