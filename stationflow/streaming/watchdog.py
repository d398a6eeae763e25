"""Streaming timeout alerts for sources that stop sending and reports that are not acknowledged."""

from collections.abc import Iterator
from datetime import timedelta
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, zeroifnull
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.functions.times import QUARTER_HOUR, SECOND, to_micros, whole
from stationflow.operators.deliveries import is_acknowledged
from stationflow.operators.health import SILENCE_TIMEOUT
from stationflow.operators.requests import REQUEST_KEY
from stationflow.sources.folders import Folder
from stationflow.sources.table import Table
from stationflow.streaming.feed import Feed
from stationflow.streaming.running import duration, start
from stationflow.streaming.state import with_arrival_watermark

_ARROW_BATCHES_COMBINED = 100

DELIVERY_STATUS_SCHEMA = schemas.columns(
    ("report_id", schemas.LONG),
    ("network", schemas.STRING),
    ("device_id", schemas.LONG),
    ("ts confirmed_at", schemas.TIMESTAMP),
    ("timed_out", schemas.BOOLEAN),
)


def silence_schema(key_col: str = "device_id") -> StructType:
    return schemas.columns(
        (key_col, schemas.LONG),
        ("last_heard", schemas.TIMESTAMP),
        ("kind", schemas.STRING),
        ("alert_at", schemas.TIMESTAMP),
    )


def stream_silence(
    arrivals: Feed,
    alerts: Table,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    key_col: str = "device_id",
    timeout: timedelta = SILENCE_TIMEOUT,
) -> StreamingQuery:
    """Append a ``silent`` row when a source sends nothing for ``timeout``, and a ``resumed`` row when it sends again."""
    return start(
        detect_silence_changes(arrivals.stream(), arrivals.is_row(), key_col, timeout),
        alerts.append,
        checkpoint,
        trigger_interval,
    )


def detect_silence_changes(
    stream: DataFrame, is_activity: Column, key_col: str, timeout: timedelta
) -> DataFrame:
    """Emit a row when a source goes silent or resumes. Each batch only touches sources with new rows or expired timers.

    Arrivals are bucketed by ``timeout``, so a gap within a bucket is never long enough to alert. Each task therefore
    only emits the first and last arrival per source and bucket, regardless of how often the source sends.
    """
    arrival_micros = unix_micros("received_at")
    activity_df = with_arrival_watermark(stream, is_activity & col(key_col).isNotNull())
    changes_df = (
        activity_df.select(
            col(key_col).alias("source"),
            whole(arrival_micros, timeout).alias("bucket"),
            arrival_micros.alias("at"),
        )
        .mapInArrow(
            _aggregate_arrival_bounds,
            "source long, bucket long, at_min long, at_max long",
        )
        .groupBy("source")
        .transformWithState(
            _SilenceProcessor(to_micros(timeout)),
            _SilenceProcessor.OUTPUT,
            "append",
            "eventTime",
        )
    )
    timestamp_cols = {
        name: timestamp_micros(name) for name in ("last_heard", "alert_at")
    }
    return changes_df.withColumns(timestamp_cols).withColumnRenamed("source", key_col)


def _aggregate_arrival_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the first and last arrival per source and bucket in Arrow.

    A streaming aggregation would withhold each bucket until it closed, letting the source's timer expire meanwhile.
    """
    for batch_group in batched(batches, _ARROW_BATCHES_COMBINED):
        buckets = pa.Table.from_batches(batch_group).group_by(
            ["source", "bucket"], use_threads=False
        )
        yield from buckets.aggregate([("at", "min"), ("at", "max")]).to_batches()


class _SilenceProcessor(StatefulProcessor):
    """Track each source's last arrival and its inactivity timer. Times are microseconds since the epoch."""

    OUTPUT = "source long, last_heard long, kind string, alert_at long"

    def __init__(self, timeout: int):
        self._timeout = timeout

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._timers = handle
        self._source = handle.getValueState(
            "source", "last_heard long, is_silent boolean"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        # Clamp late rows to the watermark: a row published late still shows that its source is active now.
        watermark = 1000 * timerValues.getCurrentWatermarkInMs()
        arrival_ranges = sorted(
            (max(row["at_min"], watermark), max(row["at_max"], watermark))
            for row in rows
        )
        state = self._source.get()
        last_seen, is_silent = state or (arrival_ranges[0][0], False)
        if state and not is_silent:
            self._timers.deleteTimer(self._overdue_ms(last_seen))
        for range_start, range_end in arrival_ranges:
            if range_start - last_seen >= self._timeout:
                if not is_silent:
                    yield self._silent(key, last_seen)
                yield Row(
                    source=key[0],
                    last_heard=last_seen,
                    kind="resumed",
                    alert_at=range_start,
                )
            last_seen = max(last_seen, range_end)
            is_silent = False
        self._source.update((last_seen, False))
        self._timers.registerTimer(self._overdue_ms(last_seen))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        last_seen, _ = self._source.get()
        self._source.update((last_seen, True))
        yield self._silent(key, last_seen)

    def _silent(self, key: tuple, last_seen: int) -> Row:
        return Row(
            source=key[0],
            last_heard=last_seen,
            kind="silent",
            alert_at=last_seen + self._timeout,
        )

    def _overdue_ms(self, last_seen: int) -> int:
        """Return the timer expiry in milliseconds, rounded up so that an alert never fires early."""
        return -(-(last_seen + self._timeout) // 1000)


def resolve_delivery_status(
    reports_df: DataFrame, deliveries_df: DataFrame, timeout: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Join two streams into one row per report: its earliest acknowledgement within ``timeout``, or ``timed_out``."""

    def watermark_and_filter(
        stream: DataFrame, event_time_col: str, condition: Column
    ) -> DataFrame:
        # Filtered-out rows, including heartbeats, must still advance the watermark. Spark would drop them before the
        # watermark if the filter did not reference the event-time column, or if they had a null join key.
        return (
            stream.withColumns(
                {"wanted": condition, "report_id": zeroifnull("report_id")}
            )
            .withWatermark(event_time_col, duration(SECOND))
            .filter(col("wanted") | col(event_time_col).isNull())
        )

    queued_df = watermark_and_filter(
        reports_df, "ts", col("report_id").isNotNull()
    ).select(*REQUEST_KEY)
    # Grouping deduplicates log rows before the shuffle, which keeps duplicates out of the join state.
    acks_df = (
        watermark_and_filter(deliveries_df, "sent_at", is_acknowledged())
        .groupBy(col("report_id").alias("answered"), "sent_at")
        .count()
    )
    within_timeout = col("sent_at").between(col("ts"), col("ts") + lit(timeout))
    return (
        queued_df.join(
            acks_df, (col("report_id") == col("answered")) & within_timeout, "left"
        )
        .groupBy(*REQUEST_KEY)
        .agg(F.min("sent_at").alias("confirmed_at"))
        .withColumn("timed_out", col("confirmed_at").isNull())
    )


def stream_delivery_timeouts(
    reports: Feed,
    deliveries: Feed,
    target: Folder,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    timeout: timedelta = QUARTER_HOUR,
) -> StreamingQuery:
    """Append one delivery status per report once both feeds have passed its timeout. Either feed may lag the other.

    Spark only checkpoints the minimum of the two watermarks, so a feed that is idle after a restart would stall the
    other. To prevent this, a restart appends a heartbeat to each feed, after any backlog.
    """
    if checkpoint.exists():
        reports.repeat_clock()
        deliveries.repeat_clock()
    return start(
        resolve_delivery_status(reports.stream(), deliveries.stream(), timeout),
        target.append,
        checkpoint,
        trigger_interval,
    )
