"""Nightly purge of the reading store, and compaction of closed partitions."""

from collections.abc import Callable
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from stationflow.functions.times import MICROSECOND, as_utc, instant, start_of_utc_day
from stationflow.operators.rain import last_counters
from stationflow.sources.table import Table
from stationflow.sources.warehouse import ReadingStore, Warehouse

RetentionPeriod = timedelta | Literal["day"]


def retention_cutoff(as_of: datetime, keep: RetentionPeriod) -> datetime:
    """Return the earliest event time to retain: ``as_of`` minus ``keep``, or the start of its UTC day for ``"day"``."""
    if keep == "day":
        return start_of_utc_day(as_of)
    if not isinstance(keep, timedelta) or keep < timedelta(0):
        raise ValueError(
            f"keep must be 'day' or a duration that is not negative, not {keep!r}"
        )
    return as_utc(as_of) - keep


def expire(table: Table, cutoff: datetime) -> DataFrame:
    """Remove the rows before ``cutoff`` from a table partitioned by day, and return them.

    Earlier partitions are dropped without being read, later ones are untouched, and only the cutoff day's partition
    may be overwritten, so this can run concurrently with the table's writer. ``table.superseded()`` then lists the
    paths that storage cleanup can delete.
    """
    cutoff_day = str(table.period.of(cutoff))
    is_expired = col(table.period.time_column) < instant(cutoff)
    expired = table.retire(lambda day: day < cutoff_day)
    if (
        cutoff == start_of_utc_day(cutoff)
        or table.scan(start_of_utc_day(cutoff), cutoff - MICROSECOND).isEmpty()
    ):
        return expired
    cutoff_day_rows = table.overwrite(
        lambda day: day == cutoff_day, lambda df: df.filter(~is_expired)
    )
    return expired.union(cutoff_day_rows.filter(is_expired))


def compact(
    table: Table,
    cutoff: datetime,
    prune: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge the loads of each partition that ended before ``cutoff`` into fewer, larger files.

    ``prune`` may drop rows that are no longer needed.
    """

    def rebalance(df: DataFrame) -> DataFrame:
        return (
            prune(df)
            .withColumn(table.period.name, table.period.of_row())
            .hint("rebalance", table.period.name)
        )

    table.apply_staged()
    open_period = str(table.period.of(cutoff))
    fragmented = {
        period
        for period, count in table.load_counts(
            lambda period: period < open_period
        ).items()
        if count > 1
    }
    if fragmented:
        table.overwrite(lambda period: period in fragmented, rebalance)


def compact_warehouse(warehouse: Warehouse, cutoff: datetime) -> None:
    """Compact every date-partitioned table. Rain counters are pruned to the latest record for each device."""
    compact(warehouse.counters, cutoff, last_counters)
    for table in warehouse.dated_tables():
        compact(table, cutoff)


def expire_readings(
    store: ReadingStore, as_of: datetime, keep: RetentionPeriod = "day"
) -> DataFrame:
    """Remove readings before the retention cutoff, and return per-device statistics on expired and retained rows."""
    expired = expire(store, retention_cutoff(as_of, keep))
    retained_ts = col("ts")
    return (
        store.read()
        .select("device_id", retained_ts)
        .unionByName(expired.select("device_id"), allowMissingColumns=True)
        .groupBy("device_id")
        .agg(
            count_if(retained_ts.isNull()).alias("expired"),
            F.count(retained_ts).alias("kept"),
            F.min(retained_ts).alias("oldest_kept"),
            F.max(retained_ts).alias("newest_kept"),
        )
    )
