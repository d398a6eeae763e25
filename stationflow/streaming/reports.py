"""Streaming network reports: fan out one stream of readings to every account, each at its own interval.

Readings are joined to the distinct intervals of their device's accounts and aggregated into each interval's open tick,
so the state store holds one row per device, interval and open tick.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, explode, lit, pmod, when
from pyspark.sql.streaming import StreamingQuery

from stationflow.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    to_micros,
    shift_time,
    next_tick,
)
from stationflow.operators.accounts import enabled_accounts
from stationflow.operators.horizons import (
    INTERVAL_MEANS,
    RAIN_SPANS,
    RECENT_WIND_SPAN,
    mean_input_columns,
)
from stationflow.operators.reports import is_due_by_network, multi_network_reports
from stationflow.operators.requests import encode_requests
from stationflow.sources.folders import Folder
from stationflow.sources.table import Table
from stationflow.sources.warehouse import Warehouse
from stationflow.streaming.feed import Feed
from stationflow.streaming.rain import mask_uncounted_timestamps
from stationflow.streaming.running import LATENESS, Outputs, start_together
from stationflow.streaming.state import with_close_deadline, extend_deadline
from stationflow.streaming.totals import group_by_tick, with_rain_totals

REPORT_INPUTS = ("device_id", "ts", "rainfall_mm", *INTERVAL_MEANS)
_SCHEDULE_KEYS = ["device_id", "interval"]
# Spark does not split skewed keys in stateful queries, so a station's backlog is salted by hour into this many buckets.
_NUM_BUCKETS = 8


def stream_network_reports(
    readings: Feed,
    accounts: DataFrame,
    warehouse: Warehouse,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Append each account's report and encoded request to the outbox once, ``lateness`` after each due tick.

    The past year's rainfall is stored in ``warehouse.wet_ticks``.
    """
    stream = readings.stream()
    rain_by_tick = group_by_tick(
        mask_uncounted_timestamps(stream, col("rainfall_mm") != 0), MINUTE, lateness
    )

    def write_batch(outputs: Outputs) -> None:
        if "wet" in outputs:
            warehouse.note_rain(outputs["wet"], outputs.load)
        if "ticks" in outputs:
            conditions = get_due_conditions(
                outputs["ticks"], warehouse.wet_ticks, accounts
            )
            warehouse.outbox.append(
                build_outbox_rows(conditions, accounts), outputs.load
            )

    streams = {
        "wet": rain_by_tick.agg(F.sum("rainfall_mm").alias("rainfall_mm")),
        "ticks": aggregate_closed_ticks(stream, accounts, lateness),
    }
    return start_together(streams, write_batch, checkpoint, trigger_interval)


def aggregate_closed_ticks(
    readings: DataFrame, accounts: DataFrame, lateness: timedelta
) -> DataFrame:
    """Average streaming readings per device, ``interval`` and tick ``ts``, emitting each tick when it closes."""
    interval, tick = col("interval"), col("tick")
    own_tick = next_tick("ts", interval)
    # Only a one-minute interval is short enough for a reading to also fall in the following tick's recent wind window.
    ticks = when(
        interval < to_micros(RECENT_WIND_SPAN),
        array(own_tick, shift_time(own_tick, interval)),
    ).otherwise(array(own_tick))
    salt = pmod(F.hash(floor_time("ts", HOUR)), _NUM_BUCKETS)
    all_salts = explode(lit(list(range(_NUM_BUCKETS))))
    schedules = (
        _get_subscriptions(accounts)
        .select(*_SCHEDULE_KEYS)
        .distinct()
        .withColumn("lane", all_salts)
    )
    fanned_out = (
        with_close_deadline(readings, shift_time("ts", lateness))
        .withColumn("lane", salt)
        # Both sides grow with the number of stations, so avoid a broadcast join even if a batch's files are small.
        .join(schedules.hint("shuffle_hash"), ["device_id", "lane"])
        .withColumn("tick", explode(ticks))
        .filter(col("received_at") < shift_time(tick, lateness))
        .withColumns(
            {
                "is_own": tick == own_tick,
                "is_recent": col("ts") >= shift_time(tick, -RECENT_WIND_SPAN),
            }
        )
    )
    mean_inputs = mean_input_columns(col("is_own"), col("is_recent"))
    return (
        extend_deadline(fanned_out, shift_time(tick, lateness))
        .groupBy(*_SCHEDULE_KEYS, "tick", "closes_at")
        .agg(
            count_if("is_own").alias("n_readings"),
            F.max("ts").alias("last_ts"),
            *(avg(value).alias(name) for name, value in mean_inputs.items()),
        )
        .filter(col("n_readings") > 0)
        .drop("closes_at")
        .withColumnRenamed("tick", "ts")
    )


def get_due_conditions(
    ticks: DataFrame, wet_ticks: Table, accounts: DataFrame
) -> DataFrame:
    """Return unrounded conditions for each account with a report due, given a batch of ``aggregate_closed_ticks``."""
    conditions = with_rain_totals(ticks, wet_ticks, RAIN_SPANS)
    return conditions.join(_get_subscriptions(accounts), _SCHEDULE_KEYS).filter(
        is_due_by_network()
    )


def build_outbox_rows(conditions: DataFrame, accounts: DataFrame) -> DataFrame:
    reports = multi_network_reports(conditions).withColumn(
        "report_id", lit(None).cast("long")
    )
    return encode_requests(reports, accounts, how="left")


def _get_subscriptions(accounts: DataFrame) -> DataFrame:
    interval = col("interval_minutes").cast("long") * to_micros(MINUTE)
    return enabled_accounts(accounts).select(
        "device_id", interval.alias("interval"), "network", "digest_every"
    )
