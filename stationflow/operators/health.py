"""Station and receiver health checks: outages, availability, battery status and data quality."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from stationflow.functions.numeric import is_true
from stationflow.functions.times import (
    HOUR,
    QUARTER_HOUR,
    SECOND,
    elapsed_micros,
    floor_time,
    instant,
    to_micros,
    start_of_utc_day,
    next_tick,
    whole,
)
from stationflow.operators import ordered
from stationflow.operators.joins import look_up
from stationflow.operators.rain import EVENT_ORDER
from stationflow.operators.summary import battery_status
from stationflow.sources.workspace import materialize

SILENCE_TIMEOUT = QUARTER_HOUR

# A spike is more than this far above or below both neighbours. The extra 0.005 excludes a change of exactly 10.00.
SPIKE_THRESHOLD_C = 10.005
SPIKE_MAX_GAP = QUARTER_HOUR
STUCK_MIN_READINGS = 10
STUCK_MIN_DURATION = 2 * HOUR


def data_sufficiency(
    readings: DataFrame, receivers: DataFrame, as_of: datetime, min_readings: int = 20
) -> DataFrame:
    """Classify each receiver's readings since UTC midnight as empty, insufficient or ok for reporting."""
    received_today = col("received_at").between(
        instant(start_of_utc_day(as_of)), instant(as_of)
    )
    counts = readings.groupBy("receiver_id").agg(
        count_if(received_today).alias("n_readings"),
        count_distinct(when(received_today, col("device_id"))).alias("n_devices"),
    )
    n_readings = col("n_readings")
    return (
        counts.join(receivers.select("receiver_id"), "receiver_id", "full")
        .fillna(0, ["n_readings", "n_devices"])
        .withColumn(
            "verdict",
            when(n_readings == 0, "empty")
            .when(n_readings < min_readings, "insufficient")
            .otherwise("ok"),
        )
    )


def detect_silence(
    arrivals: DataFrame,
    source_col: str,
    timeout: timedelta = SILENCE_TIMEOUT,
    now: Column | None = None,
) -> DataFrame:
    """Find every gap of at least ``timeout`` in each source's arrivals.

    Returns ``last_heard``, ``resumed_at`` (null for an ongoing gap) and ``ended_at``. An ongoing gap ends at ``now``,
    which defaults to the latest arrival across all sources. No such gap fits inside a timeout-sized bucket, so only
    each bucket's first and last arrival need to be sorted.
    """
    now = arrivals.agg(F.max("received_at")).scalar() if now is None else now
    return (
        arrivals.groupBy(source_col, floor_time("received_at", timeout))
        .agg(
            F.min("received_at").alias("first_heard"),
            F.max("received_at").alias("last_heard"),
        )
        .select(
            source_col,
            "last_heard",
            lead("first_heard")
            .over(Window.partitionBy(source_col).orderBy("last_heard"))
            .alias("resumed_at"),
        )
        .withColumn("ended_at", coalesce("resumed_at", now))
        .filter(elapsed_micros("last_heard", "ended_at") >= to_micros(timeout))
    )


def receiver_silence(
    packets: DataFrame, notifications: DataFrame, timeout: timedelta = SILENCE_TIMEOUT
) -> DataFrame:
    """Return each receiver outage with the number of errors logged during it.

    The range join is bucketed by hour, so each error is compared with only a few outages.
    """

    def hour_bucket(ts_col: str) -> Column:
        return whole(unix_micros(ts_col), HOUR)

    errors = (
        notifications.filter(col("category") == "error")
        .groupBy("receiver_id", "ts")
        .agg(count("*").alias("errors"))
        .withColumn("hour", hour_bucket("ts"))
    )
    outage_keys = ["receiver_id", "last_heard"]
    outages = materialize(detect_silence(packets, "receiver_id", timeout), "outages")
    outage_hours = outages.withColumn(
        "hour", explode(sequence(hour_bucket("last_heard"), hour_bucket("ended_at")))
    )
    error_counts = (
        look_up(errors, outage_hours, ["receiver_id", "hour"])
        .filter((col("ts") > col("last_heard")) & (col("ts") <= col("ended_at")))
        .groupBy(*outage_keys)
        .agg(F.sum("errors").alias("errors"))
    )
    return outages.join(error_counts, outage_keys, "left").select(
        *outage_keys,
        "resumed_at",
        whole(elapsed_micros("last_heard", "ended_at"), SECOND).alias("silent_seconds"),
        zeroifnull("errors").alias("errors_logged"),
    )


def station_availability(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute availability per device, including unregistered devices and those with no readings.

    Quarter-hour aggregates give the counts and the gaps between buckets. Readings are rescanned only for devices that
    could have a longer gap within a bucket than between buckets.
    """
    quarter = col("quarter")
    device_stats = (
        readings.groupBy(
            "device_id", whole(unix_micros("ts"), QUARTER_HOUR).alias("quarter")
        )
        .agg(
            count("*").alias("n_readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .withColumn(
            "previous_ts",
            lag("last_ts").over(Window.partitionBy("device_id").orderBy(quarter)),
        )
        .groupBy("device_id")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            count(quarter).alias("intervals_heard"),
            (F.max(quarter) - F.min(quarter) + 1).alias("intervals_expected"),
            F.max(elapsed_micros("previous_ts", "first_ts")).alias("gap_between"),
            F.max(elapsed_micros("first_ts", "last_ts")).alias("widest_quarter"),
        )
    )
    device_stats = materialize(device_stats, "heard")
    devices_to_rescan = device_stats.filter(
        col("widest_quarter") > zeroifnull("gap_between")
    ).select("device_id")
    inner_gaps = _max_gaps_within_quarter_hours(
        look_up(readings.select("device_id", "ts"), devices_to_rescan, "device_id")
    )
    return (
        device_stats.join(inner_gaps, "device_id", "left")
        .withColumn(
            "longest_gap_seconds", whole(greatest("gap_between", "gap_within"), SECOND)
        )
        .join(
            devices.select("device_id", lit(True).alias("registered")),
            "device_id",
            "full",
        )
        .fillna(
            {
                "registered": False,
                "n_readings": 0,
                "intervals_heard": 0,
                "intervals_expected": 0,
            }
        )
        .select(
            "device_id",
            "registered",
            "n_readings",
            "first_ts",
            "last_ts",
            "intervals_heard",
            "intervals_expected",
            try_divide("intervals_heard", "intervals_expected").alias("availability"),
            "longest_gap_seconds",
        )
    )


def _max_gaps_within_quarter_hours(timestamps: DataFrame) -> DataFrame:
    """Return each device's longest ``gap_within`` a quarter-hour in microseconds, exact once floored to seconds.

    Readings are pre-aggregated to each second's first and last timestamp, so no window holds more than 900 rows.
    """
    quarter_window = Window.partitionBy(
        "device_id", floor_time("first_ts", QUARTER_HOUR)
    ).orderBy("first_ts")
    gap = greatest(
        elapsed_micros("previous_ts", "first_ts"), elapsed_micros("first_ts", "last_ts")
    )
    return (
        timestamps.groupBy("device_id", floor_time("ts", SECOND))
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn("previous_ts", lag("last_ts").over(quarter_window))
        .groupBy("device_id")
        .agg(F.max(gap).alias("gap_within"))
    )


def low_battery_episodes(readings: DataFrame) -> DataFrame:
    """Return each run of quarter-hours in which a device reported only a low battery, with its recovery tick."""
    is_battery_ok = col("good")
    descending_window = Window.partitionBy("device_id").orderBy(desc("tick"))
    return (
        readings.filter(col("device_battery_status").isNotNull())
        .groupBy("device_id", next_tick("ts").alias("tick"))
        .agg(battery_status().alias("good"))
        .withColumn(
            "recovered_at",
            F.min(when(is_battery_ok, col("tick"))).over(descending_window),
        )
        .filter(~is_battery_ok)
        .groupBy("device_id", "recovered_at")
        .agg(
            F.min("tick").alias("first_low"),
            F.max("tick").alias("last_low"),
            count("*").alias("n_ticks"),
        )
        .select("device_id", "first_low", "last_low", "n_ticks", "recovered_at")
    )


def is_out_of_range() -> Column:
    """Return whether a reading has a value outside the sensor's valid range."""
    humidity = col("humidity")
    speed = col("wind_speed_avg_ms")
    return is_true(
        (humidity <= 0)
        | (humidity > 100)
        | (col("rainfall_mm") < 0)
        | (speed < 0)
        | (col("wind_speed_max_ms") < speed)
        | ~col("wind_direction_degrees").between(0, 360)
    )


def reading_quality_flags(readings: DataFrame) -> DataFrame:
    """Return the readings that are ``out_of_range``, a temperature ``spike``, or from a ``stuck`` thermometer."""
    key_cols = ["seq", "device_id", "ts"]
    spikes_and_repeats = materialize(
        _find_spikes_and_repeats(readings), "notable-temperatures"
    )
    readings_by_flag = {
        "out_of_range": readings.filter(is_out_of_range()),
        "spike": spikes_and_repeats.filter("spike"),
        "stuck": _filter_stuck_runs(spikes_and_repeats.filter(~col("spike"))),
    }
    flagged_dfs = (
        df.select(*key_cols, lit(name).alias("flag"))
        for name, df in readings_by_flag.items()
    )
    flag_cols = (bool_or(col("flag") == name).alias(name) for name in readings_by_flag)
    return reduce(DataFrame.union, flagged_dfs).groupBy(*key_cols).agg(*flag_cols)


def _find_spikes_and_repeats(readings: DataFrame) -> DataFrame:
    """Return temperature spikes and consecutive repeats, with their row numbers in the device's temperature series."""
    temperature = col("temperature_c")
    sample = struct("ts", "temperature_c")
    series = ordered.scan(
        readings.filter(temperature.isNotNull()).select(
            "device_id", *EVENT_ORDER, "temperature_c"
        ),
        ["device_id"],
        EVENT_ORDER,
        number=ordered.row_number(),
        before=ordered.previous(sample),
        after=ordered.next_non_null(sample),
    )
    deltas = [
        temperature - col(f"{side}.temperature_c") for side in ("before", "after")
    ]
    within_max_gap = (elapsed_micros("before.ts", "ts") <= to_micros(SPIKE_MAX_GAP)) & (
        elapsed_micros("ts", "after.ts") <= to_micros(SPIKE_MAX_GAP)
    )
    exceeds_threshold = (least(*deltas) > SPIKE_THRESHOLD_C) | (
        greatest(*deltas) < -SPIKE_THRESHOLD_C
    )
    return series.select(
        "device_id",
        *EVENT_ORDER,
        "number",
        is_true(within_max_gap & exceeds_threshold).alias("spike"),
        (~is_true(deltas[0] == 0)).alias("starts_run"),
        (~is_true(deltas[1] == 0)).alias("ends_run"),
    ).filter(col("spike") | ~col("starts_run") | ~col("ends_run"))


def _filter_stuck_runs(repeats: DataFrame) -> DataFrame:
    run_boundary = struct("number", "ts")
    return ordered.scan(
        repeats,
        ["device_id"],
        ["number"],
        start=ordered.previous(when(col("starts_run"), run_boundary), inclusive=True),
        end=ordered.next_non_null(when(col("ends_run"), run_boundary), inclusive=True),
    ).filter(
        (col("end.number") - col("start.number") + 1 >= STUCK_MIN_READINGS)
        & (elapsed_micros("start.ts", "end.ts") >= to_micros(STUCK_MIN_DURATION))
    )
