"""Weather conditions over multiple time horizons: interval means, two-minute wind, and trailing rain totals.

There are two entry points. ``conditions_at`` aggregates at a single timestamp, over spans that include both ends.
``conditions_by_tick`` aggregates at every epoch-aligned tick, over ``[tick - span, tick)``, so that no reading counts
in two intervals. Both return the same columns and make one pass over the readings.
"""

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    posexplode,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from stationflow.functions.numeric import (
    EXACT_PART_SUFFIXES,
    DECIMAL_OVERFLOW_THRESHOLD,
    to_exact_parts,
    from_exact_parts,
    round_doubles,
    total,
)
from stationflow.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    QUARTER_HOUR,
    as_utc,
    instant,
    to_micros,
    start_of_utc_day,
    shift_time,
    next_tick,
    utc_date,
)
from stationflow.operators import ordered
from stationflow.operators.blocks import trailing_sums
from stationflow.sources.workspace import materialize

Spans = Mapping[str, timedelta]

# Trailing spans, keyed by output column. All are fixed durations, not calendar periods; a month is 1/12 of a year.
RAIN_SPANS = {
    "rain_1h": HOUR,
    "rain_6h": 6 * HOUR,
    "rain_24h": DAY,
    "rain_month": 730 * HOUR,
    "rain_year": 365 * DAY,
}

INTERVAL_MEANS = (
    "temperature_c",
    "humidity",
    "wind_speed_avg_ms",
    "wind_direction_degrees",
)
RECENT_WIND_SPAN = 2 * MINUTE
RECENT_WIND_MEANS = {
    "wind_speed_2min": "wind_speed_avg_ms",
    "wind_direction_2min": "wind_direction_degrees",
}


def filter_trailing_window(
    readings: DataFrame, as_of: datetime, span: timedelta
) -> DataFrame:
    """Return the readings from ``as_of - span`` to ``as_of``, inclusive."""
    return readings.filter(
        col("ts").between(instant(as_utc(as_of) - span), instant(as_of))
    )


def filter_day_to_date(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the readings from UTC midnight to ``as_of``, inclusive."""
    return filter_trailing_window(
        readings, as_of, as_utc(as_of) - start_of_utc_day(as_of)
    )


def combine_horizons(horizon_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Inner-join per-device aggregates on ``device_id``, prefixing the other columns with their horizon's name.

    A device that is missing from any DataFrame is dropped. This is intended for custom horizons; the built-in ones
    need no join.
    """
    prefixed_dfs = (
        df.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in df.columns if name != "device_id"}
        )
        for prefix, df in horizon_dfs.items()
    )
    return reduce(lambda left, right: left.join(right, "device_id"), prefixed_dfs)


def mean_input_columns(in_interval: Column, is_recent: Column) -> dict[str, Column]:
    """Return the input column for each mean, null for readings outside its horizon."""
    interval_cols = {name: when(in_interval, col(name)) for name in INTERVAL_MEANS}
    return interval_cols | {
        name: when(is_recent, col(source)) for name, source in RECENT_WIND_MEANS.items()
    }


def conditions_at(
    readings: DataFrame,
    as_of: datetime,
    interval: timedelta = QUARTER_HOUR,
    spans: Spans = RAIN_SPANS,
) -> DataFrame:
    """Return unrounded conditions for each device with a reading in the ``interval`` ending at ``as_of``."""
    as_of = as_utc(as_of)
    rain_spans = {
        "rain_interval": interval,
        "rain_today": as_of - start_of_utc_day(as_of),
        **spans,
    }

    def is_within(span: timedelta) -> Column:
        return col("ts") >= instant(as_of - span)

    mean_inputs = mean_input_columns(is_within(interval), is_within(RECENT_WIND_SPAN))
    return (
        filter_trailing_window(
            readings, as_of, max(RECENT_WIND_SPAN, *rain_spans.values())
        )
        .groupBy("device_id")
        .agg(
            instant(as_of).alias("ts"),
            count_if(is_within(interval)).alias("n_readings"),
            F.max("ts").alias("last_ts"),
            *(avg(value).alias(name) for name, value in mean_inputs.items()),
            *(
                total(when(is_within(span), col("rainfall_mm"))).alias(name)
                for name, span in rain_spans.items()
            ),
        )
        .filter(col("n_readings") > 0)
    )


def conditions_by_tick(
    readings: DataFrame, interval: timedelta = QUARTER_HOUR, spans: Spans = RAIN_SPANS
) -> DataFrame:
    """Return unrounded conditions for each device at every tick ``ts`` whose interval contains a reading.

    Readings are pre-aggregated by tick, so a device's window size is bounded by the time range, regardless of its
    reporting rate. A trailing sum is the difference of two running totals, so its cost does not depend on the length
    of the span.
    """
    if interval < RECENT_WIND_SPAN or any(
        span % interval for span in (DAY, *spans.values())
    ):
        raise ValueError(
            "the interval must be two minutes or more, and divide a day and every span"
        )
    tick = next_tick("ts", interval)
    mean_inputs = mean_input_columns(
        lit(True), col("ts") >= shift_time(tick, -RECENT_WIND_SPAN)
    )
    ticks = readings.groupBy("device_id", tick.alias("tick")).agg(
        count("*").alias("n_readings"),
        F.max("ts").alias("last_ts"),
        *(avg(value).alias(name) for name, value in mean_inputs.items()),
        total("rainfall_mm").alias("rain_interval"),
    )
    device_window = Window.partitionBy("device_id").orderBy("_at")
    daily_window = Window.partitionBy("device_id", utc_date("last_ts")).orderBy("_at")
    rain_cols = {
        f"_rain{suffix}": value
        for suffix, value in to_exact_parts(col("rain_interval")).items()
    }

    def sum_rain_until(offset: timedelta, suffix: str) -> Column:
        return zeroifnull(
            F.sum(f"_rain{suffix}").over(
                device_window.rangeBetween(
                    Window.unboundedPreceding, -to_micros(offset)
                )
            )
        )

    def sum_rain_within(span: timedelta) -> Column:
        return from_exact_parts(
            lambda suffix: sum_rain_until(timedelta(0), suffix)
            - sum_rain_until(span, suffix)
        )

    totals = {
        "rain_today": from_exact_parts(
            lambda suffix: F.sum(f"_rain{suffix}").over(daily_window)
        )
    }
    return (
        ticks.withColumns({"_at": unix_micros("tick"), **rain_cols})
        .withColumns(
            totals | {name: sum_rain_within(span) for name, span in spans.items()}
        )
        .drop("_at", *rain_cols)
        .withColumnRenamed("tick", "ts")
    )


def with_exact_rain(df: DataFrame, amount_col: str) -> DataFrame:
    """Split ``amount_col`` with ``to_exact_parts`` and add the parts as columns prefixed with ``rain``."""
    return df.withColumns(
        {
            f"rain{suffix}": value
            for suffix, value in to_exact_parts(col(amount_col)).items()
        }
    )


def rain_total(name: str, sum_fn: Callable[[str], Column]) -> Column:
    """Build a rain total by applying ``sum_fn`` to each exact-part column and combining the results."""
    return from_exact_parts(lambda suffix: sum_fn(f"{name}{suffix}")).alias(name)


def trailing_rain(readings: DataFrame, spans: Spans = RAIN_SPANS) -> DataFrame:
    """Return rain totals over ``[ts - span, ts]`` for each span, per device and distinct reading timestamp.

    Running totals use exact decimal arithmetic. Amounts that could overflow it are summed by time block instead, for
    the affected devices only.
    """
    rain = col("rainfall_mm")
    is_overflow = (rain >= DECIMAL_OVERFLOW_THRESHOLD) | (
        rain <= -DECIMAL_OVERFLOW_THRESHOLD
    )
    totals = _trailing_rain_totals(readings, spans)
    overflow_devices = readings.filter(is_overflow).select("device_id")
    if not overflow_devices.isEmpty():
        amounts = readings.select(
            "device_id", "ts", when(is_overflow, rain).alias("amount")
        )
        overflow_totals = trailing_sums(
            amounts.join(overflow_devices, "device_id", "semi"), "device_id", spans
        )
        totals = (
            totals.unionByName(overflow_totals)
            .groupBy("device_id", "ts")
            .agg(*(total(name).alias(name) for name in spans))
        )
    return round_doubles(totals)


def _trailing_rain_totals(readings: DataFrame, spans: Spans) -> DataFrame:
    """Compute trailing totals of non-overflowing rain as running sums of each span's entry and expiry events.

    Most readings have no rain and need no expiry events, so the cost is little more than one sort.
    """

    def make_event(ts: Column, deltas: Mapping[str, Column]) -> Column:
        return struct(
            ts.alias("at"), *(deltas.get(name, lit(None)).alias(name) for name in spans)
        )

    rain = col("rain")
    entry_event = make_event(col("ts"), dict.fromkeys(spans, rain))
    expiry_events = (
        make_event(shift_time("ts", span + MICROSECOND), {name: -rain})
        for name, span in spans.items()
    )
    event_array = when(rain.isNotNull(), array(entry_event, *expiry_events)).otherwise(
        array(entry_event)
    )
    events = (
        with_exact_rain(readings, "rainfall_mm")
        .select("device_id", "seq", posexplode(event_array))
        .select("device_id", "seq", (col("pos") == 0).alias("heard"), "col.*")
    )
    running_sums = {f"total_{name}": ordered.running_sum(col(name)) for name in spans}
    totals = (
        zeroifnull(col(f"total_{name}").cast("double")).alias(name) for name in spans
    )
    return (
        ordered.scan(
            events,
            ["device_id"],
            ["at", "heard", "seq"],
            next_at=ordered.lead(col("at")),
            **running_sums,
        )
        .filter(col("heard") & ~col("next_at").eqNullSafe(col("at")))
        .select("device_id", col("at").alias("ts"), *totals)
    )


def daily_rain_running(readings: DataFrame) -> DataFrame:
    """Return every reading with its device's rain since UTC midnight. Readings that share a timestamp share a total.

    Each timestamp's rain is a separate row sorted before its readings, so even tied readings can span slices.
    """
    rain_by_ts = (
        readings.filter(col("rainfall_mm") != 0)
        .groupBy("device_id", "ts")
        .agg(F.sum("rainfall_mm").alias("rain"))
    )
    rain_by_ts = materialize(rain_by_ts, "falls")
    timeline = readings.select("seq", "device_id", "ts").unionByName(
        rain_by_ts, allowMissingColumns=True
    )
    running_total = ordered.running_sum(col("rain"))
    return round_doubles(
        ordered.scan(
            timeline.withColumn("day", utc_date("ts")),
            ["device_id", "day"],
            ["ts", "seq"],
            so_far=running_total,
        )
        .filter(col("seq").isNotNull())
        .select("seq", "device_id", "ts", zeroifnull("so_far").alias("rain_today"))
    )
