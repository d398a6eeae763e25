"""Climate statistics: daily aggregates, rankings, rollups, frost and heat spells, and gap-filled time series.

All windows run over time-bucketed aggregates, never raw readings, so their size is bounded by the time range.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    grouping_id,
    lead,
    lit,
    month,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_micros,
    when,
    year,
)

from stationflow.functions.numeric import round_doubles, total
from stationflow.functions.times import (
    HOUR,
    QUARTER_HOUR,
    elapsed_micros,
    floor_time,
    to_micros,
    shift_time,
    next_tick,
    utc_date,
    whole,
)
from stationflow.operators.devices import UNKNOWN_LOCATION
from stationflow.operators.summary import latest_revisions

FROST_THRESHOLD_C = 0
# 80 °F, where the heat index starts to apply.
HEAT_THRESHOLD_C = 26.67


def aggregate_hourly(readings: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` per device and UTC clock hour (``hour_start``)."""
    return readings.groupBy(
        "device_id", floor_time("ts", HOUR).alias("hour_start")
    ).agg(*measures)


def hourly_temperature(readings: DataFrame) -> DataFrame:
    """Return the unrounded mean ``temperature_c`` per device and hour, omitting hours with no temperature."""
    return aggregate_hourly(
        readings.filter(col("temperature_c").isNotNull()),
        avg("temperature_c").alias("temperature_c"),
    )


def compute_extremes(readings: DataFrame) -> DataFrame:
    """Return the minimum and maximum temperature and the maximum gust per device."""
    return readings.groupBy("device_id").agg(
        F.min("temperature_c").alias("temp_min"),
        F.max("temperature_c").alias("temp_max"),
        F.max("wind_speed_max_ms").alias("gust_max"),
    )


def daily_climate(readings: DataFrame) -> DataFrame:
    """Aggregate readings per device and UTC day. Means average the quarter-hour means to avoid bias from bursts."""
    temperature = col("temperature_c")

    def min_with_earliest_ts(value: Column) -> Column:
        return F.min(when(value.isNotNull(), struct(value.alias("value"), "ts")))

    quarter_hours = readings.groupBy(
        "device_id", floor_time("ts", QUARTER_HOUR).alias("quarter")
    ).agg(
        count("*").alias("n_readings"),
        min_with_earliest_ts(temperature).alias("low"),
        min_with_earliest_ts(-temperature).alias("negated_high"),
        avg(temperature).alias("temperature_c"),
        avg("humidity").alias("humidity"),
        F.sum("rainfall_mm").alias("rainfall_mm"),
        F.max("wind_speed_max_ms").alias("gust"),
    )
    return round_doubles(
        quarter_hours.groupBy("device_id", utc_date("quarter").alias("obs_date")).agg(
            F.sum("n_readings").alias("n_readings"),
            F.min("low")["value"].alias("temp_min"),
            F.min("low")["ts"].alias("temp_min_at"),
            (-F.min("negated_high")["value"]).alias("temp_max"),
            F.min("negated_high")["ts"].alias("temp_max_at"),
            avg(temperature).alias("temp_mean"),
            avg("humidity").alias("humidity_mean"),
            total("rainfall_mm").alias("rainfall_mm"),
            F.max("gust").alias("gust_max"),
        )
    )


def daily_extremes_top(
    readings: DataFrame, devices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` hottest, coldest, wettest and windiest devices for each day.

    Spark applies the rank limit before the shuffle, so each map task emits at most ``top_n`` rows per day and category.
    """
    scores = {
        "hottest": F.max("temperature_c"),
        "coldest": F.min("temperature_c"),
        "wettest": F.sum("rainfall_mm"),
        "windiest": F.max("wind_speed_max_ms"),
    }
    daily_scores = readings.groupBy("device_id", utc_date("ts").alias("obs_date")).agg(
        *(score.alias(name) for name, score in scores.items())
    )
    sort_key = when(col("category") == "coldest", col("score")).otherwise(-col("score"))
    ranking = row_number().over(
        Window.partitionBy("obs_date", "category").orderBy(sort_key, "device_id")
    )
    return (
        round_doubles(
            daily_scores.unpivot(
                ["device_id", "obs_date"], list(scores), "category", "score"
            )
        )
        .filter(col("score").isNotNull())
        .withColumn("ranking", ranking)
        .filter(col("ranking") <= top_n)
        .join(devices, "device_id", "left")
        .select("obs_date", "category", "ranking", "device_id", "score", "location")
    )


def climate_rollup(archive: DataFrame, devices: DataFrame) -> DataFrame:
    """Roll up the archive by location and month, by location and year, by location, and across the fleet."""
    measures = ("temperature_c", "wind_speed_max_ms", "rainfall_mm")
    start_date = utc_date(shift_time("ts", -QUARTER_HOUR))
    device_months = (
        latest_revisions(
            archive.select("weatherreport_id", "device_id", "ts", *measures)
        )
        .groupBy(
            "device_id",
            year(start_date).alias("obs_year"),
            month(start_date).alias("obs_month"),
        )
        .agg(
            count("*").alias("n"),
            F.sum("temperature_c").alias("temp_sum"),
            count("temperature_c").alias("temp_count"),
            F.min("temperature_c").alias("low"),
            F.max("temperature_c").alias("high"),
            F.max("wind_speed_max_ms").alias("gust"),
            count_if(col("rainfall_mm") > 0).alias("wet"),
        )
    )
    rollup_level = bit_count(grouping_id())
    rollup = (
        device_months.join(devices, "device_id", "left")
        .withColumn("place", coalesce("location", lit(UNKNOWN_LOCATION)))
        .rollup("place", "obs_year", "obs_month")
        .agg(
            get(lit(["month", "year", "place", "fleet"]), rollup_level).alias("grain"),
            F.sum("n").alias("n_summaries"),
            count_distinct("device_id").alias("n_devices"),
            try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("temp_mean"),
            F.min("low").alias("temp_min"),
            F.max("high").alias("temp_max"),
            F.max("gust").alias("gust_max"),
            F.sum("wet").alias("wet_intervals"),
        )
    )
    return round_doubles(
        rollup.select("grain", *(name for name in rollup.columns if name != "grain"))
    )


def frost_heat_spells(readings: DataFrame) -> DataFrame:
    """Find each device's runs of consecutive clock hours of frost or heat."""
    temperature = col("temperature_c")
    kind = when(temperature < FROST_THRESHOLD_C, "frost").when(
        temperature >= HEAT_THRESHOLD_C, "heat"
    )
    # Gaps and islands: the hour number minus its rank per device and kind is constant within a run.
    rank = row_number().over(
        Window.partitionBy("device_id", "kind").orderBy("hour_start")
    )
    return (
        round_doubles(hourly_temperature(readings))
        .withColumn("kind", kind)
        .filter(col("kind").isNotNull())
        .withColumn("spell", whole(unix_micros("hour_start"), HOUR) - rank)
        .groupBy("device_id", "kind", "spell")
        .agg(
            F.min("hour_start").alias("started_at"),
            shift_time(F.max("hour_start"), HOUR).alias("ended_at"),
            count("*").alias("n_hours"),
            when(col("kind") == "frost", F.min(temperature))
            .otherwise(F.max(temperature))
            .alias("extreme_c"),
        )
        .select("device_id", "started_at", "ended_at", "kind", "n_hours", "extreme_c")
    )


def fill_interval_gaps(readings: DataFrame, max_gap: timedelta = 2 * HOUR) -> DataFrame:
    """Resample temperature and humidity to quarter-hours, linearly interpolating gaps of up to ``max_gap``."""
    measures = ("temperature_c", "humidity")
    ticks = readings.groupBy("device_id", next_tick("ts").alias("tick")).agg(
        *(avg(name).alias(name) for name in measures)
    )
    gap = elapsed_micros("tick", "next.tick")
    step, steps = col("step"), col("steps")

    def interpolate(name: str) -> Column:
        start, end = col(name), col(f"next.{name}")
        return (
            when(step == 0, start)
            .otherwise(start + (end - start) * step / steps)
            .alias(name)
        )

    return round_doubles(
        ticks.withColumn(
            "next",
            lead(struct("tick", *measures)).over(
                Window.partitionBy("device_id").orderBy("tick")
            ),
        )
        .withColumn(
            "steps",
            when(gap <= to_micros(max_gap), whole(gap, QUARTER_HOUR)).otherwise(1),
        )
        .withColumn("step", explode(sequence(lit(0), steps - 1)))
        .select(
            "device_id",
            shift_time("tick", step * to_micros(QUARTER_HOUR)).alias("ts"),
            *map(interpolate, measures),
            (step > 0).alias("is_filled"),
        )
    )
