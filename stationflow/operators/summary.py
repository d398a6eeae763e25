"""Interval summaries: 14 base measures per device and interval, and the 36-column archive row derived from them."""

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from stationflow import schemas
from stationflow.functions.codegen import unfused
from stationflow.functions.numeric import is_true, total
from stationflow.functions.times import QUARTER_HOUR, instant, next_tick
from stationflow.operators import enrich
from stationflow.operators.horizons import INTERVAL_MEANS, filter_trailing_window
from stationflow.operators.rain import RAIN_COUNTER_COLUMN

SUMMARY_KEY = ["device_id", "ts"]
MEANS = (
    *INTERVAL_MEANS,
    "device_noise",
    "device_rssi",
    "device_snr",
    "device_frequency_1",
    "device_frequency_2",
)
MAXIMA = (RAIN_COUNTER_COLUMN, "wind_speed_max_ms")
MODULATION = "device_modulation"
USUAL_MODULATIONS = ("ASK", "FSK")
MEASURES = tuple(
    schemas.READINGS.names[schemas.READINGS.names.index("temperature_c") :]
)
UNROUNDED = ("humidity", "heat_index")
REPAIRABLE = (*enrich.MOISTURE, "wind_chill")
# Half a unit in the last stored decimal place; smaller differences do not count as changes.
REPAIR_TOLERANCE = 0.005


def battery_status() -> Column:
    """Build an aggregate that is true if any reading had a good battery, so one weak transmission is ignored."""
    return is_true(bool_or("device_battery_status"))


def dominant_modulation() -> Column:
    """Build an aggregate for the most frequent modulation, breaking ties by lowest value.

    Expects one row per modulation, with its count in ``n_readings``.
    """
    sort_key = when(col(MODULATION).isNotNull(), struct(-col("n_readings"), MODULATION))
    return F.min(sort_key)[MODULATION].alias(MODULATION)


def partial_measures() -> list[Column]:
    """Return fixed-width partial aggregates to compute per device, interval and modulation for ``merge_measures``."""
    return [
        F.count("*").alias("n_readings"),
        *(F.sum(name).alias(name) for name in MEANS),
        *(F.count(name).alias(f"n_{name}") for name in MEANS),
        *_mergeable_measures(),
    ]


def merge_measures(partial_aggregates: DataFrame) -> DataFrame:
    """Merge the results of ``partial_measures`` into unrounded base measures per device and interval."""
    return partial_aggregates.groupBy(*SUMMARY_KEY).agg(
        F.sum("n_readings").alias("n_readings"),
        *(try_divide(F.sum(name), F.sum(f"n_{name}")).alias(name) for name in MEANS),
        *_mergeable_measures(),
        dominant_modulation(),
    )


def base_measures() -> list[Column]:
    """Return the aggregates for ``n_readings`` and all base measures except modulation."""
    return [
        F.count("*").alias("n_readings"),
        *(avg(name).alias(name) for name in MEANS),
        *_mergeable_measures(),
    ]


def interval_summary(
    readings: DataFrame,
    interval: timedelta = QUARTER_HOUR,
    as_of: datetime | None = None,
) -> DataFrame:
    """Compute unrounded base measures per device and interval, with the interval end as ``ts``.

    Without ``as_of``, return a row for every epoch-aligned ``[ts - interval, ts)`` that contains a reading. With it,
    return only the interval ending at ``as_of``, inclusive of both bounds.

    Spark's built-in ``mode`` would disable codegen for the whole aggregation and triple its cost. Instead, common
    modulations are counted alongside the other measures, and only the remaining ones are aggregated separately.
    """
    if as_of is None:
        interval_end = next_tick("ts", interval)
    else:
        readings = filter_trailing_window(readings, as_of, interval)
        interval_end = instant(as_of)
    bucketed = readings.withColumn("ts", interval_end)
    modulation = col(MODULATION)

    def build_mode_key(count: Column, value: Column) -> Column:
        """Build a sort key whose minimum is the most frequent value, breaking ties by lowest value."""
        return when(count > 0, struct((-count).alias("rarity"), value.alias("value")))

    common_mode = least(
        *(
            build_mode_key(count_if(modulation == name), lit(name))
            for name in USUAL_MODULATIONS
        )
    )
    uncommon_modes = (
        bucketed.filter(~modulation.isin(*USUAL_MODULATIONS))
        .groupBy(*SUMMARY_KEY, MODULATION)
        .count()
        .groupBy(*SUMMARY_KEY)
        .agg(F.min(build_mode_key(col("count"), modulation)).alias("unusual"))
    )
    return (
        bucketed.groupBy(*SUMMARY_KEY)
        .agg(*base_measures(), common_mode.alias("usual"))
        .join(uncommon_modes, SUMMARY_KEY, "left")
        .withColumn(MODULATION, least("usual", "unusual")["value"])
        .select(*SUMMARY_KEY, "n_readings", *MEASURES)
    )


def enrich_summary(measures: DataFrame, legacy: bool = False) -> DataFrame:
    """Expand unrounded base measures to the rounded 36-column summary."""
    derived = (
        measures.transform(enrich.with_temperature_units)
        .transform(enrich.with_length_units)
        .transform(enrich.with_wind_units)
        .transform(enrich.with_beaufort)
        .transform(enrich.with_compass_point)
        .transform(enrich.with_dew_point, legacy=legacy)
        .transform(enrich.with_cloud_base, legacy=legacy)
        .transform(enrich.with_wind_chill, legacy=legacy)
        .transform(enrich.with_heat_index)
    )
    summaries = enrich.round_derived(
        derived.select(*schemas.SUMMARIES.names), keep=UNROUNDED
    )
    return summaries.withColumn("cloud_base_f", unfused("cloud_base_f"))


def summarize(
    readings: DataFrame,
    interval: timedelta = QUARTER_HOUR,
    as_of: datetime | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Aggregate and enrich readings into archive rows."""
    return enrich_summary(interval_summary(readings, interval, as_of), legacy)


def latest_revisions(archive: DataFrame) -> DataFrame:
    """Deduplicate the archive by device and timestamp, keeping the most recently written row."""
    value_cols = [name for name in archive.columns if name not in SUMMARY_KEY]
    latest = max_by(struct(*value_cols), "weatherreport_id")
    return (
        archive.groupBy(*SUMMARY_KEY)
        .agg(latest.alias("newest"))
        .select(*SUMMARY_KEY, "newest.*")
    )


def merge_summaries(archive: DataFrame, summaries: DataFrame) -> DataFrame:
    """Upsert ``summaries`` into the archive, returning one row per device and timestamp.

    ``outcome`` indicates whether a row was inserted, replaced or kept. Inserted rows have no ``weatherreport_id`` yet.
    """
    values = struct(
        *(name for name in schemas.SUMMARIES.names if name not in SUMMARY_KEY)
    )
    existing = latest_revisions(
        archive.select("weatherreport_id", *SUMMARY_KEY, values.alias("stored"))
    )
    incoming = summaries.select(*SUMMARY_KEY, values.alias("fresh"))
    outcome = (
        when(col("stored").isNull(), "inserted")
        .when(col("fresh").isNull(), "kept")
        .otherwise("replaced")
    )
    return (
        existing.join(incoming, SUMMARY_KEY, "full")
        .withColumns({"outcome": outcome, "merged": coalesce("fresh", "stored")})
        .select("weatherreport_id", *SUMMARY_KEY, "merged.*", "outcome")
    )


def repair_derived(archive: DataFrame) -> DataFrame:
    """Recompute dew point, cloud base and wind chill from the base measures, flagging modified rows as ``changed``."""
    passthrough_cols = [name for name in archive.columns if name not in REPAIRABLE]
    repaired = (
        archive.withColumn("stored", struct(*REPAIRABLE))
        .transform(enrich.with_dew_point)
        .transform(enrich.with_cloud_base)
        .transform(enrich.with_wind_chill)
        .transform(enrich.round_derived, keep=passthrough_cols)
    )

    def has_changed(col_name: str) -> Column:
        old = col(f"stored.{col_name}")
        new = col(col_name)
        return coalesce(
            F.abs(new - old) > REPAIR_TOLERANCE, old.isNull() != new.isNull()
        )

    return repaired.select(
        *archive.columns, reduce(or_, map(has_changed, REPAIRABLE)).alias("changed")
    )


def _mergeable_measures() -> list[Column]:
    """Return the aggregates that give the same result over raw readings as over their own partial results."""
    return [
        *(F.max(name).alias(name) for name in MAXIMA),
        total("rainfall_mm").alias("rainfall_mm"),
        battery_status().alias("device_battery_status"),
    ]
