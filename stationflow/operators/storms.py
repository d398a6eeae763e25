"""Storm analysis: per-station rain events, peak intensities and multi-station rain systems."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    struct,
    unix_micros,
)

from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import (
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_time,
    to_micros,
    shift_time,
    whole,
)
from stationflow.operators.climate import aggregate_hourly
from stationflow.operators.horizons import trailing_rain
from stationflow.operators.proximity import (
    NEIGHBOUR_RADIUS_M,
    geolocated_devices,
    with_proximity_component,
)
from stationflow.sources.workspace import materialize


def wet(readings: DataFrame) -> DataFrame:
    return readings.filter(col("rainfall_mm") > 0)


def rain_events(readings: DataFrame, gap: timedelta = HOUR) -> DataFrame:
    """Sessionize each device's wet readings into rain events, starting a new event after ``gap`` or more without rain.

    Readings within a time bucket of length ``gap`` always share an event, so buckets are sessionized instead of rows.
    """
    buckets = (
        wet(readings)
        .groupBy("device_id", floor_time("ts", gap))
        .agg(
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
            count("*").alias("n"),
            F.sum("rainfall_mm").alias("rain"),
            F.max("rainfall_mm").alias("step"),
        )
    )
    device_window = Window.partitionBy("device_id").orderBy("first")
    return round_doubles(
        buckets.withColumn(
            "after_pause",
            elapsed_micros(lag("last").over(device_window), "first") >= to_micros(gap),
        )
        .withColumn("event", count_if("after_pause").over(device_window))
        .groupBy("device_id", "event")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("n").alias("n_wet"),
            F.sum("rain").alias("total_mm"),
            F.max("step").alias("largest_step_mm"),
        )
        .drop("event")
    )


def peak_rain_intensity(
    readings: DataFrame, span_minutes: Sequence[int] = (15, 60, 360, 1440)
) -> DataFrame:
    """Find each device's maximum rainfall over a sliding window of each length in ``span_minutes``.

    A trailing sum only increases at a wet reading, so the earliest peak falls on one and dry readings can be skipped.
    """
    spans = {f"rain_{minutes}": minutes * MINUTE for minutes in span_minutes}
    span_totals = (
        struct(lit(span // MINUTE).alias("span_minutes"), col(name).alias("mm"))
        for name, span in spans.items()
    )
    return (
        trailing_rain(wet(readings), spans)
        .select("device_id", "ts", inline(array(*span_totals)))
        .filter(col("mm") > 0)
        .groupBy("device_id", "span_minutes")
        .agg(
            F.max("mm").alias("peak_mm"),
            min_by("ts", struct(-col("mm"), "ts")).alias("peak_at"),
        )
        .withColumn("mm_per_hour", col("peak_mm") * 60 / col("span_minutes"))
    )


def rain_systems(
    readings: DataFrame, devices: DataFrame, radius_m: int = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Cluster wet device-hours into rain systems using connected components.

    Two device-hours are connected if their hours are equal or consecutive and their devices are within ``radius_m``.
    """
    wet_hours = materialize(
        aggregate_hourly(wet(readings), F.sum("rainfall_mm").alias("rain"))
        .join(geolocated_devices(devices).select("device_id", "point"), "device_id")
        .withColumn("step", whole(unix_micros("hour_start"), HOUR)),
        "wet-hours",
    )
    return round_doubles(
        with_proximity_component(wet_hours, radius_m)
        .groupBy("component")
        .agg(
            F.min("hour_start").alias("started_at"),
            min_by("device_id", struct("hour_start", "device_id")).alias(
                "first_device_id"
            ),
            shift_time(F.max("hour_start"), HOUR).alias("ended_at"),
            count_distinct("device_id").alias("n_devices"),
            count("*").alias("n_wet_hours"),
            F.max("rain").alias("peak_hour_mm"),
        )
        .drop("component")
    )
