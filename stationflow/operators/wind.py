"""Wind statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    col,
    cos,
    count,
    degrees,
    hypot,
    least,
    pmod,
    radians,
    sin,
    when,
)

from stationflow.functions import meteo
from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import next_tick

# A mean wind vector with a magnitude below this, in m/s, has no meaningful direction.
_NET_WIND_EPSILON = 1e-6


def wind_rose(readings: DataFrame) -> DataFrame:
    """Compute each device's wind frequency distribution by compass point and Beaufort force."""
    speed = col("wind_speed_avg_ms")
    direction = col("wind_direction_degrees")
    wind_bins = (
        readings.filter(speed.isNotNull() & direction.isNotNull())
        .groupBy(
            "device_id",
            meteo.compass_point(direction).alias("compass_point"),
            meteo.beaufort(speed).alias("beaufort"),
        )
        .agg(count("*").alias("n_readings"), avg(speed).alias("mean_speed"))
    )
    # Window partitions stay small: at most 16 compass points times 13 Beaufort forces per device.
    share = col("n_readings") / F.sum("n_readings").over(
        Window.partitionBy("device_id")
    )
    return round_doubles(wind_bins).select(
        "device_id",
        "compass_point",
        "beaufort",
        "n_readings",
        share.alias("share"),
        "mean_speed",
    )


def vector_wind(readings: DataFrame) -> DataFrame:
    """Compute the vector mean wind per quarter-hour and the angular error of the arithmetic mean direction.

    Archives and network reports use the arithmetic mean, which averages 350 and 10 degrees to 180 degrees.
    """
    speed = col("wind_speed_avg_ms")
    direction = col("wind_direction_degrees")
    east = avg(speed * sin(radians(direction)))
    north = avg(speed * cos(radians(direction)))
    magnitude = hypot(east, north)
    angle_diff = pmod(col("vector_direction") - col("arithmetic_direction"), 360)
    return (
        readings.filter((speed > 0) & direction.isNotNull())
        .withColumn("ts", next_tick("ts"))
        .groupBy("device_id", "ts")
        .agg(
            count("*").alias("n_readings"),
            magnitude.alias("vector_speed"),
            when(
                magnitude >= _NET_WIND_EPSILON, pmod(degrees(atan2(east, north)), 360)
            ).alias("vector_direction"),
            avg(direction).alias("arithmetic_direction"),
        )
        .withColumn("direction_error", least(angle_diff, 360 - angle_diff))
        .transform(round_doubles)
        .withColumn("vector_direction", col("vector_direction") % 360)
    )
