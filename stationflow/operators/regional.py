"""Regional weather aggregates and comparisons between neighbouring stations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    floor,
    get,
    shiftright,
    sort_array,
)

from stationflow.functions.numeric import round_doubles
from stationflow.operators.climate import aggregate_hourly, hourly_temperature
from stationflow.operators.joins import look_up
from stationflow.operators.proximity import nearest_stations, geolocated_devices

CELLS_PER_DEGREE = 2
CELL_KEY = ["cell_lon", "cell_lat"]


def grid_cell() -> dict[str, Column]:
    """Return the south-west corner of the half-degree grid cell containing ``lon, lat``."""
    return {
        f"cell_{axis}": floor(col(axis) * CELLS_PER_DEGREE) / CELLS_PER_DEGREE
        for axis in ("lon", "lat")
    }


def regional_grid(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate hourly temperature, rain and gust per grid cell, weighting devices equally at any reporting rate."""
    device_hours = aggregate_hourly(
        readings,
        avg("temperature_c").alias("temperature_c"),
        F.sum("rainfall_mm").alias("rainfall_mm"),
        F.max("wind_speed_max_ms").alias("gust"),
    )
    return round_doubles(
        device_hours.join(
            geolocated_devices(devices).withColumns(grid_cell()), "device_id"
        )
        .groupBy(*CELL_KEY, "hour_start")
        .agg(
            F.count("*").alias("n_devices"),
            avg("temperature_c").alias("temperature_c"),
            avg("rainfall_mm").alias("rainfall_mm"),
            F.max("gust").alias("gust_max"),
        )
    )


def join_neighbour_temperatures(
    temperatures: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Join each hourly temperature to every neighbour's temperature for the same hour, as ``their_c``.

    In dense areas a few stations are neighbours of many others. Including the hour in the join key reduces that skew.
    """
    neighbour_temps = temperatures.select(
        col("device_id").alias("neighbour_id"),
        "hour_start",
        col("temperature_c").alias("their_c"),
    )
    return look_up(
        temperatures.join(neighbours, "device_id"),
        neighbour_temps,
        ["neighbour_id", "hour_start"],
    )


def neighbour_deviations(
    temperatures: DataFrame, devices: DataFrame, min_neighbours: int = 3
) -> DataFrame:
    """Compute each hourly temperature's deviation from the median of the device's five nearest neighbours."""
    sorted_temps = sort_array(collect_list("their_c"))
    count = F.count("*").cast("int")
    median = (
        get(sorted_temps, shiftright(count - 1, 1))
        + get(sorted_temps, shiftright(count, 1))
    ) / 2
    return (
        join_neighbour_temperatures(temperatures, nearest_stations(devices))
        .groupBy("device_id", "hour_start")
        .agg(
            F.min("temperature_c").alias("temperature_c"),
            count.alias("n_neighbours"),
            median.alias("neighbour_median"),
        )
        .filter(col("n_neighbours") >= min_neighbours)
        .withColumn("deviation", col("temperature_c") - col("neighbour_median"))
    )


def neighbour_temperature_check(
    readings: DataFrame, devices: DataFrame, tolerance_c: float = 3.0
) -> DataFrame:
    """Flag hours in which a device deviates from its neighbours, to detect badly sited or faulty thermometers."""
    deviations = round_doubles(
        neighbour_deviations(hourly_temperature(readings), devices)
    )
    return deviations.withColumn("suspect", F.abs("deviation") > tolerance_c)
