"""Estimate temperature sensor bias from nearby stations, even when they report in different hours.

The model is ``observation = cell-hour level + device bias``, fitted by alternating means. Grid cells are independent,
so a typical cell is fitted in a single task, which costs one shuffle instead of four per iteration. Cells too large
for one task fall back to a join-based implementation of the same iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, stddev_pop

from stationflow.functions.numeric import round_doubles
from stationflow.operators.climate import hourly_temperature
from stationflow.operators.joins import look_up
from stationflow.operators.proximity import geolocated_devices
from stationflow.operators.regional import CELL_KEY, grid_cell
from stationflow.sources.workspace import materialize

MAX_OBSERVATIONS_PER_TASK = 250_000
_CELL_HOUR_KEY = [*CELL_KEY, "hour_start"]


def temperature_bias_calibration(
    readings: DataFrame,
    devices: DataFrame,
    iterations: int = 10,
    max_per_task: int = MAX_OBSERVATIONS_PER_TASK,
) -> DataFrame:
    """Estimate each device's ``bias_c`` and ``residual_c`` from hours when another device in its cell also reported."""
    device_cells = (
        geolocated_devices(devices)
        .withColumns(grid_cell())
        .select("device_id", *CELL_KEY)
    )
    hourly = materialize(
        hourly_temperature(readings).join(device_cells, "device_id"), "device-hours"
    )
    shared_hours = hourly.groupBy(*_CELL_HOUR_KEY).count().filter(col("count") >= 2)
    size_flags = shared_hours.groupBy(*CELL_KEY).agg(
        (F.sum("count") > max_per_task).alias("crowded")
    )
    observations = look_up(
        hourly, look_up(shared_hours, size_flags, CELL_KEY), _CELL_HOUR_KEY
    )

    estimates = (
        observations.filter(~col("crowded"))
        .select(*_CELL_HOUR_KEY, "device_id", "temperature_c")
        .groupBy(*CELL_KEY)
        .applyInArrow(
            lambda cell: _fit_in_task(cell, iterations),
            "device_id long, n_hours long, bias_c double, residual_c double",
        )
    )
    if not size_flags.filter("crowded").isEmpty():
        estimates = estimates.unionByName(
            _fit_with_joins(
                materialize(observations.filter("crowded"), "crowded"), iterations
            )
        )
    return round_doubles(estimates)


def _fit_in_task(cell: pa.Table, iterations: int) -> pa.Table:
    observed = cell["temperature_c"].to_numpy()
    _, hour_idx, hour_counts = np.unique(
        cell["hour_start"].to_numpy(), return_inverse=True, return_counts=True
    )
    ids, device_idx, device_counts = np.unique(
        cell["device_id"].to_numpy(), return_inverse=True, return_counts=True
    )
    bias = np.zeros(len(ids))
    for _ in range(iterations):
        deviations = (
            observed
            - (np.bincount(hour_idx, observed - bias[device_idx]) / hour_counts)[
                hour_idx
            ]
        )
        bias = np.bincount(device_idx, deviations) / device_counts
    residual = np.sqrt(
        np.bincount(device_idx, (deviations - bias[device_idx]) ** 2) / device_counts
    )
    return pa.table(
        {
            "device_id": ids,
            "n_hours": device_counts,
            "bias_c": bias,
            "residual_c": residual,
        }
    )


def _fit_with_joins(observations: DataFrame, iterations: int) -> DataFrame:
    observed = col("temperature_c")
    with_bias = observations.withColumn("bias_c", lit(0.0))
    for _ in range(iterations):
        levels = with_bias.groupBy(*_CELL_HOUR_KEY).agg(
            avg(observed - col("bias_c")).alias("level")
        )
        estimates = materialize(
            look_up(observations, levels, _CELL_HOUR_KEY)
            .groupBy("device_id")
            .agg(
                count("*").alias("n_hours"),
                avg(observed - col("level")).alias("bias_c"),
                stddev_pop(observed - col("level")).alias("residual_c"),
            ),
            "biases",
        )
        with_bias = observations.join(estimates, "device_id")
    return estimates
