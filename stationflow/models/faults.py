"""Rank station-days by multivariate anomaly score to identify stations that need maintenance."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    stddev,
    when,
    zeroifnull,
    zip_with,
)

from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import utc_date
from stationflow.operators import ordered
from stationflow.operators.climate import aggregate_hourly
from stationflow.operators.health import is_out_of_range
from stationflow.operators.horizons import INTERVAL_MEANS
from stationflow.operators.regional import neighbour_deviations
from stationflow.sources.workspace import materialize

# Station-day features, each mapped to the smallest difference that matters for maintenance. Most are exactly 0 for a
# healthy station, so without this floor on the standard deviation any nonzero value would get an infinite score.
SYMPTOMS = {
    "neighbour_offset_c": 0.5,
    "temperature_jump_c": 2.0,
    "stuck_share": 0.05,
    "out_of_range_share": 0.03,
    "missing_share": 0.05,
    "low_battery_share": 0.2,
    "mean_snr": 1.0,
    "mean_rssi": 1.0,
    "frequency_spread_khz": 5.0,
}
# Days are excluded from the baseline fit if any symptom's absolute robust z-score exceeds this threshold.
INLIER_THRESHOLD = 4.0
_IQR_PER_DEVIATION = 1.349


def sensor_fault_scores(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each station-day with its symptoms, ``fault_score``, ``main_symptom`` and ``ranking`` within the day.

    The score is the Mahalanobis distance from the fleet baseline, so it accounts for correlated features. For example,
    a weak signal is normal with a correspondingly low signal-to-noise ratio, but anomalous with an inconsistent one.
    """
    daily = materialize(station_days(readings, devices), "station-days")
    baseline_means, precision = _fit_baseline(daily)
    # Treat a missing symptom as zero deviation from the baseline.
    offsets = array(
        *(
            zeroifnull(col(name) - float(mean))
            for name, mean in zip(SYMPTOMS, baseline_means)
        )
    )
    # Each symptom's contribution to the squared distance.
    contributions = zip_with(
        "offsets",
        lit(precision.tolist()),
        lambda offset, precision_row: offset
        * _array_sum(zip_with(precision_row, "offsets", lambda a, b: a * b)),
    )
    main_symptom = element_at(
        lit(list(SYMPTOMS)), array_position("shares", array_max("shares")).cast("int")
    )
    scored = materialize(
        daily.withColumn("offsets", offsets)
        .withColumn("shares", contributions)
        .select(
            *daily.columns,
            sqrt(F.abs(_array_sum(col("shares")))).alias("fault_score"),
            main_symptom.alias("main_symptom"),
        )
        .transform(round_doubles)
        .withColumn("worst_first", -col("fault_score")),
        "scores",
    )
    return ordered.scan(
        scored, ["obs_date"], ["worst_first", "device_id"], ranking=ordered.row_number()
    ).select(
        "obs_date",
        "ranking",
        "device_id",
        "fault_score",
        "main_symptom",
        "n_readings",
        *SYMPTOMS,
    )


def station_days(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Compute the symptom features per device and UTC day from hourly aggregates."""
    temperature = col("temperature_c")
    null_fraction = sum(
        col(name).isNull().cast("double") for name in INTERVAL_MEANS
    ) / len(INTERVAL_MEANS)
    hourly_metrics = {
        "stuck_share": when(
            count(temperature) >= 5,
            (F.min(temperature) == F.max(temperature)).cast("double"),
        ),
        "out_of_range_share": avg(is_out_of_range().cast("double")),
        "missing_share": avg(null_fraction),
        "low_battery_share": avg((~col("device_battery_status")).cast("double")),
        "mean_snr": avg("device_snr"),
        "mean_rssi": avg("device_rssi"),
        "frequency_spread_khz": stddev("device_frequency_1") * 1000,
    }
    hourly = aggregate_hourly(
        readings,
        count("*").alias("n"),
        avg(temperature).alias("temperature_c"),
        (F.max(temperature) - F.min(temperature)).alias("jump"),
        *(metric.alias(name) for name, metric in hourly_metrics.items()),
    )
    hourly = materialize(hourly, "station-hours")
    deviations = neighbour_deviations(hourly.filter(temperature.isNotNull()), devices)
    return (
        hourly.join(deviations, ["device_id", "hour_start"], "left")
        .groupBy("device_id", utc_date("hour_start").alias("obs_date"))
        .agg(
            F.sum("n").alias("n_readings"),
            avg("deviation").alias("neighbour_offset_c"),
            F.max("jump").alias("temperature_jump_c"),
            *(avg(name).alias(name) for name in hourly_metrics),
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _fit_baseline(daily: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the symptoms' mean and inverse covariance from inliers only, so faults do not skew the baseline."""
    min_stddev = np.array(list(SYMPTOMS.values()))
    quartiles = daily.agg(
        *(percentile_approx(name, [0.25, 0.5, 0.75]) for name in SYMPTOMS)
    ).first()
    q1, median, q3 = np.array([values or [0.0] * 3 for values in quartiles]).T
    robust_stddev = np.maximum((q3 - q1) / _IQR_PER_DEVIATION, min_stddev)

    scaled = daily.select(
        *(
            coalesce((col(name) - float(centre)) / float(scale), lit(0.0)).alias(name)
            for name, centre, scale in zip(SYMPTOMS, median, robust_stddev)
        )
    )
    inliers = scaled.filter(greatest(*map(F.abs, SYMPTOMS)) <= INLIER_THRESHOLD)
    mean_products = (array(*(avg(col(a) * col(b)) for b in SYMPTOMS)) for a in SYMPTOMS)
    moments = inliers.agg(array(*map(avg, SYMPTOMS)), array(*mean_products)).first()
    mean, second_moment = (
        np.nan_to_num(np.array(moment, dtype=float)) for moment in moments
    )
    covariance = (second_moment - np.outer(mean, mean)) * np.outer(
        robust_stddev, robust_stddev
    )
    return median + mean * robust_stddev, np.linalg.inv(
        covariance + np.diag(min_stddev**2)
    )
