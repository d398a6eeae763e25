"""Short-range forecasts, trained on fleet-wide history before a cutoff and applied to the hours after it."""

import math
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    cos,
    count,
    count_if,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    stddev_pop,
    unix_micros,
    when,
    zeroifnull,
)

from stationflow.functions.numeric import is_true, round_doubles, rounded
from stationflow.functions.times import HOUR, QUARTER_HOUR, instant, shift_time, whole
from stationflow.operators.climate import aggregate_hourly, hourly_temperature
from stationflow.operators.proximity import geolocated_devices
from stationflow.sources.workspace import materialize

# Larger temperature changes indicate a sensor fault and are clipped so they cannot dominate the fit.
MAX_CHANGE_C = 6.0
RIDGE_PENALTY = 0.05
# Pseudo-count, in hours, used to smooth a group's rate towards that of a broader group.
PRIOR_WEIGHT = 20


def temperature_forecast(
    readings: DataFrame, devices: DataFrame, cutoff: datetime, hours_ahead: int = 3
) -> DataFrame:
    """Return the forecast and actual temperature ``hours_ahead`` later for each device-hour from ``cutoff`` onwards.

    A ridge regression predicts the temperature change. For geolocated devices, solar position explains most of it. For
    other devices, the phase of the daily cycle is inferred from their last 24 hours of readings.
    """
    current = col("current_c")
    features = _temperature_features(current, hours_ahead)
    hourly = materialize(
        _with_hour_index(
            round_doubles(hourly_temperature(readings)).withColumnRenamed(
                "temperature_c", "current_c"
            )
        )
        .join(
            geolocated_devices(devices).select("device_id", "lon"), "device_id", "left"
        )
        .withColumns({"actual_c": _at(current, hours_ahead), **features}),
        "forecast-features",
    )
    training_data = _select_training_hours(cutoff, hourly, "actual_c", hours_ahead)
    change = _fit_linear(
        training_data.withColumn("label", _clip_change(col("actual_c") - current)),
        list(features),
    )
    return (
        hourly.filter(col("hour_start") >= instant(cutoff))
        .withColumn("forecast_c", current + change)
        .select(
            "device_id",
            "hour_start",
            "current_c",
            "actual_c",
            rounded("forecast_c").alias("forecast_c"),
        )
    )


def rain_nowcast(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the next-hour rain probability and actual outcome for each device-hour from ``cutoff`` onwards.

    Hours are grouped by whether it rained, the last quarter-hour with rain, and whether it rained in the previous hour.
    The probability is the group's next-hour rain frequency before the cutoff. Estimates for sparse groups are smoothed
    towards the overall rate for wet or dry hours.
    """
    wet_now = col("wet_now")
    wet_next = col("wet_next")
    quarter = pmod(whole(unix_micros("ts"), QUARTER_HOUR), 4) + 1
    last_wet_quarter = F.max(when(col("rainfall_mm") > 0, quarter).otherwise(0))
    hourly = materialize(
        _with_hour_index(
            aggregate_hourly(readings, last_wet_quarter.alias("last_wet_quarter"))
        )
        .withColumn("wet_now", col("last_wet_quarter") > 0)
        .withColumns(
            {"wet_before": is_true(_at(wet_now, -1)), "wet_next": _at(wet_now, 1)}
        ),
        "nowcast-features",
    )
    training_data = _select_training_hours(cutoff, hourly, "wet_next", 1)
    # Without training data, fall back to a persistence prior: current conditions are likely to continue.
    persistence_prior = when(wet_now, 0.6).otherwise(0.1)
    nowcast = hourly.filter(col("hour_start") >= instant(cutoff)).withColumn(
        "probability", persistence_prior
    )
    prior_count = PRIOR_WEIGHT * col("probability")
    for group_keys in (["wet_now"], ["last_wet_quarter", "wet_before"]):
        # At most ten rows, so safe to broadcast.
        counts = training_data.groupBy(*group_keys).agg(
            count("*").alias("hours"), count_if(wet_next).alias("followed")
        )
        nowcast = (
            nowcast.join(broadcast(counts), group_keys, "left")
            .withColumn(
                "probability",
                (zeroifnull("followed") + prior_count)
                / (zeroifnull("hours") + PRIOR_WEIGHT),
            )
            .drop("hours", "followed")
        )
    return nowcast.select(
        "device_id", "hour_start", "wet_now", "wet_next", "probability"
    )


def _select_training_hours(
    cutoff: datetime, hourly: DataFrame, label_col: str, hours_ahead: int
) -> DataFrame:
    """Return rows whose ``label_col`` is non-null and was observed in an hour that ended by ``cutoff``."""
    label_end_time = shift_time("hour_start", (hours_ahead + 1) * HOUR)
    return hourly.filter(
        col(label_col).isNotNull() & (label_end_time <= instant(cutoff))
    )


def _with_hour_index(hourly: DataFrame) -> DataFrame:
    return hourly.withColumn("hour", whole(unix_micros("hour_start"), HOUR))


def _hour_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("device_id").orderBy("hour").rangeBetween(start, end)


def _at(value: Column, offset: int) -> Column:
    """Return the device's ``value`` at ``offset`` clock hours from the current row, or null if that hour is missing."""
    return F.max(value).over(_hour_range_window(offset, offset))


def _clip_change(change: Column) -> Column:
    return least(
        greatest(coalesce(change, lit(0.0)), lit(-MAX_CHANGE_C)), lit(MAX_CHANGE_C)
    )


def _temperature_features(current: Column, hours_ahead: int) -> dict[str, Column]:
    """Build features from the current and earlier hours only, to avoid leakage. Missing values default to 0."""
    if not 1 <= hours_ahead <= 12:
        raise ValueError("hours_ahead must be from 1 to 12")
    lag_features = {
        "trend": current - _at(current, -1),
        "slow_trend": current - _at(current, -3),
        "half_day_anomaly": current - avg(current).over(_hour_range_window(-11, 0)),
        "day_anomaly": current - avg(current).over(_hour_range_window(-23, 0)),
        "half_day_ago": _at(current, hours_ahead - 12) - _at(current, -12),
        "yesterday": _at(current, hours_ahead - 24) - _at(current, -24),
    }
    features = {}
    for name, change in lag_features.items():
        features[name] = _clip_change(change)
        features[f"unplaced_{name}"] = _clip_change(change) * col("lon").isNull().cast(
            "double"
        )
    solar_angle = pmod("hour", 24) * (math.tau / 24) + radians("lon")
    for harmonic in (1, 2):
        features[f"sun_sin_{harmonic}"] = coalesce(
            sin(harmonic * solar_angle), lit(0.0)
        )
        features[f"sun_cos_{harmonic}"] = coalesce(
            cos(harmonic * solar_angle), lit(0.0)
        )
    return features


def _fit_linear(training_data: DataFrame, feature_cols: list[str]) -> Column:
    """Fit a single-pass ridge regression on ``label`` and return the prediction as a column expression.

    The prediction is 0 if there is no training data, or if the label or all features are constant.
    """
    stddevs = training_data.agg(
        *(stddev_pop(name).alias(name) for name in ("label", *feature_cols))
    ).first()
    # Constant features (e.g. solar terms when no device is geolocated) would make the normal equations singular.
    feature_cols = [name for name in feature_cols if stddevs[name]]
    if not (feature_cols and stddevs["label"]):
        return lit(0.0)
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        training_data
    )
    ridge = LinearRegression(
        solver="normal",
        regParam=RIDGE_PENALTY,
        fitIntercept=False,
        standardization=False,
    )
    return sum(
        float(weight) * col(name)
        for name, weight in zip(feature_cols, ridge.fit(assembled).coefficients)
    )
