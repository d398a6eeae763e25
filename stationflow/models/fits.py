"""Per-device models fitted from aggregates, so a device's readings are never collected in a single task."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    covar_pop,
    exp,
    greatest,
    least,
    lit,
    ln,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from stationflow.functions.numeric import round_doubles
from stationflow.operators.joins import look_up
from stationflow.sources.workspace import materialize

MIN_READINGS = 30
NOMINAL_MHZ = 868
NOMINAL_TEMPERATURE_C = 15
# Halley's method converges cubically, so a relative step this small leaves an error of about 1e-12.
_CONVERGENCE_TOLERANCE = 1e-4
_FIT_STATE_COLUMNS = ("device_id", "n_readings", "top", "shape_k", "k_min", "k_max")


def frequency_drift_fit(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Fit a least-squares line per transmitter of frequency offset (kHz) against temperature centred on 15 °C."""
    x = col("temperature_c") - NOMINAL_TEMPERATURE_C
    y = (col("device_frequency_1") - NOMINAL_MHZ) * 1000
    slope = try_divide(covar_pop(x, y), var_pop(x))
    return round_doubles(
        readings.filter(x.isNotNull() & y.isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_readings"),
            (avg(y) - slope * avg(x)).alias("offset_khz"),
            slope.alias("khz_per_degree"),
            sqrt(greatest(var_pop(y) - slope * covar_pop(x, y), lit(0.0))).alias(
                "residual_khz"
            ),
            (F.min("temperature_c") < F.max("temperature_c")).alias("varies"),
        )
        .filter((col("n_readings") >= min_readings) & col("varies"))
        .drop("varies")
    )


def wind_weibull_fit(
    readings: DataFrame, min_readings: int = MIN_READINGS
) -> DataFrame:
    """Fit a Weibull distribution to each device's positive wind speeds by maximum likelihood.

    Readings are aggregated once into a histogram. The likelihood equation is then solved for all devices in parallel,
    with one aggregation per iteration. Converged devices are excluded from later iterations.
    """
    speed = col("wind_speed_avg_ms")
    count = col("copies")
    log_speed = col("log_speed")
    histogram = readings.filter(speed > 0).groupBy(
        "device_id", ln(speed).alias("log_speed")
    )
    histogram = materialize(histogram.agg(F.count("*").alias("copies")), "speeds")

    mean = F.sum(count * log_speed) / F.sum(count)
    max_log_speed = F.max(log_speed)
    variance = F.sum(count * log_speed * log_speed) / F.sum(count) - mean * mean
    active_fits = (
        histogram.groupBy("device_id")
        .agg(
            F.sum(count).alias("n_readings"),
            F.count("*").alias("n_speeds"),
            max_log_speed.alias("top"),
            # Matching the variance of the log speeds gives a good initial shape estimate.
            (math.pi / sqrt(6 * greatest(variance, lit(1e-12)))).alias("shape_k"),
        )
        .filter((col("n_readings") >= min_readings) & (col("n_speeds") >= 2))
        .withColumns({"k_min": lit(0.0), "k_max": lit(math.inf)})
    )
    converged_fits = []
    while True:
        updated_fits = materialize(_weibull_step(histogram, active_fits), "weibull")
        converged_fits.append(
            updated_fits.filter("converged").select(
                "device_id", "n_readings", "shape_k", "scale_ms"
            )
        )
        active_fits = updated_fits.filter(~col("converged"))
        if active_fits.isEmpty():
            return reduce(DataFrame.union, converged_fits)


def _weibull_step(histogram: DataFrame, active_fits: DataFrame) -> DataFrame:
    """Run one step of Halley's method, falling back to bisection if it leaves the bracket ``(k_min, k_max)``.

    Let x = ln(speed / max speed), so that exp(kx) never exceeds 1. The likelihood equation is
    ``weighted_mean(x) - 1/k = mean(x)``, with weights exp(kx). The left-hand side increases with k, and its derivatives
    come from the weighted variance and third moment.
    """
    k = col("shape_k")
    x = col("log_speed") - col("top")
    count = col("copies")
    weight = count * exp(k * x)
    moments = (
        look_up(histogram, active_fits, "device_id")
        .groupBy(*_FIT_STATE_COLUMNS)
        .agg(
            (F.sum(count * x) / F.sum(count)).alias("plain_mean"),
            (F.sum(weight) / F.sum(count)).alias("mean_weight"),
            *(
                (F.sum(weight * x**power) / F.sum(weight)).alias(f"m{power}")
                for power in (1, 2, 3)
            ),
        )
    )
    m1, m2, m3, unweighted_mean, k_min, k_max = map(
        col, ("m1", "m2", "m3", "plain_mean", "k_min", "k_max")
    )
    residual = m1 - 1 / k - unweighted_mean
    variance = m2 - m1 * m1
    slope = variance + 1 / k**2
    curvature = m3 - 3 * m1 * m2 + 2 * m1**3 - 2 / k**3
    step_columns = {
        "halley": k
        - residual / greatest(slope - residual * curvature / (2 * slope), slope / 2),
        "k_min": greatest(when(residual < 0, k), k_min, -1 / unweighted_mean),
        "k_max": when(residual > 0, k).otherwise(k_max),
    }
    halley_k = col("halley")
    next_k = col("next_k")
    converged = (F.abs(halley_k - k) <= _CONVERGENCE_TOLERANCE * k) | (
        k_max - k_min <= 1e-12 * k
    )
    bisection_k = least(sqrt(k_min * k_max), 2 * k_min)
    selected_k = when(
        converged | ((halley_k > k_min) & (halley_k < k_max)), halley_k
    ).otherwise(bisection_k)
    # Taylor-expand the log mean weight over the final small step, avoiding an extra pass to compute the scale.
    log_mean_weight = (
        ln("mean_weight") + (next_k - k) * m1 + (next_k - k) ** 2 * variance / 2
    )
    return (
        moments.withColumns(step_columns)
        .withColumns({"converged": converged, "next_k": selected_k})
        .withColumns(
            {"shape_k": next_k, "scale_ms": exp(col("top") + log_mean_weight / next_k)}
        )
        .select(*_FIT_STATE_COLUMNS, "scale_ms", "converged")
    )
