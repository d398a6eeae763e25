"""Approximate percentiles and distinct counts from mergeable sketches, using fixed memory per group of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    get,
    grouping_id,
    length,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from stationflow.functions.times import (
    HOUR,
    SECOND,
    elapsed_micros,
    floor_time,
    to_micros,
)

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2500
# Distinct counts are exact up to 2**14, with a standard error of 0.8 percent above that.
SKETCH_BITS = 14
LATE_AFTER_SECONDS = 600


def weather_percentiles(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_c", "humidity", "wind_speed_max_ms"),
) -> DataFrame:
    """Estimate the 5th, 50th, 95th and 99th percentiles of each measure, per device and fleet-wide (null id)."""
    percentiles = (5, 50, 95, 99)
    sketches = [
        struct(
            count(name).alias("n_values"),
            _percentiles(name, percentiles).alias("estimates"),
        ).alias(name)
        for name in measures
    ]
    return (
        _aggregate_by_key_and_overall(readings, "device_id", sketches)
        .unpivot("device_id", list(measures), "measure", "sketch")
        .select(
            "measure",
            "device_id",
            "sketch.n_values",
            *_unpack_percentiles("sketch.estimates", percentiles),
        )
        .filter(col("n_values") > 0)
    )


def arrival_delay_percentiles(packets: DataFrame) -> DataFrame:
    """Estimate percentiles of the event-to-arrival delay in seconds, per receiver and fleet-wide (null id)."""
    percentiles = (50, 95, 99)
    delay = col("delay")
    delays = packets.filter(col("ts").isNotNull()).withColumn(
        "delay", elapsed_micros("ts", "received_at") / to_micros(SECOND)
    )
    aggregates = [
        count("*").alias("n_packets"),
        count_if(delay > LATE_AFTER_SECONDS).alias("n_late"),
        count_if(delay < 0).alias("n_ahead"),
        _percentiles("delay", percentiles).alias("estimates"),
    ]
    return (
        _aggregate_by_key_and_overall(delays, "receiver_id", aggregates)
        .filter(col("n_packets") > 0)
        .select(
            "receiver_id",
            "n_packets",
            "n_late",
            "n_ahead",
            *_unpack_percentiles("estimates", percentiles),
        )
    )


def distinct_transmitters(packets: DataFrame) -> DataFrame:
    """Estimate distinct transmitter counts per receiver and hour, per receiver, per hour, and overall.

    Sketches are built once at the finest grain and merged for the coarser grains. A theta sketch depends only on the
    set of input values, so row order and duplicates do not affect it.
    """
    # The length prefix prevents key collisions such as ("ab", "c") and ("a", "bc").
    transmitter_key = concat(
        length("model").cast("string"), lit(":"), "model", "model_id"
    )
    grains = lit(["receiver_hour", "receiver", "hour", "fleet"])
    return (
        packets.filter(col("model").isNotNull() & col("model_id").isNotNull())
        .groupBy("receiver_id", floor_time("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n"),
            theta_sketch_agg(transmitter_key, SKETCH_BITS).alias("sketch"),
        )
        .cube("receiver_id", "hour_start")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            F.sum("n").alias("n_packets"),
            theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS)).alias(
                "transmitters"
            ),
        )
        .select("grain", "receiver_id", "hour_start", "n_packets", "transmitters")
    )


def _aggregate_by_key_and_overall(
    df: DataFrame, key: str, aggregates: Sequence[Column]
) -> DataFrame:
    """Union the per-key aggregates with the overall aggregate.

    This avoids ``rollup``, which would double the rows and then sort them all, even for the overall sketch.
    """
    return (
        df.groupBy(key)
        .agg(*aggregates)
        .unionByName(df.agg(*aggregates), allowMissingColumns=True)
    )


def _percentiles(col_name: str, percentiles: Sequence[int]) -> Column:
    return percentile_approx(
        col_name, [percentile / 100 for percentile in percentiles], PERCENTILE_ACCURACY
    )


def _unpack_percentiles(estimates_col: str, percentiles: Sequence[int]) -> list[Column]:
    return [
        get(estimates_col, index).alias(f"p{percentile:02}")
        for index, percentile in enumerate(percentiles)
    ]
