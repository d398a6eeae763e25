"""Test that sketch estimates stay within their error bounds, even for groups far larger than the sketch size."""

import numpy as np
import pytest
from pyspark.sql.functions import count, count_distinct, expr

from stationflow.operators import sketches
from stationflow.sources.inputs import read_table
from tests.support import assert_same_rows, at, column, packets, collect_records


def assert_near_rank(row: dict, values: np.ndarray, percentiles) -> None:
    values = np.sort(values)
    for percentile in percentiles:
        left, right = (
            np.searchsorted(values, row[f"p{percentile:02}"], side)
            for side in ("left", "right")
        )
        tolerance = 0.001 * len(values) + 1
        assert left < right, "an estimate is a value that occurs"
        assert (
            left + 1 - tolerance <= percentile / 100 * len(values) <= right + tolerance
        )


@pytest.fixture(scope="module")
def crowd(spark):
    return spark.range(300_000, numPartitions=24).selectExpr(
        "if(id % 3 = 0, 0, id % 7) AS receiver_id",
        "timestamp_seconds(id % 7200) AS received_at",
        "if(id % 50 = 0, NULL, timestamp_micros(id % 7200 * 1000000 - hash(id))) AS ts",
        "'M' AS model",
        "string(pmod(hash(id), 120000)) AS model_id",
    )


def test_weather_percentiles(spark, data_root):
    readings_df = read_table(spark, str(data_root / "sf0.01"), "readings")
    pdf = readings_df.toArrow().to_pandas()
    actual = collect_records(sketches.weather_percentiles(readings_df.repartition(16)))
    measures = ["temperature_c", "humidity", "wind_speed_max_ms"]
    assert len(actual) == (
        pdf.groupby("device_id")[measures].count() > 0
    ).sum().sum() + len(measures)
    for row in actual:
        group = (
            pdf if row["device_id"] is None else pdf[pdf.device_id == row["device_id"]]
        )
        values = group[row["measure"]].dropna()
        assert row["n_values"] == len(values)
        assert_near_rank(row, values, (5, 50, 95, 99))


def test_arrival_delay_percentiles(crowd):
    pdf = crowd.toArrow().to_pandas().dropna()
    pdf["delay"] = (pdf.received_at - pdf.ts).to_numpy().astype(
        "timedelta64[us]"
    ).astype(int) / 1e6
    actual = collect_records(sketches.arrival_delay_percentiles(crowd))
    assert len(actual) == 8
    for row in actual:
        delays = (
            pdf.delay
            if row["receiver_id"] is None
            else pdf.delay[pdf.receiver_id == row["receiver_id"]]
        )
        assert (row["n_packets"], row["n_late"], row["n_ahead"]) == (
            len(delays),
            sum(delays > 600),
            sum(delays < 0),
        )
        assert_near_rank(row, delays, (50, 95, 99))


def test_distinct_transmitters(crowd):
    exact_df = (
        crowd.withColumn(
            "hour_start",
            expr("timestamp_seconds(unix_seconds(received_at) div 3600 * 3600)"),
        )
        .cube("receiver_id", "hour_start")
        .agg(
            count("*").alias("n_packets"),
            count_distinct("model_id").alias("transmitters"),
        )
    )
    approx_df = sketches.distinct_transmitters(crowd)
    for row, expected in zip(
        *(
            collect_records(df, "receiver_id", "hour_start")
            for df in (approx_df, exact_df)
        ),
        strict=True,
    ):
        grain = "_".join(
            name
            for name, key in (("receiver", "receiver_id"), ("hour", "hour_start"))
            if row[key] is not None
        )
        assert row == expected | {
            "grain": grain or "fleet",
            "transmitters": pytest.approx(expected["transmitters"], rel=0.05),
        }
    with_duplicates_df = sketches.distinct_transmitters(
        crowd.union(crowd).repartition(5)
    )
    assert_same_rows(with_duplicates_df.drop("n_packets"), approx_df.drop("n_packets"))


def test_distinct_transmitters_uses_exact_model_and_id_as_key(spark):
    pairs = [("ab", "c"), ("a", "bc"), ("", ""), ("a", "bc "), (None, "x"), ("a", "bc")]
    packets_df = packets(
        spark,
        [
            {"ts": at(), "model": model, "model_id": model_id}
            for model, model_id in pairs
        ],
    )
    assert column(sketches.distinct_transmitters(packets_df), "transmitters") == [4] * 4
