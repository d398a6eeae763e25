"""Test formulas, rounding, calendar arithmetic and wire encodings against values computed without Spark."""

import math
import random
from datetime import UTC, datetime
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import col

from stationflow import schemas
from stationflow.functions import meteo, times, wire
from stationflow.functions.numeric import finite_or_null, rounded
from stationflow.operators import enrich
from tests.support import at, column, readings, collect_records, table

# Inputs (temperature, humidity, wind speed), followed by the expected current and legacy outputs
# (dew point, cloud base, wind chill, heat index, feels-like).
WORKED_EXAMPLES = [
    (
        (20, 50, 5),
        (9.25, 1357.96, 20.09, 19.36, 20.0),
        (16.77, 411.25, 21.92, 19.36, 20.0),
    ),
    (
        (-10, 80, 10),
        (-12.78, 354.77, -20.3, -12.86, -20.3),
        (-10.22, 31.12, -11.15, -12.86, -23.97),
    ),
    (
        (32, 70, 2),
        (25.82, 782.08, 34.82, 40.41, 40.41),
        (29.46, 324.48, 34.21, 40.41, 4.67),
    ),
    (
        (12.4, 100, 0),
        (12.4, 4.0, 20.83, 12.31, 12.4),
        (12.4, -46.4, 20.83, 12.31, 12.4),
    ),
    ((10, 60, 3), (2.59, 937.23, 8.5, 8.62, 10.0), (8.38, 207.92, 12.14, 8.62, 10.0)),
    (
        (10, 60, 3.1),
        (2.59, 937.23, 8.44, 8.62, 8.44),
        (8.38, 207.92, 12.11, 8.62, -11.05),
    ),
    (
        (26.6, 90, 1),
        (24.82, 228.38, 28.64, 29.62, 26.6),
        (25.95, 136.49, 28.98, 29.62, 26.6),
    ),
    ((5, 0, -1), (None, None, None, 1.56, 5.0), (None, None, None, 1.56, 5.0)),
    ((35, None, None), (None,) * 5, (None,) * 5),
]


def evaluate(spark, expression, values, data_type=schemas.DOUBLE):
    """Evaluate ``expression`` with column ``x`` set to each of ``values``, preserving input order."""
    schema = schemas.columns(("n", schemas.INT), ("x", data_type))
    df = table(
        spark, schema, [{"n": index, "x": value} for index, value in enumerate(values)]
    )
    return column(df.withColumn("y", expression), "y", "n")


@pytest.mark.parametrize("legacy", [False, True])
def test_derived_quantities(spark, legacy):
    inputs = [
        {"ts": at(), "temperature_c": t, "humidity": h, "wind_speed_avg_ms": v}
        for (t, h, v), *_ in WORKED_EXAMPLES
    ]
    df = readings(spark, inputs)
    for transform in (
        enrich.with_dew_point,
        enrich.with_cloud_base,
        enrich.with_feels_like,
    ):
        df = transform(df, legacy=legacy)
    derived_cols = (
        "dew_point_c",
        "cloud_base_m",
        "wind_chill",
        "heat_index",
        "feels_like",
    )
    actual = [
        tuple(row[name] for name in derived_cols)
        for row in collect_records(enrich.round_derived(df), "seq")
    ]
    assert actual == [example[2 if legacy else 1] for example in WORKED_EXAMPLES]


def test_beaufort_assigns_boundary_speed_to_higher_force(spark):
    forces = {
        -3: 0,
        0.49: 0,
        0.5: 1,
        5.5: 4,
        5.5 - 1e-10: 4,
        32.59: 11,
        32.6: 12,
        None: None,
    }
    assert evaluate(spark, meteo.beaufort(col("x")), forces) == list(forces.values())


def test_compass_points(spark):
    points = {
        0: "N",
        11.24: "N",
        11.25: "NNE",
        180: "S",
        348.74: "NNW",
        348.75: "N",
        -22.5: "N",
        -45: "NNW",
        None: None,
    }
    assert evaluate(spark, meteo.compass_point(col("x")), points) == list(
        points.values()
    )


def test_with_wind_units_rejects_column_name_without_unit(spark):
    with pytest.raises(ValueError, match="humidity"):
        enrich.with_wind_units(readings(spark, []), ["humidity"])


@pytest.mark.parametrize("places", [0, 2, 4])
def test_rounding_matches_reference_formula(spark, places):
    rng = random.Random(0)
    values = [2.675, 0.125, 1.005, -0.005, -2.5, 1e30]
    values += [round(rng.uniform(-900, 900), rng.randrange(6)) for _ in range(20_000)]
    expected = [
        math.floor(value * 10**places + 0.500001) / 10**places for value in values
    ]
    assert evaluate(spark, rounded("x", places), values) == expected


def test_rounding_does_not_return_negative_zero(spark):
    assert str(evaluate(spark, rounded("x"), [-0.001, None])) == "[0.0, None]"


def test_non_finite_values_become_null(spark):
    assert evaluate(
        spark, finite_or_null("x"), [math.nan, math.inf, -math.inf, -1e308]
    ) == [None, None, None, -1e308]


def test_time_functions_use_utc_before_and_after_epoch(spark):
    # The last wall-clock time falls in a DST gap in the test session's time zone.
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        times.EPOCH,
        datetime(2024, 10, 6, 2, 10, 0, 5, UTC),
    ]

    def evaluate_timestamps(expression):
        return evaluate(spark, expression, timestamps, schemas.TIMESTAMP)

    assert evaluate_timestamps(times.utc_date("x")) == [ts.date() for ts in timestamps]
    assert evaluate_timestamps(times.format_utc_micros("x")) == [
        f"{ts:%Y-%m-%d %H:%M:%S.%f}" for ts in timestamps
    ]
    assert [
        f"{tick:%H:%M:%S}" for tick in evaluate_timestamps(times.next_tick("x"))
    ] == ["00:00:00", "00:15:00", "02:15:00"]


def test_format_decimal_uses_fixed_point_notation(spark):
    cases = {
        68: "68.0",
        100: "100.0",
        0.0004: "0.0004",
        -1.5: "-1.5",
        9.25432178: "9.254322",
        -1e-9: "0.0",
    }
    cases |= {1e7: "10000000.0", 1e40: f"1{'0' * 40}.0", None: None}
    assert evaluate(spark, wire.format_decimal(col("x")), cases) == list(cases.values())


def test_form_encoding_matches_standard_library(spark):
    inputs = ["", "".join(map(chr, range(1, 128))), "%7E é \U0001f327"]
    assert evaluate(spark, wire.form_encode(col("x")), inputs, schemas.STRING) == list(
        map(quote_plus, inputs)
    )
