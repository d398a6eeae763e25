import math
import random
from datetime import UTC, datetime, timedelta

import pytest

from stationflow.operators.blocks import trailing_sums
from stationflow.operators.horizons import trailing_rain

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SPANS = {"instant": timedelta(0), "hour": timedelta(hours=1), "day": timedelta(days=1)}
AMOUNTS_SCHEMA = "gauge long, ts timestamp, amount double"


def test_trailing_sums_match_brute_force_across_magnitudes(spark):
    rng = random.Random(0)
    amounts = [None, 0.0, 0.25, 2e18] * 20 + [1e40, 1e300]
    rows = [
        (
            n % 3 // 2,
            EPOCH + timedelta(minutes=10 * rng.randint(-300, 300)),
            rng.choice(amounts),
        )
        for n in range(900)
    ]

    def sum_window(gauge: int, end: datetime, span: timedelta) -> float:
        return math.fsum(
            amount or 0
            for row_gauge, ts, amount in rows
            if row_gauge == gauge and end - span <= ts <= end
        )

    keys = sorted({row[:2] for row in rows})
    result = sorted(
        trailing_sums(
            spark.createDataFrame(rows, AMOUNTS_SCHEMA), "gauge", SPANS
        ).collect()
    )
    for name, span in SPANS.items():
        assert [row[name] for row in result] == pytest.approx(
            [sum_window(*key, span) for key in keys], rel=1e-12
        )


def test_trailing_sums_returns_no_rows_for_empty_input(spark):
    assert (
        trailing_sums(
            spark.createDataFrame([], AMOUNTS_SCHEMA), "gauge", SPANS
        ).collect()
        == []
    )


def test_corrupt_rainfall_does_not_affect_later_windows(spark):
    # Synthetic amounts that simulate corrupted packets.
    samples = [
        (1, 0, 1e40),
        (1, 30, 2e18),
        (1, 60, None),
        (1, 61, 0.25),
        (1, 91, 0.5),
        (2, 0, 0.75),
    ]
    rows = [
        (seq, device, EPOCH + timedelta(minutes=minute), mm)
        for seq, (device, minute, mm) in enumerate(samples)
    ]
    readings = spark.createDataFrame(
        rows, "seq long, device_id long, ts timestamp, rainfall_mm double"
    )
    totals = [row.rain_1h for row in sorted(trailing_rain(readings).collect())]
    assert totals == pytest.approx([1e40, 1e40, 1e40, 2e18, 0.75, 0.75], rel=1e-12)
