"""Boundary tests for the analysis plans, with expected results calculated by hand rather than by a query."""

import pytest

from stationflow.plans.catalog import PLANS
from tests.odd_fleet import write_tables
from tests.support import NOON, STATION_MODEL, arrivals, at, collect_records

MINUTES_TO_MIDNIGHT = 720


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a plan on the given tables and collects the selected columns as sorted tuples."""

    def run_plan(plan: str, columns: str, **tables: list[dict]) -> list[tuple]:
        df = PLANS[plan](spark, str(write_tables(tmp_path, tables))).select(
            *columns.split()
        )
        return [tuple(row.values()) for row in collect_records(df, *columns.split())]

    return run_plan


def make_station_series(columns: str, *rows: tuple) -> list[dict]:
    """Build one station's records from ``(minutes after noon, *values)`` tuples, with values in ``columns`` order."""
    records = [
        {"ts": at(minutes), **dict(zip(columns.split(), values, strict=True))}
        for minutes, *values in rows
    ]
    return arrivals(records, device_id=1, model=STATION_MODEL, model_id="101")


def test_daily_mean_weights_intervals_equally(result):
    readings = make_station_series(
        "temperature_c", (0, 10), (1, 10), (14, 10), (15, 20), (MINUTES_TO_MIDNIGHT, 5)
    )
    actual = result(
        "daily_climate",
        "n_readings temp_mean temp_min_at temp_max rainfall_mm",
        readings=readings,
    )
    assert actual == [(1, 5, at(MINUTES_TO_MIDNIGHT), 5, 0), (4, 15, NOON, 20, 0)]


def test_summary_rolls_up_into_month_of_interval_start(result):
    new_year = at(days=-1, hours=-12)
    revisions = [
        {"weatherreport_id": n, "device_id": 1, "ts": new_year, "temperature_c": n}
        for n in (1, 2)
    ]
    assert result(
        "climate_rollup",
        "grain place obs_year obs_month temp_mean",
        weather_archive=revisions,
    ) == [
        ("fleet", None, None, None, 2),
        ("month", "Unknown", 2023, 12, 2),
        ("place", "Unknown", None, None, 2),
        ("year", "Unknown", 2023, None, 2),
    ]


def test_extremes_are_rounded_before_ranking(result):
    readings = make_station_series(
        "device_id temperature_c",
        *((0, n, 20 + n / 10_000) for n in range(1, 12)),
        (0, 12, 21),
    )
    actual = result(
        "daily_extremes_top", "category ranking device_id", readings=readings
    )
    assert [row[2] for row in actual] == [*range(1, 11), 12, *range(1, 10)]


def test_spell_ends_at_missing_hour_but_not_at_midnight(result):
    readings = make_station_series(
        "temperature_c",
        (0, 26.67),
        (60, 26.66),
        (600, -0.004),
        (660, -1),
        (720, -3),
        (840, -2),
    )
    assert result(
        "frost_heat_spells", "started_at kind n_hours extreme_c", readings=readings
    ) == [
        (NOON, "heat", 1, 26.67),
        (at(660), "frost", 2, -3),
        (at(840), "frost", 1, -2),
    ]


def test_interpolates_gaps_up_to_two_hours(result):
    readings = make_station_series("temperature_c", (0, 0), (120, 8), (255, 99))
    actual = result(
        "fill_interval_gaps", "ts temperature_c is_filled", readings=readings
    )
    assert actual == [
        *((at(15 + 15 * n), n, 0 < n < 8) for n in range(9)),
        (at(270), 99, False),
    ]


def test_wind_rose_assigns_boundary_values_to_next_bin(result):
    winds = (348.75, 0), (11.24, 0.4), (0, 0.2), (11.25, 0.5), (5, None)
    readings = make_station_series(
        "wind_direction_degrees wind_speed_avg_ms", *((0, *wind) for wind in winds)
    )
    actual = result(
        "wind_rose", "compass_point beaufort share mean_speed", readings=readings
    )
    assert actual == [("N", 0, 0.75, 0.2), ("NNE", 1, 0.25, 0.5)]


def test_vector_wind_handles_north_wraparound_and_opposing_winds(result):
    readings = make_station_series(
        "wind_direction_degrees wind_speed_avg_ms",
        (0, 300, 4),
        (1, 60, 4),
        (15, 90, 2),
        (16, 270, 2),
    )
    actual = result(
        "vector_wind",
        "vector_speed vector_direction arithmetic_direction direction_error",
        readings=readings,
    )
    assert actual == [(0, None, 180, None), (2, 0, 180, 180)]


def test_new_rain_event_starts_after_full_dry_hour(result):
    readings = make_station_series("rainfall_mm", (0, 1), (59, 2), (100, -5), (119, 4))
    actual = result("rain_events", "started_at ended_at total_mm", readings=readings)
    assert actual == [(NOON, at(59), 3), (at(119), at(119), 4)]


def test_peak_rain_window_is_inclusive_and_breaks_ties_by_earliest_time(result):
    readings = make_station_series("rainfall_mm", (7, 1), (10, -9), (22, 2), (67, 3))
    actual = result(
        "peak_rain_intensity",
        "span_minutes peak_mm peak_at mm_per_hour",
        readings=readings,
    )
    assert actual == [
        (15, 3, at(22), 12),
        (60, 6, at(67), 6),
        (360, 6, at(67), 1),
        (1440, 6, at(67), 0.25),
    ]


def test_trailing_rain_window_bounds_are_inclusive(result):
    readings = make_station_series(
        "rainfall_mm", (0, 1), (60, 2), (60, -0.5), (61, None)
    )
    actual = result("trailing_rain", "ts rain_1h rain_6h", readings=readings)
    assert actual == [(NOON, 1, 1), (at(60), 2.5, 2.5), (at(61), 1.5, 2.5)]


def test_readings_with_same_timestamp_share_daily_running_total(result):
    readings = make_station_series(
        "rainfall_mm", (0, None), (1, 1), (1, 2), (MINUTES_TO_MIDNIGHT, 4)
    )
    assert result("daily_rain_running", "seq rain_today", readings=readings) == [
        (1, 0),
        (2, 3),
        (3, 3),
        (4, 4),
    ]


def test_legacy_rain_increments_use_latest_packet_and_reset_at_midnight(result):
    packets = make_station_series(
        "rain_mm", (10, 5), (0, 4), (20, 7), (MINUTES_TO_MIDNIGHT, 9)
    )
    actual = result(
        "rain_increments_legacy", "seq previous_seq rainfall_mm", packets=packets
    )
    assert actual == [(1, None, 0), (2, 1, -1), (3, 1, 2), (4, None, 0)]


def test_low_battery_episode_ends_only_on_healthy_interval(result):
    states = (
        (0, False),
        (20, None),
        (300, False),
        (320, False),
        (321, True),
        (400, False),
    )
    readings = make_station_series("device_battery_status", *states)
    actual = result(
        "low_battery_episodes",
        "first_low last_low n_ticks recovered_at",
        readings=readings,
    )
    assert actual == [(at(15), at(315), 2, at(330)), (at(405), at(405), 1, None)]


def test_spike_and_stuck_flags_at_thresholds(result):
    spikes = [(0, 0), (15, 10.01), (30, 0), (31, 10), (32, 0)]
    flat_at_threshold = [(60 + minutes, 5) for minutes in (*range(9), 120)]
    flat_below_threshold = [(200 + minutes, 6) for minutes in (*range(9), 119)]
    readings = make_station_series(
        "temperature_c", *spikes, *flat_at_threshold, *flat_below_threshold
    )
    actual = result("reading_quality_flags", "seq spike stuck", readings=readings)
    assert actual == [(2, True, False), *((seq, False, True) for seq in range(6, 16))]


def test_failure_run_ends_only_on_exact_acknowledgement(result):
    attempt = {"report_id": 1, "network": "windy", "device_id": 1, "status": 200}
    responses = enumerate(["busy", "SUCCESS\n", "SUCCESS", None])
    deliveries = [
        attempt | {"delivery_id": n, "sent_at": at(days=n), "response": response}
        for n, response in responses
    ]
    actual = result(
        "delivery_failure_runs",
        "first_delivery_id attempts n_reports recovered_at",
        deliveries=deliveries * 2,
    )
    assert actual == [(0, 2, 1, at(days=2)), (3, 1, 1, None)]


def test_outage_error_count_excludes_start_and_includes_end(result):
    packets = make_station_series("receiver_id", (0, 1), (15, 1), (29, 1), (44, 2))
    errors = [
        {"receiver_id": 1, "ts": at(minute), "category": "error"}
        for minute in (0, 15, 15, 16)
    ]
    actual = result(
        "receiver_silence",
        "last_heard resumed_at errors_logged",
        packets=packets,
        notifications=errors,
    )
    assert actual == [(NOON, at(15), 2), (at(29), None, 0)]


def test_nulls_and_older_readings_do_not_overwrite_latest_value(result):
    readings = make_station_series(
        "received_at temperature_c humidity",
        (5, at(5), 20, 50),
        (9, at(9), None, 60),
        (0, at(99), 7, 7),
    )
    actual = result(
        "stream_latest_conditions",
        "last_ts n_readings temperature_c humidity",
        readings=readings,
    )
    assert actual == [(at(9), 3, 20, 60)]


@pytest.mark.parametrize(
    ("minutes", "expected"),
    [
        ((0, 0), (2, 1, 1, None)),
        ((0, 0.005, 0.01), (3, 1, 1, 0)),
        ((0, 0.01, 14, 15), (4, 2, 2, 839)),
        ((0, 1, 14, 45), (4, 2, 4, 1860)),
    ],
)
def test_longest_gap_includes_intra_interval_and_subsecond_gaps(
    result, minutes, expected
):
    readings = make_station_series(
        "temperature_c", *((minute, 10) for minute in minutes)
    )
    columns = "n_readings intervals_heard intervals_expected longest_gap_seconds"
    assert result("station_availability", columns, readings=readings) == [expected]


def test_latest_reading_ignores_late_arrivals_and_keeps_last_non_null_counter(result):
    readings = make_station_series(
        "temperature_c rainfall_mm_accumulated_since_boot",
        (5, 1, 7),
        (9, 2, None),
        (9, 3, None),
        (0, 4, 6),
    )
    actual = result(
        "latest_reading",
        "ts temperature_c last_known_counter counter_ts",
        readings=readings,
    )
    assert actual == [(at(9), 3, 7, at(5))]
