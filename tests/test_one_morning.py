"""End-to-end scenario from packets to reports: one morning at two stations, with hand-calculated results."""

import pytest

from stationflow import networks
from stationflow.operators.reports import network_report
from stationflow.sources.workspace import materialize
from tests.support import at, packets, readings, table

PACKET_FIELDS = "ts model_id temperature_c humidity rain_mm wind_max_m_s wind_avg_m_s wind_dir_deg battery_ok modulation"
RECEIVED_PACKETS = [
    (at(-730), "101", 10, 80, 100.0, 2, 1, 90, 1, "FSK"),
    (at(-722), "101", 10, 80, 100.4, 2, 1, 90, 1, "FSK"),
    (at(-718), "101", 10, 80, 101.2, 2, 1, 90, 1, "FSK"),
    (at(-300), "101", 12, 70, 102.8, 2, 1, 90, 1, "FSK"),
    (at(-60), "101", 18, 60, 104.8, 2, 1, 90, 1, "FSK"),
    (at(-10), "101", 19, 40, 105.2, 6, 4, 350, 0, "FSK"),
    (at(-5), "202", 5, 0, 7.0, 3, 2, 45, 0, "FSK"),
    (at(-1), "101", 21, 60, 0.8, 8, 6, 10, 1, "ASK"),
    (at(seconds=1), "101", 30, 60, 1.2, 9, 7, 10, 1, "FSK"),
]
IMPERIAL_FIELDS = {
    "tempf": 68,
    "dewptf": 48.66,
    "humidity": 50,
    "winddir": 180,
    "windspeedmph": 11.18,
}
EXPECTED_REPORTS = {
    "metoffice": IMPERIAL_FIELDS
    | {"rainin": 0.05, "dailyrainin": 0.22, "dateutc": "2024-01-02 12:00:00"},
    "pwsweather": IMPERIAL_FIELDS
    | {"rainin": 0.13, "dailyrainin": 0.24, "monthrainin": 0.24, "yearrainin": 0.24},
    "wunderground": IMPERIAL_FIELDS
    | {
        "rainin": 0.13,
        "dailyrainin": 0.22,
        "windspdmph_avg2m": 13.42,
        "winddir_avg2m": 10,
    },
    "openweathermap": {
        "dt": 1704196800,
        "temperature": 20,
        "wind_speed": 5,
        "rain_1h": 3.2,
        "rain_6h": 4.8,
        "rain_24h": 6,
    },
    "windy": {
        "temp": 20,
        "wind": 5,
        "winddir": 180,
        "rh": 50,
        "dewpoint": pytest.approx(9.2543, abs=1e-4),
        "precip": 3.2,
    },
}


def subset(row: dict, expected: dict) -> dict:
    return {name: row[name] for name in expected}


def test_daily_total_after_midnight_requires_current_day_reading(spark):
    previous_day_df = readings(spark, [{"ts": at(-725)}])
    assert network_report(previous_day_df, networks.METOFFICE, as_of=at(-715)).isEmpty()
    assert not network_report(previous_day_df, networks.WINDY, as_of=at(-715)).isEmpty()
