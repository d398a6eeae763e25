"""DuckDB SQL equivalents of the plans in ``plans.archive``."""

from stationflow.plans.common_sql import (
    AS_OF,
    COMPASS_POINT,
    RAIN_COUNTER_COLUMN,
    FAHRENHEIT,
    HEAT_INDEX,
    LEGACY_DEW_POINT,
    beaufort,
    dew_point,
    moisture,
    r2,
    rain,
    tick,
    wind_chill,
    wind_units,
)

_MAIN_MEASURES = (
    "temperature_c",
    "humidity",
    "rainfall_mm",
    "dew_point_c",
    "wind_speed_max_ms",
)
_REPAIRED_COLUMNS = (
    "dew_point_c",
    "dew_point_f",
    "dew_point_k",
    "cloud_base_m",
    "cloud_base_f",
    "wind_chill",
)


def _rounded(columns: str) -> str:
    return ", ".join(f"{r2(name)} AS {name}" for name in columns.split())


_RADIO_COLUMNS = f"""device_battery_status, {_rounded("device_noise device_rssi device_snr")}, device_modulation,
             {_rounded("device_frequency_1 device_frequency_2")}"""


def build_measures_query(source: str, interval_end: str = tick()) -> str:
    """Build a subquery that aggregates ``source`` into unrounded base measures per device and ``interval_end``."""
    return f"""(
    WITH stamped AS (SELECT * REPLACE ({interval_end} AS ts) FROM {source}),
    modulations AS (
        SELECT device_id, ts, device_modulation FROM stamped WHERE device_modulation IS NOT NULL GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY count(*) DESC, device_modulation) = 1)
    SELECT * FROM (
        SELECT device_id, ts, count(*) AS n_readings, avg(temperature_c) AS temperature_c, avg(humidity) AS humidity,
               {rain()} AS rainfall_mm, max({RAIN_COUNTER_COLUMN}) AS {RAIN_COUNTER_COLUMN}, max(wind_speed_max_ms) AS wind_speed_max_ms,
               avg(wind_speed_avg_ms) AS wind_speed_avg_ms, avg(wind_direction_degrees) AS wind_direction_degrees,
               coalesce(bool_or(device_battery_status), false) AS device_battery_status,
               avg(device_noise) AS device_noise, avg(device_rssi) AS device_rssi, avg(device_snr) AS device_snr,
               avg(device_frequency_1) AS device_frequency_1, avg(device_frequency_2) AS device_frequency_2
        FROM stamped GROUP BY 1, 2)
    LEFT JOIN modulations USING (device_id, ts))"""


def build_summaries_query(
    source: str, interval_end: str = tick(), legacy: bool = False
) -> str:
    """Build a query for the 36-column summaries of the readings in ``source``."""
    return f"""
    SELECT device_id, ts, {_rounded("temperature_c")}, {r2(FAHRENHEIT)} AS temperature_f,
           {r2("temperature_c + 273.15")} AS temperature_k, humidity,
           {_rounded("rainfall_mm")}, {r2("rainfall_mm * 0.0393700787")} AS rainfall_inch,
           {_rounded(RAIN_COUNTER_COLUMN)}, {r2(f"{RAIN_COUNTER_COLUMN} * 0.0393700787")} AS rainfall_inch_accumulated_since_boot,
           {moisture(LEGACY_DEW_POINT, "round_even(temperature_c, 0)") if legacy else moisture(dew_point())},
           {_rounded("wind_speed_max_ms")}, {wind_units("wind_speed_max")},
           {beaufort("wind_speed_max_ms")} AS wind_speed_max_bft,
           {_rounded("wind_speed_avg_ms")}, {wind_units("wind_speed_avg")},
           {beaufort("wind_speed_avg_ms")} AS wind_speed_avg_bft,
           {r2(wind_chill("/ 3.6" if legacy else "* 3.6"))} AS wind_chill, {HEAT_INDEX} AS heat_index,
           {_rounded("wind_direction_degrees")}, {COMPASS_POINT} AS wind_direction_cardinal, {_RADIO_COLUMNS}
    FROM {build_measures_query(source, interval_end)}"""


INTERVAL_SUMMARY = f"""
SELECT device_id, ts, n_readings, {_rounded("temperature_c")}, humidity,
       {_rounded(f"rainfall_mm {RAIN_COUNTER_COLUMN} wind_speed_max_ms wind_speed_avg_ms wind_direction_degrees")}, {_RADIO_COLUMNS}
FROM {build_measures_query("readings")}"""

LEGACY_INTERVAL_SUMMARIES = build_summaries_query("readings", legacy=True)

ARCHIVE_SUMMARY_RUN = build_summaries_query(
    f"(FROM readings WHERE ts BETWEEN {AS_OF} - INTERVAL 15 MINUTE AND {AS_OF})", AS_OF
)

ARCHIVE_SUMMARY_BACKFILL = f"FROM ({build_summaries_query('readings')}) ANTI JOIN weather_archive USING (device_id, ts)"

ARCHIVE_UPSERT_SUMMARIES = f"""
WITH fresh AS ({build_summaries_query("readings")}),
stored AS (FROM weather_archive QUALIFY weatherreport_id = max(weatherreport_id) OVER (PARTITION BY device_id, ts))
SELECT device_id, ts,
       CASE WHEN stored.ts IS NULL THEN 'inserted' WHEN fresh.ts IS NULL THEN 'kept' ELSE 'replaced' END AS outcome,
       weatherreport_id AS previous_id,
       {", ".join(f"if(fresh.ts IS NULL, stored.{name}, fresh.{name}) AS {name}" for name in _MAIN_MEASURES)}
FROM fresh FULL JOIN stored USING (device_id, ts)"""

_CHANGED_PREDICATE_TEMPLATE = "(new.{0} IS NULL) <> (old.{0} IS NULL) OR coalesce(abs(new.{0} - old.{0}) > 0.005, false)"

ARCHIVE_REPAIR_DERIVED = f"""
SELECT new.*, {" OR ".join(map(_CHANGED_PREDICATE_TEMPLATE.format, _REPAIRED_COLUMNS))} AS changed
FROM (SELECT weatherreport_id, device_id, ts, {moisture(dew_point())}, {r2(wind_chill())} AS wind_chill
      FROM weather_archive) AS new
JOIN weather_archive AS old USING (weatherreport_id)"""

ARCHIVE_DATABASE_EXPORT = f"""
WITH summaries AS ({build_summaries_query("readings")}),
fitting AS (FROM summaries WHERE coalesce(length(device_modulation), 0) <= 6)
SELECT device_id, ts, fitting.ts IS NOT NULL AS is_stored,
       {", ".join(f"fitting.{name}::FLOAT AS {name}" for name in _MAIN_MEASURES)}, fitting.wind_speed_max_bft,
       fitting.wind_direction_cardinal, fitting.device_battery_status, fitting.device_modulation
FROM summaries LEFT JOIN fitting USING (device_id, ts)"""
