"""DuckDB SQL equivalents of ``plans.weather``."""

from stationflow.plans.common_sql import (
    AS_OF,
    COMPASS_POINT,
    RAIN_COUNTER_COLUMN,
    FAHRENHEIT,
    HEAT_INDEX,
    LEGACY_DEW_POINT,
    MIDNIGHT,
    beaufort,
    day,
    dew_point,
    moisture,
    r2,
    rain,
    wind_chill,
    wind_units,
)

_SPAN_HOURS = {
    "rain_1h": 1,
    "rain_6h": 6,
    "rain_24h": 24,
    "rain_month": 730,
    "rain_year": 8760,
}


def _feels_like(wind_chill_expr: str, heat_index_expr: str) -> str:
    return r2(
        f"""CASE WHEN {FAHRENHEIT} <= 50 AND wind_speed_avg_ms > 3 THEN {wind_chill_expr}
                 WHEN {FAHRENHEIT} >= 80 THEN {heat_index_expr} ELSE temperature_c END"""
    )


def _recent_mean(name: str, minutes: int) -> str:
    return r2(f"avg({name}) FILTER (ts >= {AS_OF} - INTERVAL {minutes} MINUTE)")


def _recent_rain(name: str) -> str:
    return (
        r2(rain(f"ts >= {AS_OF} - INTERVAL {_SPAN_HOURS[name]} HOUR")) + f" AS {name}"
    )


def _extremes(prefix: str, start: str) -> str:
    aggs = {
        "temp_min": "min(temperature_c)",
        "temp_max": "max(temperature_c)",
        "gust_max": "max(wind_speed_max_ms)",
    }
    return ", ".join(
        f"{expr} FILTER (ts >= {start}) AS {prefix}_{name}"
        for name, expr in aggs.items()
    )


def _trailing_rain(name: str) -> str:
    window_spec = f"PARTITION BY device_id ORDER BY ts RANGE INTERVAL {_SPAN_HOURS[name]} HOUR PRECEDING"
    return r2(f"sum(mm) OVER ({window_spec})") + f" AS {name}"


CONVERT_UNITS = f"""
SELECT seq, device_id, ts, {r2(FAHRENHEIT)} AS temperature_f, {r2("temperature_c + 273.15")} AS temperature_k,
       {r2("rainfall_mm * 0.0393700787")} AS rainfall_inch,
       {r2(f"{RAIN_COUNTER_COLUMN} * 0.0393700787")} AS rainfall_inch_accumulated_since_boot,
       {wind_units("wind_speed_max")}, {wind_units("wind_speed_avg")}
FROM readings"""

WIND_CLASSES = f"""
SELECT seq, device_id, ts, {beaufort("wind_speed_max_ms")} AS wind_speed_max_bft,
       {beaufort("wind_speed_avg_ms")} AS wind_speed_avg_bft, {COMPASS_POINT} AS wind_direction_cardinal
FROM readings"""

DEW_POINT_CLOUD_BASE = (
    f"SELECT seq, device_id, ts, {moisture(dew_point())} FROM readings"
)

APPARENT_TEMPERATURE = f"""
SELECT seq, device_id, ts, {r2(wind_chill())} AS wind_chill, {r2(HEAT_INDEX)} AS heat_index,
       {_feels_like(wind_chill(), HEAT_INDEX)} AS feels_like
FROM readings"""

LEGACY_FORMULA_VALUES = f"""
SELECT seq, device_id, ts, {r2("dew")} AS dew_point_c,
       {r2("126 * (round_even(temperature_c, 0) - dew) + 4")} AS cloud_base_m, {r2("chill")} AS wind_chill,
       {_feels_like("(chill - 32) * 5 / 9", "(heat - 32) * 5 / 9")} AS feels_like
FROM (SELECT *, {LEGACY_DEW_POINT} AS dew, {wind_chill("/ 3.6")} AS chill, {HEAT_INDEX} AS heat FROM readings)"""

CURRENT_CONDITIONS = f"""
SELECT device_id, count(*) FILTER (ts >= {AS_OF} - INTERVAL 15 MINUTE) AS n_readings,
       {_recent_mean("temperature_c", 15)} AS temperature_c, {_recent_mean("humidity", 15)} AS humidity,
       {_recent_mean("wind_speed_avg_ms", 15)} AS wind_speed_avg_ms,
       {_recent_mean("wind_direction_degrees", 15)} AS wind_direction_degrees,
       {_recent_mean("wind_speed_avg_ms", 2)} AS wind_speed_2min,
       {_recent_mean("wind_direction_degrees", 2)} AS wind_direction_2min,
       {r2(rain(f"ts >= {AS_OF} - INTERVAL 15 MINUTE"))} AS rain_15min,
       {_recent_rain("rain_1h")}, {_recent_rain("rain_6h")}, {_recent_rain("rain_24h")},
       {r2(rain(f"ts >= {MIDNIGHT}"))} AS rain_today, {_recent_rain("rain_month")}, {_recent_rain("rain_year")}
FROM readings WHERE ts <= {AS_OF} GROUP BY device_id HAVING n_readings > 0"""

COMBINE_HORIZONS = f"""
SELECT device_id, {_extremes("interval", f"{AS_OF} - INTERVAL 15 MINUTE")},
       {_extremes("hour", f"{AS_OF} - INTERVAL 1 HOUR")}, {_extremes("today", MIDNIGHT)}
FROM readings WHERE ts <= {AS_OF} GROUP BY device_id HAVING max(ts) >= {AS_OF} - INTERVAL 15 MINUTE"""

TRAILING_RAIN = f"""
SELECT device_id, ts, {", ".join(map(_trailing_rain, _SPAN_HOURS))}
FROM (SELECT device_id, ts, {rain()} AS mm FROM readings GROUP BY ALL)"""

DAILY_RAIN_RUNNING = f"""
SELECT seq, device_id, ts, {r2("coalesce(sum(rainfall_mm) OVER today, 0)")} AS rain_today
FROM readings WINDOW today AS (PARTITION BY device_id, {day()} ORDER BY ts)"""
