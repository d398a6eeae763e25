"""DuckDB SQL equivalents of the plans in ``plans.learning`` that have a closed form."""

from stationflow.plans.climate_sql import HOURLY_TEMPERATURES
from stationflow.plans.common_sql import HAS_VALID_POSITION, r2

_ITERATION_TEMPLATE = """,
fit_{1} AS (
    SELECT * REPLACE (avg(temperature - level) OVER (PARTITION BY device_id) AS bias)
    FROM (SELECT * REPLACE (avg(temperature - bias) OVER (PARTITION BY cell, hour_start) AS level) FROM fit_{0}))"""

TEMPERATURE_BIAS_CALIBRATION = f"""
WITH fit_0 AS (
    SELECT device_id, hour_start, temperature, [floor(2 * lon), floor(2 * lat)] AS cell, 0 AS level, 0 AS bias
    FROM {HOURLY_TEMPERATURES} JOIN devices USING (device_id) WHERE {HAS_VALID_POSITION}
    QUALIFY count(*) OVER (PARTITION BY cell, hour_start) >= 2)
{"".join(_ITERATION_TEMPLATE.format(i, i + 1) for i in range(10))}
SELECT device_id, count(*) AS n_hours, {r2("min(bias)")} AS bias_c,
       {r2("sqrt(avg((temperature - level - bias) ^ 2))")} AS residual_c
FROM fit_10 GROUP BY device_id"""

FREQUENCY_DRIFT_FIT = f"""
WITH points AS (
    SELECT device_id, temperature_c - 15 AS x, 1000 * (device_frequency_1 - 868) AS y FROM readings
    WHERE x IS NOT NULL AND y IS NOT NULL),
lines AS (
    SELECT device_id, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope FROM points
    GROUP BY device_id HAVING count(*) >= 30 AND count(DISTINCT x) >= 2)
SELECT device_id, count(*) AS n_readings, {r2("min(intercept)")} AS offset_khz, {r2("min(slope)")} AS khz_per_degree,
       {r2("sqrt(avg((y - intercept - slope * x) ^ 2))")} AS residual_khz
FROM points JOIN lines USING (device_id) GROUP BY device_id"""
