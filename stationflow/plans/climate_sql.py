"""DuckDB SQL equivalents of the plans in ``plans.climate``. Unlike the library, these use brute-force distance joins."""

from stationflow.plans.common_sql import (
    COMPASS_POINT,
    HAS_VALID_POSITION,
    beaufort,
    day,
    hour,
    r2,
    rain,
    tick,
)

HOURLY_TEMPERATURES = f"""(
    SELECT device_id, {hour()} AS hour_start, avg(temperature_c) AS temperature FROM readings
    WHERE temperature_c IS NOT NULL GROUP BY ALL)"""

_NEAR_PAIRS = f"""(
    WITH placed AS (SELECT device_id, radians(lon) AS lon, radians(lat) AS lat FROM (FROM devices WHERE {HAS_VALID_POSITION}))
    SELECT a.device_id, b.device_id AS neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2))))::BIGINT
           AS distance_m
    FROM placed AS a JOIN placed AS b ON b.lat BETWEEN a.lat - 0.002 AND a.lat + 0.002 WHERE distance_m <= 10000)"""

DAILY_CLIMATE = f"""
WITH dated AS (SELECT *, {day()} AS obs_date FROM readings),
means AS (
    SELECT device_id, obs_date, avg(temperature) AS temperature, avg(moisture) AS moisture
    FROM (SELECT device_id, obs_date, {tick()}, avg(temperature_c) AS temperature, avg(humidity) AS moisture
          FROM dated GROUP BY ALL)
    GROUP BY ALL)
SELECT device_id, obs_date, count(*) AS n_readings, {r2("min(temperature_c)")} AS temp_min,
       first(ts ORDER BY temperature_c, ts) FILTER (temperature_c IS NOT NULL) AS temp_min_at,
       {r2("max(temperature_c)")} AS temp_max,
       first(ts ORDER BY temperature_c DESC, ts) FILTER (temperature_c IS NOT NULL) AS temp_max_at,
       {r2("min(temperature)")} AS temp_mean, {r2("min(moisture)")} AS humidity_mean, {r2(rain())} AS rainfall_mm,
       {r2("max(wind_speed_max_ms)")} AS gust_max
FROM dated JOIN means USING (device_id, obs_date) GROUP BY 1, 2"""

CLIMATE_ROLLUP = f"""
SELECT CASE grouping(place, obs_year, obs_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'place'
       ELSE 'fleet' END AS grain,
       place, obs_year, obs_month, count(*) AS n_summaries, count(DISTINCT device_id) AS n_devices,
       {r2("avg(temperature_c)")} AS temp_mean, {r2("min(temperature_c)")} AS temp_min,
       {r2("max(temperature_c)")} AS temp_max, {r2("max(wind_speed_max_ms)")} AS gust_max,
       count(*) FILTER (rainfall_mm > 0) AS wet_intervals
FROM (SELECT *, coalesce(location, 'Unknown') AS place, {day("ts - INTERVAL 15 MINUTE")} AS started_on,
             year(started_on)::INT AS obs_year, month(started_on)::INT AS obs_month
      FROM weather_archive LEFT JOIN devices USING (device_id)
      QUALIFY weatherreport_id = max(weatherreport_id) OVER (PARTITION BY device_id, ts))
GROUP BY ROLLUP (place, obs_year, obs_month) HAVING count(*) > 0"""

DAILY_EXTREMES_TOP = f"""
WITH days AS (
    SELECT device_id, {day()} AS obs_date, {r2("max(temperature_c)")} AS hottest, {r2("min(temperature_c)")} AS coldest,
           {r2("sum(rainfall_mm)")} AS wettest, {r2("max(wind_speed_max_ms)")} AS windiest
    FROM readings GROUP BY 1, 2)
SELECT obs_date, category,
       row_number() OVER (PARTITION BY obs_date, category
                          ORDER BY if(category = 'coldest', score, -score), device_id)::INT
       AS ranking, device_id, score, location
FROM (FROM days UNPIVOT (score FOR category IN (hottest, coldest, wettest, windiest)))
LEFT JOIN devices USING (device_id) QUALIFY ranking <= 10"""

FROST_HEAT_SPELLS = f"""
SELECT device_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at, kind,
       count(*) AS n_hours, if(kind = 'frost', min(mean), max(mean)) AS extreme_c
FROM (SELECT *, epoch(hour_start) / 3600 - row_number() OVER (PARTITION BY device_id, kind ORDER BY hour_start) AS spell
      FROM (SELECT *, {r2("temperature")} AS mean,
                   CASE WHEN mean < 0 THEN 'frost' WHEN mean >= 26.67 THEN 'heat' END AS kind
            FROM {HOURLY_TEMPERATURES}))
WHERE kind IS NOT NULL GROUP BY device_id, kind, spell"""

FILL_INTERVAL_GAPS = f"""
WITH observed AS (
    SELECT device_id, {tick()} AS tick, avg(temperature_c) AS t, avg(humidity) AS h FROM readings GROUP BY ALL),
gaps AS (
    SELECT *, lead(t) OVER in_time AS next_t, lead(h) OVER in_time AS next_h,
           (epoch(lead(tick) OVER in_time) - epoch(tick))::BIGINT // 900 AS steps
    FROM observed WINDOW in_time AS (PARTITION BY device_id ORDER BY tick))
SELECT device_id, tick AS ts, {r2("t")} AS temperature_c, {r2("h")} AS humidity, false AS is_filled FROM observed
UNION ALL
SELECT device_id, tick + to_minutes(15 * step), {r2("t + (next_t - t) * step / steps")},
       {r2("h + (next_h - h) * step / steps")}, true
FROM (SELECT *, unnest(range(1, steps)) AS step FROM gaps WHERE steps <= 8)"""

WIND_ROSE = f"""
SELECT device_id, {COMPASS_POINT} AS compass_point, {beaufort("wind_speed_avg_ms")} AS beaufort, count(*) AS n_readings,
       count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS share, {r2("avg(wind_speed_avg_ms)")} AS mean_speed
FROM readings WHERE wind_speed_avg_ms IS NOT NULL AND wind_direction_degrees IS NOT NULL GROUP BY 1, 2, 3"""

VECTOR_WIND = f"""
SELECT device_id, tick AS ts, n_readings, {r2("speed")} AS vector_speed, {r2("bearing")} % 360 AS vector_direction,
       {r2("plain")} AS arithmetic_direction, {r2("180 - abs(abs(bearing - plain) % 360 - 180)")} AS direction_error
FROM (SELECT device_id, {tick()} AS tick, count(*) AS n_readings, avg(wind_direction_degrees) AS plain,
             avg(wind_speed_avg_ms * sin(radians(wind_direction_degrees))) AS x,
             avg(wind_speed_avg_ms * cos(radians(wind_direction_degrees))) AS y, sqrt(x * x + y * y) AS speed,
             CASE WHEN speed >= 1e-6 THEN (degrees(atan2(x, y)) + 360) % 360 END AS bearing
      FROM readings WHERE wind_speed_avg_ms > 0 AND wind_direction_degrees IS NOT NULL GROUP BY 1, 2)"""

RAIN_EVENTS = f"""
SELECT device_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS n_wet, {r2("sum(rainfall_mm)")} AS total_mm,
       {r2("max(rainfall_mm)")} AS largest_step_mm
FROM (SELECT *, count(*) FILTER (ts >= previous + INTERVAL 60 MINUTE) OVER (PARTITION BY device_id ORDER BY ts) AS event
      FROM (SELECT *, lag(ts) OVER (PARTITION BY device_id ORDER BY ts) AS previous
            FROM readings WHERE rainfall_mm > 0))
GROUP BY device_id, event"""

PEAK_RAIN_INTENSITY = " UNION ALL ".join(f"""
    SELECT device_id, {span} AS span_minutes, max(mm) AS peak_mm, first(ts ORDER BY mm DESC, ts) AS peak_at,
           max(mm) * 60 / {span} AS mm_per_hour
    FROM (SELECT device_id, ts, {r2("sum(greatest(rainfall_mm, 0)) OVER span")} AS mm FROM readings
          WINDOW span AS (PARTITION BY device_id ORDER BY ts RANGE INTERVAL {span} MINUTE PRECEDING))
    GROUP BY device_id HAVING max(mm) > 0""" for span in (15, 60, 360, 1440))

RAIN_SYSTEMS = f"""
WITH RECURSIVE wet AS (
    SELECT *, row_number() OVER (ORDER BY hour_start, device_id) AS id
    FROM (SELECT device_id, {hour()} AS hour_start, sum(rainfall_mm) AS mm FROM readings JOIN devices USING (device_id)
          WHERE rainfall_mm > 0 AND {HAS_VALID_POSITION} GROUP BY ALL)),
touching AS (
    SELECT a.id, b.id AS other FROM wet AS a JOIN {_NEAR_PAIRS} USING (device_id)
    JOIN wet AS b ON b.device_id = neighbour_id AND abs(epoch(a.hour_start) - epoch(b.hour_start)) <= 3600),
reached(origin, id) AS (
    SELECT id, id FROM touching GROUP BY id HAVING id = min(other)
    UNION
    SELECT origin, other FROM reached JOIN touching USING (id))
SELECT min(hour_start) AS started_at, arg_min(device_id, id) AS first_device_id,
       max(hour_start) + INTERVAL 1 HOUR AS ended_at, count(DISTINCT device_id) AS n_devices, count(*) AS n_wet_hours,
       {r2("max(mm)")} AS peak_hour_mm
FROM wet JOIN (SELECT id, min(origin) AS origin FROM reached GROUP BY id) USING (id) GROUP BY origin"""

NEAREST_STATIONS = f"""
SELECT device_id, row_number() OVER (PARTITION BY device_id ORDER BY distance_m, neighbour_id)::INT AS ranking,
       neighbour_id, distance_m
FROM {_NEAR_PAIRS} WHERE device_id <> neighbour_id QUALIFY ranking <= 5"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
SELECT own.device_id, own.hour_start, {r2("min(own.temperature)")} AS temperature_c, count(*)::INT AS n_neighbours,
       {r2("median(theirs.temperature)")} AS neighbour_median,
       {r2("min(own.temperature) - median(theirs.temperature)")} AS deviation, abs(deviation) > 3 AS suspect
FROM {HOURLY_TEMPERATURES} AS own JOIN ({NEAREST_STATIONS}) USING (device_id)
JOIN {HOURLY_TEMPERATURES} AS theirs ON theirs.device_id = neighbour_id AND theirs.hour_start = own.hour_start
GROUP BY 1, 2 HAVING count(*) >= 3"""

REGIONAL_GRID = f"""
SELECT floor(2 * lon) / 2 AS cell_lon, floor(2 * lat) / 2 AS cell_lat, hour_start, count(*) AS n_devices,
       {r2("avg(temperature)")} AS temperature_c, {r2("avg(mm)")} AS rainfall_mm, {r2("max(gust)")} AS gust_max
FROM (SELECT device_id, {hour()} AS hour_start, avg(temperature_c) AS temperature, sum(rainfall_mm) AS mm,
             max(wind_speed_max_ms) AS gust FROM readings GROUP BY ALL)
JOIN devices USING (device_id) WHERE {HAS_VALID_POSITION} GROUP BY 1, 2, 3"""
