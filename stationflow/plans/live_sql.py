"""DuckDB SQL equivalents of ``plans.live``, computing the final results over full tables without micro-batches."""

from stationflow.plans.archive_sql import build_summaries_query
from stationflow.plans.common_sql import (
    ATTEMPTS,
    RAIN_COUNTER_COLUMN,
    FAHRENHEIT,
    IS_NETWORK,
    bucket,
    day,
    r2,
    rain,
    tick,
)
from stationflow.plans.ingest_sql import (
    CLASSIFY_LINES,
    PARSED_LINES,
    build_increments_query,
    build_readings_query,
    build_registry_query,
    with_rain,
)
from stationflow.plans.uploads_sql import inches, mph

_INGESTED = f"""(
    WITH parsed AS {PARSED_LINES} FROM {build_readings_query("parsed", build_registry_query("parsed", "(received_at, seq)"))})"""

_SCHEDULES = f"""(
    SELECT network, device_id, 60 * if(interval_minutes >= 1, interval_minutes, 15) AS seconds FROM network_accounts
    WHERE enabled AND {IS_NETWORK})"""


def _due_ticks(readings: str, schedules: str) -> str:
    return f"""(
    SELECT network, device_id, tick, count(*) AS n_readings, avg(temperature_c) AS temperature_c,
           avg(humidity) AS humidity, avg(wind_speed_avg_ms) AS speed, avg(wind_direction_degrees) AS direction,
           {rain()} AS rain_interval
    FROM (SELECT *, {bucket("ts", "seconds", 1)} AS tick FROM {readings} JOIN {schedules} USING (device_id))
    WHERE received_at < tick + INTERVAL 10 MINUTE GROUP BY 1, 2, 3
    HAVING network <> 'wunderground' OR max(ts) >= tick - INTERVAL 2 MINUTE)"""


def _received_rain_total(condition: str) -> str:
    return f"""(
        SELECT coalesce(sum(rainfall_mm), 0) FROM readings
        WHERE readings.device_id = due.device_id AND rainfall_mm <> 0 AND ts < tick
          AND received_at < tick + INTERVAL 10 MINUTE AND {condition})"""


def _latest_non_null(column: str) -> str:
    return f"last({column} ORDER BY ts, seq) FILTER ({column} IS NOT NULL) AS {column}"


STREAM_INGEST = f"SELECT * EXCLUDE (rainfall_mm) FROM {_INGESTED}"

STATION_SERVICE = f"""
WITH punctual AS {with_rain(f"(FROM {_INGESTED} WHERE received_at <= ts + INTERVAL 10 MINUTE)")},
destinations AS (FROM {_SCHEDULES} UNION SELECT 'archive', device_id, 900 FROM punctual)
SELECT network AS destination, device_id, tick AS ts, n_readings, {r2("temperature_c")} AS temperature_c,
       {r2("humidity")} AS humidity, {r2("rain_interval")} AS rainfall_mm,
       CASE WHEN network = 'archive' THEN 'stored' WHEN station_id <> '' THEN 'delivered' ELSE 'no_station'
       END AS outcome
FROM {_due_ticks("punctual", "destinations")} LEFT JOIN network_accounts USING (network, device_id)"""

STREAM_OPERATOR_LOG = f"""
WITH saved AS (
    SELECT *, row_number() OVER (PARTITION BY receiver_id ORDER BY received_at, seq) AS of_receiver,
           row_number() OVER (PARTITION BY device_id ORDER BY received_at, seq) AS of_device
    FROM {_INGESTED})
SELECT DISTINCT seq, 'radio_found' AS event, receiver_id, received_at, NULL::BIGINT AS device_id, radio_name,
       NULL::BIGINT AS n_saved
FROM ({CLASSIFY_LINES}) JOIN receiver_lines USING (seq, receiver_id) WHERE announces
UNION ALL
SELECT seq, 'registered', receiver_id, received_at, device_id, NULL, NULL
FROM saved ANTI JOIN devices USING (device_id) WHERE of_device = 1
UNION ALL
SELECT seq, 'progress', receiver_id, received_at, device_id, NULL, of_receiver
FROM saved WHERE of_receiver IN (1, 10) OR of_receiver % 1000 = 0"""

_ON_TIME_PACKETS = "(FROM packets WHERE received_at <= ts + INTERVAL 10 MINUTE)"

# Matches ``stream_database_archive`` before doubles are downcast. Report IDs are omitted as their order is unspecified.
LIVE_CENTRAL_SUMMARIES = f"""
WITH registry AS {build_registry_query("packets", "(received_at, seq)")},
summaries AS ({build_summaries_query(with_rain(build_readings_query(_ON_TIME_PACKETS, "registry")))})
SELECT model_id, location, summaries.* FROM summaries JOIN registry USING (device_id)
WHERE coalesce(length(device_modulation), 0) <= 6"""

STREAM_RAIN_INCREMENTS = f"""
SELECT seq, model_id, ts, counter_mm, rainfall_mm
FROM ({build_increments_query("(FROM packets WHERE received_at <= ts + INTERVAL 10 MINUTE)")})"""

STREAM_DROP_REPEATS = """
SELECT model, model_id, ts, received_at, seq, receiver_id, temperature_c, humidity, rain_mm FROM packets
WHERE model IS NOT NULL AND model_id IS NOT NULL
  AND received_at BETWEEN ts - INTERVAL 10 MINUTE AND ts + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY model, model_id, ts ORDER BY received_at, seq) = 1"""

STREAM_INTERVAL_SUMMARY = build_summaries_query(
    f"(FROM readings WHERE received_at < {tick()} + INTERVAL 10 MINUTE)"
)

STREAM_ROLLING_RAIN = f"""
SELECT device_id, tick AS ts, count(*) AS n_readings, {r2(rain("age < 4"))} AS rain_1h,
       {r2(rain("age < 24"))} AS rain_6h, {r2(rain())} AS rain_24h
FROM (SELECT device_id, received_at, rainfall_mm, age, to_timestamp(epoch({tick()}) + 900 * age) AS tick
      FROM (SELECT *, unnest(range(96)) AS age FROM readings))
WHERE epoch(received_at) < epoch(tick) + 600 AND tick <= (SELECT {tick("max(received_at)")} FROM readings)
GROUP BY 1, 2"""

STREAM_NETWORK_REPORTS = f"""
SELECT network, device_id, tick AS ts, if(metric, {r2("temperature_c")}, {r2(FAHRENHEIT)}) AS temperature,
       {r2("humidity")} AS humidity, if(metric, {r2("speed")}, {mph("speed")}) AS wind_speed,
       {r2("direction")} AS wind_direction,
       CASE WHEN metric THEN {r2("rain_1h")} WHEN network = 'metoffice' THEN {inches("rain_interval")}
            ELSE {inches("rain_1h")} END AS short_rain,
       CASE network WHEN 'windy' THEN NULL WHEN 'openweathermap' THEN {r2("rain_24h")}
            WHEN 'pwsweather' THEN {inches("rain_24h")} ELSE {inches("rain_today")} END AS daily_rain
FROM (SELECT *, network IN ('openweathermap', 'windy') AS metric,
             {_received_rain_total("ts >= tick - INTERVAL 1 HOUR")} AS rain_1h,
             {_received_rain_total("ts >= tick - INTERVAL 24 HOUR")} AS rain_24h,
             {_received_rain_total(f"{day()} = {day('tick - INTERVAL 1 SECOND')}")} AS rain_today
      FROM {_due_ticks("readings", _SCHEDULES)} AS due)"""

STREAM_DEVICE_SILENCE = """
WITH gaps AS (
    SELECT device_id, received_at AS last_heard,
           lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS next_heard
    FROM (SELECT DISTINCT device_id, received_at FROM readings)
    QUALIFY coalesce(next_heard, (SELECT max(received_at) FROM readings)) >= last_heard + INTERVAL 15 MINUTE)
SELECT device_id, last_heard, 'silent' AS kind, last_heard + INTERVAL 15 MINUTE AS alert_at FROM gaps
UNION ALL
SELECT device_id, last_heard, 'resumed', next_heard FROM gaps WHERE next_heard IS NOT NULL"""

STREAM_LATEST_CONDITIONS = f"""
SELECT device_id, max(ts) AS last_ts, count(*) AS n_readings, {_latest_non_null("temperature_c")}, {_latest_non_null("humidity")},
       {_latest_non_null("wind_speed_avg_ms")}, {_latest_non_null("wind_direction_degrees")}, {_latest_non_null(RAIN_COUNTER_COLUMN)},
       {_latest_non_null("device_battery_status")}
FROM readings GROUP BY device_id"""

STREAM_DELIVERY_TIMEOUTS = f"""
SELECT queued.report_id, queued.network, queued.device_id, ts, min(sent_at) AS confirmed_at,
       min(sent_at) IS NULL AS timed_out
FROM queued_reports AS queued LEFT JOIN {ATTEMPTS} AS attempts
  ON ok AND attempts.report_id = queued.report_id AND sent_at BETWEEN ts AND ts + INTERVAL 15 MINUTE
GROUP BY 1, 2, 3, 4"""
