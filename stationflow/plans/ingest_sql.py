"""DuckDB SQL equivalents of the plans in ``plans.ingest``."""

from stationflow.plans.archive_sql import build_summaries_query
from stationflow.plans.common_sql import (
    AS_OF,
    RAIN_COUNTER_COLUMN,
    IS_STATION_PACKET,
    MIDNIGHT,
    dateutc,
    day,
    increment,
    r2,
)


def _json_text(key: str) -> str:
    return f"CASE WHEN json_type(doc, '$.{key}') = 'VARCHAR' THEN doc ->> '$.{key}' END"


def _json_number(key: str) -> str:
    return rf"""CASE WHEN reject_reason IS NOT NULL THEN NULL
        WHEN json_type(doc, '$.{key}') = 'BOOLEAN' THEN (doc ->> '$.{key}')::BOOLEAN::DOUBLE
        WHEN json_type(doc, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR regexp_full_match({_json_text(key)}, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(doc ->> '$.{key}' AS DOUBLE)
        END AS {key.lower()}"""


def _zone_offset(epoch: str) -> str:
    return f"(epoch(timezone(zone, to_timestamp({epoch}))) - ({epoch}))"


# Deduplicated lines with their JSON document and parsed event timestamp.
_TIMED_LINES = rf"""(
WITH documents AS (
    SELECT DISTINCT receiver_lines.*, coalesce(zones.name, 'UTC') AS zone,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{') THEN line END AS doc
    FROM receiver_lines LEFT JOIN receivers USING (receiver_id)
    LEFT JOIN pg_timezone_names() AS zones ON zones.name = time_zone),
texts AS (
    SELECT *, {_json_text("time")} AS time_text, regexp_extract(time_text, '(Z|[+-]\d\d:?\d\d)$') AS suffix,
           CASE WHEN regexp_full_match(
                    time_text, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?')
                THEN epoch(try_cast(time_text[:19] AS TIMESTAMP)) END AS wall
    FROM documents),
offsets AS (SELECT *, {_zone_offset("wall - 86400")} AS earlier, {_zone_offset("wall + 86400")} AS later FROM texts)
SELECT *, to_timestamp(wall - CASE
           WHEN suffix = 'Z' THEN 0
           WHEN suffix <> '' THEN if(suffix[1] = '-', -60, 60) * (suffix[2:3]::INT * 60 + suffix[-2:]::INT)
           WHEN {_zone_offset("wall - earlier")} <> earlier AND {_zone_offset("wall - later")} = later THEN later
           ELSE earlier END) AS ts
FROM offsets)"""


def build_registry_query(packets: str, arrival_order: str = "seq") -> str:
    """Build a subquery for the device registry plus any new stations in ``packets``."""
    return f"""(
    SELECT *, false AS is_new FROM devices
    UNION ALL
    SELECT (SELECT coalesce(max(device_id), 0) FROM devices) + row_number() OVER (ORDER BY min({arrival_order})),
           model, model_id, 0, 0, 'Unknown', true
    FROM {packets} ANTI JOIN devices USING (model, model_id) WHERE {IS_STATION_PACKET} GROUP BY model, model_id)"""


def build_readings_query(packets: str, registry: str) -> str:
    """Build a subquery that normalizes the station packets in ``packets`` into readings with a null ``rainfall_mm``."""
    return f"""(
    SELECT seq, receiver_id, received_at, device_id, ts, {r2("temperature_c")} AS temperature_c, humidity,
           NULL::DOUBLE AS rainfall_mm, {r2("rain_mm")} AS {RAIN_COUNTER_COLUMN},
           floor(wind_max_m_s * 1e4 + 0.500001) / 1e4 AS wind_speed_max_ms,
           floor(wind_avg_m_s * 1e4 + 0.500001) / 1e4 AS wind_speed_avg_ms,
           {r2("wind_dir_deg")} AS wind_direction_degrees, coalesce(battery_ok <> 0, false) AS device_battery_status,
           {r2("noise")} AS device_noise, {r2("rssi")} AS device_rssi, {r2("snr")} AS device_snr,
           modulation AS device_modulation, {r2("freq1")} AS device_frequency_1, {r2("freq2")} AS device_frequency_2
    FROM {packets}
    JOIN (SELECT model, model_id, min(device_id) AS device_id FROM {registry} GROUP BY ALL) USING (model, model_id)
    WHERE {IS_STATION_PACKET})"""


def with_rain(readings: str, initial_counter: str = "NULL") -> str:
    return f"""(
    SELECT * EXCLUDE (previous) REPLACE ({r2(increment(RAIN_COUNTER_COLUMN, "previous"))} AS rainfall_mm)
    FROM (SELECT *, coalesce(lag({RAIN_COUNTER_COLUMN} IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, seq), {initial_counter})
                    AS previous
          FROM {readings} AS arrived))"""


CLASSIFY_LINES = """
SELECT DISTINCT seq, receiver_id, starts_with(line, 'Found') AS announces, contains(line, 'time') AS candidate,
       CASE WHEN starts_with(line, 'Found ') THEN trim(line[7:], ' ')
            WHEN announces THEN trim(line, ' ') END AS radio_name
FROM receiver_lines WHERE announces OR candidate"""

PACKET_EVENT_TIMES = f"""
SELECT seq, time_text, ts, epoch(ts)::BIGINT AS epoch_seconds, {dateutc()} AS dateutc,
       replace({dateutc()}, ' ', 'T') || '.000000' AS iso_micros
FROM {_TIMED_LINES} WHERE time_text IS NOT NULL"""

PARSED_LINES = f"""(
SELECT seq, receiver_id, received_at, reject_reason, if(reject_reason IS NULL, ts, NULL) AS ts,
       if(reject_reason IS NULL, model, NULL) AS model, if(reject_reason IS NULL, model_id, NULL) AS model_id,
       {", ".join(map(_json_number, "battery_ok temperature_C humidity wind_max_m_s wind_avg_m_s wind_dir_deg".split()))},
       {_json_number("rain_mm")}, if(reject_reason IS NULL, {_json_text("mod")}, NULL) AS modulation,
       {", ".join(map(_json_number, "freq1 freq2 rssi snr noise".split()))}
FROM (
    SELECT *, {_json_text("model")} AS model,
           CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT', 'VARCHAR') THEN doc ->> '$.id' END AS model_id,
           CASE WHEN doc IS NULL THEN 'bad_json' WHEN ts IS NULL THEN 'bad_time'
                WHEN coalesce(model, '') = '' THEN 'no_model' WHEN coalesce(model_id, '') = '' THEN 'no_id'
           END AS reject_reason
    FROM {_TIMED_LINES} WHERE contains(line, 'time')))"""

PARSE_PACKETS = f"SELECT * EXCLUDE (received_at) FROM {PARSED_LINES}"

KNOWN_DEVICES = "FROM packets SEMI JOIN devices USING (model, model_id)"

NORMALIZE_PACKETS = f"SELECT * EXCLUDE (received_at, rainfall_mm) FROM {build_readings_query('packets', 'devices')}"

REGISTER_DEVICES = f"FROM {build_registry_query('packets')}"

REFRESH_DEVICE_SNAPSHOT = """
SELECT device_id,
       CASE WHEN cached.device_id IS NULL THEN 'added' WHEN master.device_id IS NULL THEN 'removed'
            WHEN master IS NOT DISTINCT FROM cached THEN 'same' ELSE 'changed' END AS outcome,
       master.model, master.model_id, master.lon, master.lat, master.location
FROM devices AS master FULL JOIN cached_devices AS cached USING (device_id)"""


def build_increments_query(packets: str) -> str:
    return f"""
    SELECT *, {r2(increment("counter_mm", "previous_mm"))} AS rainfall_mm,
           coalesce(counter_mm < previous_mm, false) AS is_reset
    FROM (SELECT seq, model_id, ts, {r2("rain_mm")} AS counter_mm,
                 lag({r2("rain_mm")} IGNORE NULLS) OVER (PARTITION BY model_id ORDER BY ts, seq) AS previous_mm
          FROM {packets} WHERE {IS_STATION_PACKET})"""


RAIN_INCREMENTS = build_increments_query("packets")

RAIN_INCREMENTS_LEGACY = f"""
SELECT seq, model_id, ts, newest.seq AS previous_seq,
       coalesce({r2(f"rain_mm - {r2('newest.rain_mm')}")}, 0) AS rainfall_mm
FROM (SELECT *, max(struct_pack(ts, seq, rain_mm)) OVER (PARTITION BY model_id, {day("received_at")} ORDER BY seq
                                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
      FROM packets WHERE {IS_STATION_PACKET} AND rain_mm IS NOT NULL)"""

_STORED_COUNTER = f"""(
    SELECT arg_max(readings.{RAIN_COUNTER_COLUMN}, (readings.ts, readings.seq)) FROM readings
    WHERE readings.device_id = arrived.device_id AND readings.{RAIN_COUNTER_COLUMN} IS NOT NULL)"""

INGEST_RECEIVER_LINES = f"""
WITH parsed AS {PARSED_LINES}
FROM {with_rain(build_readings_query("parsed", build_registry_query("parsed")), _STORED_COUNTER)}"""

REPLAY_PACKETS_TO_ARCHIVE = build_summaries_query(
    with_rain(build_readings_query("packets", build_registry_query("packets")))
)

INGEST_MILESTONES = """
SELECT receiver_id, row_number() OVER (PARTITION BY receiver_id ORDER BY seq) AS n_saved, seq, device_id, received_at
FROM readings QUALIFY n_saved IN (1, 10) OR n_saved % 1000 = 0"""

LATEST_READING = f"""
SELECT device_id, newest.seq, newest.ts, newest.temperature_c, newest.humidity, newest.{RAIN_COUNTER_COLUMN},
       counted.{RAIN_COUNTER_COLUMN} AS last_known_counter, counted.ts AS counter_ts
FROM (SELECT DISTINCT ON (device_id) * FROM readings ORDER BY ts DESC, seq DESC) AS newest
LEFT JOIN (SELECT DISTINCT ON (device_id) * FROM readings WHERE {RAIN_COUNTER_COLUMN} IS NOT NULL ORDER BY ts DESC, seq DESC)
       AS counted USING (device_id)"""

STORE_AND_SCAN_READINGS = f"""
SELECT *, {day()} AS reading_date FROM readings WHERE ts BETWEEN {AS_OF} - INTERVAL 24 HOUR AND {AS_OF}"""

EXPIRE_READINGS = f"""
SELECT device_id, count(*) FILTER (ts < {MIDNIGHT}) AS expired, count(*) FILTER (ts >= {MIDNIGHT}) AS kept,
       min(ts) FILTER (ts >= {MIDNIGHT}) AS oldest_kept, max(ts) FILTER (ts >= {MIDNIGHT}) AS newest_kept
FROM readings GROUP BY device_id"""
