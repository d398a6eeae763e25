"""DuckDB SQL equivalents of the plans in ``plans.fleet``, excluding the approximate aggregations."""

from stationflow.plans.common_sql import (
    AS_OF,
    RAIN_COUNTER_COLUMN,
    IS_STATION_PACKET,
    MIDNIGHT,
    day,
    increment,
    r2,
    rain,
    tick,
)

DATA_SUFFICIENCY = f"""
SELECT receiver_id, count(seq) AS n_readings, count(DISTINCT device_id) AS n_devices,
       CASE WHEN n_readings = 0 THEN 'empty' WHEN n_readings < 20 THEN 'insufficient' ELSE 'ok' END AS verdict
FROM (SELECT receiver_id FROM receivers UNION SELECT receiver_id FROM readings)
LEFT JOIN (FROM readings WHERE received_at BETWEEN {MIDNIGHT} AND {AS_OF}) USING (receiver_id) GROUP BY receiver_id"""

RECEIVER_SILENCE = """
SELECT receiver_id, last_heard, resumed_at, (epoch_us(ended_at) - epoch_us(last_heard)) // 1000000 AS silent_seconds,
       (SELECT count(*) FROM notifications
        WHERE notifications.receiver_id = gaps.receiver_id AND category = 'error'
          AND ts > last_heard AND ts <= ended_at)
       AS errors_logged
FROM (SELECT receiver_id, received_at AS last_heard,
             lead(received_at) OVER (PARTITION BY receiver_id ORDER BY received_at) AS resumed_at,
             coalesce(resumed_at, (SELECT max(received_at) FROM packets)) AS ended_at
      FROM (SELECT DISTINCT receiver_id, received_at FROM packets)) AS gaps
WHERE ended_at >= last_heard + INTERVAL 15 MINUTE"""

DETECT_SILENCE = """
SELECT device_id, received_at AS last_heard,
       lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at,
       coalesce(resumed_at, (SELECT max(received_at) FROM readings)) AS ended_at
FROM readings QUALIFY ended_at >= last_heard + INTERVAL 15 MINUTE"""

STATION_AVAILABILITY = f"""
SELECT device_id, device_id IN (SELECT device_id FROM devices) AS registered, count(seq) AS n_readings,
       min(ts) AS first_ts, max(ts) AS last_ts, count(DISTINCT tick) AS intervals_heard,
       coalesce((epoch(max(tick)) - epoch(min(tick)))::BIGINT // 900 + 1, 0) AS intervals_expected,
       intervals_heard / nullif(intervals_expected, 0) AS availability, max(gap) // 1000000 AS longest_gap_seconds
FROM (SELECT *, {tick()} AS tick, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY device_id ORDER BY ts)) AS step,
             nullif(step, 0) AS gap
      FROM readings)
FULL JOIN devices USING (device_id) GROUP BY device_id"""

LOW_BATTERY_EPISODES = f"""
SELECT device_id, min(tick) AS first_low, max(tick) AS last_low, count(*) AS n_ticks,
       last(next_tick ORDER BY tick) AS recovered_at
FROM (SELECT *, lead(tick) OVER in_time AS next_tick, count(*) FILTER (good) OVER in_time AS episode
      FROM (SELECT device_id, {tick()} AS tick, bool_or(device_battery_status) AS good FROM readings
            WHERE device_battery_status IS NOT NULL GROUP BY ALL)
      WINDOW in_time AS (PARTITION BY device_id ORDER BY tick))
WHERE NOT good GROUP BY device_id, episode"""

READING_QUALITY_FLAGS = """
WITH steps AS (
    SELECT seq, device_id, ts, temperature_c - lag(temperature_c) OVER in_order AS over_previous,
           temperature_c - lead(temperature_c) OVER in_order AS over_next,
           lag(ts) OVER in_order >= ts - INTERVAL 15 MINUTE
           AND lead(ts) OVER in_order <= ts + INTERVAL 15 MINUTE AS near
    FROM readings WHERE temperature_c IS NOT NULL WINDOW in_order AS (PARTITION BY device_id ORDER BY ts, seq)),
runs AS (
    SELECT *, count(*) FILTER (over_previous <> 0) OVER (PARTITION BY device_id ORDER BY ts, seq) AS run FROM steps),
flags AS (
    SELECT seq, near AND (over_previous > 10.005 AND over_next > 10.005
                          OR over_previous < -10.005 AND over_next < -10.005) AS is_spike,
           count(*) OVER whole_run >= 10
           AND max(ts) OVER whole_run >= min(ts) OVER whole_run + INTERVAL 2 HOUR AS is_stuck
    FROM runs WINDOW whole_run AS (PARTITION BY device_id, run))
SELECT seq, device_id, ts,
       coalesce(humidity <= 0 OR humidity > 100 OR rainfall_mm < 0 OR wind_speed_avg_ms < 0
                OR wind_speed_max_ms < wind_speed_avg_ms OR wind_direction_degrees NOT BETWEEN 0 AND 360, false)
       AS out_of_range, coalesce(is_spike, false) AS spike, coalesce(is_stuck, false) AS stuck
FROM readings LEFT JOIN flags USING (seq) WHERE out_of_range OR spike OR stuck"""

RAIN_COUNTER_AUDIT = f"""
SELECT device_id, {day()} AS obs_date, {r2(rain())} AS booked_mm,
       {r2(f"coalesce(sum({increment(RAIN_COUNTER_COLUMN, 'previous')}), 0)")} AS implied_mm,
       {r2("implied_mm - booked_mm")} AS missing_mm, count(*) FILTER ({RAIN_COUNTER_COLUMN} < previous) AS resets,
       count(*) FILTER (rainfall_mm < 0) AS negative_readings
FROM (SELECT *, lag({RAIN_COUNTER_COLUMN} IGNORE NULLS) OVER (PARTITION BY device_id ORDER BY ts, seq) AS previous FROM readings)
GROUP BY 1, 2"""

LINK_QUALITY = f"""
WITH heard AS (FROM packets WHERE {IS_STATION_PACKET})
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY n_heard DESC, median_snr DESC NULLS LAST, receiver_id) = 1
          AS is_best
FROM (SELECT model_id, receiver_id, count(*) AS n_packets, count(DISTINCT ts) AS n_heard,
             n_heard / min(n_sent) AS heard_share, {r2("avg(rssi)")} AS mean_rssi, {r2("avg(noise)")} AS mean_noise,
             {r2("median(snr)")} AS median_snr
      FROM heard JOIN (SELECT model_id, count(DISTINCT ts) AS n_sent FROM heard GROUP BY model_id) USING (model_id)
      GROUP BY 1, 2)"""

BEST_PACKET_COPIES = """
SELECT model, model_id, ts, seq, receiver_id, snr, temperature_c, humidity, rain_mm,
       count(*) OVER copies AS n_copies, count(DISTINCT receiver_id) OVER copies AS n_receivers
FROM packets WHERE model IS NOT NULL AND model_id IS NOT NULL AND ts IS NOT NULL
WINDOW copies AS (PARTITION BY model, model_id, ts)
QUALIFY row_number() OVER (copies ORDER BY snr DESC NULLS LAST, seq) = 1"""

RECEIVER_COVERAGE_GROUPS = """
WITH RECURSIVE links AS (
    SELECT DISTINCT model_id, receiver_id FROM packets WHERE model = 'Bresser-5in1' AND model_id IS NOT NULL),
reached(origin, receiver_id) AS (
    SELECT receiver_id, receiver_id FROM links
    UNION
    SELECT origin, other.receiver_id FROM reached JOIN links USING (receiver_id) JOIN links AS other USING (model_id)),
members AS (SELECT receiver_id, min(origin) AS group_id FROM reached GROUP BY receiver_id),
stations AS (SELECT group_id, model_id, count(*) AS heard_by FROM links JOIN members USING (receiver_id) GROUP BY ALL)
SELECT receiver_id, group_id, count(*) OVER (PARTITION BY group_id) AS n_receivers, n_stations, n_shared
FROM members
JOIN (SELECT group_id, count(*) AS n_stations, count(*) FILTER (heard_by > 1) AS n_shared FROM stations GROUP BY ALL)
USING (group_id)"""

SENSOR_ID_CHAINS = """
WITH RECURSIVE firsts AS (SELECT DISTINCT ON (device_id) device_id, receiver_id, ts FROM readings ORDER BY ts, seq),
lasts AS (SELECT DISTINCT ON (device_id) device_id, receiver_id, ts FROM readings ORDER BY ts DESC, seq DESC),
links AS (
    SELECT firsts.device_id, first(lasts.device_id ORDER BY lasts.ts DESC, lasts.device_id) AS predecessor_id
    FROM firsts LEFT JOIN lasts
      ON lasts.receiver_id = firsts.receiver_id AND lasts.ts < firsts.ts AND lasts.ts >= firsts.ts - INTERVAL 1 HOUR
    GROUP BY 1),
chains AS (
    SELECT *, device_id AS root_id, 0 AS hops FROM links WHERE predecessor_id IS NULL
    UNION ALL
    SELECT links.*, root_id, hops + 1 FROM links JOIN chains ON links.predecessor_id = chains.device_id)
SELECT *, count(*) OVER (PARTITION BY root_id) AS chain_size FROM chains"""
