"""DuckDB SQL equivalents of ``plans.uploads``."""

from stationflow.plans.common_sql import (
    AS_OF,
    ATTEMPTS,
    FAHRENHEIT,
    IS_NETWORK,
    LEGACY_DEW_POINT,
    MIDNIGHT,
    dateutc,
    day,
    dew_point,
    r2,
    rain,
    tick,
)

ADDRESSED_REPORTS = """(
    FROM queued_reports JOIN network_accounts USING (device_id, network) WHERE enabled AND station_id <> '')"""


def inches(millimetres: str) -> str:
    return r2(f"{millimetres} * 0.0393700787")


def mph(speed: str) -> str:
    return r2(f"{speed} * 2.2369362920544025e0")


def _trailing_rain(hours: int) -> str:
    frame = f"RANGE INTERVAL {hours * 60 - 15} MINUTE PRECEDING"
    return f"sum(rain_interval) OVER (PARTITION BY device_id ORDER BY ts {frame})"


_TICKS = f"""(
SELECT *, {_trailing_rain(1)} AS rain_1h, {_trailing_rain(6)} AS rain_6h, {_trailing_rain(24)} AS rain_24h,
       {_trailing_rain(730)} AS rain_month, {_trailing_rain(8760)} AS rain_year,
       sum(rain_interval) OVER (PARTITION BY device_id, {day("ts - INTERVAL 15 MINUTE")} ORDER BY ts) AS rain_today
FROM (
    SELECT device_id, tick AS ts, avg(temperature_c) AS temperature_c, avg(humidity) AS humidity,
           avg(wind_speed_avg_ms) AS speed, avg(wind_direction_degrees) AS direction, {rain()} AS rain_interval,
           bool_or(recent) AS just_heard, avg(wind_speed_avg_ms) FILTER (recent) AS recent_speed,
           avg(wind_direction_degrees) FILTER (recent) AS recent_direction
    FROM (SELECT *, {tick()} AS tick, ts >= tick - INTERVAL 2 MINUTE AS recent FROM readings) GROUP BY 1, 2))"""


def _subscribed_ticks(network: str) -> str:
    return f"{_TICKS} JOIN network_accounts USING (device_id) WHERE enabled AND network = '{network}'"


_DEW_POINT_F = r2(f"1.8 * {dew_point()} + 32")

METOFFICE_UPLOAD = f"""
SELECT device_id, ts, {dateutc()} AS dateutc, {inches("rain_today")} AS dailyrainin, {_DEW_POINT_F} AS dewptf,
       {r2("humidity")} AS humidity, {inches("rain_interval")} AS rainin, {r2(FAHRENHEIT)} AS tempf,
       {r2("direction")} AS winddir, {mph("speed")} AS windspeedmph
FROM {_subscribed_ticks("metoffice")}"""

OPENWEATHERMAP_UPLOAD = f"""
SELECT device_id, ts, epoch(ts)::BIGINT AS dt, {r2("temperature_c")} AS temperature, {r2("speed")} AS wind_speed,
       {r2("direction")} AS wind_deg, {r2("humidity")} AS humidity, {r2("rain_1h")} AS rain_1h,
       {r2("rain_6h")} AS rain_6h, {r2("rain_24h")} AS rain_24h
FROM {_subscribed_ticks("openweathermap")}"""

PWSWEATHER_UPLOAD = f"""
SELECT device_id, ts, {dateutc()} AS dateutc, {r2("direction")} AS winddir, {mph("speed")} AS windspeedmph,
       {r2(FAHRENHEIT)} AS tempf, {inches("rain_1h")} AS rainin, {inches("rain_24h")} AS dailyrainin,
       {inches("rain_month")} AS monthrainin, {inches("rain_year")} AS yearrainin, {_DEW_POINT_F} AS dewptf,
       {r2("humidity")} AS humidity
FROM {_subscribed_ticks("pwsweather")}"""

WUNDERGROUND_UPLOAD = f"""
SELECT device_id, ts, {dateutc()} AS dateutc, {r2("direction")} AS winddir, {mph("speed")} AS windspeedmph,
       {mph("recent_speed")} AS windspdmph_avg2m, {r2("recent_direction")} AS winddir_avg2m,
       {r2("humidity")} AS humidity, {_DEW_POINT_F} AS dewptf, {r2(FAHRENHEIT)} AS tempf,
       {inches("rain_1h")} AS rainin, {inches("rain_today")} AS dailyrainin
FROM {_subscribed_ticks("wunderground")} AND just_heard"""

WINDY_UPLOAD = f"""
SELECT device_id, ts, {dateutc()} AS dateutc, {r2("temperature_c")} AS temp, {r2("speed")} AS wind,
       {r2("direction")} AS winddir, {r2("humidity")} AS rh, {dew_point()} AS dewpoint, {r2("rain_1h")} AS precip
FROM {_subscribed_ticks("windy")}"""


def _scheduled_reports(legacy: bool) -> str:
    def within(minutes: int) -> str:
        return f"ts >= {AS_OF} - INTERVAL {minutes} MINUTE"

    def when_network(condition: str, **fields: str) -> str:
        return ", ".join(
            f"CASE WHEN network {condition} THEN {expr} END AS {name}"
            for name, expr in fields.items()
        )

    wind_minutes = 15 if legacy else 2
    is_imperial = "IN ('metoffice', 'pwsweather', 'wunderground')"
    is_wunderground = "= 'wunderground'"
    short_term_rain = f"""CASE network WHEN 'metoffice' THEN rain_interval
                     WHEN 'pwsweather' THEN {"day_rain" if legacy else "hour_rain"} ELSE hour_rain END"""
    return f"""
    WITH conditions AS (
        SELECT device_id, bool_or({within(15)}) AS heard, bool_or({within(2)}) AS just_heard,
               avg(temperature_c) FILTER ({within(15)}) AS temperature_c,
               avg(humidity) FILTER ({within(15)}) AS humidity,
               avg(wind_speed_avg_ms) FILTER ({within(15)}) AS speed,
               avg(wind_direction_degrees) FILTER ({within(15)}) AS direction,
               avg(wind_speed_avg_ms) FILTER ({within(wind_minutes)}) AS recent_speed,
               avg(wind_direction_degrees) FILTER ({within(wind_minutes)}) AS recent_direction,
               {rain(within(15))} AS rain_interval, {rain(f"ts >= {MIDNIGHT}")} AS rain_today,
               {rain(within(60))} AS hour_rain, {rain(within(360))} AS six_hour_rain, {rain(within(1440))} AS day_rain,
               {rain(within(730 * 60))} AS month_rain, {rain(within((730 if legacy else 365) * 1440))} AS year_rain
        FROM readings WHERE ts <= {AS_OF} GROUP BY device_id)
    SELECT network, device_id, {AS_OF} AS ts,
           {when_network(is_imperial, dailyrainin=inches("if(network = 'pwsweather', day_rain, rain_today)"))},
           {when_network(is_imperial, dewptf=r2("1.8 * dew + 32"))}, {when_network("<> 'windy'", humidity=r2("humidity"))},
           {when_network(is_imperial, rainin=inches(short_term_rain), tempf=r2(FAHRENHEIT))},
           {when_network("<> 'openweathermap'", winddir=r2("direction"))}, {when_network(is_imperial, windspeedmph=mph("speed"))},
           {when_network("= 'openweathermap'", temperature=r2("temperature_c"), wind_speed=r2("speed"))},
           {when_network("= 'openweathermap'", wind_deg=r2("direction"))},
           {when_network("= 'openweathermap'", rain_1h=r2("hour_rain"), rain_6h=r2("six_hour_rain"), rain_24h=r2("day_rain"))},
           {when_network("= 'pwsweather'", monthrainin=inches("month_rain"), yearrainin=inches("year_rain"))},
           {when_network(is_wunderground, windspdmph_avg2m=mph("recent_speed"), winddir_avg2m=r2("recent_direction"))},
           {when_network("= 'windy'", temp=r2("temperature_c"), wind=r2("speed"), rh=r2("humidity"), dewpoint="dew")},
           {when_network("= 'windy'", precip=r2("hour_rain"))}
    FROM (SELECT *, {LEGACY_DEW_POINT if legacy else dew_point()} AS dew FROM conditions)
    JOIN network_accounts USING (device_id)
    WHERE enabled AND {IS_NETWORK} AND heard AND (just_heard OR network <> 'wunderground')"""


SCHEDULED_NETWORK_REPORTS = _scheduled_reports(legacy=False)

LEGACY_NETWORK_REPORTS = _scheduled_reports(legacy=True)


def _query_string(parameters: str) -> str:
    string_params = dict.fromkeys(("siteid", "ID", "station"), "station_id")
    string_params |= {
        "dateutc": dateutc(),
        "softwaretype": "softwaretype",
        "action": "'updateraw'",
    }

    def encode_param(name: str) -> str:
        if name in string_params:
            return f"replace(url_encode({string_params[name]}), '%20', '+')"
        return f"""regexp_replace(rtrim("{name}"::DECIMAL(38, 6)::VARCHAR, '0'), '[.]$', '.0')"""

    return (
        "concat_ws('&', "
        + ", ".join(f"'{name}=' || {encode_param(name)}" for name in parameters.split())
        + ")"
    )


_QUERY_STRINGS = {
    "metoffice": "siteid dateutc softwaretype dailyrainin dewptf humidity rainin tempf winddir windspeedmph",
    "pwsweather": """ID dateutc winddir windspeedmph tempf rainin dailyrainin monthrainin yearrainin dewptf humidity
                     softwaretype action""",
    "wunderground": """action ID dateutc winddir windspeedmph windspdmph_avg2m winddir_avg2m humidity dewptf tempf
                       rainin dailyrainin softwaretype""",
    "windy": "station dateutc temp wind winddir rh dewpoint precip",
}

ENCODE_QUERY_REQUESTS = " UNION ALL ".join(
    f"""SELECT report_id, network, device_id, {_query_string(parameters)} AS query_string
        FROM {ADDRESSED_REPORTS} WHERE network = '{network}'"""
    for network, parameters in _QUERY_STRINGS.items()
)

ENCODE_JSON_REQUESTS = f"""
SELECT report_id, device_id, station_id, dt,
       '[' || json_merge_patch('{{}}', to_json(struct_pack(
           station_id, dt, temperature, wind_speed, wind_deg, humidity, rain_1h, rain_6h, rain_24h))) || ']' AS body
FROM (SELECT *, floor(epoch(ts))::BIGINT AS dt FROM {ADDRESSED_REPORTS} WHERE network = 'openweathermap')"""

CLASSIFY_DELIVERIES = f"""
SELECT delivery_id, report_id, network, device_id,
       CASE WHEN ok THEN 'acknowledged' WHEN status IS NULL THEN 'no_answer'
            WHEN status BETWEEN 400 AND 599 THEN 'http_error' ELSE 'wrong_answer' END AS outcome
FROM {ATTEMPTS}"""

DELIVERY_SUCCESS_DAILY = f"""
WITH dated AS (SELECT *, {day("sent_at")} AS sent_date FROM {ATTEMPTS}),
failures AS (
    SELECT network, sent_date, status AS top_failure_status FROM dated WHERE NOT ok AND status IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY row_number() OVER (PARTITION BY network, sent_date ORDER BY count(*) DESC, status) = 1)
FROM (SELECT network, sent_date, count(*) AS attempts, count(*) FILTER (ok) AS acknowledged,
             acknowledged / attempts AS success_rate, count(DISTINCT report_id) AS n_reports,
             count(DISTINCT device_id) AS n_devices, avg(elapsed_ms) AS mean_elapsed_ms
      FROM dated GROUP BY 1, 2)
LEFT JOIN failures USING (network, sent_date)"""

DELIVERY_FAILURE_RUNS = f"""
SELECT first(delivery_id ORDER BY number) AS first_delivery_id, network, device_id, min(sent_at) AS first_failed_at,
       max(sent_at) AS last_failed_at, count(*) AS attempts, count(DISTINCT report_id) AS n_reports,
       last(next_sent_at ORDER BY number) AS recovered_at
FROM (SELECT *, row_number() OVER in_order AS number, lead(sent_at) OVER in_order AS next_sent_at,
             count(*) FILTER (ok) OVER in_order AS run
      FROM {ATTEMPTS} WINDOW in_order AS (PARTITION BY network, device_id ORDER BY sent_at, delivery_id))
WHERE NOT ok GROUP BY network, device_id, run"""

UNACKNOWLEDGED_REPORTS = f"""
SELECT report_id, queued.network, queued.device_id, ts, count(delivery_id) AS attempts, max(sent_at) AS last_sent_at,
       last(status ORDER BY sent_at, delivery_id) AS last_status,
       report_id IN (SELECT report_id FROM {ADDRESSED_REPORTS}) AS can_retry
FROM queued_reports AS queued LEFT JOIN {ATTEMPTS} USING (report_id)
GROUP BY 1, 2, 3, 4 HAVING NOT coalesce(bool_or(ok), false)"""

REPORT_DIGESTS = f"""
WITH destinations AS (
    SELECT DISTINCT 'archive' AS destination, device_id, 4 AS every FROM readings
    UNION ALL
    SELECT network, device_id, if(digest_every >= 1, digest_every, 2880) FROM network_accounts
    WHERE enabled AND {IS_NETWORK})
SELECT *, format('{{}}: device {{}} has made {{}} reports. Latest: temperature {{}} °C, humidity {{}} %, rain {{}} mm.',
                 destination, device_id, n_reports, coalesce(temperature_c::VARCHAR, 'unknown'),
                 coalesce(humidity::VARCHAR, 'unknown'), rainfall_mm::VARCHAR) AS message
FROM (SELECT destination, device_id, ts,
             row_number() OVER (PARTITION BY destination, device_id ORDER BY ts) AS n_reports,
             {r2("temperature_c")} AS temperature_c, {r2("humidity")} AS humidity,
             {r2("if(destination IN ('archive', 'metoffice'), rain_interval, rain_1h)")} AS rainfall_mm
      FROM {_TICKS} JOIN destinations USING (device_id) WHERE just_heard OR destination <> 'wunderground'
      QUALIFY n_reports % every = 0)"""

ALERT_FEED = f"""
SELECT ts, category, receiver_id, delivery_id,
       concat(strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S.%f'), if(category = 'error', ' [!] ''', ' [R] '''),
              caller, ''': ', message) AS alert_text
FROM (FROM notifications WHERE category IN ('error', 'report')
      UNION ALL BY NAME
      SELECT sent_at AS ts, 'error' AS category, delivery_id, 'send' AS caller,
             network || ': report ' || report_id || ' failed' AS message
      FROM {ATTEMPTS} WHERE NOT ok)"""
