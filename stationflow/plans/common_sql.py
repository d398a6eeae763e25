"""Shared DuckDB SQL fragments. Constants are hard-coded so the queries validate the library independently."""


def r2(expr: str) -> str:
    return f"(floor(({expr}) * 100::DOUBLE + 0.500001) / 100)"


def bucket(ts: str, seconds: int | str, offset: int = 0) -> str:
    """Return SQL for the start of the time bucket containing ``ts``, or its end if ``offset`` is 1."""
    return f"to_timestamp((floor(epoch({ts}) / ({seconds})) + {offset}) * ({seconds}))"


def tick(ts: str = "ts") -> str:
    return bucket(ts, 900, 1)


def hour(ts: str = "ts") -> str:
    return bucket(ts, 3600)


def day(ts: str = "ts") -> str:
    return f"timezone('UTC', {ts})::DATE"


def dateutc(ts: str = "ts") -> str:
    return f"strftime(timezone('UTC', {ts}), '%Y-%m-%d %H:%M:%S')"


def rain(condition: str = "true") -> str:
    return f"coalesce(sum(rainfall_mm) FILTER ({condition}), 0)"


def dew_point(magnus_b: str = "237.7") -> str:
    gamma = f"(17.27 * temperature_c / nullif({magnus_b} + temperature_c, 0) + ln(if(humidity > 0, humidity / 100, NULL)))"
    return f"({magnus_b} * {gamma} / nullif(17.27 - {gamma}, 0))"


def wind_chill(to_kmh: str = "* 3.6") -> str:
    wind_factor = f"pow(CASE WHEN wind_speed_avg_ms >= 0 THEN wind_speed_avg_ms {to_kmh} END, 0.16)"
    return f"(13.12 + 0.6215 * temperature_c + (0.3965 * temperature_c - 11.37) * {wind_factor})"


def beaufort(speed: str) -> str:
    thresholds = (0.5, 1.5, 3.3, 5.5, 7.9, 10.7, 13.8, 17.1, 20.7, 24.4, 28.4, 32.6)
    return (
        "("
        + " + ".join(
            f"({speed} + 1e-9 >= {threshold})::INT" for threshold in thresholds
        )
        + ")"
    )


def moisture(dew_point_c: str, temperature: str = "temperature_c") -> str:
    cloud_base = f"(126 * ({temperature} - {dew_point_c}) + 4)"
    return f"""
        {r2(dew_point_c)} AS dew_point_c, {r2(f"1.8 * {dew_point_c} + 32")} AS dew_point_f, {r2(f"{dew_point_c} + 273.15")} AS dew_point_k,
        {r2(cloud_base)} AS cloud_base_m, floor({cloud_base} * 3.281 + 0.500001) AS cloud_base_f"""


def wind_units(prefix: str) -> str:
    factors = {"mph": "2.2369362920544025e0", "kmh": "3.6", "knots": "1.943844"}
    return ", ".join(
        f"{r2(f'{prefix}_ms * {factor}')} AS {prefix}_{unit}"
        for unit, factor in factors.items()
    )


def increment(counter: str, previous: str) -> str:
    return f"""CASE WHEN {counter} IS NULL THEN NULL WHEN {previous} IS NULL THEN 0
                    WHEN {counter} < {previous} THEN {counter} ELSE {counter} - {previous} END"""


AS_OF = "TIMESTAMPTZ '2024-10-26 18:00:00+00'"
MIDNIGHT = "TIMESTAMPTZ '2024-10-26 00:00:00+00'"
RAIN_COUNTER_COLUMN = "rainfall_mm_accumulated_since_boot"
FAHRENHEIT = "(1.8 * temperature_c + 32)"
LEGACY_DEW_POINT = dew_point("(237 / 7)")
IS_STATION_PACKET = "model = 'Bresser-5in1' AND model_id IS NOT NULL AND ts IS NOT NULL"
HAS_VALID_POSITION = (
    "lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)"
)
IS_NETWORK = (
    "network IN ('metoffice', 'openweathermap', 'pwsweather', 'wunderground', 'windy')"
)

_SIMPLE_HEAT = (
    f"(0.5 * ({FAHRENHEIT} + 61 + 1.2 * ({FAHRENHEIT} - 68) + 0.094 * humidity))"
)
HEAT_INDEX = f"""((CASE WHEN {_SIMPLE_HEAT} + 1e-9 >= 80
    THEN -42.379 + 2.04901523 * {FAHRENHEIT} + 10.14333127 * humidity - 0.22475541 * {FAHRENHEIT} * humidity
         - 0.00683783 * {FAHRENHEIT} ^ 2 - 0.05481717 * humidity ^ 2 + 0.00122874 * {FAHRENHEIT} ^ 2 * humidity
         + 0.00085282 * {FAHRENHEIT} * humidity ^ 2 - 0.00000199 * {FAHRENHEIT} ^ 2 * humidity ^ 2
    ELSE {_SIMPLE_HEAT} END - 32) * 5 / 9)"""

COMPASS_POINT = """string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW', ' ')
    [(trunc((wind_direction_degrees + 11.25) / 22.5)::BIGINT % 16 + 16) % 16 + 1]"""

ACKNOWLEDGEMENTS = """(VALUES
    ('metoffice', 200, '{}'), ('openweathermap', 204, ''),
    ('pwsweather', 200, '{"error":null,"success":true}' || chr(10)),
    ('wunderground', 200, 'success' || chr(10)), ('windy', 200, 'SUCCESS')) AS ack(network, status, response)"""

ATTEMPTS = f"""(
    SELECT DISTINCT deliveries.*, ack.status IS NOT NULL AS ok
    FROM deliveries LEFT JOIN {ACKNOWLEDGEMENTS} USING (network, status, response))"""
