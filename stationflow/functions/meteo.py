"""Meteorological formulas. Inputs are in Celsius, percent and m/s; null or undefined inputs return null.

``legacy=True`` reproduces the legacy archive writer, including its bugs, so that new data can be compared with
old archives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, ln, pmod, rint, try_divide, when

from stationflow.functions import units

# Magnus coefficients. Legacy archives were written with 237/7 instead of 237.7.
MAGNUS_A = 17.27
MAGNUS_B = 237.7
LEGACY_MAGNUS_B = 237 / 7

# Increase in cloud base per degree of dew point spread, and the assumed station height.
CLOUD_METRES_PER_DEGREE = 126
STATION_HEIGHT_M = 4

# Lower bounds in m/s of Beaufort forces 1 to 12.
BEAUFORT_BOUNDS = (0.5, 1.5, 3.3, 5.5, 7.9, 10.7, 13.8, 17.1, 20.7, 24.4, 28.4, 32.6)

# The 16 compass points, clockwise from north.
COMPASS_POINTS = (
    "N",
    "NNE",
    "NE",
    "ENE",
    "E",
    "ESE",
    "SE",
    "SSE",
    "S",
    "SSW",
    "SW",
    "WSW",
    "W",
    "WNW",
    "NW",
    "NNW",
)

# Rothfusz heat index regression: row i, column j multiplies (temperature in Fahrenheit)^i * humidity^j.
ROTHFUSZ_COEFFICIENTS = (
    (-42.379, 10.14333127, -0.05481717),
    (2.04901523, -0.22475541, 0.00085282),
    (-0.00683783, 0.00122874, -0.00000199),
)

# Floating-point tolerance: depending on summation order, a mean that should equal a threshold can fall just below it.
_EPSILON = 1e-9


def dew_point(temperature: Column, humidity: Column, legacy: bool = False) -> Column:
    b = LEGACY_MAGNUS_B if legacy else MAGNUS_B
    gamma = try_divide(temperature * MAGNUS_A, temperature + b) + ln(humidity / 100)
    return try_divide(gamma * b, MAGNUS_A - gamma)


def cloud_base(
    temperature: Column,
    dew_point_c: Column,
    height_m: Column | float = STATION_HEIGHT_M,
    legacy: bool = False,
) -> Column:
    """Estimate the convective cloud base in metres. Legacy mode first rounds the temperature to a whole degree."""
    air_temperature = rint(temperature) if legacy else temperature
    return (air_temperature - dew_point_c) * CLOUD_METRES_PER_DEGREE + height_m


def wind_chill(temperature: Column, speed: Column, legacy: bool = False) -> Column:
    """Compute wind chill at any temperature. Legacy mode incorrectly divides by 3.6 instead of multiplying."""
    speed_kmh = speed / units.KMH_PER_MS if legacy else units.kmh(speed)
    return when(
        speed >= 0,
        13.12
        + 0.6215 * temperature
        + (0.3965 * temperature - 11.37) * F.pow(speed_kmh, 0.16),
    )


def heat_index(temperature: Column, humidity: Column) -> Column:
    """Compute Steadman's simple estimate, switching to the Rothfusz regression once it reaches 80 Fahrenheit."""
    degrees_f = units.fahrenheit(temperature)
    steadman = 0.5 * (degrees_f + 61 + 1.2 * (degrees_f - 68) + 0.094 * humidity)
    regression = _quadratic(
        degrees_f, *(_quadratic(humidity, *row) for row in ROTHFUSZ_COEFFICIENTS)
    )
    return units.fahrenheit_to_celsius(
        when(steadman + _EPSILON >= 80, regression).otherwise(steadman)
    )


def feels_like(
    temperature: Column,
    speed: Column,
    chill: Column,
    heat: Column,
    legacy: bool = False,
) -> Column:
    """Return wind chill if cold and windy, heat index if hot, else temperature. Legacy converts to Celsius twice."""
    degrees_f = units.fahrenheit(temperature)
    if legacy:
        chill = units.fahrenheit_to_celsius(chill)
        heat = units.fahrenheit_to_celsius(heat)
    return (
        when((degrees_f <= 50) & (speed > 3), chill)
        .when(degrees_f >= 80, heat)
        .otherwise(temperature)
    )


def beaufort(speed: Column) -> Column:
    """Return the Beaufort force, 0 to 12. A speed exactly on a boundary gets the higher force."""
    adjusted_speed = speed + _EPSILON
    force_expr = when(speed.isNull(), None)
    for force, bound in enumerate(BEAUFORT_BOUNDS):
        force_expr = force_expr.when(adjusted_speed < bound, force)
    return force_expr.otherwise(len(BEAUFORT_BOUNDS))


def compass_point(degrees: Column) -> Column:
    sector = ((degrees + 11.25) / 22.5 % 16).try_cast("int")
    return get(lit(list(COMPASS_POINTS)), pmod(sector, 16))


def _quadratic(
    x: Column,
    constant: Column | float,
    linear: Column | float,
    quadratic: Column | float,
) -> Column:
    return (x * quadratic + linear) * x + constant
