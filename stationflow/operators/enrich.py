"""Add derived columns to a batch or streaming DataFrame that uses the readings column names.

Values stay unrounded because they are inputs to other derived columns; apply ``round_derived`` last.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stationflow.functions import meteo, units
from stationflow.functions.numeric import round_doubles

WIND_SPEEDS = ("wind_speed_max_ms", "wind_speed_avg_ms")
RAIN_AMOUNTS = ("rainfall_mm", "rainfall_mm_accumulated_since_boot")
MOISTURE = ("dew_point_c", "dew_point_f", "dew_point_k", "cloud_base_m", "cloud_base_f")


def with_temperature_units(
    rows: DataFrame, names: Sequence[str] = ("temperature_c",)
) -> DataFrame:
    """For each ``x_c``, add ``x_f`` and ``x_k``."""
    return _with_unit_conversions(
        rows, names, {"c": {"f": units.fahrenheit, "k": units.kelvin}}
    )


def with_wind_units(rows: DataFrame, names: Sequence[str] = WIND_SPEEDS) -> DataFrame:
    """For each ``x_ms``, add ``x_mph``, ``x_kmh`` and ``x_knots``."""
    return _with_unit_conversions(
        rows, names, {"ms": {"mph": units.mph, "kmh": units.kmh, "knots": units.knots}}
    )


def with_length_units(
    rows: DataFrame, names: Sequence[str] = RAIN_AMOUNTS
) -> DataFrame:
    """For each ``x_mm`` add ``x_inch``, and for each ``x_m`` add ``x_f``, in feet."""
    return _with_unit_conversions(
        rows, names, {"mm": {"inch": units.inches}, "m": {"f": units.feet}}
    )


def with_beaufort(rows: DataFrame, names: Sequence[str] = WIND_SPEEDS) -> DataFrame:
    """For each ``x_ms``, add the Beaufort force ``x_bft``."""
    return _with_unit_conversions(rows, names, {"ms": {"bft": meteo.beaufort}})


def with_compass_point(
    rows: DataFrame, name: str = "wind_direction_degrees"
) -> DataFrame:
    """For ``x_degrees``, add the compass point ``x_cardinal``."""
    return _with_unit_conversions(
        rows, [name], {"degrees": {"cardinal": meteo.compass_point}}
    )


def with_dew_point(rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``dew_point_c``, ``dew_point_f`` and ``dew_point_k``."""
    dew_point = meteo.dew_point(col("temperature_c"), col("humidity"), legacy)
    return with_temperature_units(
        rows.withColumn("dew_point_c", dew_point), ["dew_point_c"]
    )


def with_cloud_base(
    rows: DataFrame,
    height_m: Column | float = meteo.STATION_HEIGHT_M,
    legacy: bool = False,
) -> DataFrame:
    """Add ``cloud_base_m`` and ``cloud_base_f``. Requires the ``dew_point_c`` column."""
    cloud_base = meteo.cloud_base(
        col("temperature_c"), col("dew_point_c"), height_m, legacy
    )
    return with_length_units(
        rows.withColumn("cloud_base_m", cloud_base), ["cloud_base_m"]
    )


def with_wind_chill(rows: DataFrame, legacy: bool = False) -> DataFrame:
    return rows.withColumn(
        "wind_chill",
        meteo.wind_chill(col("temperature_c"), col("wind_speed_avg_ms"), legacy),
    )


def with_heat_index(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "heat_index", meteo.heat_index(col("temperature_c"), col("humidity"))
    )


def with_feels_like(rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``feels_like``, along with the ``wind_chill`` and ``heat_index`` columns it is derived from."""
    inputs = map(
        col, ("temperature_c", "wind_speed_avg_ms", "wind_chill", "heat_index")
    )
    return with_heat_index(with_wind_chill(rows, legacy)).withColumn(
        "feels_like", meteo.feels_like(*inputs, legacy)
    )


def round_derived(rows: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Round output values to two decimal places, and ``cloud_base_f`` to whole feet."""
    return round_doubles(rows, keep, whole=["cloud_base_f"])


def _with_unit_conversions(
    rows: DataFrame,
    names: Sequence[str],
    conversions: Mapping[str, Mapping[str, Callable[[Column], Column]]],
) -> DataFrame:
    """Add converted columns, named by replacing the unit token in each underscore-separated column name."""
    new_columns = {}
    for name in names:
        tokens = name.split("_")
        unit = next((token for token in reversed(tokens) if token in conversions), None)
        if unit is None:
            raise ValueError(
                f"column {name!r} names none of the units {', '.join(conversions)}"
            )
        for target_unit, convert in conversions[unit].items():
            new_columns[
                "_".join(target_unit if token == unit else token for token in tokens)
            ] = convert(col(name))
    return rows.withColumns(new_columns)
