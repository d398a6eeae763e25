"""Plans for per-reading derived quantities and weather conditions over trailing windows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import HOUR, QUARTER_HOUR
from stationflow.operators import climate, enrich, horizons
from stationflow.plans.defaults import AS_OF
from stationflow.sources.inputs import read_table


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to Fahrenheit, kelvin, inches, mph, km/h and knots."""
    readings = read_table(spark, data_dir, "readings")
    converted = enrich.with_wind_units(
        enrich.with_length_units(enrich.with_temperature_units(readings))
    )
    return _select_derived_columns(converted, readings)


def wind_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Beaufort forces and compass point for each reading."""
    readings = read_table(spark, data_dir, "readings")
    return _select_derived_columns(
        enrich.with_compass_point(enrich.with_beaufort(readings)), readings
    )


def dew_point_cloud_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dew point and estimated cloud base for each reading."""
    readings = read_table(spark, data_dir, "readings")
    return _select_derived_columns(
        enrich.with_cloud_base(enrich.with_dew_point(readings)), readings
    )


def apparent_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind chill, heat index and feels-like temperature for each reading."""
    readings = read_table(spark, data_dir, "readings")
    return _select_derived_columns(enrich.with_feels_like(readings), readings)


def legacy_formula_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's derived values using the legacy writer's formulas, for comparison with legacy archives."""
    readings = read_table(spark, data_dir, "readings")
    derived = (
        readings.transform(enrich.with_dew_point, legacy=True)
        .transform(enrich.with_cloud_base, legacy=True)
        .transform(enrich.with_feels_like, legacy=True)
    )
    return _select_derived_columns(
        derived.drop("dew_point_f", "dew_point_k", "cloud_base_f", "heat_index"),
        readings,
    )


def current_conditions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each reporting station's interval means, two-minute wind averages and rain totals at ``as_of``."""
    conditions = horizons.conditions_at(read_table(spark, data_dir, "readings"), as_of)
    rain_columns = (
        "rain_15min",
        "rain_1h",
        "rain_6h",
        "rain_24h",
        "rain_today",
        "rain_month",
        "rain_year",
    )
    return round_doubles(
        conditions.withColumnRenamed("rain_interval", "rain_15min").select(
            "device_id",
            "n_readings",
            *horizons.INTERVAL_MEANS,
            *horizons.RECENT_WIND_MEANS,
            *rain_columns
        )
    )


def combine_horizons(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return one row per reporting station with its extremes for the last 15 minutes, last hour and day to date."""
    readings = read_table(spark, data_dir, "readings")
    readings_by_horizon = {
        "interval": horizons.filter_trailing_window(readings, as_of, QUARTER_HOUR),
        "hour": horizons.filter_trailing_window(readings, as_of, HOUR),
        "today": horizons.filter_day_to_date(readings, as_of),
    }
    return horizons.combine_horizons(
        {name: climate.compute_extremes(df) for name, df in readings_by_horizon.items()}
    )


def trailing_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rain totals over the trailing hour, 6 hours, day, month and year, per station and reading timestamp."""
    return horizons.trailing_rain(read_table(spark, data_dir, "readings"))


def daily_rain_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its station's running rain total since UTC midnight."""
    return horizons.daily_rain_running(read_table(spark, data_dir, "readings"))


def _select_derived_columns(enriched: DataFrame, readings: DataFrame) -> DataFrame:
    derived_columns = (
        name for name in enriched.columns if name not in readings.columns
    )
    return enrich.round_derived(
        enriched.select("seq", "device_id", "ts", *derived_columns)
    )
