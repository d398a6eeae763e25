"""Plans for statistical fits and machine learning models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationflow.models import calibration, faults, fits, forecast, regimes, surface
from stationflow.plans.defaults import TRAINING_CUTOFF
from stationflow.sources.inputs import read_table


def temperature_bias_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each temperature sensor's constant bias relative to nearby stations."""
    return calibration.temperature_bias_calibration(
        *_load_readings_and_devices(spark, data_dir)
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each station's temperature three hours ahead, for the hours after the training cutoff."""
    return forecast.temperature_forecast(
        *_load_readings_and_devices(spark, data_dir), cutoff
    )


def rain_nowcast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each station's probability of rain in the next hour, for the hours after the training cutoff."""
    return forecast.rain_nowcast(read_table(spark, data_dir, "readings"), cutoff)


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster station-hours into six weather regimes by temperature, humidity and wind."""
    return regimes.weather_regimes(read_table(spark, data_dir, "readings"))


def wind_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to each station's wind speeds."""
    return fits.wind_weibull_fit(read_table(spark, data_dir, "readings"))


def frequency_drift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of frequency on temperature for each transmitter."""
    return fits.frequency_drift_fit(read_table(spark, data_dir, "readings"))


def sensor_fault_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station-days by sensor fault score."""
    return faults.sensor_fault_scores(*_load_readings_and_devices(spark, data_dir))


def temperature_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate hourly station temperatures onto a grid, with uncertainty estimates."""
    return surface.temperature_surface(*_load_readings_and_devices(spark, data_dir))


def _load_readings_and_devices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "readings"), read_table(
        spark, data_dir, "devices"
    )
