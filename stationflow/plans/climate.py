"""Plans for climate records, wind statistics, rain events and regional grids."""

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import climate, proximity, regional, storms, wind
from stationflow.sources.inputs import read_table


def daily_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily extremes, means, total rainfall and maximum gust per station."""
    return climate.daily_climate(read_table(spark, data_dir, "readings"))


def climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive by location, year and month, with subtotals and a fleet total."""
    return climate.climate_rollup(
        read_table(spark, data_dir, "weather_archive"),
        read_table(spark, data_dir, "devices"),
    )


def daily_extremes_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest, wettest and windiest stations for each day."""
    return climate.daily_extremes_top(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "devices")
    )


def frost_heat_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive frost or heat hours for each station."""
    return climate.frost_heat_spells(read_table(spark, data_dir, "readings"))


def fill_interval_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample temperature and humidity to 15-minute intervals, linearly interpolating short gaps."""
    return climate.fill_interval_gaps(read_table(spark, data_dir, "readings"))


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind frequency distribution by compass point and Beaufort force."""
    return wind.wind_rose(read_table(spark, data_dir, "readings"))


def vector_wind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vector mean wind per 15-minute interval with the reported arithmetic mean."""
    return wind.vector_wind(read_table(spark, data_dir, "readings"))


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's positive rainfall readings into rain events."""
    return storms.rain_events(read_table(spark, data_dir, "readings"))


def peak_rain_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's peak rainfall over rolling windows of 15 minutes and 1, 6 and 24 hours."""
    return storms.peak_rain_intensity(read_table(spark, data_dir, "readings"))


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rainfall across neighbouring stations and consecutive hours into rain systems."""
    return storms.rain_systems(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "devices")
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours within 10 kilometres of each station with valid coordinates."""
    return proximity.nearest_stations(read_table(spark, data_dir, "devices"))


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's hourly temperature with the median of its nearest neighbours."""
    readings = read_table(spark, data_dir, "readings")
    devices = read_table(spark, data_dir, "devices")
    return regional.neighbour_temperature_check(readings, devices)


def regional_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly temperature, rainfall and gusts on a half-degree grid."""
    return regional.regional_grid(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "devices")
    )
