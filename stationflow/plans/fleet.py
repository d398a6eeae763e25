"""Plans for monitoring fleet availability, signal quality and data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import health, radio, rain, sketches
from stationflow.plans.defaults import AS_OF
from stationflow.sources.inputs import read_table


def data_sufficiency(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check whether each receiver stored enough readings between midnight and ``as_of`` to report."""
    return health.data_sufficiency(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "receivers"),
        as_of,
    )


def receiver_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receiver outages of at least 15 minutes and count the errors logged during each."""
    return health.receiver_silence(
        read_table(spark, data_dir, "packets"),
        read_table(spark, data_dir, "notifications"),
    )


def detect_silence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 15 minutes in which no readings were received from a station."""
    return health.detect_silence(read_table(spark, data_dir, "readings"), "device_id")


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data availability for each station, including unregistered stations."""
    return health.station_availability(
        read_table(spark, data_dir, "readings"), read_table(spark, data_dir, "devices")
    )


def low_battery_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's low-battery periods and their recovery times, if any."""
    return health.low_battery_episodes(read_table(spark, data_dir, "readings"))


def reading_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings flagged for out-of-range values, spikes or a stuck temperature sensor."""
    return health.reading_quality_flags(read_table(spark, data_dir, "readings"))


def rain_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's recorded daily rainfall against its cumulative rain counter."""
    return rain.rain_counter_audit(read_table(spark, data_dir, "readings"))


def link_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute radio link quality metrics for each observed station-receiver pair."""
    return radio.link_quality(read_table(spark, data_dir, "packets"))


def best_packet_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate packets, keeping the copy of each transmission with the highest SNR."""
    return radio.best_packet_copies(read_table(spark, data_dir, "packets"))


def receiver_coverage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group receivers into connected components of directly or transitively overlapping coverage."""
    return radio.receiver_coverage_groups(read_table(spark, data_dir, "packets"))


def sensor_id_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link the successive device IDs of each physical station across battery changes."""
    return radio.sensor_id_chains(read_table(spark, data_dir, "readings"))


def weather_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of temperature, humidity and gusts, per station and fleet-wide."""
    return sketches.weather_percentiles(read_table(spark, data_dir, "readings"))


def distinct_transmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transmitter counts per receiver and hour, and fleet-wide."""
    return sketches.distinct_transmitters(read_table(spark, data_dir, "packets"))


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of packet arrival delay, per receiver and fleet-wide."""
    return sketches.arrival_delay_percentiles(read_table(spark, data_dir, "packets"))
