"""Plans for ingesting raw lines and packets into the device registry and the reading store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stationflow.functions.times import DAY, HOUR, instant
from stationflow.jobs import ingest, retention
from stationflow.operators import alerts, devices, lines, packets, rain
from stationflow.plans.defaults import AS_OF, new_warehouse
from stationflow.sources.inputs import (
    read_receiver_lines,
    read_table,
    read_device_registry,
)


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify radio announcements and packet candidates in the raw decoder output."""
    return lines.classify_lines(read_table(spark, data_dir, "receiver_lines"))


def packet_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each packet's time string to a UTC timestamp and convert it to the output formats."""
    return lines.packet_event_times(
        read_table(spark, data_dir, "receiver_lines"),
        read_table(spark, data_dir, "receivers"),
    )


def parse_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse packet candidates into typed columns, with a reject reason for invalid packets."""
    parsed_df = lines.parse_packets(
        read_table(spark, data_dir, "receiver_lines"),
        read_table(spark, data_dir, "receivers"),
    )
    return parsed_df.drop("received_at", "line")


def known_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return packets from registered devices of any model."""
    packets_df = read_table(spark, data_dir, "packets")
    return devices.known_devices(
        packets_df, read_table(spark, data_dir, "devices")
    ).select(*packets_df.columns)


def normalize_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize packets from registered weather stations into readings."""
    valid_df = packets.station_packets(read_table(spark, data_dir, "packets"))
    resolved_df = devices.resolve_device_id(
        valid_df, read_table(spark, data_dir, "devices")
    )
    return packets.normalize_readings(resolved_df).drop("received_at", "rainfall_mm")


def register_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign device IDs to new weather stations and return the updated registry."""
    registry = new_warehouse(spark).registry
    existing = registry.append(read_table(spark, data_dir, "devices"))
    added = ingest.register_devices(
        packets.station_packets(read_table(spark, data_dir, "packets")), registry
    )
    return (
        existing.read()
        .withColumn("is_new", lit(False))
        .union(added.read().withColumn("is_new", lit(True)))
    )


def refresh_device_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stale local snapshot with the master registry and return the diff."""
    snapshot = new_warehouse(spark).registry_copy
    snapshot.replace(read_table(spark, data_dir, "cached_devices"))
    return ingest.refresh_device_snapshot(
        read_device_registry(spark, f"{data_dir}/devices.parquet"), snapshot
    )


def rain_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall per packet from each station's counter, handling resets, duplicates and late arrivals."""
    counters_df = rain.with_counter(
        packets.station_packets(read_table(spark, data_dir, "packets"))
    )
    return rain.rain_increments(
        counters_df.select("seq", "model_id", "ts", "counter_mm"),
        ["model_id"],
        "counter_mm",
    )


def rain_increments_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall per packet using the legacy ingestion logic, for migration validation."""
    return rain.arrival_order_increments(
        packets.station_packets(read_table(spark, data_dir, "packets"))
    )


def ingest_receiver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines and return the new readings, using each station's last stored rain counter as its baseline."""
    warehouse = new_warehouse(spark)
    warehouse.registry.replace(read_table(spark, data_dir, "devices"))
    warehouse.registry_copy.replace(read_table(spark, data_dir, "cached_devices"))
    lines_df = read_receiver_lines(spark, f"{data_dir}/receiver_lines.parquet")
    receivers_df = read_table(spark, data_dir, "receivers")
    history_df = read_table(spark, data_dir, "readings")
    return ingest.ingest_lines(lines_df, receivers_df, warehouse, history_df).read()


def replay_packets_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay packets through device registration and normalization to rebuild each station's 15-minute summaries."""
    warehouse = new_warehouse(spark)
    warehouse.registry.replace(read_table(spark, data_dir, "devices"))
    return (
        ingest.replay_packets(read_table(spark, data_dir, "packets"), warehouse)
        .read()
        .drop("weatherreport_id")
    )


def ingest_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1st, 10th and every 1,000th stored reading for each receiver."""
    return alerts.ingest_milestones(read_table(spark, data_dir, "readings"))


def latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and last non-null rain counter for each station."""
    return rain.latest_reading(read_table(spark, data_dir, "readings"))


def store_and_scan_readings(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write readings in two batches, split six hours before ``as_of``, then scan the 24 hours ending at ``as_of``."""
    store = new_warehouse(spark).readings
    readings_df = read_table(spark, data_dir, "readings")
    in_first_batch = col("received_at") < instant(as_of - 6 * HOUR)
    store.add(readings_df.filter(in_first_batch))
    store.add(readings_df.filter(~in_first_batch))
    return store.scan(as_of - DAY, as_of)


def expire_readings(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    keep: retention.RetentionPeriod = "day",
) -> DataFrame:
    """Store all readings, apply the retention policy, and return expired and retained counts per station."""
    store = new_warehouse(spark).readings
    store.add(read_table(spark, data_dir, "readings"))
    return retention.expire_readings(store, as_of, keep)
