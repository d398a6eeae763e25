"""Plans that replay historical data through the streaming jobs to show what they would have produced.

Each table is published to a feed in arrival order. The job starts once per load and stops after processing all
available data, so every replay also exercises checkpoint recovery. The number of loads does not change the result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, unix_micros

from stationflow import schemas
from stationflow.functions.times import (
    EPOCH,
    MICROSECOND,
    get_time_range,
    instant,
    next_tick,
)
from stationflow.operators.joins import look_up
from stationflow.operators.requests import Transport, dry_run
from stationflow.plans.defaults import new_warehouse
from stationflow.sources.archives import Archive
from stationflow.sources.inputs import read_table
from stationflow.sources.table import Table
from stationflow.sources.warehouse import Warehouse
from stationflow.sources.workspace import working_folder
from stationflow.streaming import (
    archiving,
    conditions,
    ingest,
    operator_log,
    rain,
    reports,
    totals,
    watchdog,
)
from stationflow.streaming.feed import Feed
from stationflow.streaming.running import LATENESS, MILLISECOND
from stationflow.streaming.service import StationService

LOADS = 2


def station_service(
    spark: SparkSession,
    data_dir: str,
    loads: int = LOADS,
    transport: Transport = dry_run,
) -> DataFrame:
    """Run the service end to end on the decoder lines and return each summary and report with its outcome."""
    warehouse = new_warehouse(spark)
    warehouse.registry.replace(read_table(spark, data_dir, "devices"))
    receivers = read_table(spark, data_dir, "receivers")
    accounts = read_table(spark, data_dir, "network_accounts")
    service = StationService(warehouse, receivers, accounts, transport)
    feed = Feed(warehouse.folder / "feed", schemas.RECEIVER_LINES)
    for _ in feed.replay(read_table(spark, data_dir, "receiver_lines"), loads):
        service.start(feed, warehouse.folder / "checkpoint").awaitTermination()
    return warehouse.scan_journal()


def stream_ingest(spark: SparkSession, data_dir: str, loads: int = LOADS) -> DataFrame:
    """Ingest the decoder lines as a stream and return the stored readings."""
    warehouse = new_warehouse(spark)
    receivers = read_table(spark, data_dir, "receivers")
    warehouse.registry.replace(read_table(spark, data_dir, "devices"))
    feed = Feed(warehouse.folder / "feed", schemas.RECEIVER_LINES)
    for _ in feed.replay(read_table(spark, data_dir, "receiver_lines"), loads):
        ingest.stream_ingest(
            feed, receivers, warehouse, warehouse.folder / "checkpoint"
        ).awaitTermination()
    return warehouse.readings.read().drop("rainfall_mm", "reading_date")


def stream_operator_log(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Return the streaming log of detected radios, new station registrations and each receiver's progress."""
    warehouse = new_warehouse(spark)
    receivers = read_table(spark, data_dir, "receivers")
    warehouse.registry.replace(read_table(spark, data_dir, "devices"))
    feed = Feed(warehouse.folder / "feed", schemas.RECEIVER_LINES)
    for _ in feed.replay(read_table(spark, data_dir, "receiver_lines"), loads):
        operator_log.stream_operator_log(
            feed, receivers, warehouse, warehouse.folder / "checkpoint"
        ).awaitTermination()
    return warehouse.operator_log.read().select(*schemas.OPERATOR_LOG.names)


def stream_database_archive(
    spark: SparkSession, data_dir: str, loads: int = LOADS, central: str | None = None
) -> DataFrame:
    """Stream packet summaries to a new central database or folder and return them joined to the station registry."""
    folder = working_folder(spark, "replay")
    warehouse = Warehouse(
        spark, (folder / "warehouse").path, central or (folder / "central").path
    )
    warehouse.registry.create_if_missing()
    warehouse.registry.append(read_table(spark, data_dir, "devices"))
    feed = Feed(folder / "feed", schemas.PACKETS)
    for _ in feed.replay(read_table(spark, data_dir, "packets"), loads):
        archiving.stream_archive(
            feed, warehouse, folder / "checkpoint"
        ).awaitTermination()
    summaries = look_up(
        warehouse.archive.read(), warehouse.registry.read(), "device_id"
    )
    return summaries.select(
        col("weatherreport_id").cast("int"),
        "model_id",
        "location",
        *schemas.SUMMARIES.names
    )


def stream_rain_increments(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Compute the rain increment for each on-time packet in the stream, in event-time order."""
    folder = working_folder(spark, "replay")
    feed = Feed(folder / "feed", schemas.PACKETS)
    increments = Table(folder / "increments", rain.INCREMENTS_SCHEMA)
    late = Table(folder / "late", schemas.PACKETS)
    for _ in feed.replay(read_table(spark, data_dir, "packets"), loads):
        rain.stream_rain_increments(
            feed, increments, late, folder / "checkpoint"
        ).awaitTermination()
    return increments.read()


def stream_drop_repeats(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Deduplicate the packet stream, keeping the earliest arrival of each transmission."""
    folder = working_folder(spark, "replay")
    feed = Feed(folder / "feed", schemas.PACKETS)
    target = Table(folder / "first_copies", ingest.FIRST_COPIES)
    rejects = Table(folder / "set_aside", schemas.PACKETS)
    for _ in feed.replay(read_table(spark, data_dir, "packets"), loads):
        ingest.stream_drop_repeats(
            feed, target, rejects, folder / "checkpoint"
        ).awaitTermination()
    return target.read()


def stream_interval_summary(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Return the full per-station summaries archived as each 15-minute window closed."""
    folder = working_folder(spark, "replay")
    feed = Feed(folder / "feed", schemas.READINGS)
    archive = Archive(folder / "archive")
    late = Table(folder / "late", schemas.READINGS)
    for _ in feed.replay(read_table(spark, data_dir, "readings"), loads):
        conditions.stream_interval_summary(
            feed, archive, late, folder / "checkpoint"
        ).awaitTermination()
    return archive.read().select(*schemas.SUMMARIES.names)


def stream_rolling_rain(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Return rolling 1, 6 and 24-hour rain totals per station and tick, up to the first tick after the last arrival."""
    folder = working_folder(spark, "replay")
    readings = read_table(spark, data_dir, "readings")
    feed = Feed(folder / "feed", schemas.READINGS).select(*totals.ROLLING_RAIN_INPUTS)
    target = Table(folder / "rain", totals.rolling_rain_schema())
    last_tick_micros = (
        readings.agg(unix_micros(next_tick(F.max("received_at")))).first()[0] or 0
    )
    for _ in feed.replay(
        readings, loads, until=EPOCH + last_tick_micros * MICROSECOND + LATENESS
    ):
        totals.stream_rolling_rain(
            feed, target, folder / "checkpoint"
        ).awaitTermination()
    return target.read()


def stream_network_reports(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Stream reports to the outbox at each account's reporting interval and return their main measurements."""
    warehouse = new_warehouse(spark)
    accounts = read_table(spark, data_dir, "network_accounts")
    feed = Feed(warehouse.folder / "feed", schemas.READINGS).select(
        *reports.REPORT_INPUTS
    )
    for _ in feed.replay(read_table(spark, data_dir, "readings"), loads):
        reports.stream_network_reports(
            feed, accounts, warehouse, warehouse.folder / "checkpoint"
        ).awaitTermination()
    return warehouse.outbox.read().select(
        "network",
        "device_id",
        "ts",
        coalesce("tempf", "temperature", "temp").alias("temperature"),
        coalesce("humidity", "rh").alias("humidity"),
        coalesce("windspeedmph", "wind_speed", "wind").alias("wind_speed"),
        coalesce("winddir", "wind_deg").alias("wind_direction"),
        coalesce("rainin", "rain_1h", "precip").alias("short_rain"),
        coalesce("dailyrainin", "rain_24h").alias("daily_rain"),
    )


def stream_device_silence(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Return the alerts emitted when a station is inactive for 15 minutes or resumes, up to the last arrival."""
    folder = working_folder(spark, "replay")
    readings = read_table(spark, data_dir, "readings")
    feed = Feed(folder / "feed", schemas.READINGS).select("device_id")
    alerts = Table(folder / "alerts", watchdog.silence_schema())
    _, last_arrival = get_time_range(readings, feed.clock)
    # Timers have millisecond resolution, so the clock must advance past the millisecond of the last arrival.
    for _ in feed.replay(readings, loads, until=last_arrival + MILLISECOND):
        watchdog.stream_silence(feed, alerts, folder / "checkpoint").awaitTermination()
    return alerts.read().filter(col("alert_at") <= instant(last_arrival))


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Return each station's latest non-null measurements from the stream."""
    folder = working_folder(spark, "replay")
    feed = Feed(folder / "feed", schemas.READINGS).select(
        "device_id", "ts", *conditions.LATEST_MEASURES
    )
    latest = Table(folder / "latest", conditions.LATEST_CONDITIONS_SCHEMA)
    for _ in feed.replay(read_table(spark, data_dir, "readings"), loads):
        conditions.stream_latest_conditions(
            feed, latest, folder / "checkpoint"
        ).awaitTermination()
    return latest.read()


def stream_delivery_timeouts(
    spark: SparkSession, data_dir: str, loads: int = LOADS
) -> DataFrame:
    """Return the delivery status of each queued report: acknowledged within 15 minutes, or timed out."""
    folder = working_folder(spark, "replay")
    report_feed = Feed(folder / "queue", schemas.QUEUED_REPORTS, "ts")
    delivery_feed = Feed(folder / "log", schemas.DELIVERIES, "sent_at")
    report_replay = report_feed.replay(
        read_table(spark, data_dir, "queued_reports"), loads
    )
    delivery_replay = delivery_feed.replay(
        read_table(spark, data_dir, "deliveries"), loads
    )
    target = Table(folder / "verdicts", watchdog.DELIVERY_STATUS_SCHEMA)
    for _ in zip(report_replay, delivery_replay):
        watchdog.stream_delivery_timeouts(
            report_feed, delivery_feed, target, folder / "checkpoint"
        ).awaitTermination()
    return target.read()
