"""Warehouse tables for a single installation."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.operators.rain import last_counters
from stationflow.session import parallelism
from stationflow.sources.archives import (
    Archive,
    NarrowArchive,
    database_target,
    folder_target,
)
from stationflow.sources.database import DatabaseTable
from stationflow.sources.folders import Folder
from stationflow.sources.installation import (
    InstallationArchive,
    open_installation_table,
)
from stationflow.sources.table import BY_MONTH, Load, TimePartitioning, Table

type ArchiveTarget = Archive | NarrowArchive | InstallationArchive

# A collector assigns sequence numbers across all receivers, but plain text captures are numbered per receiver.
ARRIVAL_KEY = ("receiver_id", "seq")
# About 100 MB of readings in memory, which is ten times their size on disk.
ROWS_PER_TASK = 500_000
_FEW_PARTITIONS_THRESHOLD = 8
# Wide enough for a corrupted radio ID, which is registered like any other.
_DEVICE_TEXT_LENGTHS = {"model": 1000, "model_id": 20_000, "location": 1000}


class DeduplicatedLog(Table):
    """A table that stores each ``key`` once, even if the same row is added repeatedly."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        period: TimePartitioning,
        key: Sequence[str] = ARRIVAL_KEY,
    ):
        super().__init__(folder, schema, period)
        self.key = list(key)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        return self._unseen(df, self._census(df)) if self.exists() else df

    def add(self, df: DataFrame) -> Load:
        """Append the rows whose key is not yet in the table. ``df`` must not contain duplicate keys.

        Each task sorts its rows by time partition and writes one file per partition. A batch that is large or spans
        many partitions is therefore range-partitioned by period and sequence number first, to bound the task size.
        """
        stats = self._census(df)
        df = self._unseen(df, stats)
        if _is_large_batch(stats) or len(stats) > _FEW_PARTITIONS_THRESHOLD:
            df = df.repartitionByRange(
                self._tasks(stats), self.period.of_row(), "seq", *self.key
            )
        return self.append(df)

    def _tasks(self, stats: list[Row]) -> int:
        return max(
            parallelism(self.folder.spark),
            ceil(sum(row.n_rows for row in stats) / ROWS_PER_TASK),
        )

    def _census(self, df: DataFrame) -> list[Row]:
        """Collect the row count and ``seq`` range per time partition. The date range bounds the result size."""
        grouped = df.groupBy(self.period.of_row().alias("name"))
        stats_df = grouped.agg(
            count("*").alias("n_rows"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
        return stats_df.withColumn("name", col("name").cast("string")).collect()

    def _unseen(self, df: DataFrame, stats: list[Row]) -> DataFrame:
        """Anti-join ``df`` against the stored keys, reading only the partitions and ``seq`` range it covers."""
        if not stats:
            return df
        in_range = col("seq").between(
            min(row.first for row in stats), max(row.last for row in stats)
        )
        partition_names = {row.name for row in stats}
        existing_keys = (
            self.read_periods(lambda name: name in partition_names)
            .filter(in_range)
            .select(self.key)
        )
        if _is_large_batch(stats) and self.exists():
            df, existing_keys = (
                side.repartition(self._tasks(stats), *self.key)
                for side in (df, existing_keys)
            )
        return df.join(existing_keys, self.key, "left_anti")


def _is_large_batch(stats: list[Row]) -> bool:
    return sum(row.n_rows for row in stats) > ROWS_PER_TASK


class ReadingStore(DeduplicatedLog):
    """All readings, partitioned by the UTC date of their event time."""

    def __init__(self, folder: Folder):
        super().__init__(folder, schemas.READINGS, TimePartitioning("reading_date"))


class Warehouse:
    """The tables stored under the folder ``path``.

    ``central`` is a JDBC URL (with connection ``properties``) or another folder. If set, the master registry and the
    archive are stored there as the ``device`` and ``weather`` tables, using the narrow types of a relational database.
    With ``existing_archive``, ``weather`` is an existing installation's table and keeps that installation's schema.
    """

    registry: Table | DatabaseTable
    archive: ArchiveTarget

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        central: str | None = None,
        properties: Mapping[str, str] | None = None,
        existing_archive: bool = False,
    ):
        if existing_archive and not central:
            raise ValueError("an existing archive needs its central database or folder")
        self.central = central
        root = self.folder = Folder(spark, path)
        by_arrival = TimePartitioning("received_date", "received_at")
        self.registry_copy = Table(root / "cached_devices", schemas.DEVICES)
        self.readings = ReadingStore(root / "readings")
        self.booked_rain = Table(
            root / "booked_rain", schemas.BOOKED_RAIN, self.readings.period
        )
        self.wet_ticks = Table(
            root / "wet_ticks",
            schemas.WET_TICKS,
            TimePartitioning("tick_date", "own_tick"),
        )
        self.counters = Table(root / "rain_counters", schemas.RAIN_COUNTERS, BY_MONTH)
        self.rejected_lines = DeduplicatedLog(
            root / "rejected_lines", schemas.REJECTED_LINES, by_arrival
        )
        self.anonymous_packets = DeduplicatedLog(
            root / "anonymous_packets", schemas.PACKETS, by_arrival
        )
        self.late_packets = Table(root / "late_packets", schemas.PACKETS, by_arrival)
        self.capture_files = Table(root / "capture_files", schemas.CAPTURE_FILES)
        self.operator_log = DeduplicatedLog(
            root / "operator_log",
            schemas.OPERATOR_LOG,
            by_arrival,
            (*ARRIVAL_KEY, "event"),
        )
        self.refused_summaries = Table(
            root / "refused_summaries", schemas.REFUSED_SUMMARIES
        )
        self.imported_archive = Archive(
            root / "imported_archive",
            schemas.IMPORTED_ARCHIVE,
            TimePartitioning("archive_date"),
        )
        self.outbox = Table(root / "outbox", schemas.OUTBOX, BY_MONTH)
        self.outcomes = Table(root / "outcomes", schemas.OUTCOMES, BY_MONTH)
        self.journal = Table(root / "journal", schemas.JOURNAL, BY_MONTH)
        self.alerts = Table(root / "alerts", schemas.ALERTS, BY_MONTH)
        if not central:
            self.registry = Table(root / "devices", schemas.DEVICES)
            self.archive = Archive(root / "weather_archive")
        elif central.startswith("jdbc:"):
            self.registry = DatabaseTable(
                spark,
                central,
                "device",
                schemas.DEVICES,
                _DEVICE_TEXT_LENGTHS,
                properties=properties,
            )
            self.archive = NarrowArchive(
                database_target(spark, central, "weather", properties),
                self.refused_summaries,
            )
        else:
            self.registry = Table(Folder(spark, central) / "device", schemas.DEVICES)
            self.archive = NarrowArchive(
                folder_target(spark, f"{central}/weather"), self.refused_summaries
            )
        if existing_archive:
            weather_table = open_installation_table(
                spark, central, properties=properties
            )
            self.archive = InstallationArchive(weather_table, self.refused_summaries)

    def create_missing_tables(self) -> None:
        """Create the streaming output tables up front to fail fast, and copy the central registry if there is one."""
        output_tables = (
            self.registry,
            self.readings,
            self.rejected_lines,
            self.archive,
            self.outbox,
            self.outcomes,
        )
        for table in (*output_tables, self.journal, self.alerts, self.operator_log):
            table.create_if_missing()
        if self.central:
            self.registry_copy.replace(self.registry.read())

    def dated_tables(self) -> list[Table]:
        return [
            table
            for table in vars(self).values()
            if isinstance(table, Table) and table.period
        ]

    def scan_readings(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return readings from ``start`` to ``end``, filling null rainfall from the live service's ``booked_rain``."""
        rainfall = self.booked_rain.scan(start, end).select(
            *ARRIVAL_KEY, "ts", col("rainfall_mm").alias("booked")
        )
        readings = self.readings.scan(start, end).join(
            rainfall, [*ARRIVAL_KEY, "ts"], "left"
        )
        return readings.withColumn(
            "rainfall_mm", coalesce("rainfall_mm", "booked")
        ).select(*schemas.READINGS.names)

    def scan_journal(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the service journal from ``start`` to ``end``, marking successfully retried reports as delivered."""
        key = ["destination", "device_id", "ts"]
        attempts = self.outcomes.scan(start, end).withColumnRenamed(
            "network", "destination"
        )
        entries = self.journal.scan(start, end).join(
            attempts.filter("delivered").groupBy(key).count(), key, "left"
        )
        outcome = when(col("count").isNotNull(), "delivered").otherwise(col("outcome"))
        return entries.withColumn("outcome", outcome).select(*schemas.JOURNAL.names)

    def last_counters(self) -> DataFrame:
        """Return the latest stored rain counter for each device.

        The first call builds a small counters table from the readings. ``note_counters`` then appends each load's
        counters to it, so ingestion does not have to scan the full history.
        """
        if self.readings.exists() and not self.counters.exists():
            self.counters.replace(last_counters(self.readings.read()))
        return last_counters(self.counters.read())

    def note_counters(self, readings: DataFrame) -> None:
        """Record the latest counters of stored readings for ``last_counters``. Safe to call repeatedly."""
        if self.counters.exists():
            self.counters.append(last_counters(readings))

    def note_rain(self, wet_ticks: DataFrame, load_id: str) -> None:
        """Append a batch's rainfall to ``wet_ticks``, writing few files because later batches read it repeatedly."""
        self.wet_ticks.append(self.wet_ticks.period.gathered(wet_ticks), load_id)
