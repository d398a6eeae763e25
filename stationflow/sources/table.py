"""A Parquet table with crash-safe writes.

Layout: ``<folder>/version=N/[<period>=DATE/]load=NAME/part-*.parquet``. Every change is written to a staging folder and
then renamed into place, as Spark does for streaming checkpoints. A table supports one writer at a time, although old
partitions may be retired or overwritten concurrently. This module never deletes superseded folders.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stationflow.functions.times import as_utc, instant, utc_date
from stationflow.sources.folders import Folder, ManagedFolder, empty_dataframe
from stationflow.sources.workspace import create_unique_folder

_VERSION_PREFIX = "version="
_LOAD_COLUMN = "load"
_STAGED_PREFIX = "_staged-"
_RETIRED_PREFIX = "_retired-"


@dataclass(frozen=True)
class TimePartitioning:
    """Partitioning by the UTC day or month of a timestamp column."""

    name: str
    time_column: str = "ts"
    monthly: bool = False

    def of_row(self) -> Column:
        day = utc_date(self.time_column)
        return trunc(day, "month") if self.monthly else day

    def of(self, ts: datetime) -> date:
        day = as_utc(ts).date()
        return day.replace(day=1) if self.monthly else day

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so that each partition is written in as few files as its size allows."""
        return df.withColumn(self.name, self.of_row()).hint("rebalance", self.name)


BY_MONTH = TimePartitioning("month", monthly=True)


class Table:
    """A stored table with an explicit schema. Reads return no rows until the first write creates it."""

    def __init__(
        self, folder: Folder, schema: StructType, period: TimePartitioning | None = None
    ):
        self.folder = folder
        self.schema = schema
        self.period = period
        self._periods = [period.name] if period else []

    def versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_VERSION_PREFIX))
            for name in self.folder.children(_VERSION_PREFIX)
        )

    def exists(self) -> bool:
        return bool(self.versions())

    def create_if_missing(self) -> None:
        self._current().create()

    def read(self) -> DataFrame:
        """Read all rows. The time partition column, if any, comes last."""
        root = self._current()
        return reduce(
            DataFrame.union,
            self._staged_rows().values(),
            self._read(root, [root] if root.exists() else []),
        )

    def read_periods(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Read the partitions whose ISO date matches ``partition_filter``. Others are pruned before file listing."""
        root = self._current()
        published_df = self._read(
            root, [root / name for name in self._period_folders(root, partition_filter)]
        )
        return reduce(
            DataFrame.union, self._staged_rows(partition_filter).values(), published_df
        )

    def scan(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read rows with timestamps between ``start`` and ``end``, inclusive. Omit a bound to leave that side unbounded."""
        first_partition = str(self.period.of(start) if start else "")
        last_partition = str(self.period.of(end) if end else date.max)
        df = self.read_periods(lambda day: first_partition <= day <= last_partition)
        ts = col(self.period.time_column)
        if start:
            df = df.filter(ts >= instant(start))
        return df.filter(ts <= instant(end)) if end else df

    def append(self, df: DataFrame, load: str | None = None) -> "Load":
        """Append rows as a single load. A named load is idempotent: partitions it has already written are skipped.

        ``df`` is always evaluated, because streaming state is only committed once the micro-batch has been consumed.
        """
        load_name = load or uuid4().hex
        root = self._current()
        load_partition = f"{_LOAD_COLUMN}={load_name}"
        with self._staged(df, load_name) as staged_dir:
            if self.period:
                partition_paths = [
                    f"{time_partition}/{load_partition}"
                    for time_partition in staged_dir.children(f"{self.period.name}=")
                ]
            else:
                partition_paths = staged_dir.children(load_partition)
            if not root.exists():
                staged_dir.publish_as(root)
            else:
                for path in partition_paths:
                    if not (root / path).exists():
                        (staged_dir / path).publish_as(root / path)
        return Load(self, root, partition_paths)

    def loads_named(self, prefix: str) -> "Load":
        """Return all loads whose names start with ``prefix`` as a single ``Load``."""
        root = self._current()
        pattern = "/".join(
            [*(f"{name}=*" for name in self._periods), f"{_LOAD_COLUMN}={prefix}*"]
        )
        return Load(self, root, root.matches(pattern))

    def no_load(self) -> "Load":
        return Load(self, self._current(), [])

    def replace(self, df: DataFrame) -> ManagedFolder:
        """Atomically replace the table contents with ``df``, which may be derived from the table itself."""
        version_dir = (
            self.folder / f"{_VERSION_PREFIX}{max(self.versions(), default=0) + 1}"
        )
        with self._staged(df, "base") as staged_dir:
            staged_dir.publish_as(version_dir)
        return ManagedFolder(version_dir.spark, version_dir.path)

    def load_counts(self, partition_filter: Callable[[str], bool]) -> dict[str, int]:
        """Return the number of loads in each matching partition, keyed by ISO date."""
        root = self._current()
        names = self._period_folders(root, partition_filter)
        return {
            name.partition("=")[2]: len((root / name).children(_LOAD_COLUMN))
            for name in names
        }

    def retire(self, partition_filter: Callable[[str], bool]) -> DataFrame:
        """Move matching partitions out of the table without scanning them, and return their rows."""
        self.apply_staged()
        return self._set_aside(
            partition_filter, self.folder / f"{_RETIRED_PREFIX}{uuid4().hex}"
        )

    def overwrite(
        self,
        partition_filter: Callable[[str], bool],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Overwrite matching partitions with ``transform(df)`` and return the old rows. Concurrent loads are preserved.

        The partitions are moved to a staging folder, then written back using dynamic partition overwrite. Each is read
        from staging until it has been rewritten, so an interruption leaves it with either its old or its new rows.
        """
        self.apply_staged()
        load = uuid4().hex
        retired_dir = self._write_back(
            transform(
                self._set_aside(
                    partition_filter, (self.folder / f"{_STAGED_PREFIX}{load}").create()
                )
            ),
            load,
        )
        return self._read(retired_dir, [retired_dir])

    def apply_staged(self) -> None:
        """Restore, unchanged, any partitions that an interrupted ``overwrite`` staged but did not write back."""
        for load, df in self._staged_rows().items():
            self._write_back(df, load)

    def superseded(self) -> list[str]:
        """Return the paths of old versions and retired partitions. They can be deleted once no running job reads them."""
        names = [
            *(f"{_VERSION_PREFIX}{version}" for version in self.versions()[:-1]),
            *self.folder.children(_RETIRED_PREFIX),
        ]
        return [(self.folder / name).path for name in names]

    def _current(self) -> Folder:
        return self.folder / f"{_VERSION_PREFIX}{max(self.versions(), default=1)}"

    def _set_aside(
        self, partition_filter: Callable[[str], bool], target_dir: Folder
    ) -> DataFrame:
        root = self._current()
        names = self._period_folders(root, partition_filter)
        for name in names:
            (root / name).publish_as(target_dir / name)
        return self._read(target_dir, [target_dir] if names else [])

    def _write_back(self, df: DataFrame, load: str) -> Folder:
        """Write ``df`` to the table and retire the old files. This load's partitions are new, so Spark deletes nothing."""
        writer = (
            self._writer(df, load)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self._current().path)
        retired_dir = self.folder / f"{_RETIRED_PREFIX}{load}"
        (self.folder / f"{_STAGED_PREFIX}{load}").publish_as(retired_dir)
        return retired_dir

    def _staged_rows(
        self, partition_filter: Callable[[str], bool] = lambda _: True
    ) -> dict[str, DataFrame]:
        """Return the rows of staged partitions not yet written back, keyed by target load name."""

        def read_pending_partitions(staged_dir: Folder, load: str) -> DataFrame:
            root = self._current()
            names = self._period_folders(staged_dir, partition_filter)
            return self._read(
                staged_dir,
                [
                    staged_dir / n
                    for n in names
                    if not (root / n / f"{_LOAD_COLUMN}={load}").exists()
                ],
            )

        loads = (
            name.removeprefix(_STAGED_PREFIX)
            for name in (self.folder.children(_STAGED_PREFIX) if self.period else ())
        )
        return {
            load: read_pending_partitions(self.folder / f"{_STAGED_PREFIX}{load}", load)
            for load in loads
        }

    def _period_folders(
        self, root: Folder, partition_filter: Callable[[str], bool]
    ) -> list[str]:
        prefix = f"{self.period.name}="
        return [
            name
            for name in root.children(prefix)
            if partition_filter(name.removeprefix(prefix))
        ]

    def _read(self, root: Folder, folders: list[Folder]) -> DataFrame:
        partition_fields = [
            *(StructField(name, DateType()) for name in self._periods),
            StructField(_LOAD_COLUMN, StringType()),
        ]
        spark = self.folder.spark
        schema = StructType([*self.schema, *partition_fields])
        if not folders:
            return empty_dataframe(spark, schema).drop(_LOAD_COLUMN)
        reader = spark.read.schema(schema).option("basePath", root.path)
        return reader.parquet(*(folder.path for folder in folders)).drop(_LOAD_COLUMN)

    def _writer(self, df: DataFrame, load: str) -> DataFrameWriter:
        df = (
            df.select(*self.schema.names)
            .to(self.schema)
            .withColumn(_LOAD_COLUMN, lit(load))
        )
        if self.period:
            df = df.withColumn(self.period.name, self.period.of_row())
        return df.write.partitionBy(*self._periods, _LOAD_COLUMN)

    @contextmanager
    def _staged(self, df: DataFrame, load: str) -> Iterator[Folder]:
        staging_dir = create_unique_folder(self.folder, "_staging")
        try:
            self._writer(df, load).parquet((staging_dir / "rows").path)
            yield staging_dir / "rows"
        finally:
            staging_dir.remove()


@dataclass(frozen=True)
class Load:
    """The partitions written to a table by a single append."""

    table: Table
    root: Folder
    parts: list[str]

    def __add__(self, other: "Load") -> "Load":
        return Load(self.table, self.root, self.parts + other.parts)

    def is_empty(self) -> bool:
        return not self.parts

    def read(self) -> DataFrame:
        """Read the appended rows back from storage."""
        return self.table._read(
            self.root, [self.root / path for path in self.parts]
        ).select(*self.table.schema.names)
