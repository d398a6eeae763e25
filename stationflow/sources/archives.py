"""Archive targets for summaries: a table folder, or a central database with narrower column types."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.types import FloatType, StructField, StructType

from stationflow import schemas
from stationflow.functions.times import get_time_range
from stationflow.operators.joins import look_up
from stationflow.operators.summary import SUMMARY_KEY
from stationflow.sources.database import DatabaseTable, InsertResult
from stationflow.sources.folders import Folder
from stationflow.sources.table import BY_MONTH, Load, TimePartitioning, Table
from stationflow.sources.workspace import materialize

# The relational archive stores measurements as 4-byte floats and limits text columns to the lengths below.
NARROW_SCHEMA = StructType(
    [
        StructField(f.name, FloatType() if f.dataType == schemas.DOUBLE else f.dataType)
        for f in schemas.WEATHER_ARCHIVE
    ]
)
NARROW_TEXT_LENGTHS = {"wind_direction_cardinal": 3, "device_modulation": 6}
_LAST_ID_PREFIX = "_last_id-"


class Archive(Table):
    """A table of interval summaries, each with a unique ``weatherreport_id``."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType = schemas.WEATHER_ARCHIVE,
        period: TimePartitioning = BY_MONTH,
    ):
        super().__init__(folder, schema, period)

    def add(
        self,
        summaries: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
        load: str | None = None,
    ) -> Load:
        """Append summaries whose device and timestamp are not yet stored. ``start`` and ``end`` bound them, if known.

        A stream emits each summary once, so it passes a ``load`` name instead, which avoids reading existing rows.
        """
        new_df = (
            summaries
            if load
            else summaries.join(self.scan(start, end), SUMMARY_KEY, "left_anti")
        )
        return self.append(with_sequential_ids(new_df, self.last_id()), load)

    def last_id(self) -> int:
        """Return the highest id ever written. It is stored in a marker folder's name so that appends avoid a scan."""
        return max(
            (
                int(name.removeprefix(_LAST_ID_PREFIX))
                for name in self.folder.children(_LAST_ID_PREFIX)
            ),
            default=0,
        )

    @contextmanager
    def _staged(self, df: DataFrame, load: str) -> Iterator[Folder]:
        """Advance the id high-water mark before publishing rows, so a crash may skip ids but never reuses them."""
        with super()._staged(df, load) as staged_dir:
            max_staged_id = (
                self._read(staged_dir, [staged_dir])
                .agg(F.max("weatherreport_id"))
                .first()[0]
            )
            last_id = self.last_id()
            if max_staged_id is not None and max_staged_id > last_id:
                (self.folder / f"{_LAST_ID_PREFIX}{last_id}").create().publish_as(
                    self.folder / f"{_LAST_ID_PREFIX}{max_staged_id}"
                )
            yield staged_dir


def folder_target(spark: SparkSession, path: str) -> Archive:
    return Archive(Folder(spark, path), NARROW_SCHEMA)


def database_target(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
) -> DatabaseTable:
    # ts is the leading column of the unique key so that its index also supports time range scans.
    return DatabaseTable(
        spark,
        url,
        table,
        NARROW_SCHEMA,
        NARROW_TEXT_LENGTHS,
        ("ts", "device_id"),
        properties,
    )


@dataclass(frozen=True)
class NarrowArchive:
    """A folder or database target. Summaries with oversized text are rejected and logged in ``refusals`` with an error."""

    table: Archive | DatabaseTable
    refusals: Table

    def create_if_missing(self) -> None:
        self.table.create_if_missing()

    def read(self) -> DataFrame:
        return self.table.read().select(*NARROW_SCHEMA.names)

    def add(
        self,
        summaries: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
        load: str | None = None,
    ) -> Load | InsertResult:
        """Like ``Archive.add``. Reads only the target's keys within the time range of the summaries."""
        validated_df = materialize(with_validation_error(summaries), "summaries")
        start, end = (start, end) if start and end else get_time_range(validated_df)
        is_valid = col("error").isNull()
        self.refusals.append(
            validated_df.filter(~is_valid).join(
                self.refusals.read(), SUMMARY_KEY, "left_anti"
            )
        )

        self.create_if_missing()
        float_casts = {
            name: col(name).cast("float")
            for name in schemas.double_column_names(schemas.SUMMARIES)
        }
        valid_df = validated_df.filter(is_valid).withColumns(float_casts)
        if isinstance(self.table, Archive):
            return self.table.add(valid_df, start, end, load)
        new_df = valid_df.join(self.table.scan(start, end), SUMMARY_KEY, "left_anti")
        return self.table.append(with_sequential_ids(new_df, self.table.last_id()))


def with_validation_error(summaries: DataFrame) -> DataFrame:
    """Add an ``error`` column with the reason a narrow archive would reject the summary, or null if it is valid."""
    length_errors = (
        when(
            length(name) > max_length, f"{name} is longer than {max_length} characters"
        )
        for name, max_length in NARROW_TEXT_LENGTHS.items()
    )
    return summaries.withColumn("error", coalesce(*length_errors))


def with_sequential_ids(summaries: DataFrame, last_id: int) -> DataFrame:
    """Assign consecutive ids after ``last_id``, ordered by file name and row index in a materialized copy."""
    indexed_df = materialize(summaries, "unnumbered").select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_row"),
    )
    # This unpartitioned window only processes one row per file.
    file_offset = F.sum("count").over(Window.orderBy("_file")) - col("count")
    first_ids_df = (
        indexed_df.groupBy("_file")
        .count()
        .select("_file", (file_offset + (last_id + 1)).alias("_first"))
    )
    numbered_df = look_up(indexed_df, first_ids_df, "_file").withColumn(
        "weatherreport_id", col("_first") + col("_row")
    )
    return numbered_df.drop("_file", "_row", "_first")
