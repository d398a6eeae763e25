"""The archive table of an existing installation. It is externally managed, so this library must not alter it.

Its time column is named ``timestamp`` and stores UTC without a time zone, its numeric types are narrower than ours, and
in a database its ids are auto-generated. It may contain duplicates for the same device and timestamp.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    FloatType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stationflow.functions.times import get_time_range, instant
from stationflow.operators.summary import SUMMARY_KEY
from stationflow.sources.archives import (
    NARROW_SCHEMA,
    NARROW_TEXT_LENGTHS,
    with_sequential_ids,
    with_validation_error,
)
from stationflow.sources.database import DatabaseTable, InsertResult
from stationflow.sources.folders import Folder
from stationflow.sources.table import Table
from stationflow.sources.workspace import materialize

_TIMESTAMP_COLUMN = "timestamp"
_SMALLINT_COLUMNS = (
    "wind_speed_max_bft",
    "wind_speed_avg_bft",
    "wind_direction_degrees",
)
_FIELD_OVERRIDES = {name: StructField(name, ShortType()) for name in _SMALLINT_COLUMNS}
_FIELD_OVERRIDES["ts"] = StructField(_TIMESTAMP_COLUMN, TimestampNTZType())
INSTALLATION_SCHEMA = StructType(
    [_FIELD_OVERRIDES.get(field.name, field) for field in NARROW_SCHEMA]
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@dataclass(frozen=True)
class InstallationArchive:
    """Reads and appends to an installation's database or folder table. Rejected summaries are logged in ``refusals``."""

    table: Table | DatabaseTable
    refusals: Table

    def create_if_missing(self) -> None:
        """Raise if the table is missing. The installation owns it, so it is never created here."""
        if not self.table.exists():
            raise FileNotFoundError("the installation has no archive table")

    def read(self) -> DataFrame:
        """Read all rows in their stored types, converting the time column to the UTC timestamp ``ts``."""
        self.create_if_missing()
        return _with_utc_timestamp(self.table.read())

    def add(
        self,
        summaries: DataFrame,
        start: datetime | None = None,
        end: datetime | None = None,
        load: str | None = None,
    ) -> InsertResult:
        """Like ``Archive.add``, but always reads existing keys, as the table has other writers. Returns rows without ids."""
        validated_df = materialize(to_installation_schema(summaries), "summaries")
        start, end = (start, end) if start and end else get_time_range(validated_df)
        is_valid = col("error").isNull()
        self.refusals.append(
            validated_df.filter(~is_valid).join(
                self.refusals.read(), SUMMARY_KEY, "left_anti"
            )
        )

        self.create_if_missing()
        existing_df = self.table.read()
        in_range_df = existing_df.filter(
            col(_TIMESTAMP_COLUMN).between(
                _to_timestamp_ntz(instant(start)), _to_timestamp_ntz(instant(end))
            )
        )
        new_df = validated_df.filter(is_valid).join(
            in_range_df, ["device_id", _TIMESTAMP_COLUMN], "left_anti"
        )
        if isinstance(self.table, DatabaseTable):
            result = self.table.append(with_sequential_ids(new_df, 0), keep_ids=False)
        else:
            last_id = existing_df.agg(F.max("weatherreport_id")).first()[0]
            result = self.table.append(with_sequential_ids(new_df, last_id or 0), load)
        return InsertResult(_with_utc_timestamp(result.read()).drop("weatherreport_id"))


def open_installation_table(
    spark: SparkSession,
    location: str,
    name: str = "weather",
    properties: Mapping[str, str] | None = None,
) -> Table | DatabaseTable:
    """Open the table ``name`` at ``location``, which is either a JDBC URL or a folder path."""
    if location.startswith("jdbc:"):
        return DatabaseTable(
            spark,
            location,
            name,
            INSTALLATION_SCHEMA,
            NARROW_TEXT_LENGTHS,
            properties=properties,
        )
    return Table(Folder(spark, location) / name, INSTALLATION_SCHEMA)


def to_installation_schema(summaries: DataFrame) -> DataFrame:
    """Cast summaries to ``INSTALLATION_SCHEMA`` and add an ``error`` column with the rejection reason, null if valid.

    Integer columns are rounded half away from zero to match database behavior.
    """
    float_columns = [
        field.name for field in INSTALLATION_SCHEMA if field.dataType == FloatType()
    ]
    casts = {name: F.round(name).try_cast("short") for name in _SMALLINT_COLUMNS}
    overflow_checks = {
        name: col(name).isNotNull() & value.isNull() for name, value in casts.items()
    }
    casts |= {name: col(name).cast("float") for name in float_columns}
    overflow_checks |= {
        name: F.abs(casts[name]) == float("inf") for name in float_columns
    }
    error = coalesce(
        "error",
        *(
            when(is_overflow, f"{name} is out of range")
            for name, is_overflow in overflow_checks.items()
        ),
    )
    return with_validation_error(summaries).withColumns(
        casts | {"error": error, _TIMESTAMP_COLUMN: _to_timestamp_ntz(col("ts"))}
    )


def _to_timestamp_ntz(ts: Column) -> Column:
    """Convert to TIMESTAMP_NTZ in UTC. A plain cast would use the session time zone."""
    return expr(_EPOCH) + unix_micros(ts) * expr("INTERVAL 1 MICROSECOND")


def _with_utc_timestamp(df: DataFrame) -> DataFrame:
    ts = timestamp_micros(
        expr(
            f"bigint(cast(`{_TIMESTAMP_COLUMN}` - {_EPOCH} AS decimal(20, 6)) * 1000000)"
        )
    )
    return df.withColumn(_TIMESTAMP_COLUMN, ts).withColumnRenamed(
        _TIMESTAMP_COLUMN, "ts"
    )
