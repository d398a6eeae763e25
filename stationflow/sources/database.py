"""A table in a relational database, read and written in parallel over JDBC."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from stationflow.functions.times import instant
from stationflow.sources.workspace import materialize

# Standard SQL names of the Spark types that stored tables use, where they differ.
_SQL_TYPES = {
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}
IDS_PER_COMMIT = 500_000


@dataclass(frozen=True)
class InsertResult:
    """The rows inserted into a database table by a single append."""

    rows: DataFrame

    def is_empty(self) -> bool:
        return self.rows.isEmpty()

    def read(self) -> DataFrame:
        return self.rows


class DatabaseTable:
    """A database table whose first column is a unique integer id.

    ``text_lengths`` sets the maximum length of each text column, and ``unique`` defines an additional unique key.
    ``properties`` holds the JDBC connection properties, including credentials. ``connections`` limits the number of
    concurrent connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        text_lengths: Mapping[str, int] | None = None,
        unique: Sequence[str] = (),
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.name = name
        self.schema = schema
        self.text_lengths = text_lengths or {}
        self.unique = unique
        self.properties = dict(properties or {})
        self.connections = connections
        self._id = schema.names[0]

    def exists(self) -> bool:
        """Return whether the table exists. Raises an error if the database is unreachable."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            normalized_name = (
                self.name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else self.name.lower()
            )
            namespace, _, table = normalized_name.rpartition(".")
            return metadata.getTables(
                None, namespace or connection.getSchema(), table, None
            ).next()

    def create_if_missing(self) -> None:
        if self.exists():
            return
        required_columns = {self._id, *self.unique}
        definitions = [
            f"{_quote_identifiers([field.name])} {self._sql_type(field)}{' NOT NULL' if field.name in required_columns else ''}"
            for field in self.schema
        ]
        definitions.append(f"PRIMARY KEY ({_quote_identifiers([self._id])})")
        if self.unique:
            definitions.append(f"UNIQUE ({_quote_identifiers(self.unique)})")
        self._execute(f"CREATE TABLE {self.name} ({', '.join(definitions)})")

    def read(self) -> DataFrame:
        """Read all rows, partitioned by id range and cast to the declared types."""
        min_id = self._extreme_id("MIN")
        max_id = self.last_id()
        has_timestamp_ntz = any(
            field.dataType == TimestampNTZType() for field in self.schema
        )
        df = self.spark.read.options(
            fetchsize=10_000, preferTimestampNTZ=has_timestamp_ntz
        ).jdbc(
            self.url,
            self.name,
            self._id,
            min_id,
            max_id + 1,
            self.connections,
            properties=self.properties,
        )
        return df.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )

    def scan(self, start: datetime, end: datetime) -> DataFrame:
        """Read rows with ``ts`` between ``start`` and ``end``, inclusive. The filter is pushed down to the database."""
        return self.read().filter(col("ts").between(instant(start), instant(end)))

    def last_id(self) -> int:
        return self._extreme_id("MAX")

    def append(
        self, df: DataFrame, ids_per_commit: int = IDS_PER_COMMIT, keep_ids: bool = True
    ) -> InsertResult:
        """Insert ``df`` in ascending id ranges, with one transaction per range.

        A task retried after its commit inserts duplicates, so tasks write to a staging table unique to this call, and
        the rows are deduplicated on insert into the target. If ``keep_ids`` is false, the ids only define the ranges
        and the database generates its own.
        """
        namespace, dot, _ = self.name.rpartition(".")
        staging_name = f"staging_{uuid4().hex}"
        staging_table = f"{namespace}{dot}{staging_name}"
        id_column = _quote_identifiers([self._id])
        # Materialize first so that a retried task inserts exactly the same rows.
        df = materialize(df.select(*self.schema.names), "export")
        id_ranges = (
            df.groupBy(floor(col(self._id) / ids_per_commit))
            .agg(F.min(self._id), F.max(self._id))
            .collect()
        )
        if not id_ranges:
            return InsertResult(df)
        df.limit(0).write.jdbc(self.url, staging_table, properties=self.properties)
        try:
            writer = df.repartition(self.connections, self._id).write.option(
                "batchsize", 10_000
            )
            writer.jdbc(self.url, staging_table, "append", self.properties)
            self._execute(
                f"CREATE INDEX {staging_name}_id ON {staging_table} ({id_column})"
            )
            insert_schema = self.schema if keep_ids else self.schema[1:]
            select_list = ", ".join(
                f"CAST({_quote_identifiers([field.name])} AS {self._sql_type(field)})"
                for field in insert_schema
            )
            for _, min_id, max_id in sorted(id_ranges):
                self._execute(
                    f"INSERT INTO {self.name} ({_quote_identifiers(insert_schema.names)})"
                    f" SELECT DISTINCT {select_list} FROM {staging_table} WHERE {id_column} BETWEEN {min_id} AND {max_id}"
                )
        finally:
            self._execute(f"DROP TABLE {staging_table}")
        return InsertResult(df)

    def _extreme_id(self, aggregate: str) -> int:
        """Return the MIN or MAX id, or 0 if the table is empty."""
        with closing(self._connect()) as connection:
            query = (
                f"SELECT {aggregate}({_quote_identifiers([self._id])}) FROM {self.name}"
            )
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def _sql_type(self, field: StructField) -> str:
        type_name = field.dataType.simpleString()
        return (
            f"VARCHAR({self.text_lengths[field.name]})"
            if type_name == "string"
            else _SQL_TYPES.get(type_name, type_name.upper())
        )

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        properties.putAll(self.properties)
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    def _execute(self, statement: str) -> None:
        with closing(self._connect()) as connection:
            connection.createStatement().executeUpdate(statement)


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in names)
