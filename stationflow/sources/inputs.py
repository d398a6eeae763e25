"""Readers for the input tables and for captured decoder output."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.functions.numeric import finite_or_null
from stationflow.sources.captures import captured_text, number_lines
from stationflow.sources.database import DatabaseTable
from stationflow.sources.table import Table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", schemas.INPUT_TABLES[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return nullify_non_finite(spark.read.schema(schema).parquet(path))


def read_device_registry(
    spark: SparkSession,
    source: str,
    table: str = "device",
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the master device registry from a Parquet path, or from ``table`` if ``source`` is a JDBC URL."""
    if source.startswith("jdbc:"):
        return nullify_non_finite(
            DatabaseTable(
                spark, source, table, schemas.DEVICES, properties=properties
            ).read()
        )
    return read_parquet(spark, source, schemas.DEVICES)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite measurements with null, since all operators expect missing values to be null."""
    return df.withColumns(
        {name: finite_or_null(name) for name in schemas.double_column_names(df.schema)}
    )


def read_receiver_lines(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    offsets_table: Table | None = None,
) -> DataFrame:
    """Read captured decoder output as ``seq, receiver_id, received_at, line``.

    Files in ``parquet``, ``orc`` or ``json`` come from a collector and contain those four columns. ``text`` is raw
    decoder output; to ingest it, pass the warehouse's ``capture_files`` as ``offsets_table`` to track line numbers.
    """
    if file_format == "text":
        return number_lines(captured_text(spark.read, path), offsets_table)
    return (
        spark.read.schema(schemas.RECEIVER_LINES)
        .option("mode", "FAILFAST")
        .format(file_format)
        .load(path)
    )
