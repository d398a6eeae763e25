"""Shared helpers for the corpus operators: Arrow UDFs, working tables, and pass-through of input columns."""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stationflow.sources.workspace import working_folder, working_scope

# At Spark's default of 64 MB, a batch of text expands to several hundred megabytes of Python objects per worker.
ARROW_BATCH_BYTES = "4m"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF. Also lowers the session's Arrow batch size limit."""
    SparkSession.active().conf.set(
        "spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES
    )

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return arrow_udf(process_batch, return_type)(*columns)


def apply_scalar_udf(
    func: Callable[..., Any], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to ``columns`` row by row, transferring values to and from Python in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return apply_batch_udf(
        lambda *arrays: pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        ),
        return_type,
        *columns
    )


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a bounded-size value with its class definition, which executors would otherwise have to import."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once, which Spark does not guarantee in filters and lambdas."""
    return transform(F.array(value), lambda bound_value: body(bound_value))[0]


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses Spark's built-in ``lower``, which is equivalent and much faster."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def utf8_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8, treating null as empty. Python's ``bytes.split()`` splits only on ASCII whitespace."""
    return or_empty(text).cast("binary")


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key that sorts documents by id, nulls last. Only duplicate rows share a key."""
    return struct(
        isnull(id_col).alias("anonymous"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("variant"),
    )


def pack_columns(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return df.select(struct("*").alias("row"))


def unpack_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns packed by ``pack_columns``, adding or replacing the columns given in ``results``."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


@contextmanager
def by_default(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a session config for the duration of the block, unless the caller has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-step job to a working table and delete its intermediate data.

    Each step's shuffle files are deleted as soon as its table is written. Intermediate tables are deleted once the
    final result is written.
    """
    folder = working_folder(spark, label) / "rows"
    previous_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with working_scope(spark):
            result = compute()
            result.write.parquet(folder.path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_conf)
    return folder.read(result.schema)
