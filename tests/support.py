"""Helpers for building small test tables and comparing results."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.sources.folders import Folder

NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)
STATION_MODEL = "Bresser-5in1"


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from ``NOON``, the reference time for most tests."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def arrivals(rows: list[dict], **defaults) -> list[dict]:
    """Add default collector metadata: ``seq`` in list order, receiver 1 and arrival time equal to event time."""
    return [
        {
            "seq": seq,
            "receiver_id": 1,
            "received_at": row.get("ts") or NOON,
            **defaults,
            **row,
        }
        for seq, row in enumerate(rows, 1)
    ]


def readings(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.READINGS, arrivals(rows, device_id=1))


def packets(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(
        spark, schemas.PACKETS, arrivals(rows, model=STATION_MODEL, model_id="101")
    )


def packet_line(ts: datetime, **fields) -> dict:
    """Build a decoder line for station 101 with no arrival delay."""
    return {
        "received_at": ts,
        "line": json.dumps(
            {"time": ts.isoformat(), "model": STATION_MODEL, "id": 101} | fields
        ),
    }


def lines(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return table(spark, schemas.RECEIVER_LINES, arrivals(rows))


def accounts(spark: SparkSession, rows: list[dict], network: str) -> DataFrame:
    defaults = {"device_id": 1, "network": network, "station_id": "A", "enabled": True}
    return table(spark, schemas.NETWORK_ACCOUNTS, [defaults | row for row in rows])


def in_memory_jdbc_url() -> str:
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def crash_on_publishing(part_of_path: str) -> Iterator[None]:
    """Simulate a crash just before publishing to a path containing ``part_of_path``, and expect the block to raise."""
    original_publish = Folder.publish_as

    def publish_or_raise(folder: Folder, target: Folder) -> None:
        if part_of_path in target.path:
            raise OSError("power cut")
        original_publish(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(Folder, "publish_as", publish_or_raise)
        yield


@contextmanager
def plans_written() -> Iterator[list[tuple[str, str]]]:
    """Collect the path and the physical plan of every Parquet write in the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append((path, writer._df._jdf.queryExecution().executedPlan().toString()))
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        yield plans


def input_row_counts(query: StreamingQuery) -> list[int]:
    """Return the input row count of each non-empty micro-batch. A file that is scanned twice counts twice."""
    return [batch.numInputRows for batch in query.recentProgress if batch.numInputRows]


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect rows as dicts with UTC timestamps, sorted by ``sort_cols``."""
    result = df.toArrow()
    return (
        result.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else result
    ).to_pylist()


def column(df: DataFrame, name: str, *sort_cols: str) -> list:
    return [row[name] for row in collect_records(df, *(sort_cols or [name]))]


def pairwise_distances(positions) -> np.ndarray:
    """Return the haversine distance matrix of ``(lon, lat)`` positions, rounded to whole metres."""
    lon, lat = np.radians(positions).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    return np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(np.minimum(haversine, 1))) + 0.5
    ).astype(int)


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    """Run a SQL statement against the input tables in DuckDB, treating NaN and infinite measurements as null."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, schema in schemas.INPUT_TABLES.items():
            double_cols = schemas.double_column_names(schema)
            columns = (
                f'if(isfinite("{c}"), "{c}", NULL) AS "{c}"' if c in double_cols else c
                for c in schema.names
            )
            connection.execute(
                f"CREATE VIEW {name} AS SELECT {', '.join(columns)} FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float error from summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        is_equal = pc.fill_null(pc.equal(actual_col, expected_col), False).to_numpy()
        if pa.types.is_floating(actual_col.type):
            tolerance = 1e-9 if actual_col.type == pa.float64() else 1e-6
            is_equal = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
            )
        mismatches = np.flatnonzero(
            ~(
                is_equal
                | pc.and_(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} of {actual.num_rows} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_rows(data: pa.Table) -> pa.Table:
    sort_fields = sorted(
        data.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return data.sort_by([(field.name, "ascending") for field in sort_fields])
