"""Test that stored tables stay consistent across failed writes, repeated loads and replacement."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from stationflow import schemas
from stationflow.jobs.retention import expire_readings
from stationflow.sources.folders import Folder
from stationflow.sources.table import Table
from stationflow.sources.warehouse import ReadingStore
from stationflow.sources.workspace import materialize, working_scope
from tests.support import assert_same_rows, at, column, crash_on_publishing, readings


@pytest.fixture
def fortnight(spark):
    """Return one reading per day for 14 days, followed by a day with 50 readings."""
    daily_rows = [
        {"ts": at(days=-day), "device_modulation": ["", None][day % 2]}
        for day in range(1, 15)
    ]
    return readings(spark, daily_rows + [{"ts": at(minute)} for minute in range(50)])


def test_readings_round_trip_and_add_is_idempotent(warehouse, fortnight):
    warehouse.readings.add(fortnight)
    assert warehouse.readings.add(fortnight).is_empty()
    assert_same_rows(warehouse.readings.read().drop("reading_date"), fortnight)


def test_scan_has_inclusive_bounds_and_prunes_partitions(warehouse, fortnight):
    warehouse.readings.add(fortnight)
    scanned_df = warehouse.readings.scan(at(days=-3), at(days=-2))
    assert column(scanned_df, "ts") == [at(days=-3), at(days=-2)]
    assert len(scanned_df.inputFiles()) == 2


def test_large_load_limits_rows_per_write_task(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        "stationflow.sources.warehouse.ROWS_PER_TASK", 100, raising=False
    )
    readings_df = readings(
        spark, [{"ts": at(days=n % 2)} for n in range(3000)]
    ).coalesce(1)
    for load_df in (readings_df.filter("seq <= 1000"), readings_df):
        warehouse.readings.add(load_df)
    assert warehouse.readings.add(readings_df).is_empty()
    assert_same_rows(warehouse.readings.read().drop("reading_date"), readings_df)
    assert (
        max(
            column(
                warehouse.readings.read().groupBy(input_file_name()).count(), "count"
            )
        )
        <= 200
    )


def test_historical_load_limits_file_size_and_count_and_can_be_purged(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "stationflow.sources.warehouse.ROWS_PER_TASK", 100, raising=False
    )
    history = [{"ts": at(days=-1 - n % 10)} for n in range(3000)]
    warehouse.readings.add(readings(spark, history + [{"ts": at()}] * 1000))
    rows_per_file = column(
        warehouse.readings.read().groupBy(input_file_name()).count(), "count"
    )
    assert max(rows_per_file) <= 200
    assert len(rows_per_file) <= 40 + 10
    (purge_stats,) = expire_readings(warehouse.readings, at()).collect()
    assert (purge_stats.expired, purge_stats.kept) == (3000, 1000)


def test_load_resumes_after_crash_between_partitions(warehouse, fortnight):
    warehouse.readings.create_if_missing()
    with crash_on_publishing("reading_date=2023-12-25"):
        warehouse.readings.add(fortnight)
    assert 0 < warehouse.readings.read().count() < fortnight.count()
    warehouse.readings.add(fortnight)
    assert_same_rows(warehouse.readings.read().drop("reading_date"), fortnight)


def test_named_load_is_idempotent(folder, fortnight):
    table = Table(folder / "table", schemas.READINGS)
    table.append(fortnight, "first")
    assert_same_rows(table.append(fortnight, "first").read(), fortnight)
    assert_same_rows(table.read(), fortnight)


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_is_rolled_back(folder, fortnight, write):
    table = Table(folder / "table", schemas.READINGS)
    table.append(fortnight)
    with pytest.raises(PySparkException, match="disk on fire"):
        write(
            table,
            fortnight.withColumn(
                "humidity", when(col("seq") == 60, raise_error(lit("disk on fire")))
            ),
        )
    assert_same_rows(table.read(), fortnight)
    assert table.folder.children() == ["version=1"]


def test_reader_keeps_snapshot_when_table_is_replaced(folder, fortnight):
    table = Table(folder / "table", schemas.READINGS)
    table.append(fortnight)
    snapshot_df = table.read()
    table.replace(snapshot_df.limit(0))
    assert (snapshot_df.count(), table.read().count()) == (fortnight.count(), 0)
    assert table.superseded() == [f"{table.folder.path}/version=1"]


def test_failed_overwrite_keeps_rows_readable_and_next_overwrite_restores_them(
    warehouse, fortnight
):
    store = warehouse.readings
    failing_predicate = raise_error(lit("disk on fire")).isNull()
    store.add(fortnight.filter("seq != 2"))
    with pytest.raises(PySparkException, match="disk on fire"):
        store.overwrite(
            lambda day: day < "2024", lambda df: df.filter(failing_predicate)
        )
    store.add(fortnight)
    assert_same_rows(store.read().drop("reading_date"), fortnight)
    store.overwrite(lambda day: day == "2024-01-02", lambda df: df.limit(0))
    assert_same_rows(store.read().drop("reading_date"), fortnight.filter("seq <= 14"))
    assert all("/version=1/" in path for path in store.read().inputFiles())


def test_unreadable_store_raises(spark, warehouse, fortnight, tmp_path):
    warehouse.readings.add(fortnight)
    # Simulate a corrupt Parquet file.
    (
        next(Path(warehouse.readings.folder.path).glob("*/*/load=*")) / "part-9.parquet"
    ).write_text("not parquet")
    with pytest.raises(Exception, match="part-9.parquet"):
        warehouse.readings.read().collect()
    (tmp_path / "file").touch()
    with pytest.raises(NotADirectoryError):
        ReadingStore(Folder(spark, str(tmp_path / "file"))).read()


def test_materialized_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, fortnight
):
    outer_df = materialize(fortnight, "lasting")
    with working_scope(spark):
        scoped_file = materialize(fortnight, "passing").inputFiles()[0]
    checkpoint_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert checkpoint_dir in scoped_file
    assert not Folder(spark, scoped_file).exists()
    assert outer_df.count() == fortnight.count()
