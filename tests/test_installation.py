"""Test appending to an existing installation's archive in its own schema and importing it incrementally."""

from datetime import datetime

import pytest

from stationflow import schemas
from stationflow.jobs import archive
from stationflow.sources.installation import INSTALLATION_SCHEMA, to_installation_schema
from stationflow.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    at,
    column,
    crash_on_publishing,
    in_memory_jdbc_url,
    readings,
    collect_records,
    table,
)

SQL_TYPES = {"float": "REAL", "timestamp_ntz": "TIMESTAMP", "string": "VARCHAR(6)"}


@pytest.fixture(params=["folder", "database"])
def installation(request, spark, tmp_path) -> Warehouse:
    archive_location = (
        in_memory_jdbc_url()
        if request.param == "database"
        else str(tmp_path / "central")
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), archive_location, existing_archive=True
    )
    if request.param == "folder":
        warehouse.archive.table.create_if_missing()
        return warehouse
    column_types = {
        field.name: field.dataType.simpleString() for field in INSTALLATION_SCHEMA
    }
    column_types["weatherreport_id"] = (
        "BIGINT GENERATED BY DEFAULT AS IDENTITY (START WITH 5000000001)"
    )
    columns_ddl = ", ".join(
        f'"{name}" {SQL_TYPES.get(dtype, dtype)}'
        for name, dtype in column_types.items()
    )
    connection = spark._jvm.java.sql.DriverManager.getConnection(archive_location)
    connection.createStatement().executeUpdate(f"CREATE TABLE weather ({columns_ddl})")
    connection.close()
    return warehouse


def write_legacy_rows(spark, installation: Warehouse, *rows: dict) -> None:
    legacy_df = table(
        spark,
        schemas.WEATHER_ARCHIVE,
        [{"device_id": 1, "ts": NOON} | row for row in rows],
    )
    installation.archive.table.append(to_installation_schema(legacy_df))


def test_backfill_appends_missing_summaries_once_and_preserves_existing_rows(
    spark, installation
):
    write_legacy_rows(
        spark,
        installation,
        {"weatherreport_id": 7},
        {"weatherreport_id": 5_000_000_000, "humidity": 9},
    )
    input_rows = [
        {"ts": at(-1), "humidity": 50},
        {"ts": at(1), "wind_direction_degrees": -2.5, "device_modulation": ""},
        {"ts": at(16), "wind_direction_degrees": 32767.5},
        {"ts": at(31), "device_modulation": "FSK_WIDE"},
    ]
    for n_added in (1, 0):
        assert (
            archive.backfill(readings(spark, input_rows), installation.archive)
            .read()
            .count()
            == n_added
        )
    columns = (
        "weatherreport_id",
        "timestamp",
        "humidity",
        "wind_direction_degrees",
        "device_modulation",
    )
    assert [
        tuple(row.values())
        for row in collect_records(
            installation.archive.table.read().select(*columns), columns[0]
        )
    ] == [
        (7, datetime(2024, 1, 2, 12), None, None, None),
        (5_000_000_000, datetime(2024, 1, 2, 12), 9, None, None),
        (5_000_000_001, datetime(2024, 1, 2, 12, 15), None, -3, ""),
    ]
    assert column(installation.refused_summaries.read(), "error", "ts") == [
        "wind_direction_degrees is out of range",
        "device_modulation is longer than 6 characters",
    ]


def test_import_is_incremental_and_resumes_after_crash(spark, installation):
    source = installation.archive
    target = installation.imported_archive
    write_legacy_rows(
        spark,
        installation,
        {"weatherreport_id": 9, "ts": at(microseconds=1), "temperature_c": 21.37},
    )
    archive.import_archive(source, target)
    write_legacy_rows(
        spark,
        installation,
        {"weatherreport_id": 1},
        {"weatherreport_id": 2, "ts": at(days=1)},
    )
    with crash_on_publishing("archive_date=2024-01-03"):
        archive.import_archive(source, target)
    archive.import_archive(source, target)
    assert archive.import_archive(source, target).is_empty()
    assert column(target.read(), "ts", "weatherreport_id") == [
        NOON,
        at(days=1),
        at(microseconds=1),
    ]
    assert column(target.scan(NOON, at(1)).filter("load_no = 1"), "temperature_c") == [
        21.37
    ]


def test_import_raises_if_source_table_is_missing(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), str(tmp_path / "nowhere"), existing_archive=True
    )
    with pytest.raises(FileNotFoundError):
        archive.import_archive(warehouse.archive, warehouse.imported_archive)
