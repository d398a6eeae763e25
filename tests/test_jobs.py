"""Test that batch jobs complete every step and are idempotent."""

from datetime import timedelta
from pathlib import Path

import pytest

from stationflow import schemas
from stationflow.jobs import archive, retention
from stationflow.operators.rain import RAIN_COUNTER_COLUMN
from stationflow.operators.summary import summarize
from stationflow.sources.archives import database_target, folder_target
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    column,
    crash_on_publishing,
    in_memory_jdbc_url,
    lines,
    packets,
    readings,
    collect_records,
    table,
)


@pytest.fixture
def no_receivers(spark):
    return table(spark, schemas.RECEIVERS, [])


@pytest.fixture
def two_months(spark):
    return readings(
        spark,
        [
            {
                "ts": at(days=-30),
                "temperature_c": 20.1,
                "humidity": 50,
                "device_modulation": "",
            },
            {"ts": at(-5), "temperature_c": 1},
            {"ts": at(-5), "device_id": 2, "device_modulation": "FSK_WIDE"},
            {
                "ts": at(5),
                "device_id": 2,
                "device_modulation": "ÄSK-12",
                "device_battery_status": True,
            },
        ],
    )


def make_legacy_rows(spark, *rows):
    return table(
        spark,
        schemas.WEATHER_ARCHIVE,
        [{"device_id": 1, "ts": NOON} | row for row in rows],
    )


@pytest.mark.parametrize(
    ("keep", "kept", "step"),
    [
        ("day", [4, 5], "reading_date=2024-01-01"),
        *(
            (timedelta(hours=24), [3, 4, 5], step)
            for step in ("reading_date=2023-12-28", "/_staged-")
        ),
    ],
)
def test_purge_retains_rows_at_cutoff_and_recovers_from_crash(
    spark, warehouse, keep, kept, step
):
    store = warehouse.readings
    times = (
        at(days=-5),
        at(days=-1, microseconds=-1),
        at(days=-1),
        at(-720),
        at(days=9),
    )
    store.add(readings(spark, [{"ts": ts} for ts in times]))
    with crash_on_publishing(step):
        retention.expire_readings(store, NOON, keep)
    remaining = column(store.read(), "seq")
    assert remaining[-len(kept) :] == kept and len(set(remaining)) == len(remaining)
    for n_expired in (len(remaining) - len(kept), 0):
        assert column(retention.expire_readings(store, NOON, keep), "expired") == [
            n_expired
        ]
        assert column(store.read(), "seq") == kept


def test_purge_crash_after_partition_rewrite_leaves_no_duplicates(spark, warehouse):
    store = warehouse.readings
    retention_period = timedelta(hours=2)
    store.add(readings(spark, [{"ts": at(hours=hours)} for hours in (-3, -2, -1)]))
    with crash_on_publishing("/_retired-"):
        retention.expire_readings(store, NOON, retention_period)
    for _ in range(2):
        assert column(store.read(), "seq") == [2, 3]
        assert column(
            retention.expire_readings(store, NOON, retention_period), "expired"
        ) == [0]
    assert store.folder.children("_staged") == []


def test_purge_preserves_later_partitions_and_concurrent_appends(
    spark, warehouse, monkeypatch
):
    store = warehouse.readings
    readings_df = readings(
        spark, [{"ts": at(hours=hours)} for hours in (-99, -25, -23, 0, -22, 1)]
    )
    store.add(readings_df.filter("seq <= 4"))
    untouched_files = store.scan(NOON).inputFiles()
    original_overwrite = store.overwrite

    def overwrite_with_concurrent_append(predicate, transform):
        return original_overwrite(
            predicate,
            lambda df: store.add(readings_df.filter("seq > 4")) and transform(df),
        )

    monkeypatch.setattr(store, "overwrite", overwrite_with_concurrent_append)
    retention.expire_readings(store, NOON, timedelta(hours=24))
    assert column(store.read(), "seq") == [3, 4, 5, 6]
    assert set(untouched_files) < set(store.read().inputFiles())
    assert (
        sum(len(list(Path(path).rglob("*.parquet"))) for path in store.superseded())
        <= 3
    )


def test_compaction_merges_only_closed_partitions(spark, warehouse):
    store = warehouse.readings
    readings_df = readings(spark, [{"ts": at(days=-(n % 2))} for n in range(4)])
    for load_filter in ("seq <= 2", "seq > 2"):
        store.add(readings_df.filter(load_filter))
    retention.compact(store, NOON)
    assert store.load_counts(lambda _: True) == {"2024-01-01": 1, "2024-01-02": 2}
    assert_same_rows(store.read().drop("reading_date"), readings_df)


def test_compaction_keeps_only_latest_rain_counters(spark, warehouse):
    warehouse.counters.create_if_missing()
    for minute in range(4):
        warehouse.note_counters(
            readings(
                spark,
                [
                    {
                        "ts": at(minute),
                        "device_id": minute % 2,
                        RAIN_COUNTER_COLUMN: minute,
                    }
                ],
            )
        )
    assert column(warehouse.last_counters(), RAIN_COUNTER_COLUMN) == [2, 3]
    retention.compact_warehouse(warehouse, at(days=60))
    assert column(warehouse.counters.read(), RAIN_COUNTER_COLUMN) == [2, 3]


def test_retention_cutoff_rejects_invalid_period():
    for retention_period in ("week", timedelta(hours=-1)):
        with pytest.raises(ValueError, match="keep"):
            retention.retention_cutoff(NOON, retention_period)


def test_run_summary_returns_all_summaries_and_appends_only_new_rows(
    spark, warehouse, two_months
):
    warehouse.archive.replace(
        make_legacy_rows(spark, {"weatherreport_id": 40, "temperature_c": 99})
    )
    for _ in range(2):
        assert column(
            archive.run_summary(two_months, warehouse.archive, NOON), "device_id"
        ) == [1, 2]
        existing, appended = collect_records(warehouse.archive.read(), "device_id")
        assert (existing["weatherreport_id"], existing["temperature_c"]) == (40, 99)
        assert appended["weatherreport_id"] > 40


def test_backfill_resumes_after_crash_without_duplicate_rows_or_ids(
    warehouse, two_months
):
    warehouse.archive.create_if_missing()
    with crash_on_publishing("month=2024-01-01"):
        archive.backfill(two_months, warehouse.archive)
    assert archive.backfill(two_months, warehouse.archive).read().count() == 3
    assert archive.backfill(two_months, warehouse.archive).is_empty()
    assert len(set(column(warehouse.archive.read(), "weatherreport_id"))) == 4
    assert_same_rows(
        warehouse.archive.read().select(*schemas.SUMMARIES.names), summarize(two_months)
    )


def test_upsert_preserves_ids_and_is_idempotent(spark, warehouse, two_months):
    stale = [
        {"weatherreport_id": 1},
        {"weatherreport_id": 2, "humidity": 9},
        {"weatherreport_id": 3, "ts": at(7)},
    ]
    warehouse.archive.replace(make_legacy_rows(spark, *stale))
    archive.upsert_summaries(two_months, warehouse.archive)
    snapshot = warehouse.archive.read().toArrow()
    updated, unchanged, *inserted = collect_records(
        warehouse.archive.read(), "weatherreport_id"
    )
    assert (
        updated["weatherreport_id"],
        updated["temperature_c"],
        updated["humidity"],
    ) == (2, 1, None)
    assert (unchanged["weatherreport_id"], unchanged["ts"]) == (3, at(7))
    assert [row["weatherreport_id"] for row in inserted] == [4, 5, 6]
    archive.upsert_summaries(two_months, warehouse.archive)
    assert_same_rows(warehouse.archive.read(), snapshot)


@pytest.mark.parametrize(
    "step", ["month=2024-01-01", "/_retired-", "version=1/month=2024-01-01/load"]
)
def test_upsert_crash_does_not_lose_or_duplicate_rows(warehouse, two_months, step):
    archive.backfill(two_months.filter("seq < 4"), warehouse.archive)
    with crash_on_publishing(step):
        archive.upsert_summaries(two_months, warehouse.archive)
    assert column(warehouse.archive.read(), "weatherreport_id") == [1, 2, 3]
    archive.upsert_summaries(two_months, warehouse.archive)
    assert_same_rows(
        warehouse.archive.read().select(*schemas.SUMMARIES.names), summarize(two_months)
    )


def test_upsert_rewrites_only_affected_month_partitions(warehouse, two_months):
    archive.backfill(two_months.filter("seq < 4"), warehouse.archive)
    december_files = warehouse.archive.scan(end=at(days=-5)).inputFiles()
    archive.upsert_summaries(two_months.filter("seq = 4"), warehouse.archive)
    assert warehouse.archive.scan(end=at(days=-5)).inputFiles() == december_files
    assert column(warehouse.archive.read(), "weatherreport_id") == [1, 2, 3, 4]


def test_repair_updates_only_faulty_columns(spark, warehouse):
    faulty = {
        "weatherreport_id": 5,
        "temperature_c": 20,
        "humidity": 50,
        "dew_point_c": 16.77,
        "heat_index": 19.36111,
    }
    warehouse.archive.replace(make_legacy_rows(spark, faulty))
    for changed in (True, False):
        assert column(
            archive.repair_archive(warehouse.archive.read(), warehouse.archive),
            "changed",
        ) == [changed]
        (row,) = collect_records(warehouse.archive.read())
        assert {name: row[name] for name in faulty} == faulty | {"dew_point_c": 9.25}


def test_export_writes_same_rows_to_database_and_folder(
    spark, warehouse, two_months, tmp_path
):
    database = database_target(spark, in_memory_jdbc_url(), "weather")
    folder = folder_target(spark, str(tmp_path / "export"))
    for target in (database, database, folder, folder):
        archive.export_summaries(
            summarize(two_months), target, warehouse.refused_summaries
        )
        assert column(target.read(), "weatherreport_id") == [1, 2, 3]
    assert_same_rows(
        *(
            target.read().select(*schemas.SUMMARIES.names)
            for target in (database, folder)
        )
    )
    assert column(database.read(), "device_modulation", "ts") == ["", None, "ÄSK-12"]
    assert column(warehouse.refused_summaries.read(), "error") == [
        "device_modulation is longer than 6 characters"
    ]
