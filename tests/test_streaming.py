"""Streaming jobs emit on time, ignore invalid timestamps, and recover without data loss or duplicates."""

from datetime import timedelta

import pytest
from stationflow.operators.horizons import conditions_at, trailing_rain
from stationflow.plans import live, live_sql
from stationflow.sources.table import Table
from stationflow.streaming.service import ServiceSettings
from tests.odd_fleet import EdgeCaseFleet, write_tables
from tests.support import (
    accounts,
    assert_same_rows,
    at,
    column,
    in_memory_jdbc_url,
    lines,
    packets,
    readings,
    run_sql,
    table,
)

pytestmark = pytest.mark.usefixtures("few_state_stores")

TRIGGER_INTERVAL = timedelta(milliseconds=100)


def state_update_counts(query) -> list[int]:
    """Return the number of state rows transformWithState updated per micro-batch, omitting zero counts."""
    operators = (
        operator for batch in query.recentProgress for operator in batch.stateOperators
    )
    return [
        op.numRowsUpdated
        for op in operators
        if "transformWithState" in op.operatorName and op.numRowsUpdated
    ]


def test_replay_emits_silence_alert_due_in_last_microsecond(spark, tmp_path):
    ts_by_device = {
        1: at(microseconds=400),
        2: at(microseconds=401),
        3: at(15, microseconds=400),
    }
    readings_df = readings(
        spark,
        [{"device_id": device_id, "ts": ts} for device_id, ts in ts_by_device.items()],
    )
    readings_df.write.parquet(f"{tmp_path}/readings.parquet")
    assert column(
        live.stream_device_silence(spark, str(tmp_path), loads=1), "device_id"
    ) == [1]


@pytest.mark.parametrize(
    "central", [None, in_memory_jdbc_url()], ids=["folder", "database"]
)
def test_streamed_packets_populate_central_registry_and_archive(
    spark, tmp_path, central
):
    data_dir = write_tables(tmp_path, EdgeCaseFleet(seed=1).tables())
    actual = live.stream_database_archive(
        spark, str(data_dir), central=central
    ).toArrow()
    assert sorted(actual["weatherreport_id"].to_pylist()) == list(
        range(1, actual.num_rows + 1)
    )
    actual = actual.drop_columns("weatherreport_id")
    assert_same_rows(
        actual, run_sql(data_dir, live_sql.LIVE_CENTRAL_SUMMARIES).cast(actual.schema)
    )


def test_service_settings_error_lists_all_invalid_fields():
    with pytest.raises(ValueError, match="archive_interval.*models"):
        ServiceSettings(archive_interval=timedelta(0), models="one name")
