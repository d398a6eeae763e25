"""End-to-end tests for routine CLI workflows."""

import pytest

from stationflow import schemas
from stationflow.cli import main
from tests.support import STATION_MODEL, accounts, at, column, lines, packet_line, table

DRY_RUN_TRANSPORT = "--transport stationflow.operators.requests:dry_run"
# Raises for every request.
BROKEN_TRANSPORT = "--transport math:sqrt"


@pytest.fixture
def run(spark, warehouse, tmp_path):
    table(spark, schemas.RECEIVERS, []).write.parquet(f"{tmp_path}/receivers")
    accounts(spark, [{}], "windy").write.parquet(f"{tmp_path}/accounts")
    return lambda command: main(
        [
            *command.replace("@", f"{tmp_path}/").split(),
            "--warehouse",
            warehouse.folder.path,
        ]
    )


def test_pipeline_from_text_ingest_to_upload_and_expiry(
    spark, warehouse, run, tmp_path
):
    capture = tmp_path / "captures" / "receiver_id=1" / "monday.log"
    capture.parent.mkdir(parents=True)
    capture.write_text(
        "\n".join(
            packet_line(ts, rain_mm=mm)["line"]
            for ts, mm in ((at(days=-1), 5), (at(-3), 7))
        )
    )
    device = {
        "device_id": 1,
        "model": STATION_MODEL,
        "model_id": "101",
        "location": "Roof",
    }
    table(spark, schemas.DEVICES, [device]).write.parquet(f"{tmp_path}/devices")

    run("ingest --lines @captures --format text --receivers @receivers")
    run("register --devices @devices")
    run("summarize --as-of 2024-01-02T13:00+01:00")
    run(
        f"upload --network windy --accounts @accounts --as-of 2024-01-02T12:00 {DRY_RUN_TRANSPORT}"
    )
    run("export --target @export")
    run("expire --as-of 2024-01-02T12:00 --keep 6h")
    run("compact --as-of 2024-03-01")

    assert column(warehouse.registry.read(), "location") == ["Roof"]
    assert column(warehouse.archive.read(), "rainfall_mm") == [2]
    assert column(warehouse.outcomes.read(), "delivered") == [True]
    assert spark.read.parquet(f"{tmp_path}/export/version=1").count() == 2
    assert column(warehouse.readings.read(), "ts") == [at(-3)]


def test_service_processes_json_backlog_and_resend_retries_failures(
    spark, warehouse, run, tmp_path
):
    lines(spark, [packet_line(at(1)), packet_line(at(40))]).write.json(
        f"{tmp_path}/feed/first"
    )
    run(
        f"service --feed @feed --format json --checkpoint @state --receivers @receivers --accounts @accounts {BROKEN_TRANSPORT}"
    )
    assert column(warehouse.scan_journal(), "outcome", "destination") == [
        "stored",
        "failed",
    ]
    for _ in range(2):
        run(f"resend --since 2024-01-02 {DRY_RUN_TRANSPORT}")
        assert column(warehouse.outcomes.read(), "delivered", "sent_at") == [
            False,
            True,
        ]
    assert column(warehouse.scan_journal(), "outcome", "destination") == [
        "stored",
        "delivered",
    ]


def test_plan_command_writes_output(spark, data_root, tmp_path):
    main(
        [
            "plan",
            "latest_reading",
            str(data_root / "sf0.001"),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert "last_known_counter" in spark.read.parquet(str(tmp_path / "result")).columns


def test_invalid_duration_exits_with_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("summarize --interval 15")
    assert "invalid span value" in capsys.readouterr().err
