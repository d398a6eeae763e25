"""Tests for report delivery using stub transports. Station IDs and network responses are synthetic."""

import json
from urllib.parse import parse_qsl

import pytest

from stationflow import networks, schemas
from stationflow.jobs import upload
from stationflow.operators.requests import dry_run, encode_requests
from tests.support import (
    accounts,
    at,
    column,
    crash_on_publishing,
    readings,
    collect_records,
    table,
)


@pytest.mark.parametrize("connections", [1, 4])
def test_upload_continues_after_failure_and_retries_only_failed_requests(
    spark, warehouse, connections
):
    def flaky_transport(request):
        if request.device_id == 1:
            raise TimeoutError("unreachable")
        return (200, "success") if request.device_id == 2 else dry_run(request)

    df = readings(
        spark, [{"ts": at(-1), "device_id": device_id} for device_id in range(1, 6)]
    )
    accounts_df = accounts(
        spark,
        [
            {"device_id": n, "station_id": s}
            for n, s in enumerate(["A", "B", "C", ""], 1)
        ],
        "wunderground",
    )

    reports_df = upload.upload(
        df,
        accounts_df,
        networks.WUNDERGROUND,
        flaky_transport,
        warehouse.outcomes,
        connections=connections,
    )
    assert column(reports_df, "device_id") == [1, 2, 3, 4]
    outcomes = collect_records(warehouse.outcomes.read(), "device_id")
    assert [(row["status"], row["error"], row["delivered"]) for row in outcomes] == [
        (None, "unreachable", False),
        (200, None, False),
        (200, None, True),
    ]
    for _ in range(2):
        upload.upload(
            df, accounts_df, networks.WUNDERGROUND, dry_run, warehouse.outcomes
        )
        assert column(warehouse.outcomes.read(), "device_id") == [1, 1, 2, 2, 3]


def test_malformed_response_fails_only_its_own_request(spark, warehouse):
    responses = [
        (200, b"\xff"),
        ("200", "SUCCESS"),
        (2**40, ""),
        None,
        (200, 5),
        (200, "\ud800"),
        (200, b"SUCCESS"),
    ]
    reports = [
        {"report_id": n, "network": "windy", "device_id": 1, "ts": at(n)}
        for n in range(len(responses))
    ]
    requests_df = encode_requests(
        table(spark, schemas.QUEUED_REPORTS, reports), accounts(spark, [{}], "windy")
    )
    outcomes_df = upload.deliver(
        requests_df, lambda request: responses[request.ts.minute], warehouse.outcomes
    ).read()
    actual = [
        (row["error"] is not None, row["delivered"])
        for row in collect_records(outcomes_df, "report_id")
    ]
    assert actual == [*[(True, False)] * 5, (False, False), (False, True)]


def test_crash_preserves_outcomes_of_completed_batches(spark, warehouse):
    reports = [
        {"report_id": n, "network": "windy", "device_id": 1, "ts": at()}
        for n in range(200)
    ]
    requests_df = encode_requests(
        table(spark, schemas.QUEUED_REPORTS, reports), accounts(spark, [{}], "windy")
    )
    # The first batch creates the table, so the crash occurs when the second batch publishes its load.
    with crash_on_publishing("/load="):
        upload.deliver(requests_df, dry_run, warehouse.outcomes, per_task=1)
    committed_count = warehouse.outcomes.read().count()
    assert 0 < committed_count < 200
    assert (
        upload.deliver(requests_df, dry_run, warehouse.outcomes, per_task=20)
        .read()
        .count()
        == 200 - committed_count
    )
    assert column(warehouse.outcomes.read(), "report_id") == list(range(200))


def test_each_request_is_sent_once_across_reruns_and_outcome_reads(
    spark, warehouse, tmp_path
):
    log_path = tmp_path / "sent.log"

    def logging_transport(request):
        with log_path.open("a") as file:
            file.write(f"{request.network}\n")
        return dry_run(request)

    identical_reports = [
        {"report_id": n, "network": "windy", "device_id": 1, "ts": at()}
        for n in range(20)
    ]
    requests_df = encode_requests(
        table(spark, schemas.QUEUED_REPORTS, identical_reports),
        accounts(spark, [{}], "windy"),
    )
    for _ in range(2):
        upload.deliver(
            requests_df, logging_transport, warehouse.outcomes
        ).read().collect()
    assert warehouse.outcomes.read().count() == len(log_path.read_text().split()) == 20


@pytest.mark.parametrize("network", networks.NETWORKS.values(), ids=networks.NETWORKS)
def test_transport_receives_report_fields_in_protocol_order(spark, warehouse, network):
    station_id = 'a "b" & c=\\é~*'
    reading = {
        "ts": at(-1),
        "temperature_c": 20,
        "humidity": 50,
        "wind_speed_avg_ms": 5,
        "wind_direction_degrees": 10,
    }
    accounts_df = accounts(
        spark, [{"station_id": station_id, "softwaretype": ""}], network.name
    )

    def echo(request):
        return 200, request.query_string or request.body

    (report,) = collect_records(
        upload.upload(
            readings(spark, [reading]), accounts_df, network, echo, warehouse.outcomes
        )
    )
    (response_text,) = column(warehouse.outcomes.read(), "response")
    payload = (
        json.loads(response_text)[0]
        if network.sends_json
        else dict(parse_qsl(response_text, keep_blank_values=True))
    )
    assert list(payload) == network.parameters.split()
    assert payload[network.station_parameter] == station_id
    assert payload[network.time_parameter] == report[network.time_parameter]
    assert [float(payload[name]) for name in network.fields] == [
        round(report[name], 6) for name in network.fields
    ]
