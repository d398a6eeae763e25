"""Encode reports in their network's wire format and send them through a caller-supplied transport."""

import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    struct,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.functions.times import EPOCH, MICROSECOND
from stationflow.functions.wire import format_decimal, form_encode
from stationflow.networks import NETWORKS, Network
from stationflow.operators.accounts import ACCOUNT_KEY, addressable_accounts
from stationflow.operators.deliveries import is_acknowledged
from stationflow.operators.reports import by_network, report_time

REQUEST_KEY = ["report_id", "network", "device_id", "ts"]
REQUEST_PARTS = ["station_id", "query_string", "body"]
_ATTEMPT_SCHEMA = StructType(
    [field for field in schemas.OUTCOMES if field.name != "delivered"]
)


class Request(NamedTuple):
    """An upload request, without endpoint or API key. Networks take either a ``query_string`` or a JSON ``body``."""

    network: str
    device_id: int
    station_id: str
    ts: datetime
    query_string: str | None
    body: str | None


# Sends a request and returns the HTTP status and body, or raises. It is pickled and runs on the executors.
Transport = Callable[[Request], tuple[int, str]]


def dry_run(request: Request) -> tuple[int, str]:
    """No-op transport that returns the network's success response without sending anything."""
    return NETWORKS[request.network].acknowledgement


def encode_requests(
    reports: DataFrame,
    accounts: DataFrame,
    networks: Iterable[Network] = NETWORKS.values(),
    how: str = "inner",
) -> DataFrame:
    """Add ``station_id``, ``query_string`` and ``body`` to the reports for ``networks``.

    Reports without an addressable account are dropped. With ``how="left"`` they are kept, with those columns null.
    """
    networks = list(networks)
    parameters = {
        network.name: _parameters(network)
        for network in networks
        if not network.sends_json
    }
    bodies = {
        network.name: _json_body(network) for network in networks if network.sends_json
    }
    null_string = lit(None).cast("string")
    has_station_id = col("station_id").isNotNull()
    payload_cols = {
        "query_string": (
            when(has_station_id, _query_string(by_network(parameters)))
            if parameters
            else null_string
        ),
        "body": when(has_station_id, by_network(bodies)) if bodies else null_string,
    }
    selected_reports = reports.where(col("network").isin(*parameters, *bodies))
    return selected_reports.join(
        addressable_accounts(accounts), ACCOUNT_KEY, how
    ).withColumns(payload_cols)


def filter_sendable(requests: DataFrame) -> DataFrame:
    """Keep outbox rows that contain a request, indicated by a non-null ``station_id``."""
    return requests.where(col("station_id").isNotNull())


def encode_query_requests(reports: DataFrame, accounts: DataFrame) -> DataFrame:
    """Encode requests for the networks that accept a query string."""
    return encode_requests(
        reports,
        accounts,
        (network for network in NETWORKS.values() if not network.sends_json),
    )


def encode_json_requests(reports: DataFrame, accounts: DataFrame) -> DataFrame:
    """Encode requests for the networks that accept a JSON body."""
    return encode_requests(
        reports,
        accounts,
        (network for network in NETWORKS.values() if network.sends_json),
    )


def send_requests(
    requests: DataFrame, transport: Transport, connections: int = 1
) -> DataFrame:
    """Attempt each request once, with up to ``connections`` in flight per task, recording failures in ``error``.

    Every evaluation of the result sends the requests, so write it exactly once, as ``jobs.upload.deliver`` does.
    """
    outgoing = requests.select(
        *REQUEST_KEY, *REQUEST_PARTS, unix_micros("ts").alias("epoch_micros")
    )
    attempts = outgoing.mapInArrow(
        partial(_send_batches, transport, connections), _ATTEMPT_SCHEMA
    )
    return attempts.withColumn("delivered", is_acknowledged())


def _parameter_values(network: Network) -> dict[str, Column]:
    overrides = {
        network.station_parameter: col("station_id"),
        network.time_parameter: report_time(network),
    }
    overrides |= {name: lit(value) for name, value in network.constants.items()}
    return {name: overrides.get(name, col(name)) for name in network.parameters.split()}


def _parameters(network: Network) -> Column:
    """Build an ordered array of the network's parameters, each with its value in either ``text`` or ``number``."""

    def build_parameter(name: str, value: Column) -> Column:
        text, number = (
            (lit(None), value) if name in network.fields else (value, lit(None))
        )
        return struct(
            lit(f"{name}=").alias("prefix"), text.alias("text"), number.alias("number")
        )

    return array(
        *(
            build_parameter(name, value)
            for name, value in _parameter_values(network).items()
        )
    )


def _query_string(parameters: Column) -> Column:
    """Encode parameters as a query string of ``name=value`` pairs, omitting null values."""

    def encode_pair(parameter: Column) -> Column:
        value = coalesce(
            form_encode(parameter["text"]), format_decimal(parameter["number"])
        )
        return concat(parameter["prefix"], value)

    return array_join(transform(parameters, encode_pair), "&")


def _json_body(network: Network) -> Column:
    record = struct(
        *(value.alias(name) for name, value in _parameter_values(network).items())
    )
    return to_json(array(record), {"ignoreNullFields": "true"})


def _send_batches(
    transport: Transport, connections: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(_ATTEMPT_SCHEMA)
    with ThreadPoolExecutor(connections) as pool:
        for batch in filter(len, batches):
            timestamps = [
                EPOCH + micros * MICROSECOND
                for micros in batch["epoch_micros"].to_pylist()
            ]
            columns = (
                timestamps if name == "ts" else batch[name].to_pylist()
                for name in Request._fields
            )
            attempts = (pool.map if connections > 1 else map)(
                partial(_send_request, transport), map(Request, *columns)
            )
            yield pa.record_batch(
                [*(batch[name] for name in REQUEST_KEY), *zip(*attempts)], schema=schema
            )


def _send_request(
    transport: Transport, request: Request
) -> tuple[int, int, int | None, str | None, str | None]:
    """Send a request and return ``(sent_at, elapsed_ms, status, response, error)``.

    ``sent_at`` is in epoch microseconds.
    """
    sent_at = time.time_ns() // 1000
    start_time = time.monotonic()
    try:
        status, response = transport(request)
        if status is not None and not (isinstance(status, int) and 0 <= status <= 999):
            raise ValueError(f"{status!r} is no HTTP status")
        response, error = _to_arrow_safe_text(response), None
    except Exception as exc:
        status, response, error = (
            None,
            None,
            _to_arrow_safe_text(str(exc)) or type(exc).__name__,
        )
    return sent_at, int((time.monotonic() - start_time) * 1000), status, response, error


def _to_arrow_safe_text(text: str | bytes | None) -> str | None:
    """Convert text to valid UTF-8 for Arrow. Unconvertible input raises here, failing one request and not the job."""
    if isinstance(text, str):
        return text.encode(errors="replace").decode()
    return None if text is None else str(text, "utf-8")
