"""Upload reports to the weather networks."""

from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    floor,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
)

from stationflow.functions.times import QUARTER_HOUR, get_time_range
from stationflow.networks import Network
from stationflow.operators.reports import network_report, filter_subscribed
from stationflow.operators.requests import (
    REQUEST_KEY,
    REQUEST_PARTS,
    Transport,
    encode_requests,
    send_requests,
    filter_sendable,
)
from stationflow.session import parallelism
from stationflow.sources.table import Load, Table
from stationflow.sources.workspace import materialize, working_folder

REQUESTS_PER_TASK = 10_000


def deliver(
    requests: DataFrame,
    transport: Transport,
    outcomes: Table,
    connections: int = 1,
    per_task: int = REQUESTS_PER_TASK,
    load: str | None = None,
) -> Load:
    """Send the requests not yet acknowledged in ``outcomes`` and append one outcome per request.

    Requests are sent in batches of ``per_task`` per task, and each batch's outcomes are written before the next starts.
    Delivery is at least once: a lost task resends its part of the batch, and a failed job resends at most one batch.

    Streaming jobs, which generate each request once, pass a ``load`` name. Only that load's outcomes are then read:
    any request it already attempted is skipped, and all of its outcomes are returned.
    """
    spark = requests.sparkSession
    prior_load = outcomes.loads_named(f"{load}-") if load else outcomes.no_load()
    if not prior_load.is_empty():
        requests = _exclude_completed(requests, prior_load.read())
    elif not load and outcomes.exists():
        requests = _exclude_completed(
            requests, outcomes.scan(*get_time_range(requests)).filter("delivered")
        )
    # Repartition by the full key so that no single task gets an entire station or network.
    partitioned = requests.select(*REQUEST_KEY, *REQUEST_PARTS).repartition(
        parallelism(spark), *REQUEST_KEY
    )
    row_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("long"), 33
    )
    staging_dir = working_folder(spark, "requests") / "rows"
    partitioned.withColumn("wave", floor(row_index / per_task)).write.partitionBy(
        "wave"
    ).parquet(staging_dir.path)
    batches = (
        (staging_dir / name).read(partitioned.schema)
        for name in staging_dir.children("wave=")
    )
    results = (send_requests(batch, transport, connections) for batch in batches)
    return sum(
        (
            outcomes.append(result, load and f"{load}-{uuid4().hex}")
            for result in results
        ),
        prior_load,
    )


def drain_outbox(
    outbox: Table,
    transport: Transport,
    outcomes: Table,
    since: datetime | None = None,
    connections: int = 1,
) -> Load:
    """Send the unacknowledged requests that the live jobs queued in the outbox, starting from ``since``."""
    return deliver(
        filter_sendable(outbox.scan(since)), transport, outcomes, connections
    )


def upload(
    readings: DataFrame,
    accounts: DataFrame,
    network: Network,
    transport: Transport,
    outcomes: Table,
    interval: timedelta = QUARTER_HOUR,
    as_of: datetime | None = None,
    legacy: bool = False,
    connections: int = 1,
) -> DataFrame:
    """Build and deliver reports for the devices subscribed to ``network``, for every interval or only for ``as_of``.

    Returns the reports, including those that could not be sent because the station id is missing.
    """
    reports = network_report(
        filter_subscribed(readings, accounts, network), network, interval, as_of, legacy
    )
    reports = materialize(reports, "reports")
    keyed_reports = reports.withColumns(
        {"report_id": lit(None).cast("long"), "network": lit(network.name)}
    )
    deliver(
        encode_requests(keyed_reports, accounts, [network]),
        transport,
        outcomes,
        connections,
    )
    return reports


def _exclude_completed(requests: DataFrame, completed: DataFrame) -> DataFrame:
    # A struct join key is null-safe, so null report ids match each other.
    join_key = struct(*REQUEST_KEY).alias("_key")
    return (
        requests.select("*", join_key)
        .join(completed.select(join_key), "_key", "left_anti")
        .drop("_key")
    )
