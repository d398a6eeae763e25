"""Weather-station telemetry on Spark: run a job on a warehouse, or a predefined plan on a directory of tables."""

import argparse
import inspect
import json
import pkgutil
import re
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from stationflow import schemas
from stationflow.functions.times import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    QUARTER_HOUR,
    SECOND,
    as_utc,
)
from stationflow.jobs import archive, ingest, retention, upload
from stationflow.networks import NETWORKS
from stationflow.operators.packets import STATION_MODELS
from stationflow.operators.reports import max_lookback
from stationflow.operators.summary import summarize
from stationflow.plans.catalog import PLANS
from stationflow.session import build_session
from stationflow.sources.archives import database_target, folder_target
from stationflow.sources.folders import Folder
from stationflow.sources.inputs import read_parquet, read_receiver_lines
from stationflow.sources.warehouse import Warehouse
from stationflow.streaming.feed import CaptureFeed, Feed
from stationflow.streaming.running import LATENESS
from stationflow.streaming.service import ServiceSettings, StationService

_UNITS = {"s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(build_session(), options)


def run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined plan on a directory of input tables."""
    plan = PLANS[options.name]
    time_kwargs = {
        name: options.as_of
        for name in ("as_of", "cutoff")
        if name in inspect.signature(plan).parameters
    }
    if options.as_of and not time_kwargs:
        raise SystemExit(f"{options.name} covers all times, and takes no --as-of")
    result = plan(spark, options.data_dir, **(time_kwargs if options.as_of else {}))
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def run_register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert devices into the registry, for example to set the position of new stations."""
    registry = Warehouse(spark, options.warehouse).registry
    changes = ingest.update_devices(
        read_parquet(spark, options.devices, schemas.DEVICES), registry
    )
    changes.groupBy("outcome").count().show()


def run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load captured decoder lines into the reading store."""
    warehouse = _warehouse_with_central_db(spark, options)
    lines = read_receiver_lines(
        spark, options.lines, options.format, warehouse.capture_files
    )
    receivers = read_parquet(spark, options.receivers, schemas.RECEIVERS)
    stored = ingest.ingest_lines(lines, receivers, warehouse, models=options.models)
    print(f"stored {stored.read().count()} readings")


def run_summarize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive the interval ending at --as-of, or backfill all missing intervals if it is omitted."""
    warehouse = _warehouse_with_central_db(spark, options)
    as_of = options.as_of
    interval = options.interval
    if as_of:
        recent_readings = warehouse.scan_readings(as_of - interval, as_of)
        summaries = archive.run_summary(
            recent_readings, warehouse.archive, as_of, interval
        )
    else:
        summaries = archive.backfill(
            warehouse.scan_readings(), warehouse.archive, interval
        ).read()
    print(f"archived {summaries.count()} summaries")


def run_upload(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upload a network's reports for --as-of, or for every unacknowledged tick if it is omitted."""
    warehouse = Warehouse(spark, options.warehouse)
    network = NETWORKS[options.network]
    as_of = options.as_of
    start = as_of - max_lookback(network, options.interval) if as_of else None
    reports = upload.upload(
        warehouse.scan_readings(start, as_of),
        read_parquet(spark, options.accounts, schemas.NETWORK_ACCOUNTS),
        network,
        options.transport,
        warehouse.outcomes,
        options.interval,
        as_of,
        connections=options.connections,
    )
    print(
        f"built {reports.count()} reports; their outcomes are in {warehouse.outcomes.folder.path}"
    )


def run_resend(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resend the unacknowledged reports in the outbox."""
    warehouse = Warehouse(spark, options.warehouse)
    outcomes = upload.drain_outbox(
        warehouse.outbox,
        options.transport,
        warehouse.outcomes,
        options.since,
        options.connections,
    )
    outcomes.read().groupBy("network", "delivered").count().show()


def run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export summaries starting at --since to a JDBC URL or a directory, using the relational archive's types."""
    warehouse = Warehouse(spark, options.warehouse)
    since = options.since
    interval = options.interval
    if options.target.startswith("jdbc:"):
        target = database_target(
            spark, options.target, options.table, options.properties
        )
    else:
        target = folder_target(spark, options.target)
    aligned_readings = warehouse.scan_readings(
        since and since - (since - EPOCH) % interval
    )
    archive.export_summaries(
        summarize(aligned_readings, interval), target, warehouse.refused_summaries
    )


def run_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally import new rows from an existing installation's archive."""
    warehouse = Warehouse(
        spark,
        options.warehouse,
        options.source,
        options.properties,
        existing_archive=True,
    )
    print(
        f"imported {archive.import_archive(warehouse.archive, warehouse.imported_archive).read().count()} rows"
    )


def run_expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove expired readings from the reading store and list the directories that can be deleted."""
    warehouse = Warehouse(spark, options.warehouse)
    retention.expire_readings(
        warehouse.readings, options.as_of, options.keep
    ).groupBy().sum("expired", "kept").show()
    retention.expire(
        warehouse.booked_rain, retention.retention_cutoff(options.as_of, options.keep)
    )
    print(
        *warehouse.readings.superseded(), *warehouse.booked_rain.superseded(), sep="\n"
    )


def run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact day and month partitions that ended before --as-of and list the directories that can be deleted."""
    warehouse = Warehouse(spark, options.warehouse)
    retention.compact_warehouse(warehouse, options.as_of)
    print(
        *(path for table in warehouse.dated_tables() for path in table.superseded()),
        sep="\n",
    )


def run_service(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the streaming service on a feed of decoder lines."""
    settings = ServiceSettings(
        archive_interval=options.interval,
        lateness=options.lateness,
        models=options.models,
        connections=options.connections,
    )
    warehouse = _warehouse_with_central_db(spark, options)
    service = StationService(
        warehouse,
        read_parquet(spark, options.receivers, schemas.RECEIVERS),
        read_parquet(spark, options.accounts, schemas.NETWORK_ACCOUNTS),
        options.transport,
        settings,
    )
    input_dir = Folder(spark, options.feed)
    feed_kwargs = {
        "consumed": options.consumed and Folder(spark, options.consumed),
        "batch_bytes": options.batch_bytes,
    }
    if options.format == "text":
        feed = CaptureFeed(input_dir, ledger=warehouse.capture_files, **feed_kwargs)
    else:
        feed = Feed(
            input_dir, schemas.RECEIVER_LINES, file_format=options.format, **feed_kwargs
        )
    service.start(
        feed, Folder(spark, options.checkpoint), options.every
    ).awaitTermination()


def span(text: str) -> timedelta:
    """Parse a duration such as 90s, 15m, 36h or 7d."""
    if not re.fullmatch(r"\d+[smhd]", text):
        raise ValueError(text)
    return int(text[:-1]) * _UNITS[text[-1]]


def moment(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def retention_period(text: str) -> retention.RetentionPeriod:
    return "day" if text == "day" else span(text)


def json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _warehouse_with_central_db(
    spark: SparkSession, options: argparse.Namespace
) -> Warehouse:
    return Warehouse(
        spark,
        options.warehouse,
        options.central,
        options.properties,
        options.existing_archive,
    )


_SHARED_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--central": {
        "help": "JDBC URL or folder of the master registry and the archive (default: in the warehouse)"
    },
    "--existing-archive": {
        "action": "store_true",
        "help": "the central archive is an existing installation's table",
    },
    "--properties": {
        "type": json_file,
        "help": "JSON file of connection properties, such as the password",
    },
    "--format": {
        "choices": ("parquet", "orc", "json", "text"),
        "default": "parquet",
        "help": "format of the lines",
    },
    "--receivers": {
        "required": True,
        "help": "Parquet table of receivers and their time zones",
    },
    "--accounts": {"required": True, "help": "Parquet table of network accounts"},
    "--transport": {
        "required": True,
        "type": pkgutil.resolve_name,
        "help": "module:function that sends a request",
    },
    "--connections": {"type": int, "default": 1, "help": "requests in flight per task"},
    "--interval": {
        "type": span,
        "default": QUARTER_HOUR,
        "help": "length of an interval (default: 15m)",
    },
    "--as-of": {
        "type": moment,
        "help": "ISO time of the run, in UTC unless it has an offset",
    },
    "--models": {
        "nargs": "+",
        "default": STATION_MODELS,
        "help": "decoder names of the weather stations",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, run: Callable, shared_options: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=run)
        for option in shared_options.split():
            subparser.add_argument(option, **_SHARED_OPTIONS[option])
        return subparser

    plan_cmd = add_command("plan", run_plan, "--as-of")
    plan_cmd.add_argument(
        "name", choices=PLANS, metavar="name", help="one of the plans below"
    )
    plan_cmd.add_argument(
        "data_dir", help="folder with one <table>.parquet per input table"
    )
    plan_cmd.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    plan_cmd.epilog = "\n".join(
        f"{name:30}{inspect.getdoc(function)}" for name, function in PLANS.items()
    )

    register_cmd = add_command("register", run_register, "--warehouse")
    register_cmd.add_argument(
        "--devices", required=True, help="Parquet table of devices"
    )

    central_options = "--warehouse --central --properties --existing-archive"
    ingest_cmd = add_command(
        "ingest", run_ingest, f"{central_options} --receivers --models --format"
    )
    ingest_cmd.add_argument("--lines", required=True, help="captured decoder output")

    add_command("summarize", run_summarize, f"{central_options} --as-of --interval")

    import_cmd = add_command("import", run_import, "--warehouse --properties")
    import_cmd.add_argument(
        "--source", required=True, help="JDBC URL or folder that has the table weather"
    )

    upload_cmd = add_command(
        "upload",
        run_upload,
        "--warehouse --accounts --transport --connections --as-of --interval",
    )
    upload_cmd.add_argument("--network", required=True, choices=NETWORKS)

    resend_cmd = add_command(
        "resend", run_resend, "--warehouse --transport --connections"
    )
    resend_cmd.add_argument(
        "--since", type=moment, help="ISO time of the oldest report worth sending"
    )

    export_cmd = add_command(
        "export", run_export, "--warehouse --interval --properties"
    )
    export_cmd.add_argument("--target", required=True, help="JDBC URL or folder")
    export_cmd.add_argument(
        "--table", default="weather", help="name of the database table"
    )
    export_cmd.add_argument(
        "--since",
        type=moment,
        help="ISO time in the first interval to export (default: all)",
    )

    expire_cmd = add_command("expire", run_expire, "--warehouse")
    expire_cmd.add_argument("--as-of", required=True, **_SHARED_OPTIONS["--as-of"])
    expire_cmd.add_argument(
        "--keep",
        type=retention_period,
        default="day",
        help="'day' or a duration such as 36h",
    )

    compact_cmd = add_command("compact", run_compact, "--warehouse")
    compact_cmd.add_argument("--as-of", required=True, **_SHARED_OPTIONS["--as-of"])

    service_options = f"{central_options} --receivers --accounts --transport --connections --interval --models"
    service_cmd = add_command("service", run_service, f"{service_options} --format")
    service_cmd.add_argument(
        "--feed", required=True, help="folder in which the lines arrive"
    )
    service_cmd.add_argument(
        "--consumed",
        help="folder to which processed files are moved, to keep the feed short",
    )
    service_cmd.add_argument(
        "--batch-bytes",
        type=int,
        help="most input that one batch takes (default: 64 MB per core)",
    )
    service_cmd.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder from which the service resumes",
    )
    service_cmd.add_argument(
        "--lateness",
        type=span,
        default=LATENESS,
        help="how long a tick stays open (default: 10m)",
    )
    service_cmd.add_argument(
        "--every", type=span, help="time between batches; without it, catch up and stop"
    )
    return parser
