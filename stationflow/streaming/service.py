"""End-to-end streaming service that turns decoder lines into stored readings, archive summaries, uploads and alerts."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, when
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import QUARTER_HOUR, format_utc
from stationflow.jobs.upload import deliver
from stationflow.operators import alerts
from stationflow.operators.health import SILENCE_TIMEOUT
from stationflow.operators.lines import PACKET_MARK
from stationflow.operators.packets import STATION_MODELS
from stationflow.operators.requests import Transport, filter_sendable
from stationflow.operators.summary import SUMMARY_KEY
from stationflow.session import run_concurrently
from stationflow.sources.folders import Folder
from stationflow.sources.warehouse import Warehouse
from stationflow.sources.workspace import materialize
from stationflow.streaming.archiving import StreamingArchiver
from stationflow.streaming.counting import NumberedStream, start_row_numbering
from stationflow.streaming.feed import Feed
from stationflow.streaming.operator_log import LoggedIngest
from stationflow.streaming.rain import mask_uncounted_timestamps, is_late
from stationflow.streaming.reports import (
    aggregate_closed_ticks,
    get_due_conditions,
    build_outbox_rows,
)
from stationflow.streaming.running import LATENESS, Chain, Outputs, start_together
from stationflow.streaming.watchdog import detect_silence_changes

_DESTINATION_KEYS = ["destination", "device_id"]
# The summary and report columns needed by the journal and the digests.
_OUTPUT_SCHEMA = schemas.columns(
    ("network outcome", schemas.STRING),
    ("device_id n_readings", schemas.LONG),
    ("ts", schemas.TIMESTAMP),
    ("digest_every", schemas.INT),
    ("temperature_c humidity rain_interval rain_1h", schemas.DOUBLE),
)


@dataclass(frozen=True)
class ServiceSettings:
    """Service-wide settings. Per-account settings, such as upload intervals, are in the accounts table."""

    archive_interval: timedelta = QUARTER_HOUR
    archive_digest_every: int = alerts.ARCHIVE_DIGEST_EVERY
    lateness: timedelta = LATENESS
    silence_timeout: timedelta = SILENCE_TIMEOUT
    models: Sequence[str] = STATION_MODELS
    connections: int = 1

    def __post_init__(self):
        rules = {
            "archive_interval must be positive": self.archive_interval > timedelta(0),
            "archive_digest_every must be at least 1": self.archive_digest_every >= 1,
            "lateness must not be negative": self.lateness >= timedelta(0),
            "silence_timeout must be positive": self.silence_timeout > timedelta(0),
            "models must be a list of at least one name": self.models
            and not isinstance(self.models, str),
            "connections must be at least 1": self.connections >= 1,
        }
        if errors := [message for message, is_valid in rules.items() if not is_valid]:
            raise ValueError("; ".join(errors))


@dataclass(frozen=True)
class StationService:
    """A pipeline of three chained streaming queries.

    1. ``admitting`` parses lines, registers stations and stores every reading on arrival.
    2. ``reporting`` handles rainfall, summaries, uploads and receiver silence detection under a single watermark.
    3. ``counting`` logs each receiver's progress and writes a digest every ``digest_every`` reports.

    A reading's rainfall is written separately once it is final, and ``Warehouse.scan_readings`` joins the two. Readings
    that exceed ``lateness`` get no rainfall and are excluded from summaries and reports.
    """

    warehouse: Warehouse
    receivers: DataFrame
    accounts: DataFrame
    transport: Transport
    settings: ServiceSettings = ServiceSettings()

    def start(
        self, lines: Feed, checkpoint: Folder, trigger_interval: timedelta | None = None
    ) -> Chain:
        """Create any missing tables and start or resume the service."""
        if not callable(self.transport):
            raise TypeError("the transport must be callable")
        self.warehouse.create_missing_tables()
        ingest_feed = Feed.relay(checkpoint / "admitted", schemas.READINGS)
        report_feed = Feed.relay(checkpoint / "produced", _OUTPUT_SCHEMA, clock="ts")
        ingest = LoggedIngest(
            lines, self.receivers, self.warehouse, checkpoint, self.settings.models
        )

        def publish_batch(
            lines_df: DataFrame, readings: DataFrame, load_id: str
        ) -> None:
            """Publish the readings, plus one row per line to advance the watermark.

            Only packet lines, of any kind, keep their ``seq`` and count as receiver heartbeats.
            """
            arrivals = lines_df.withColumn(
                "seq", when(col("line").contains(PACKET_MARK), col("seq"))
            ).drop("line")
            ingest_feed.publish(
                readings.unionByName(arrivals, allowMissingColumns=True), load=load_id
            )

        return Chain(
            lambda: ingest.start_admitting(trigger_interval, publish_batch),
            lambda: self._start_reporting(
                ingest_feed, report_feed, checkpoint / "reporting", trigger_interval
            ),
            lambda: start_row_numbering(
                ingest.progress() | self._digests(report_feed),
                checkpoint / "counting",
                trigger_interval,
            ),
            every=trigger_interval,
        )

    def _start_reporting(
        self,
        ingest_feed: Feed,
        report_feed: Feed,
        checkpoint: Folder,
        trigger_interval: timedelta | None,
    ) -> StreamingQuery:
        warehouse = self.warehouse
        settings = self.settings
        stream = ingest_feed.stream()
        archiver = StreamingArchiver(
            warehouse, settings.archive_interval, settings.lateness
        )
        on_time_df = mask_uncounted_timestamps(stream, ~is_late(settings.lateness))
        streams = archiver.streams(on_time_df)
        streams["ticks"] = aggregate_closed_ticks(
            on_time_df, self.accounts, settings.lateness
        )
        streams["silences"] = detect_silence_changes(
            stream, ingest_feed.is_row(), "receiver_id", settings.silence_timeout
        )

        def process_batch(outputs: Outputs) -> None:
            if "silences" in outputs:
                warehouse.alerts.append(
                    alerts.silence_alerts(outputs["silences"]),
                    f"{outputs.load}-silences",
                )
            increments = archiver.book_rain(outputs) if "settled" in outputs else None
            *report_dfs, _ = run_concurrently(
                checkpoint.spark,
                lambda: (
                    self._with_outcome(archiver.archive(outputs))
                    if "intervals" in outputs
                    else None
                ),
                lambda: self._upload(outputs) if "ticks" in outputs else None,
                lambda: increments is None
                or warehouse.booked_rain.append(increments, outputs.load),
            )
            if report_dfs := [
                df.to(_OUTPUT_SCHEMA) for df in report_dfs if df is not None
            ]:
                self._record(
                    materialize(reduce(DataFrame.union, report_dfs), "produced"),
                    report_feed,
                    outputs.load,
                )

        return start_together(streams, process_batch, checkpoint, trigger_interval)

    def _digests(self, report_feed: Feed) -> dict[str, NumberedStream]:
        def write_digests(reports: DataFrame, load_id: str) -> None:
            self.warehouse.alerts.append(
                alerts.digest_alerts(alerts.build_digests(reports)), load_id
            )

        return {
            "n_reports": NumberedStream(
                alerts.digest_values(report_feed.stream()),
                _DESTINATION_KEYS,
                ["ts"],
                write_digests,
            )
        }

    def _with_outcome(self, measures: DataFrame) -> DataFrame:
        """Convert interval measures to archive reports with an ``outcome`` of ``stored`` or ``refused``."""
        destination = {
            "network": lit(alerts.ARCHIVE),
            "digest_every": lit(self.settings.archive_digest_every),
        }
        outcome = when(col("error").isNull(), "stored").otherwise("refused")
        with_errors = measures.join(
            self.warehouse.refused_summaries.read(), SUMMARY_KEY, "left"
        )
        return with_errors.withColumns(destination | {"outcome": outcome})

    def _upload(self, outputs: Outputs) -> DataFrame:
        """Send due reports, write an alert for each failure, and return the reports with their ``outcome``."""
        warehouse, load_id = self.warehouse, outputs.load
        conditions = materialize(
            get_due_conditions(outputs["ticks"], warehouse.wet_ticks, self.accounts),
            "conditions",
        )
        queued = filter_sendable(
            warehouse.outbox.append(
                build_outbox_rows(conditions, self.accounts), load_id
            ).read()
        )
        outcomes = deliver(
            queued,
            self.transport,
            warehouse.outcomes,
            self.settings.connections,
            load=load_id,
        ).read()

        delivered = col("delivered")
        key = ["network", *SUMMARY_KEY]
        report_label = format_string(
            "of device %d at %s", "device_id", format_utc("ts")
        )
        warehouse.alerts.append(
            alerts.failure_alerts(outcomes.filter(~delivered), report_label),
            f"{load_id}-failures",
        )
        outcome = (
            when(delivered, "delivered")
            .when(~delivered, "failed")
            .otherwise("no_station")
        )
        return conditions.join(
            outcomes.select(*key, delivered), key, "left"
        ).withColumn("outcome", outcome)

    def _record(self, reports: DataFrame, report_feed: Feed, load_id: str) -> None:
        entries = reports.withColumnsRenamed(
            {"network": "destination", "rain_interval": "rainfall_mm"}
        )
        run_concurrently(
            reports.sparkSession,
            lambda: self.warehouse.journal.append(
                round_doubles(entries.select(*schemas.JOURNAL.names)), load_id
            ),
            lambda: report_feed.publish(reports, load=load_id),
        )
