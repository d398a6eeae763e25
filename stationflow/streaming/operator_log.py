"""Streaming operator log of detected radios, newly registered stations and per-receiver progress."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.jobs.ingest import admit_lines
from stationflow.operators.alerts import is_milestone
from stationflow.operators.lines import radio_announcements
from stationflow.operators.packets import STATION_MODELS
from stationflow.session import run_concurrently
from stationflow.sources.folders import Folder
from stationflow.sources.warehouse import Warehouse
from stationflow.sources.workspace import materialize
from stationflow.streaming.counting import NumberedStream, start_row_numbering
from stationflow.streaming.feed import Feed
from stationflow.streaming.ingest import STREAM_ORDER
from stationflow.streaming.running import Chain, start


@dataclass(frozen=True)
class LoggedIngest:
    """Streaming ingestion that logs to ``warehouse.operator_log``. One query stores readings, another counts them."""

    lines: Feed
    receivers: DataFrame
    warehouse: Warehouse
    checkpoint: Folder
    models: Sequence[str] = STATION_MODELS

    def start_admitting(
        self,
        trigger_interval: timedelta | None,
        on_batch: Callable[[DataFrame, DataFrame, str], object] | None = None,
    ) -> StreamingQuery:
        """Store readings from incoming lines, without rainfall, and log detected radios and new stations.

        ``on_batch`` receives each batch's lines, its readings deduplicated against earlier batches, and its load ID.
        """
        spark = self.checkpoint.spark
        warehouse = self.warehouse

        def ingest_batch(batch_df: DataFrame, load_id: str) -> None:
            lines = self.lines.rows_of(batch_df)
            readings, _ = run_concurrently(
                spark,
                lambda: admit_lines(
                    lines,
                    self.receivers,
                    warehouse,
                    self.models,
                    STREAM_ORDER,
                    self._log_newcomers,
                ),
                lambda: self._log("radio_found", radio_announcements(lines)),
            )
            new_readings = materialize(warehouse.readings.unseen(readings), "unseen")
            run_concurrently(
                spark,
                lambda: self._saved().publish(new_readings, load=load_id),
                lambda: on_batch and on_batch(lines, new_readings, load_id),
                lambda: warehouse.note_counters(new_readings),
            )
            # Write the readings last: once they are stored, a retry of this batch would drop them as duplicates.
            warehouse.readings.append(new_readings, load_id)

        warehouse.operator_log.create_if_missing()
        return start(
            self.lines.stream(),
            ingest_batch,
            self.checkpoint / "admitting",
            trigger_interval,
        )

    def progress(self) -> dict[str, NumberedStream]:
        """Return the ``start_row_numbering`` input that logs each reading at which a receiver reaches a milestone."""

        def log_milestones(readings: DataFrame, load_id: str) -> None:
            milestones = readings.filter(is_milestone(col("n_saved")))
            self.warehouse.operator_log.append(
                _to_log_events("progress", milestones), load_id
            )

        return {
            "n_saved": NumberedStream(
                self._saved().stream(), ["receiver_id"], STREAM_ORDER, log_milestones
            )
        }

    def _saved(self) -> Feed:
        return Feed.relay(self.checkpoint / "saved", schemas.READINGS).select(
            "receiver_id", "device_id"
        )

    def _log_newcomers(self, packets: DataFrame) -> None:
        first_packets = packets.groupBy("device_id").agg(
            F.min(struct(*STREAM_ORDER, "receiver_id")).alias("first")
        )
        self._log("registered", first_packets.select("device_id", "first.*"))

    def _log(self, event: str, lines: DataFrame) -> None:
        """Log ``event`` for each line, skipping lines for which it has already been logged."""
        events = materialize(_to_log_events(event, lines), "events")
        if not events.isEmpty():
            self.warehouse.operator_log.add(events)


def stream_operator_log(
    lines: Feed,
    receivers: DataFrame,
    warehouse: Warehouse,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    models: Sequence[str] = STATION_MODELS,
) -> Chain:
    """Ingest incoming lines and append the resulting events to ``warehouse.operator_log``."""
    ingest = LoggedIngest(lines, receivers, warehouse, checkpoint, models)
    return Chain(
        lambda: ingest.start_admitting(trigger_interval),
        lambda: start_row_numbering(
            ingest.progress(), checkpoint / "counting", trigger_interval
        ),
        every=trigger_interval,
    )


def _to_log_events(event: str, lines: DataFrame) -> DataFrame:
    return lines.withColumn("event", lit(event)).to(schemas.OPERATOR_LOG)
