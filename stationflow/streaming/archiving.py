"""Update a device registry and an archive, such as those in the central database, from streaming packets."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stationflow import schemas
from stationflow.functions.times import (
    MICROSECOND,
    MINUTE,
    QUARTER_HOUR,
    get_time_range,
    to_micros,
    shift_time,
    next_tick,
)
from stationflow.jobs.ingest import identify
from stationflow.operators.packets import (
    STATION_MODELS,
    normalize_readings,
    station_packets,
)
from stationflow.operators.rain import RAIN_COUNTER_COLUMN
from stationflow.operators.summary import (
    MODULATION,
    enrich_summary,
    merge_measures,
    partial_measures,
)
from stationflow.session import run_concurrently
from stationflow.sources.folders import Folder
from stationflow.sources.warehouse import ARRIVAL_KEY, Warehouse
from stationflow.sources.workspace import materialize
from stationflow.streaming.feed import Feed
from stationflow.streaming.ingest import STREAM_ORDER
from stationflow.streaming.rain import StreamingRainCounters, is_late
from stationflow.streaming.running import (
    LATENESS,
    Chain,
    Outputs,
    start,
    start_together,
)
from stationflow.streaming.state import with_close_deadline
from stationflow.streaming.totals import with_rain_totals


@dataclass(frozen=True)
class StreamingArchiver:
    """Builds summaries from a stream of on-time readings that have a rain counter but no rainfall increments yet.

    The state store holds open intervals as sums and counts; only the counters are held per row. An interval's rainfall
    is final by the time it closes, and is then read from ``warehouse.wet_ticks``. With ``for_uploads``, rainfall is
    finalized every minute, which requires more state.
    """

    warehouse: Warehouse
    interval: timedelta = QUARTER_HOUR
    lateness: timedelta = LATENESS
    for_uploads: bool = True

    def streams(self, readings: DataFrame) -> dict[str, DataFrame]:
        """Build the streams for ``book_rain`` and ``archive``. Rows with a null ``ts`` only advance the watermark."""
        tick = next_tick("ts", self.interval)
        intervals = with_close_deadline(readings, shift_time(tick, self.lateness))
        partials = intervals.groupBy(
            "device_id", tick.alias("ts"), MODULATION, "closes_at"
        ).agg(*partial_measures())
        return self._counters().streams(readings) | {"intervals": partials}

    def book_rain(self, outputs: Outputs) -> DataFrame:
        """Store per-tick rainfall for the readings finalized in this batch, and return the per-reading increments."""
        increments = self._shared(self._counters().increments(outputs), "booked")
        tick = next_tick("ts", self._wet_tick())
        by_tick = increments.filter("rainfall_mm != 0").groupBy(
            "device_id", tick.alias("own_tick"), tick.alias("first_tick")
        )
        self.warehouse.note_rain(
            by_tick.agg(F.sum("rainfall_mm").alias("rainfall_mm")), outputs.load
        )
        return increments

    def archive(self, outputs: Outputs) -> DataFrame:
        """Archive this batch's closed intervals and return their unrounded measures. Call after ``book_rain``."""
        merged = merge_measures(outputs["intervals"]).withColumn(
            "interval", lit(to_micros(self.interval)).cast("long")
        )
        measures = with_rain_totals(merged, self.warehouse.wet_ticks).withColumn(
            "rainfall_mm", col("rain_interval")
        )
        measures = self._shared(measures, "measures")
        self.warehouse.archive.add(enrich_summary(measures), load=outputs.load)
        return measures

    def _counters(self) -> StreamingRainCounters:
        slice_length = self._wet_tick() if self.for_uploads else self.interval
        return StreamingRainCounters(
            "device_id", RAIN_COUNTER_COLUMN, ARRIVAL_KEY, self.lateness, slice_length
        )

    def _wet_tick(self) -> timedelta:
        """Return a tick length that divides both the archive interval and the accounts' whole-minute intervals."""
        return gcd(to_micros(self.interval), to_micros(MINUTE)) * MICROSECOND

    def _shared(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize ``df`` only if it has a second consumer, since archiving reads it just once."""
        return materialize(df, label) if self.for_uploads else df


def stream_archive(
    packets: Feed,
    warehouse: Warehouse,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    interval: timedelta = QUARTER_HOUR,
    lateness: timedelta = LATENESS,
    models: Sequence[str] = STATION_MODELS,
) -> Chain:
    """Register new stations immediately and archive each interval's final summary ``lateness`` after it ends.

    Packets that exceed ``lateness`` still register their station, and are then written to ``warehouse.late_packets``.
    """
    readings = Feed.relay(checkpoint / "readings", schemas.READINGS)
    archiver = StreamingArchiver(warehouse, interval, lateness, for_uploads=False)

    def register_batch(batch_df: DataFrame, load_id: str) -> None:
        packets_df = station_packets(batch_df, models)
        late = is_late(lateness)
        identified, (_, max_clock_ts), _ = run_concurrently(
            checkpoint.spark,
            lambda: identify(packets_df, warehouse, STREAM_ORDER),
            lambda: get_time_range(batch_df, packets.clock),
            lambda: warehouse.late_packets.append(packets_df.filter(late), load_id),
        )
        readings.publish(
            normalize_readings(identified.filter(~late)), max_clock_ts, load_id
        )

    def archive_batch(outputs: Outputs) -> None:
        if "settled" in outputs:
            archiver.book_rain(outputs)
        if "intervals" in outputs:
            archiver.archive(outputs)

    warehouse.create_missing_tables()
    return Chain(
        lambda: start(
            packets.stream(),
            register_batch,
            checkpoint / "registering",
            trigger_interval,
        ),
        lambda: start_together(
            archiver.streams(readings.stream()),
            archive_batch,
            checkpoint / "archiving",
            trigger_interval,
        ),
        every=trigger_interval,
    )
