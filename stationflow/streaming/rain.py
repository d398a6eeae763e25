"""Streaming rain increments, computed in event-time order from out-of-order counters and across gaps of any length.

Event time is divided into slices. A slice is finalized (``settled``) once any further row for it would be late.
The state store holds:

- each pending counter, keyed per row so that a hot station is spread across all tasks;
- each station's last finalized counter, updated from one row per station and slice. Stations are hashed into buckets
  that share a state key, because each key costs several round trips between Python and the state store.

Each batch passes its finalized rows and their preceding counters to the batch operator ``rain_increments``.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.streaming.stateful_processor import TimerValues
from pyspark.sql.types import DataType

from stationflow import schemas
from stationflow.functions.times import (
    MINUTE,
    elapsed_micros,
    to_micros,
    shift_time,
    next_tick,
)
from stationflow.operators.packets import is_station_packet
from stationflow.operators.rain import EVENT_ORDER, rain_increments, with_counter
from stationflow.sources.folders import Folder
from stationflow.sources.table import Table
from stationflow.streaming.feed import Feed
from stationflow.streaming.running import LATENESS, Outputs, start_together
from stationflow.streaming.state import with_close_deadline

INCREMENTS_SCHEMA = schemas.columns(
    ("seq", schemas.LONG),
    ("model_id", schemas.STRING),
    ("ts", schemas.TIMESTAMP),
    ("counter_mm rainfall_mm", schemas.DOUBLE),
)
# Number of state keys that station counters are hashed into. A million stations take about 16 KB per key.
_NUM_STATE_BUCKETS = 1024


@dataclass(frozen=True)
class StreamingRainCounters:
    """Computes rainfall per ``station`` from the ``counter`` column. The ``identity`` columns identify each row."""

    station: str
    counter: str
    identity: Sequence[str] = ("seq",)
    lateness: timedelta = LATENESS
    slice_length: timedelta = MINUTE

    def streams(self, stream: DataFrame) -> dict[str, DataFrame]:
        """Build the streams for ``increments``.

        Rows with a null ``ts`` only advance the watermark. The input must not contain late rows.
        """
        df = with_close_deadline(
            stream, shift_time(next_tick("ts", self.slice_length), self.lateness)
        )
        columns = (*self.identity, self.station, "ts", self.counter)
        finalized = df.groupBy(*columns, "closes_at").count()
        duplicate_index = explode(sequence(lit(1), "count"))

        counter_rows = df.filter(col(self.counter).isNotNull())
        slice_ends = (
            counter_rows.groupBy(col(self.station).alias("station"), "closes_at")
            .agg(
                F.max(struct(*EVENT_ORDER, self.counter))[self.counter].alias("counter")
            )
            .select("station", "counter", unix_micros("closes_at").alias("slice"))
        )
        schema = slice_ends.drop("slice").schema
        buckets = slice_ends.withColumn(
            "shelf", pmod(xxhash64("station"), _NUM_STATE_BUCKETS)
        ).groupBy("shelf")
        opening = buckets.transformWithState(
            _LastCounterProcessor(schema["station"].dataType), schema, "append", "none"
        )
        return {
            "settled": finalized.withColumn("copy", duplicate_index).select(*columns),
            "opening_counters": opening.toDF(self.station, self.counter),
        }

    def increments(self, outputs: Outputs, legacy: bool = False) -> DataFrame:
        """Return the rows finalized in this batch, with their ``rainfall_mm``."""
        return rain_increments(
            outputs["settled"],
            [self.station],
            self.counter,
            outputs["opening_counters"],
            legacy,
        )


class _LastCounterProcessor(StatefulProcessor):
    """Emits the previous counter of each station with newly finalized slices, and stores its latest counter."""

    def __init__(self, station_type: DataType):
        self._schema = (
            f"stations array<{station_type.simpleString()}>, counters array<double>"
        )

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._shelf = handle.getValueState("counter", self._schema)

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        opening = dict(zip(*(self._shelf.get() or ((), ()))))
        latest_slices = {}
        closing = {}
        for station, counter, time_slice, _ in rows:
            if time_slice >= latest_slices.get(station, time_slice):
                latest_slices[station], closing[station] = time_slice, counter
        updated_counters = opening | closing
        self._shelf.update((list(updated_counters), list(updated_counters.values())))
        yield from (
            Row(station=station, counter=opening[station])
            for station in closing
            if station in opening
        )


def stream_rain_increments(
    packets: Feed,
    increments: Table,
    late_packets: Table,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    lateness: timedelta = LATENESS,
    legacy: bool = False,
) -> StreamingQuery:
    """Append each station packet's rainfall in event order. Packets that exceed ``lateness`` go to ``late_packets``."""
    stream = packets.stream()
    counters = StreamingRainCounters("model_id", "counter_mm", lateness=lateness)
    on_time_df = mask_uncounted_timestamps(
        with_counter(stream), is_station_packet() & ~is_late(lateness)
    )
    late_df = stream.filter(is_station_packet() & is_late(lateness))

    def write_batch(outputs: Outputs) -> None:
        if "settled" in outputs:
            increments.append(counters.increments(outputs, legacy), outputs.load)
        if "late" in outputs:
            late_packets.append(outputs["late"], outputs.load)

    return start_together(
        counters.streams(on_time_df) | {"late": late_df},
        write_batch,
        checkpoint,
        trigger_interval,
    )


def is_late(lateness: timedelta) -> Column:
    return elapsed_micros("ts", "received_at") > to_micros(lateness)


def mask_uncounted_timestamps(stream: DataFrame, condition: Column) -> DataFrame:
    """Set ``ts`` to null unless ``condition`` holds. A filter would stop those rows from advancing the watermark."""
    return stream.withColumn("ts", when(condition, col("ts")))
