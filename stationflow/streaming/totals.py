"""Streaming rainfall totals over trailing windows.

Rainfall is first summed per tick in Spark's state store. Sliding windows would replicate each sum into 96 quarter-hour
windows for a day and 35,040 for a year. Instead, finalized sums are appended to a table, and the totals for closed
ticks are computed from that table.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.group import GroupedData
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stationflow import schemas
from stationflow.functions.numeric import EXACT_PART_SUFFIXES, round_doubles, total
from stationflow.functions.times import (
    DAY,
    MICROSECOND,
    QUARTER_HOUR,
    Span,
    elapsed_micros,
    from_micros,
    instant,
    to_micros,
    shift_time,
    next_tick,
)
from stationflow.operators.horizons import (
    RAIN_SPANS,
    Spans,
    rain_total,
    with_exact_rain,
)
from stationflow.sources.folders import Folder
from stationflow.sources.table import TimePartitioning, Table
from stationflow.streaming.feed import Feed
from stationflow.streaming.running import LATENESS, Outputs, start_together
from stationflow.streaming.state import with_close_deadline, extend_deadline

ROLLING_SPANS = {name: RAIN_SPANS[name] for name in ("rain_1h", "rain_6h", "rain_24h")}
ROLLING_RAIN_INPUTS = ("device_id", "ts", "rainfall_mm")
_TICK_SUMS_SCHEMA = StructType(
    [*schemas.WET_TICKS, *schemas.columns(("n", schemas.LONG))]
)


def rolling_rain_schema(spans: Spans = ROLLING_SPANS) -> StructType:
    return schemas.columns(
        ("device_id", schemas.LONG),
        ("ts", schemas.TIMESTAMP),
        ("n_readings", schemas.LONG),
        (" ".join(spans), schemas.DOUBLE),
    )


def stream_rolling_rain(
    readings: Feed,
    target: Table,
    checkpoint: Folder,
    trigger_interval: timedelta | None = None,
    spans: Spans = ROLLING_SPANS,
    step: timedelta = QUARTER_HOUR,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """At every tick, append trailing rainfall totals for each device with a reading within the longest span.

    A tick closes ``lateness`` after its timestamp. A reading that arrives later is excluded from that tick, but counts
    toward later ticks whose windows still cover it. The state store holds the sums of open ticks, plus one fleet-wide
    row per pending tick. Finalized sums are stored under the checkpoint, and only those within the longest span of a
    closing tick are read.
    """
    if any(span % step for span in spans.values()):
        raise ValueError("the step must divide every span")
    stream = readings.stream()
    max_age = to_micros(max(spans.values()) - step)
    tick_sums_table = Table(
        checkpoint / "tick_sums",
        _TICK_SUMS_SCHEMA,
        TimePartitioning("tick_date", "own_tick"),
    )

    # A sum contributes from the first open tick onward, at offsets of min_age to max_age from its own tick.
    min_age = elapsed_micros("own_tick", "first_tick")
    sums_df = group_by_tick(stream, step, lateness).agg(
        count("*").alias("n"), F.sum("rainfall_mm").alias("rainfall_mm")
    )
    covered_ticks_df = (
        group_by_tick(stream, step, lateness, keys=())
        .count()
        .filter(min_age <= max_age)
        .withColumn(
            "age", explode(sequence(min_age, lit(max_age), lit(to_micros(step))))
        )
        .withColumn("ts", shift_time("own_tick", col("age")))
    )
    ticks_df = (
        extend_deadline(covered_ticks_df, shift_time("ts", lateness))
        .groupBy("ts", "closes_at")
        .count()
    )

    def write_batch(outputs: Outputs) -> None:
        if "sums" in outputs:
            tick_sums_table.append(
                tick_sums_table.period.gathered(outputs["sums"]), outputs.load
            )
        if "ticks" in outputs:
            start, end = (
                outputs["ticks"]
                .agg(unix_micros(F.min("ts")), unix_micros(F.max("ts")))
                .first()
            )
            stored_sums_df = tick_sums_table.scan(
                from_micros(start - max_age), from_micros(end)
            )
            target.append(
                round_doubles(
                    _compute_rolling_totals(
                        stored_sums_df, start, end, spans, to_micros(step)
                    )
                ),
                outputs.load,
            )

    target.create_if_missing()
    return start_together(
        {"sums": sums_df.filter(min_age <= max_age), "ticks": ticks_df},
        write_batch,
        checkpoint,
        trigger_interval,
    )


def _compute_rolling_totals(
    sums_df: DataFrame, start: int, end: int, spans: Spans, step: int
) -> DataFrame:
    """Compute totals for the ticks from ``start`` to ``end`` inclusive. Both bounds and ``step`` are in microseconds.

    Counts are running sums of deltas emitted when a sum enters and leaves the longest span. The ticks in between are
    filled in last. Rainfall is never subtracted, as that could leave floating-point residue. Instead, the few non-zero
    sums are added to every tick that covers them.
    """
    own_tick = unix_micros("own_tick")
    tick_micros = col("at")
    rainfall = col("rainfall_mm")
    enters_at = greatest(unix_micros("first_tick"), lit(start))
    expires_at = least(own_tick + to_micros(max(spans.values())), lit(end + step))
    in_range_df = sums_df.filter(enters_at < expires_at)
    count_deltas = (
        struct(tick.alias("at"), (sign * col("n")).alias("n"))
        for tick, sign in ((enters_at, 1), (expires_at, -1))
    )
    rainfall_df = (
        in_range_df.filter(rainfall != 0)
        .withColumn("at", explode(sequence(enters_at, expires_at - step, lit(step))))
        .select(
            "device_id",
            tick_micros,
            *(
                when(tick_micros - own_tick < to_micros(span), rainfall).alias(name)
                for name, span in spans.items()
            ),
        )
    )
    device_window = Window.partitionBy("device_id").orderBy(tick_micros)
    total_cols = (
        when(col("tick") == tick_micros, col(name)).otherwise(0.0).alias(name)
        for name in spans
    )
    return (
        in_range_df.select("device_id", inline(array(*count_deltas)))
        .unionByName(rainfall_df, allowMissingColumns=True)
        .groupBy("device_id", tick_micros)
        .agg(F.sum("n").alias("n"), *(total(name).alias(name) for name in spans))
        .withColumns(
            {
                "n_readings": F.sum("n").over(device_window),
                "until": lead(tick_micros).over(device_window),
            }
        )
        .filter(col("n_readings") > 0)
        .withColumn(
            "tick", explode(sequence(tick_micros, col("until") - step, lit(step)))
        )
        .select(
            "device_id", timestamp_micros("tick").alias("ts"), "n_readings", *total_cols
        )
    )


def group_by_tick(
    readings_df: DataFrame,
    step: timedelta,
    lateness: timedelta,
    keys: Sequence[str] = ("device_id",),
) -> GroupedData:
    """Group streaming readings by ``keys``, ``own_tick``, and the ``first_tick`` that was still open on arrival.

    Each group closes with its ``first_tick``. Rows with a null ``ts`` only advance the watermark.
    """
    own_tick = next_tick("ts", step)
    oldest_open_tick = next_tick(shift_time("received_at", -lateness), step)
    first_tick = when(own_tick < oldest_open_tick, oldest_open_tick).otherwise(own_tick)
    binned_df = readings_df.withColumns(
        {"own_tick": own_tick, "first_tick": first_tick}
    )
    return with_close_deadline(binned_df, shift_time("first_tick", lateness)).groupBy(
        *keys, "own_tick", "first_tick", "closes_at"
    )


def with_rain_totals(
    ticks_df: DataFrame, rainfall_table: Table, spans: Spans | None = None
) -> DataFrame:
    """Add ``rain_interval``, the rainfall for each row's ``device_id`` in the ``interval`` microseconds up to ``ts``.

    If ``spans`` is given, also add a total per span and ``rain_today``. Rainfall that arrived after a tick closed is
    excluded from that tick's totals.
    """
    interval = col("interval")
    ts_micros = unix_micros("ts")
    lookback = (
        greatest(interval, lit(to_micros(max(DAY, *spans.values()))))
        if spans
        else interval
    )
    bounds = ticks_df.agg(
        F.min(ts_micros - lookback),
        F.min(ts_micros - interval),
        F.min(ts_micros),
        F.max(ts_micros),
    ).first()
    scan_start, interval_start, start, end = map(from_micros, bounds)
    rainfall_df = rainfall_table.scan(scan_start, end)

    join_keys = ["device_id", "interval", "ts"]
    sums_df = (
        rainfall_df.filter(
            col(rainfall_table.period.name) >= rainfall_table.period.of(interval_start)
        )
        .join(
            ticks_df.select("device_id", interval).distinct().hint("shuffle_hash"),
            "device_id",
        )
        .withColumn("ts", _interval_end_tick(interval))
        .filter(col("first_tick") <= col("ts"))
        .groupBy(join_keys)
        .agg(F.sum("rainfall_mm").alias("rain_interval"))
    )
    ticks_df = ticks_df.join(sums_df, join_keys, "left").withColumn(
        "rain_interval", coalesce("rain_interval", lit(0.0))
    )
    return (
        _with_trailing_rain(ticks_df, rainfall_df, spans, start, end)
        if spans
        else ticks_df
    )


def _with_trailing_rain(
    ticks_df: DataFrame,
    rainfall_df: DataFrame,
    spans: Spans,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Add trailing totals as running sums of deltas: one when rainfall enters all windows, and one as it leaves each.

    All deltas up to the ``start`` tick are aggregated map-side, so they shuffle about one row per device regardless of
    span length.
    """
    expiry_times = {name: shift_time("own_tick", span) for name, span in spans.items()}
    # The midnight tick still reports the total for the day that just ended.
    expiry_times["rain_today"] = shift_time(_interval_end_tick(DAY), MICROSECOND)
    # Rainfall that arrived too late for a window, or has already left it, expires on entry, so its deltas cancel out.
    enters_at = greatest("first_tick", instant(start))
    delta_times = {"": enters_at} | {
        name: greatest(ts, enters_at) for name, ts in expiry_times.items()
    }
    delta_sums = (
        expr(
            f"sum(CASE leaves WHEN '' THEN rain{suffix} WHEN '{name}' THEN -rain{suffix} END) AS _{name}{suffix}"
        )
        for name in expiry_times
        for suffix in EXACT_PART_SUFFIXES
    )
    delta_events = array(
        *(
            struct(lit(name).alias("leaves"), ts.alias("ts"))
            for name, ts in delta_times.items()
        )
    )
    deltas_df = with_exact_rain(rainfall_df, "rainfall_mm").select(
        "*", inline(delta_events)
    )
    deltas_df = (
        deltas_df.filter(col("ts") <= instant(end))
        .groupBy("device_id", "ts")
        .agg(*delta_sums)
    )
    device_window = Window.partitionBy("device_id").orderBy("ts")
    return (
        ticks_df.unionByName(deltas_df, allowMissingColumns=True)
        .withColumns(
            {
                name: rain_total(
                    name, lambda part: F.sum(f"_{part}").over(device_window)
                )
                for name in expiry_times
            }
        )
        .filter(col("interval").isNotNull())
        .select(*ticks_df.columns, *expiry_times)
    )


def _interval_end_tick(interval: Span) -> Column:
    """Return the end of the longer ``interval`` that contains ``own_tick``."""
    return next_tick(shift_time("own_tick", -MICROSECOND), interval)
