"""Convert cumulative rain counters (rainfall since station boot) to the per-reading rainfall used downstream."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, max_by, struct, when

from stationflow.functions.numeric import is_true, round_doubles, rounded, total
from stationflow.functions.times import utc_date
from stationflow.operators import ordered

RAIN_COUNTER_COLUMN = "rainfall_mm_accumulated_since_boot"
EVENT_ORDER = ["ts", "seq"]


def rain_increments(
    rows: DataFrame,
    keys: Sequence[str] = ("device_id",),
    counter: str = RAIN_COUNTER_COLUMN,
    opening: DataFrame | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Add ``previous_mm``, ``rainfall_mm`` and ``is_reset``, processing each station's rows in event order.

    The previous counter is the last preceding non-null value. ``opening`` holds at most one initial counter per
    station, which precedes all of ``rows``. A decrease means the counter was reset to zero, so its current value is
    the increment; ``legacy`` records the negative delta instead.
    """
    events = rows.withColumn("_is_row", lit(True))
    if opening is not None:
        # Opening counters get a null timestamp, which sorts first.
        events = events.unionByName(
            opening.select(*keys, counter), allowMissingColumns=True
        )
    current = col(counter)
    previous = col("previous_mm")
    return (
        ordered.scan(events, keys, EVENT_ORDER, previous_mm=ordered.previous(current))
        .filter("_is_row")
        .drop("_is_row")
        .withColumn("rainfall_mm", _increment(current, previous, legacy))
        .withColumns(
            {
                "rainfall_mm": rounded("rainfall_mm"),
                "is_reset": is_true(current < previous),
            }
        )
    )


def book_rain(
    readings: DataFrame, opening: DataFrame | None = None, legacy: bool = False
) -> DataFrame:
    """Populate each reading's ``rainfall_mm`` from the cumulative counter."""
    return rain_increments(readings, opening=opening, legacy=legacy).select(
        *readings.columns
    )


def with_counter(packets: DataFrame) -> DataFrame:
    """Add ``counter_mm``, the packet's counter rounded to the precision of a stored reading."""
    return packets.withColumn("counter_mm", rounded("rain_mm"))


def arrival_order_increments(packets: DataFrame) -> DataFrame:
    """Reproduce the rainfall increments of the legacy ingest, for migration validation.

    The legacy ingest compared each packet with the latest buffered packet, even if that had a later timestamp. It
    kept negative deltas, and lost the increment across midnight because the buffer was cleared then.
    """
    buffered = packets.filter(col("rain_mm").isNotNull()).select(
        "seq", "model_id", "ts", "rain_mm", utc_date("received_at").alias("buffer_day")
    )
    latest_buffered = ordered.preceding_max(
        struct("ts", "seq", rounded("rain_mm").alias("counter"))
    )
    return (
        ordered.scan(
            buffered, ["model_id", "buffer_day"], ["seq"], newest=latest_buffered
        )
        .withColumn(
            "rainfall_mm", coalesce(col("rain_mm") - col("newest.counter"), lit(0.0))
        )
        .select(
            "seq",
            "model_id",
            "ts",
            col("newest.seq").alias("previous_seq"),
            rounded("rainfall_mm").alias("rainfall_mm"),
        )
    )


def latest_non_null(col_name: str) -> Column:
    """Build an aggregate that returns a column's latest non-null value in event order."""
    return max_by(col_name, when(col(col_name).isNotNull(), struct(*EVENT_ORDER)))


def last_counters(
    rows: DataFrame,
    keys: Sequence[str] = ("device_id",),
    counter: str = RAIN_COUNTER_COLUMN,
) -> DataFrame:
    """Return each station's latest non-null counter, with ``ts`` and ``seq`` so that results can be merged again."""
    latest = F.max(struct(*EVENT_ORDER, counter)).alias("newest")
    return (
        rows.filter(col(counter).isNotNull())
        .groupBy(*keys)
        .agg(latest)
        .select(*keys, "newest.*")
    )


def latest_reading(readings: DataFrame) -> DataFrame:
    """Return each device's latest reading and last non-null counter, the state from which ingestion resumes."""
    latest = F.max(
        struct(*EVENT_ORDER, "temperature_c", "humidity", RAIN_COUNTER_COLUMN)
    )
    latest_counter = F.max(
        when(
            col(RAIN_COUNTER_COLUMN).isNotNull(),
            struct(*EVENT_ORDER, RAIN_COUNTER_COLUMN),
        )
    )
    return (
        readings.groupBy("device_id")
        .agg(latest.alias("newest"), latest_counter.alias("counted"))
        .select(
            "device_id",
            *(
                f"newest.{name}"
                for name in (
                    "seq",
                    "ts",
                    "temperature_c",
                    "humidity",
                    RAIN_COUNTER_COLUMN,
                )
            ),
            col(f"counted.{RAIN_COUNTER_COLUMN}").alias("last_known_counter"),
            col("counted.ts").alias("counter_ts"),
        )
    )


def rain_counter_audit(readings: DataFrame) -> DataFrame:
    """Reconcile recorded rainfall with the rainfall implied by the counter, per device and day."""
    current = col(RAIN_COUNTER_COLUMN)
    previous = col("previous_mm")
    counters = readings.select(
        "device_id", *EVENT_ORDER, "rainfall_mm", RAIN_COUNTER_COLUMN
    )
    daily_totals = (
        ordered.scan(
            counters, ["device_id"], EVENT_ORDER, previous_mm=ordered.previous(current)
        )
        .groupBy("device_id", utc_date("ts").alias("obs_date"))
        .agg(
            total("rainfall_mm").alias("booked_mm"),
            total(_increment(current, previous)).alias("implied_mm"),
            count_if(current < previous).alias("resets"),
            count_if(col("rainfall_mm") < 0).alias("negative_readings"),
        )
    )
    return (
        round_doubles(daily_totals)
        .withColumn("missing_mm", col("implied_mm") - col("booked_mm"))
        .withColumn("missing_mm", rounded("missing_mm"))
        .select(
            "device_id",
            "obs_date",
            "booked_mm",
            "implied_mm",
            "missing_mm",
            "resets",
            "negative_readings",
        )
    )


def _increment(current: Column, previous: Column, legacy: bool = False) -> Column:
    delta = current - coalesce(previous, current)
    return delta if legacy else when(current < previous, current).otherwise(delta)
