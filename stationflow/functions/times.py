"""UTC calendar arithmetic on epoch microseconds, so results never depend on the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    lpad,
    pmod,
    regexp_extract,
    replace,
    substring,
    timestamp_add,
    timestamp_micros,
    to_utc_timestamp,
    unix_micros,
    unix_seconds,
    when,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Date, 'T' or a space, time, an optional fraction, and optionally 'Z' or a signed offset (the only capture group).
_ISO_TIME = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d|)\z"

Span = timedelta | Column


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def start_of_utc_day(dt: datetime) -> datetime:
    return as_utc(dt).replace(hour=0, minute=0, second=0, microsecond=0)


def instant(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_micros(as_utc(dt) - EPOCH)))


def to_micros(duration: Span) -> int | Column:
    """Convert a duration to microseconds. Columns are assumed to be in microseconds already."""
    return duration // MICROSECOND if isinstance(duration, timedelta) else duration


def from_micros(since_epoch: int) -> datetime:
    """Convert epoch microseconds to a datetime, clamped to the range that Python supports."""
    min_micros, max_micros = (
        to_micros(as_utc(bound) - EPOCH) for bound in (datetime.min, datetime.max)
    )
    return EPOCH + min(max(since_epoch, min_micros), max_micros) * MICROSECOND


def get_time_range(df: DataFrame, ts: str = "ts") -> tuple[datetime, datetime]:
    """Return the earliest and latest timestamps in ``df``, or the epoch for both if there are none."""
    min_micros, max_micros = df.agg(
        unix_micros(F.min(ts)), unix_micros(F.max(ts))
    ).first()
    return from_micros(min_micros or 0), from_micros(max_micros or 0)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def whole(micros: Column, unit: timedelta) -> Column:
    """Convert microseconds to a whole number of units, rounding down."""
    return call_function(
        "div", micros - pmod(micros, to_micros(unit)), lit(to_micros(unit))
    )


def shift_time(ts: Column | str, offset: Span) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def floor_time(ts: Column | str, interval: Span) -> Column:
    """Return the start of the epoch-aligned interval that contains ``ts``."""
    since_epoch = unix_micros(ts)
    return timestamp_micros(since_epoch - pmod(since_epoch, to_micros(interval)))


def next_tick(ts: Column | str, interval: Span = QUARTER_HOUR) -> Column:
    """Return the end of the half-open window ``[tick - interval, tick)`` that contains ``ts``."""
    return shift_time(floor_time(ts, interval), interval)


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(whole(unix_micros(ts), DAY).cast("int"))


def format_utc(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    ts_ntz = timestamp_add(
        "SECOND", unix_seconds(ts), expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return ts_ntz.cast("string")


def format_utc_micros(ts: Column | str, separator: str = " ") -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC, with ``separator`` between date and time."""
    fraction = lpad(pmod(unix_micros(ts), to_micros(SECOND)).cast("string"), 6, "0")
    return concat(replace(format_utc(ts), lit(" "), lit(separator)), lit("."), fraction)


def parse_time(text: Column, time_zone: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp truncated to seconds, or null if it is invalid.

    Strings without an offset are local time in ``time_zone``, which must be a valid zone name. Ambiguous or nonexistent
    local times, such as at a DST transition, use the offset in effect before the transition.
    """
    parsed_as_utc = concat(substring(text, 1, 19), lit("Z")).try_cast("timestamp")
    offset = regexp_extract(text, _ISO_TIME, 1)
    sign = when(offset.startswith("-"), -1).otherwise(1)
    offset_minutes = substring(offset, 2, 2).try_cast("long") * 60 + substring(
        offset, -2, 2
    ).try_cast("long")
    return when(
        text.rlike(_ISO_TIME) & ~text.startswith("0000"),
        when(offset == "", to_utc_timestamp(parsed_as_utc, time_zone))
        .when(offset == "Z", parsed_as_utc)
        .otherwise(
            shift_time(parsed_as_utc, -sign * offset_minutes * to_micros(MINUTE))
        ),
    )
