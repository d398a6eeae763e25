"""Window functions that stay parallel when the partition key is skewed.

``Window.partitionBy(device)`` sends all rows of a device to one task. ``scan`` instead splits large partitions into
slices, evaluates the window within each slice, and carries one summary value from slice to slice:

1. A fixed number of rows are sampled by hash as slice boundaries. A key gets boundaries in proportion to its share of
   the rows, regardless of their distribution over time, and most keys get none.
2. Each slice of a hot key is reduced to one row with map-side aggregation, and a small window over those rows gives
   each slice's carry-in value.
3. The rows are shuffled once, by key and slice, and each row's local result is merged with its slice's carry-in value.

Boundaries only affect partitioning. Every row is processed, and the result matches that of a standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationflow.session import parallelism

BOUNDARIES_PER_TASK = 16
# A key with fewer boundaries is well below one task's share of the rows, and is not split.
_HOT_KEY_BOUNDARY_THRESHOLD = 3
# Ensures enough slices when the cluster's executors have not been allocated yet.
MIN_BOUNDARIES = 2**7 - 1
# Caps the size of both broadcasts: the boundaries and the carry-in values (at most two per boundary).
MAX_BOUNDARIES = 2**16 - 1
# Only about one row in 2**_DOWNSAMPLING_BITS is a boundary candidate, which keeps sampling cheap.
_DOWNSAMPLING_BITS = 5


@dataclass(frozen=True)
class ScanFunction:
    """A window function that can be computed slice by slice.

    ``over(value, keys, order_by)`` is the standard window function. ``summarize(value, position)`` reduces a slice to
    one value, the window function ``across`` turns those into each slice's carry-in value, and
    ``merge(local, carry_in)`` combines that with a row's local result.
    """

    value: Column
    over: Callable[[Column, Sequence[str], Sequence[str]], Column]
    summarize: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    across: Callable[[Column, Sequence[str], Sequence[str]], Column]


def previous(value: Column, inclusive: bool = False) -> ScanFunction:
    """Return the previous non-null value, with unbounded lookback."""
    return ScanFunction(
        value,
        _make_cumulative_window_fn(_last_non_null, inclusive),
        _last_by_position,
        coalesce,
        _make_cumulative_window_fn(_last_non_null),
    )


def next_non_null(value: Column, inclusive: bool = False) -> ScanFunction:
    """Return the next non-null value, with unbounded lookahead."""
    across = _make_cumulative_window_fn(_last_non_null, backwards=True)
    return ScanFunction(
        value,
        _make_cumulative_window_fn(_last_non_null, inclusive, backwards=True),
        _first_by_position,
        coalesce,
        across,
    )


def lead(value: Column) -> ScanFunction:
    """Return the next row's value, which must not be null. Avoids the second sort that ``next_non_null`` needs."""
    return replace(
        next_non_null(value),
        over=lambda v, keys, order_by: F.lead(v).over(
            Window.partitionBy(*keys).orderBy(*order_by)
        ),
    )


def preceding_max(value: Column) -> ScanFunction:
    """Return the maximum value over all preceding rows."""
    return ScanFunction(
        value,
        _make_cumulative_window_fn(F.max),
        lambda v, _: F.max(v),
        greatest,
        _make_cumulative_window_fn(F.max),
    )


def running_sum(value: Column, backwards: bool = False) -> ScanFunction:
    """Return the cumulative sum, including the current row and its ties; null until the first non-null value."""
    within = _make_cumulative_window_fn(F.sum, True, backwards)
    across = _make_cumulative_window_fn(F.sum, False, backwards)
    return ScanFunction(
        value, within, lambda v, _: F.sum(v), lambda a, b: coalesce(a + b, a, b), across
    )


def row_number() -> ScanFunction:
    return running_sum(lit(1))


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **outputs: ScanFunction
) -> DataFrame:
    """Add one column per output, computed over a window partitioned by ``keys`` and sorted by ``order_by``.

    Keys must not be null, and ``order_by`` should be unique within a key. ``df`` is read three times, twice for a few
    columns only, so materialize it first if it is expensive to compute.
    """
    position = struct(*order_by)
    boundary_limit = min(
        max(BOUNDARIES_PER_TASK * parallelism(df.sparkSession) - 1, MIN_BOUNDARIES),
        MAX_BOUNDARIES,
    )
    boundaries = broadcast(
        _sample_slice_boundaries(
            df.select(*keys, position.alias("_fence")), keys, boundary_limit
        )
    )
    sliced = _assign_slices(
        df.join(boundaries, list(keys), "left"), position, boundary_limit
    )
    slice_keys = [*keys, "_slice"]

    summaries = (
        sliced.filter(col("_fences").isNotNull())
        .groupBy(*slice_keys)
        .agg(
            *(
                fn.summarize(fn.value, position).alias(name)
                for name, fn in outputs.items()
            )
        )
    )
    carry_in = summaries.select(
        *slice_keys,
        *(
            fn.across(col(name), keys, ["_slice"]).alias(f"_entering_{name}")
            for name, fn in outputs.items()
        ),
    )
    local_results = sliced.drop("_fences").withColumns(
        {name: fn.over(fn.value, slice_keys, order_by) for name, fn in outputs.items()}
    )
    return local_results.join(broadcast(carry_in), slice_keys, "left").select(
        *df.columns,
        *(
            fn.merge(col(name), col(f"_entering_{name}")).alias(name)
            for name, fn in outputs.items()
        ),
    )


def _make_cumulative_window_fn(
    agg_fn: Callable[[Column], Column], inclusive: bool = False, backwards: bool = False
):
    """Build a window function that aggregates the preceding rows, or the following rows if ``backwards``."""

    def apply_window(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            *map(desc if backwards else asc, order_by)
        )
        return agg_fn(value).over(
            window if inclusive else window.rowsBetween(Window.unboundedPreceding, -1)
        )

    return apply_window


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _first_by_position(value: Column, position: Column) -> Column:
    return min_by(value, when(value.isNotNull(), position))


def _last_by_position(value: Column, position: Column) -> Column:
    return max_by(value, when(value.isNotNull(), position))


def _sample_slice_boundaries(
    positions: DataFrame, keys: Sequence[str], boundary_limit: int
) -> DataFrame:
    """Deterministically sample up to ``boundary_limit`` positions in total, as one sorted array per hot key."""
    row_hash = xxhash64(*keys, "_fence")
    return (
        positions.filter(shiftrightunsigned(row_hash, 64 - _DOWNSAMPLING_BITS) == 0)
        .groupBy(pmod(row_hash, boundary_limit))
        .agg(min_by(struct(*keys, "_fence"), row_hash).alias("winner"))
        .select("winner.*")
        .groupBy(*keys)
        .agg(sort_array(collect_list("_fence")).alias("_fences"))
        .filter(size("_fences") >= _HOT_KEY_BOUNDARY_THRESHOLD)
    )


def _assign_slices(df: DataFrame, position: Column, boundary_limit: int) -> DataFrame:
    """Add ``_slice`` by binary search of ``_fences``, using one projection per step to stay within codegen."""
    df = df.withColumns({"_position": position, "_slice": lit(0)})
    for bit in reversed(range(boundary_limit.bit_length())):
        step = 1 << bit
        df = df.withColumn(
            "_slice",
            expr(
                f"_slice + if(get(_fences, _slice + {step - 1}) <= _position, {step}, 0)"
            ),
        )
    return df.drop("_position")
