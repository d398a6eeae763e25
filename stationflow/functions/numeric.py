"""Rounding, null handling and exact sums of measures."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

from stationflow.schemas import double_column_names

# Column name suffixes for the parts returned by ``to_exact_parts``.
EXACT_PART_SUFFIXES = ("", "_vast", "_n_vast")
# Amounts of this magnitude or greater overflow the decimal type used for totals.
DECIMAL_OVERFLOW_THRESHOLD = 1e18


def finite_or_null(col_name: str) -> Column:
    """Return the column with NaN and infinite values replaced by null."""
    return expr(f"CASE WHEN abs(`{col_name}`) < double('inf') THEN `{col_name}` END")


def rounded(col_name: str, places: int = 2) -> Column:
    """Round the column as ``floor(x * 10**places + 0.500001) / 10**places``, so ties round up.

    Means of one-decimal readings often fall on a tie, where floating-point error would decide the result. The 1e-6
    epsilon makes the result independent of summation order, and therefore of partitioning. ``rint`` is used because
    ``floor`` overflows on extreme values, and adding 0 normalizes -0.0 to 0.0.
    """
    return expr(f"rint(`{col_name}` * 1e{places} + 1e-6) / 1e{places} + 0D")


def round_doubles(
    rows: DataFrame, keep: Collection[str] = (), whole: Collection[str] = ()
) -> DataFrame:
    """Round double columns to two decimal places, or to zero for those in ``whole``. Skip columns in ``keep``."""
    col_names = [name for name in double_column_names(rows.schema) if name not in keep]
    return rows.withColumns(
        {name: rounded(name, 0 if name in whole else 2) for name in col_names}
    )


def total(value: Column | str) -> Column:
    """Sum the values, returning 0 instead of null when there are none."""
    return coalesce(F.sum(value), lit(0.0))


def to_exact_parts(amount: Column) -> dict[str, Column]:
    """Split an amount into separately summed parts, so it can later be subtracted from a running total.

    Parts are keyed by ``EXACT_PART_SUFFIXES``. The amount is stored as a decimal if it fits. Overflowing amounts are
    stored as doubles and counted, so that no floating-point residue remains once the count returns to zero. Zero
    becomes null: most readings have no rain, and sums skip nulls without any decimal arithmetic.
    """
    overflows = F.abs(amount) >= DECIMAL_OVERFLOW_THRESHOLD
    decimal = when((amount != 0) & ~overflows, amount).cast("decimal(28,10)")
    return dict(
        zip(
            EXACT_PART_SUFFIXES,
            (decimal, when(overflows, amount), when(overflows, 1).cast("long")),
            strict=True,
        )
    )


def from_exact_parts(get_part_sum: Callable[[str], Column]) -> Column:
    """Combine the summed parts from ``to_exact_parts`` into a double, returning 0 if there are no values."""
    decimal_sum, overflow_sum, overflow_count = map(get_part_sum, EXACT_PART_SUFFIXES)
    return coalesce(decimal_sum.cast("double"), lit(0.0)) + when(
        overflow_count > 0, overflow_sum
    ).otherwise(0.0)


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))
