"""Joins between a skewed table and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join to ``lookup_df``, letting Spark broadcast it if it is small and split skewed partitions otherwise.

    Adaptive query execution skips skew join optimization if it would add a shuffle: when ``lookup_df`` is an aggregate
    already partitioned by the join keys, or when a later step could reuse the join's partitioning. Also joining on a
    hash of the keys prevents both cases without changing the result. The keys must have the same types on both sides.
    """
    join_keys = [join_keys] if isinstance(join_keys, str) else list(join_keys)
    left, right = (
        side.withColumn("_key_hash", F.hash(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, [*join_keys, "_key_hash"], how).drop("_key_hash")
