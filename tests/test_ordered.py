"""Test that ordered scans match built-in window functions and split hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    last,
    lead,
    median,
    row_number,
    spark_partition_id,
)

from stationflow.operators import ordered
from stationflow.operators.radio import exact_median
from tests.support import assert_same_rows, configured

NUM_ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed data: two thirds of the rows have key 0, and half of those share one timestamp.

    Non-null values are sparse enough that some slices contain only nulls.
    """
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 3 < 2, 0, id % 500) AS key",
        "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS ts",
        "id AS seq",
        "if(pmod(hash(id, 1), if(key = 0, 2000, 5)) = 0, pmod(hash(id, 2), 100), NULL) AS value",
    )


def test_scan_functions_match_builtin_window_functions(skewed):
    value = col("value")
    window = Window.partitionBy("key").orderBy("ts", "seq")
    reverse = Window.partitionBy("key").orderBy(desc("ts"), desc("seq"))
    pairs = {
        "a": (
            ordered.previous(value),
            last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "b": (ordered.previous(value, inclusive=True), last(value, True).over(window)),
        "c": (
            ordered.next_non_null(value),
            last(value, True).over(reverse.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "d": (
            ordered.next_non_null(value, inclusive=True),
            last(value, True).over(reverse),
        ),
        "e": (ordered.lead(col("seq")), lead("seq").over(window)),
        "f": (
            ordered.preceding_max(value),
            F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        ),
        "g": (ordered.running_sum(value), F.sum(value).over(window)),
        "h": (ordered.running_sum(value, backwards=True), F.sum(value).over(reverse)),
        "i": (ordered.row_number(), row_number().over(window).cast("long")),
    }
    actual_df = ordered.scan(
        skewed,
        ["key"],
        ["ts", "seq"],
        **{name: pair[0] for name, pair in pairs.items()},
    )
    assert_same_rows(
        actual_df, skewed.withColumns({name: pair[1] for name, pair in pairs.items()})
    )


def test_tied_rows_have_same_running_sum(skewed):
    actual_df = ordered.scan(
        skewed, ["key"], ["ts"], total=ordered.running_sum(col("seq"))
    )
    assert_same_rows(
        actual_df,
        skewed.withColumn(
            "total", F.sum("seq").over(Window.partitionBy("key").orderBy("ts"))
        ),
    )


def test_scan_splits_skewed_key_and_timestamp_across_tasks(spark, skewed):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ordered.scan(
            skewed, ["key"], ["ts", "seq"], number=ordered.row_number()
        )
        partition_counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count_if(col("number") > 0).alias("n")
        )
        assert partition_counts_df.agg(F.max("n")).first()[0] < NUM_ROWS / 4


def test_exact_median_matches_builtin_median(skewed):
    df = skewed.withColumn("ts", col("ts").cast("double"))
    assert_same_rows(
        exact_median(df, ["key"], "ts"),
        df.groupBy("key").agg(median("ts").alias("median")),
    )
