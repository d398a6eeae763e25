"""Trailing sums computed without subtraction, so values that leave the window cause no residual rounding error.

Time is split into blocks of the window length. Each window is then a suffix of one block plus a prefix of the next, so
its sum is a backward running sum plus a forward one (van Herk, 1992). The cost is independent of the window length.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from stationflow.functions.numeric import total
from stationflow.functions.times import to_micros
from stationflow.operators import ordered
from stationflow.sources.workspace import materialize


def trailing_sums(
    amounts: DataFrame, key: str, spans: Mapping[str, timedelta]
) -> DataFrame:
    """Sum ``amount`` over ``[ts - span, ts]`` for each distinct ``key`` and ``ts``, with one column per named span.

    Null amounts are ignored, and a window with only nulls sums to 0. A hot key is split across tasks.
    """
    span_lengths = (
        struct(
            lit(name).alias("span"),
            lit(to_micros(span) + 1).cast("long").alias("length"),
        )
        for name, span in spans.items()
    )
    timeline = (
        amounts.groupBy(key, "ts")
        .agg(F.sum("amount").alias("amount"))
        .select("*", inline(array(*span_lengths)))
        .withColumn("offset", pmod(unix_micros("ts"), "length"))
        .withColumn("block", unix_micros("ts") - col("offset"))
    )
    # Carry each amount into the next block, where it is still in the window at all offsets below its own.
    carryover = timeline.filter(col("amount") != 0).select(
        key,
        "span",
        (col("block") + col("length")).alias("block"),
        "offset",
        col("amount").alias("echo"),
    )
    rows = timeline.unionByName(carryover, allowMissingColumns=True)
    rows = materialize(rows.withColumn("is_instant", isnotnull("ts")), "blocks")

    partition_by = [key, "span", "block"]
    order_by = ["offset", "is_instant"]
    rows = materialize(
        ordered.scan(
            rows, partition_by, order_by, head=ordered.running_sum(col("amount"))
        ),
        "heads",
    )
    rows = ordered.scan(
        rows,
        partition_by,
        order_by,
        tail=ordered.running_sum(col("echo"), backwards=True),
    )
    window_sum = zeroifnull("head") + zeroifnull("tail")
    sums = (total(when(col("span") == name, window_sum)).alias(name) for name in spans)
    return rows.filter("is_instant").groupBy(key, "ts").agg(*sums)
