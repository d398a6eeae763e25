"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stationflow.operators.joins import look_up
from stationflow.plans.catalog import PLANS
from stationflow.session import get_streaming_session
from tests.support import configured

SHUFFLE_FREE_PLANS = (
    "convert_units",
    "wind_classes",
    "dew_point_cloud_base",
    "apparent_temperature",
)
SEQUENTIAL_PLANS = (
    "rain_increments",
    "trailing_rain",
    "ingest_milestones",
    "delivery_failure_runs",
    "station_availability",
)
JOIN_PLANS = (
    "nearest_stations",
    "receiver_silence",
    "report_digests",
    "rain_events",
    "daily_extremes_top",
)


@pytest.fixture
def run(spark, data_root):
    return lambda name: PLANS[name](spark, str(data_root / "sf0.001"))


@pytest.fixture
def explained(capsys):
    def explain(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_current_conditions_uses_single_scan_with_column_pruning_and_filter_pushdown(
    run, explained
):
    plan = explained(run("current_conditions"))
    (schema,) = re.findall("ReadSchema: .*", plan)
    assert "device_rssi" not in schema
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(ts.*LessThanOrEqual\(ts", plan
    )


def test_rank_limits_apply_before_shuffle(run, explained):
    assert re.search(
        r"row_number\(\), 10, Partial", explained(run("daily_extremes_top"))
    )


def test_lookup_between_aggregations_uses_skew_join_when_broadcast_is_disabled(
    spark, explained
):
    skewed_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS value"
    )
    min_per_key = skewed_df.groupBy("key").agg(F.min("value").alias("lowest"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, settings):
        for joined, expect_skew_join in (
            (skewed_df.join(min_per_key, "key"), False),
            (look_up(skewed_df, min_per_key, "key"), True),
        ):
            result = joined.groupBy("key").agg(F.sum(col("value") - col("lowest")))
            result.collect()
            assert ("skew=true" in explained(result, "simple")) == expect_skew_join


def test_streaming_session_uses_one_shuffle_partition_per_core_unless_configured(spark):
    assert get_streaming_session(spark) is spark
    default_session = spark.newSession()
    default_session.conf.unset("spark.sql.shuffle.partitions")
    default_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    streaming_session = get_streaming_session(default_session)
    assert (
        int(streaming_session.conf.get("spark.sql.shuffle.partitions"))
        == spark.sparkContext.defaultParallelism
    )
    assert streaming_session.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
    assert default_session.conf.get("spark.sql.shuffle.partitions") == "200"
