"""Upload outcomes, success rates, outages and backlog, derived from the delivery attempt log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    mode,
    struct,
    when,
)

from stationflow.functions.numeric import is_true
from stationflow.functions.times import utc_date
from stationflow.networks import NETWORKS
from stationflow.operators import ordered
from stationflow.operators.accounts import ACCOUNT_KEY, addressable_accounts
from stationflow.operators.reports import by_network

ATTEMPT_ORDER = ["sent_at", "delivery_id"]


def is_acknowledged() -> Column:
    """Check that ``status`` and ``response`` equal the network's acknowledgement. Some rejections use HTTP 200."""
    matches = {}
    for name, network in NETWORKS.items():
        status, body = network.acknowledgement
        matches[name] = (col("status") == status) & (col("response") == body)
    return is_true(by_network(matches))


def distinct_attempts(deliveries: DataFrame) -> DataFrame:
    """Deduplicate attempts. The response can be a full error page, so it is checked and dropped before the shuffle."""
    columns = (
        "delivery_id",
        "report_id",
        "network",
        "device_id",
        "sent_at",
        "elapsed_ms",
        "status",
    )
    return deliveries.select(
        *columns, is_acknowledged().alias("acknowledged")
    ).distinct()


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Classify each attempt's ``outcome`` as acknowledged, no_answer, http_error or wrong_answer."""
    outcome = (
        when(col("acknowledged"), "acknowledged")
        .when(col("status").isNull(), "no_answer")
        .when(col("status").between(400, 599), "http_error")
        .otherwise("wrong_answer")
    )
    return distinct_attempts(deliveries).select(
        "delivery_id", "report_id", "network", "device_id", outcome.alias("outcome")
    )


def delivery_success_daily(deliveries: DataFrame) -> DataFrame:
    """Compute volume, success rate, response time and most frequent failure status per network and UTC day."""
    acknowledged = col("acknowledged")
    keys = ["network", "sent_date"]
    attempts = distinct_attempts(deliveries).withColumn(
        "sent_date", utc_date("sent_at")
    )
    daily_metrics = attempts.groupBy(*keys).agg(
        count("*").alias("attempts"),
        count_if(acknowledged).alias("acknowledged"),
        avg(acknowledged.cast("double")).alias("success_rate"),
        count_distinct("report_id").alias("n_reports"),
        count_distinct("device_id").alias("n_devices"),
        avg("elapsed_ms").alias("mean_elapsed_ms"),
    )
    # Aggregate the mode separately to avoid building its frequency map for every distinct report and device.
    failures = (
        attempts.filter(~acknowledged)
        .groupBy(*keys)
        .agg(mode("status", True).alias("top_failure_status"))
    )
    return daily_metrics.join(failures, keys, "left")


def delivery_failure_runs(deliveries: DataFrame) -> DataFrame:
    """Return each run of consecutive failed attempts per account, with its recovery time, if any."""
    acknowledged = col("acknowledged")
    cumulative_successes = ordered.running_sum(acknowledged.cast("int"))

    def when_failed(value: Column) -> Column:
        return when(~acknowledged, value)

    return (
        ordered.scan(
            distinct_attempts(deliveries),
            ACCOUNT_KEY,
            ATTEMPT_ORDER,
            successes=cumulative_successes,
        )
        .groupBy(
            *ACCOUNT_KEY,
            (col("successes") - acknowledged.cast("int")).alias("earlier_successes")
        )
        .agg(
            F.min(when_failed(struct(*ATTEMPT_ORDER))).alias("first"),
            F.max(when_failed(col("sent_at"))).alias("last_failed_at"),
            count_if(~acknowledged).alias("attempts"),
            count_distinct(when_failed(col("report_id"))).alias("n_reports"),
            F.max(when(acknowledged, col("sent_at"))).alias("recovered_at"),
        )
        .filter(col("attempts") > 0)
        .select(
            col("first.delivery_id").alias("first_delivery_id"),
            "network",
            "device_id",
            col("first.sent_at").alias("first_failed_at"),
            "last_failed_at",
            "attempts",
            "n_reports",
            "recovered_at",
        )
    )


def unacknowledged_reports(
    reports: DataFrame, deliveries: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return queued reports that were never acknowledged, with their latest attempt and whether they can be retried."""
    attempt_summary = (
        distinct_attempts(deliveries)
        .groupBy("report_id")
        .agg(
            bool_or("acknowledged").alias("acknowledged"),
            count("*").alias("attempts"),
            F.max(struct(*ATTEMPT_ORDER, "status")).alias("last"),
        )
    )
    return (
        reports.join(attempt_summary, "report_id", "left")
        .filter(~is_true(col("acknowledged")))
        .join(addressable_accounts(accounts), ACCOUNT_KEY, "left")
        .select(
            "report_id",
            "network",
            "device_id",
            "ts",
            coalesce("attempts", lit(0)).alias("attempts"),
            col("last.sent_at").alias("last_sent_at"),
            col("last.status").alias("last_status"),
            col("station_id").isNotNull().alias("can_retry"),
        )
    )
