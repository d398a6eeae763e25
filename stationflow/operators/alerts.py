"""Operator notifications: ingestion milestones, weather digests and the push alert feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    format_string,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from stationflow.functions.numeric import round_doubles
from stationflow.functions.times import HOUR, format_utc, format_utc_micros
from stationflow.networks import NETWORKS
from stationflow.operators import ordered
from stationflow.operators.accounts import enabled_accounts
from stationflow.operators.deliveries import distinct_attempts
from stationflow.operators.horizons import conditions_by_tick
from stationflow.operators.reports import is_due_by_network

# Categories that are pushed to the operator, mapped to their display tags.
PUSHED_TAGS = {"error": "[!]", "report": "[R]"}

ARCHIVE = "archive"
ARCHIVE_DIGEST_EVERY = 4
EARLY_MILESTONES = (1, 10)
MILESTONE_STEP = 1000


def is_milestone(n_saved: Column) -> Column:
    return n_saved.isin(*EARLY_MILESTONES) | (n_saved % MILESTONE_STEP == 0)


def ingest_milestones(readings: DataFrame, key: str = "receiver_id") -> DataFrame:
    """Return the 1st, 10th and every 1,000th stored reading per receiver or device, counted in arrival order."""
    columns = [name for name in ("seq", "device_id", "received_at") if name != key]
    return (
        ordered.scan(
            readings.select(key, *columns), [key], ["seq"], n_saved=ordered.row_number()
        )
        .filter(is_milestone(col("n_saved")))
        .select(key, "n_saved", *columns)
    )


def report_digests(
    readings: DataFrame, accounts: DataFrame, archive_every: int = ARCHIVE_DIGEST_EVERY
) -> DataFrame:
    """Build a digest for every Nth quarter-hourly report per device and destination (the archive or a network)."""
    archive_sub = struct(
        lit(ARCHIVE).alias("network"), lit(archive_every).alias("digest_every")
    )
    # A device has at most one account per supported network.
    subscriptions = (
        enabled_accounts(accounts)
        .groupBy("device_id")
        .agg(collect_list(struct("network", "digest_every")).alias("subscriptions"))
    )
    reports = (
        conditions_by_tick(readings, spans={"rain_1h": HOUR})
        .join(subscriptions, "device_id", "left")
        .select(
            "*",
            inline(
                coalesce(array_append("subscriptions", archive_sub), array(archive_sub))
            ),
        )
        .filter(coalesce(is_due_by_network(), lit(True)))
    )
    return build_digests(number_reports(digest_values(reports)))


def digest_values(conditions: DataFrame) -> DataFrame:
    """Select each report's digest columns, using hourly rain if the network reports it and interval rain otherwise."""
    hourly_networks = [
        name for name, network in NETWORKS.items() if "rain_1h" in network.sources()
    ]
    rain = when(col("network").isin(*hourly_networks), col("rain_1h")).otherwise(
        col("rain_interval")
    )
    return conditions.select(
        col("network").alias("destination"),
        "device_id",
        "ts",
        "digest_every",
        "temperature_c",
        "humidity",
        rain.alias("rainfall_mm"),
    )


def number_reports(reports: DataFrame) -> DataFrame:
    """Add the row number ``n_reports``. With one report per tick, window size is bounded by the time range."""
    window = Window.partitionBy("destination", "device_id").orderBy("ts")
    return reports.withColumn("n_reports", row_number().over(window).cast("long"))


def build_digests(reports: DataFrame) -> DataFrame:
    """Keep reports whose ``n_reports`` is a multiple of ``digest_every`` and add a digest ``message``."""
    measures = ("temperature_c", "humidity", "rainfall_mm")
    message = format_string(
        "%s: device %d has made %d reports. Latest: temperature %s °C, humidity %s %%, rain %s mm.",
        "destination",
        "device_id",
        "n_reports",
        *(coalesce(col(name).cast("string"), lit("unknown")) for name in measures),
    )
    due_reports = reports.filter(col("n_reports") % col("digest_every") == 0)
    return round_doubles(
        due_reports.select("destination", "device_id", "ts", "n_reports", *measures)
    ).withColumn("message", message)


def build_alert_feed(notifications: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build the push feed from the receivers' error and report messages, plus an error for each failed upload."""
    push_notifications = notifications.filter(col("category").isin(*PUSHED_TAGS))
    failed = distinct_attempts(deliveries).filter(~col("acknowledged"))
    return format_alerts(push_notifications).unionByName(
        failure_alerts(failed, col("report_id").cast("string"))
    )


def failure_alerts(attempts: DataFrame, report_label: Column) -> DataFrame:
    """Build an error alert for each given attempt. ``report_label`` identifies the report in the message."""
    message = concat("network", lit(": report "), report_label, lit(" failed"))
    return _build_alerts(attempts, col("sent_at"), "error", "send", message)


def digest_alerts(due_digests: DataFrame) -> DataFrame:
    return _build_alerts(due_digests, col("ts"), "report", "digest", col("message"))


def silence_alerts(status_changes: DataFrame) -> DataFrame:
    """Build an error alert when a receiver stops sending and a report alert when it recovers."""
    is_silent = col("kind") == "silent"
    message = concat(
        format_string("receiver %d ", "receiver_id"),
        when(is_silent, "has been silent since ").otherwise(
            "is back after a silence since "
        ),
        format_utc("last_heard"),
    )
    return _build_alerts(
        status_changes,
        col("alert_at"),
        when(is_silent, "error").otherwise("report"),
        "watchdog",
        message,
    )


def format_alerts(messages: DataFrame) -> DataFrame:
    """Format rows of ``ts, category, caller, message`` for the feed, keeping any receiver or delivery id."""
    tag = create_map(*(lit(text) for pair in PUSHED_TAGS.items() for text in pair))[
        col("category")
    ]
    text = concat_ws(
        "",
        format_utc_micros("ts"),
        lit(" "),
        tag,
        lit(" '"),
        "caller",
        lit("': "),
        "message",
    )
    id_columns = (
        (col(name) if name in messages.columns else lit(None).cast("long")).alias(name)
        for name in ("receiver_id", "delivery_id")
    )
    return messages.select("ts", "category", *id_columns, text.alias("alert_text"))


def _build_alerts(
    rows: DataFrame, ts: Column, category: Column | str, caller: str, message: Column
) -> DataFrame:
    return format_alerts(
        rows.withColumns(
            {
                "ts": ts,
                "category": lit(category),
                "caller": lit(caller),
                "message": message,
            }
        )
    )
