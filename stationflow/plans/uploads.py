"""Plans for weather network reports, delivery tracking and operator notifications.

The upload plans accept a transport. The default is a dry run, which sends no requests.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_seconds

from stationflow import networks
from stationflow.jobs import upload
from stationflow.operators import alerts, deliveries, reports, requests
from stationflow.operators.requests import Transport, dry_run
from stationflow.plans.defaults import AS_OF, new_warehouse
from stationflow.sources.inputs import read_table


def metoffice_upload(
    spark: SparkSession, data_dir: str, transport: Transport = dry_run
) -> DataFrame:
    """Upload and return 15-minute reports in imperial units, with interval and daily rain totals."""
    return _upload(spark, data_dir, networks.METOFFICE, transport)


def openweathermap_upload(
    spark: SparkSession, data_dir: str, transport: Transport = dry_run
) -> DataFrame:
    """Upload and return 15-minute reports in metric units, with 1, 6 and 24-hour rain totals."""
    return _upload(spark, data_dir, networks.OPENWEATHERMAP, transport)


def pwsweather_upload(
    spark: SparkSession, data_dir: str, transport: Transport = dry_run
) -> DataFrame:
    """Upload and return 15-minute reports in imperial units, with trailing hour, day, month and year rain totals."""
    return _upload(spark, data_dir, networks.PWSWEATHER, transport)


def wunderground_upload(
    spark: SparkSession, data_dir: str, transport: Transport = dry_run
) -> DataFrame:
    """Upload and return reports in imperial units, with two-minute wind averages.

    A station reports at a tick only if it has a reading in the preceding two minutes.
    """
    return _upload(spark, data_dir, networks.WUNDERGROUND, transport)


def windy_upload(
    spark: SparkSession, data_dir: str, transport: Transport = dry_run
) -> DataFrame:
    """Upload and return 15-minute reports in metric units, with dew point and the trailing hour's rain total."""
    return _upload(spark, data_dir, networks.WINDY, transport)


def scheduled_network_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the reports due for all networks in a scheduled run at ``as_of``."""
    readings = read_table(spark, data_dir, "readings")
    accounts = read_table(spark, data_dir, "network_accounts")
    return reports.reports_at(readings, accounts, as_of)


def legacy_network_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build a scheduled run's reports using the legacy uploader's logic, for migration validation."""
    readings = read_table(spark, data_dir, "readings")
    accounts = read_table(spark, data_dir, "network_accounts")
    return reports.reports_at(readings, accounts, as_of, legacy=True)


def encode_query_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode queued reports as query strings for the networks that use them."""
    encoded = requests.encode_query_requests(
        *_load_reports_and_accounts(spark, data_dir)
    )
    return encoded.select("report_id", "network", "device_id", "query_string")


def encode_json_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode queued reports as request bodies for the network that uses JSON."""
    encoded = requests.encode_json_requests(
        *_load_reports_and_accounts(spark, data_dir)
    )
    return encoded.select(
        "report_id", "device_id", "station_id", unix_seconds("ts").alias("dt"), "body"
    )


def deliver_reports(
    spark: SparkSession, data_dir: str, transport: Transport = dry_run
) -> DataFrame:
    """Send every queued report once, and return the recorded outcomes."""
    encoded = requests.encode_requests(*_load_reports_and_accounts(spark, data_dir))
    outcomes = upload.deliver(encoded, transport, new_warehouse(spark).outcomes).read()
    return outcomes.select(
        "report_id", "network", "device_id", "status", "response", "error", "delivered"
    )


def classify_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded delivery attempt by whether the network acknowledged it."""
    return deliveries.classify_deliveries(read_table(spark, data_dir, "deliveries"))


def delivery_success_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's daily volume, success rate, response time and most common failure status."""
    return deliveries.delivery_success_daily(read_table(spark, data_dir, "deliveries"))


def delivery_failure_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive upload failures per account, with their recovery times."""
    return deliveries.delivery_failure_runs(read_table(spark, data_dir, "deliveries"))


def unacknowledged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queued reports that have no acknowledged delivery."""
    queued_reports, accounts = _load_reports_and_accounts(spark, data_dir)
    return deliveries.unacknowledged_reports(
        queued_reports, read_table(spark, data_dir, "deliveries"), accounts
    )


def report_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a short weather digest after every Nth report per station and destination."""
    return alerts.report_digests(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "network_accounts"),
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the operator's push notification feed."""
    feed = alerts.build_alert_feed(
        read_table(spark, data_dir, "notifications"),
        read_table(spark, data_dir, "deliveries"),
    )
    return new_warehouse(spark).alerts.append(feed).read()


def _upload(
    spark: SparkSession, data_dir: str, network: networks.Network, transport: Transport
) -> DataFrame:
    readings = read_table(spark, data_dir, "readings")
    accounts = read_table(spark, data_dir, "network_accounts")
    return upload.upload(
        readings, accounts, network, transport, new_warehouse(spark).outcomes
    )


def _load_reports_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "queued_reports"), read_table(
        spark, data_dir, "network_accounts"
    )
