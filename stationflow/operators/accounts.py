"""Upload account settings: the networks each device reports to, with their intervals and station ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stationflow.networks import NETWORKS

ACCOUNT_KEY = ["device_id", "network"]
DEFAULT_INTERVAL_MINUTES = 15
DEFAULT_DIGEST_EVERY = 2880


def enabled_accounts(accounts: DataFrame) -> DataFrame:
    """Return enabled accounts on supported networks, replacing null or non-positive settings with defaults."""
    return accounts.filter(col("enabled") & col("network").isin(*NETWORKS)).withColumns(
        {
            "interval_minutes": _positive_or_default(
                "interval_minutes", DEFAULT_INTERVAL_MINUTES
            ),
            "digest_every": _positive_or_default("digest_every", DEFAULT_DIGEST_EVERY),
        }
    )


def addressable_accounts(accounts: DataFrame) -> DataFrame:
    """Return enabled accounts that have a station id, which is required for uploads."""
    return accounts.filter(col("enabled") & (col("station_id") != "")).select(
        *ACCOUNT_KEY, "station_id", "softwaretype"
    )


def _positive_or_default(name: str, default: int) -> Column:
    return when(col(name) >= 1, col(name)).otherwise(default)
