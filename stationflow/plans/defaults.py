"""Default settings shared by the plans."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from stationflow.sources.warehouse import Warehouse
from stationflow.sources.workspace import working_folder

# Reference timestamp for scheduled runs and snapshots.
AS_OF = datetime(2024, 10, 26, 18, tzinfo=UTC)
# Models train on data before this timestamp and predict on data after it.
TRAINING_CUTOFF = datetime(2024, 10, 26, 6, tzinfo=UTC)


def new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, working_folder(spark, "warehouse").path)
