"""Registry of all plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stationflow.plans import (
    archive,
    climate,
    fleet,
    ingest,
    learning,
    live,
    uploads,
    weather,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (ingest, weather, archive, uploads, climate, fleet, learning, live)
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
