"""Spark sessions configured with the settings the library is tuned for. Any other session also works."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A checkpoint's partition count is fixed at creation, which may happen before any executors have been allocated.
_MIN_STATE_PARTITIONS = 8

# Streaming state grows with the number of devices, so keep it off-heap and use changelog checkpointing. Timers also
# require the RocksDB state store.
_STATE_SETTINGS = {
    _STATE_STORE: _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **_STATE_SETTINGS,
    # One micro-batch of the live service generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, every streaming query gets its own class loader and repeats all code generation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for each column expression doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stationflow").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages do not leave the cluster idle.

    Returns the results in input order. Waits for all steps to finish before raising any error.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def parallelism(spark: SparkSession) -> int:
    """Return the target task count: the cluster's core count, or the configured shuffle partition count if larger."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS, "1")),
        spark.sparkContext.defaultParallelism,
    )


def get_streaming_session(spark: SparkSession) -> SparkSession:
    """Return ``spark`` if it is already configured for streaming, otherwise a configured clone.

    The clone uses the RocksDB state store and, unless explicitly configured, one shuffle partition per core. Each
    micro-batch opens and commits a state store per partition, and these are never coalesced. Spark's default of 200 is
    therefore far too many for a small cluster and too few for a large one.
    """
    shuffle_partitions = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    if shuffle_partitions and spark.conf.get(_STATE_STORE) == _ROCKSDB:
        return spark
    return _clone_session(
        spark,
        _STATE_SETTINGS
        | {_SHUFFLE_PARTITIONS: shuffle_partitions or parallelism(spark)},
    )


def get_stateful_session(spark: SparkSession) -> SparkSession:
    """Like ``get_streaming_session``, for state-heavy queries. A clone's state partitions are capped by core count.

    In a session not configured for streaming, shuffle partitions are sized for full tables and grow with them.
    Micro-batch size is bounded per core, so more state stores than cores only add commits, Python workers and small
    files to each batch.
    """
    session = get_streaming_session(spark)
    if session is not spark:
        max_partitions = max(
            spark.sparkContext.defaultParallelism, _MIN_STATE_PARTITIONS
        )
        session.conf.set(
            _SHUFFLE_PARTITIONS,
            min(int(session.conf.get(_SHUFFLE_PARTITIONS)), max_partitions),
        )
    return session


def get_small_files_session(spark: SparkSession) -> SparkSession:
    """Return a session clone that lists and reads many small files in few tasks. Explicit settings are preserved.

    By default Spark uses one listing task per folder, up to 10,000, and reads at most 32 files per task. Each task's
    metrics are then ten times the size of the listing itself.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": "64k",
    }
    return _clone_session(
        spark, {name: spark.conf.get(name, value) for name, value in settings.items()}
    )


def _clone_session(spark: SparkSession, overrides: dict[str, Any]) -> SparkSession:
    base_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(name)
    }
    session = spark.newSession()
    for name, value in (base_settings | overrides).items():
        session.conf.set(name, value)
    return session
