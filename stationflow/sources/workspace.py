"""Temporary tables in the cluster's shared checkpoint directory.

Unlike cached blocks, a materialized table truncates lineage and survives executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stationflow.sources.folders import Folder, ManagedFolder

_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


def create_unique_folder(parent: Folder, label: str) -> ManagedFolder:
    """Create a uniquely named folder under ``parent``."""
    folder = ManagedFolder(parent.spark, (parent / f"{label}-{uuid4().hex}").path)
    folder.create()
    return folder


def working_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a shared folder that is removed when the enclosing ``working_scope`` or the application exits."""
    if scope_path := _working_folder.get():
        return create_unique_folder(Folder(spark, scope_path), label)
    folder = create_unique_folder(_get_shared_root(spark), label)
    folder.remove_at_exit()
    return folder


@contextmanager
def working_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the block's temporary tables on exit, so they do not accumulate in a long-running stream."""
    folder = create_unique_folder(_get_shared_root(spark), "scope")
    token = _working_folder.set(folder.path)
    try:
        yield
    finally:
        _working_folder.reset(token)
        folder.remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back, so it is computed only once."""
    folder = working_folder(rows.sparkSession, label) / "rows"
    rows.write.parquet(folder.path)
    return folder.read(rows.schema)


def _get_shared_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)
