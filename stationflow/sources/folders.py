"""Folder operations for any Hadoop-compatible file system."""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


@dataclass(frozen=True)
class Folder:
    """A path and the Spark session used to access it. ``folder / name`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted names of direct children starting with ``prefix``, or ``[]`` if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        if not file_system.getFileStatus(path).isDirectory():
            raise NotADirectoryError(self.path)
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if name.startswith(prefix))

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths of descendants that match a glob pattern."""
        file_system, path = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        paths = (
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return sorted(
            "/".join(matched_path.split("/")[-depth:]) for matched_path in paths
        )

    def create(self) -> "Folder":
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def publish_as(self, target: "Folder") -> None:
        """Atomically rename this folder to ``target``. Fails if the target already exists."""
        file_system, path = self._resolve()
        _, destination = target._resolve()
        if file_system.exists(destination):
            raise FileExistsError(target.path)
        file_system.mkdirs(destination.getParent())
        if not file_system.rename(path, destination):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def touch(self) -> "Folder":
        """Set the modification time later than any previous touch. File times have millisecond resolution."""
        time.sleep(0.001)
        file_system, path = self._resolve()
        file_system.setTimes(path, time.time_ns() // 10**6, -1)
        return self

    def absolute_path(self) -> str:
        """Return the absolute path without the URI scheme or authority."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().getPath()

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created by this process. These are the only folders the library ever deletes."""

    def remove(self) -> None:
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_at_exit(self) -> None:
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
