import os
from pathlib import Path

import pytest

from stationflow.session import build_session
from stationflow.sources.folders import Folder
from stationflow.sources.warehouse import Warehouse
from tests.support import configured

# On tables this small, the JVM's optimising compiler costs more than it saves.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
CHECKPOINT_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {FAST_JIT_OPTIONS}",
            # Without Hadoop's native library, the default manager spawns several processes per checkpoint file.
            "spark.sql.streaming.checkpointFileManagerClass": CHECKPOINT_FILE_MANAGER,
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # A zone with half-hour DST shifts exposes any code that depends on the session time zone.
            "spark.sql.session.timeZone": "Australia/Lord_Howe",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def few_state_stores(spark):
    """Reduce shuffle partitions: state store commits, one per batch, operator and partition, dominate small streams."""
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
