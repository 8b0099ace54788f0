import os
from pathlib import Path

import pytest

from cartwheel.session import open_session
from cartwheel.sources.lake import Lake
from tests.odd_data import generate_edge_case_tables
from tests.support import write_dataset

# The tests run thousands of tiny jobs, so setup overhead dominates their runtime.
TEST_SPARK_CONFIG = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local SparkSession with a non-UTC time zone, to expose time zone assumptions."""
    session = open_session(
        "cartwheel-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **TEST_SPARK_CONFIG,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> Path:
    """A small edge-case dataset with ties, boundary values, nulls and hot keys."""
    return write_dataset(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.scratch(spark)
