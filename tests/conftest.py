from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from landfall.sinks import ParquetTable
from tests import awkward_week


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session with a non-UTC time zone, since results must not depend on the session time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("landfall-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DatasetFolders(dict):
    def __missing__(self, name: str):
        pytest.skip(f"the {name} dataset needs TEST_DATA_DIR")


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return the dataset folders by name: edge cases, empty tables and, if available, a realistic sample."""
    dataset_folders = DatasetFolders(
        awkward=awkward_week.write(tmp_path_factory.mktemp("awkward")),
        empty=awkward_week.write(tmp_path_factory.mktemp("empty"), empty=True),
    )
    if "TEST_DATA_DIR" in os.environ:
        dataset_folders["sample"] = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return dataset_folders


@pytest.fixture(params=["sample", "awkward"])
def folder(request, folders) -> str:
    """Parametrize a test over the two non-empty dataset folders."""
    return folders[request.param]


@pytest.fixture
def new_table(spark, tmp_path):
    """Return a factory for handles to uniquely named tables that don't exist yet."""

    def make_table(**options) -> ParquetTable:
        name = f"t_{uuid.uuid4().hex}"
        return ParquetTable(spark, name, str(tmp_path / name), **options)

    return make_table
