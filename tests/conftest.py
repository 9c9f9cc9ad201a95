import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from playmart.session import build_session
from playmart.warehouse.catalog import Warehouse
from tests import awkward
from tests.builders import LARGE_DATA_CONF, open_warehouse, write_data_folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a Spark session in a time zone far from UTC, so time-zone-dependent code fails the tests."""
    conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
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


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return open_warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    for setting in LARGE_DATA_CONF.items():
        spark.conf.set(*setting)
    yield
    for key in LARGE_DATA_CONF:
        spark.conf.unset(key)


@pytest.fixture
def no_coalescing(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so tests can inspect the row distribution across shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
