"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from eventmart.session import create_session
from eventmart.sources.parquet import ParquetWarehouse
from eventmart.streaming.runner import LOCAL_CHECKPOINT_SETTINGS
from tests import awkward

# Every Hypothesis example runs Spark jobs, so limit the example count and disable the deadline.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session in a time zone with a half-hour offset and DST, which must not affect results."""
    session = create_session(
        "local[4]",
        {
            **LOCAL_CHECKPOINT_SETTINGS,
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "2",
            "spark.default.parallelism": "2",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dataset(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("awkward"), size=600)


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward.write_dataset(tmp_path_factory.mktemp("empty"), size=0)


@pytest.fixture(params=["sample", "awkward", "empty"])
def dataset(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dataset")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    folder = tmp_path / "landing"
    folder.mkdir()
    return folder


@pytest.fixture
def checkpoint(tmp_path: Path) -> str:
    return str(tmp_path / "checkpoint")
