import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from askveil.session import build_session
from askveil.sources.lake import Lake
from askveil.sources.schemas import INPUT_TABLES
from tests.support.awkward import EdgeCaseTableBuilder
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone to expose time zone dependencies."""
    settings = {
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("askveil-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    """Create a session that treats every table as large, forcing the large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.askveil.rowsPerSplit", "20")
    return session


@pytest.fixture(params=["spark", "large_spark"])
def any_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test once with the small-data plans and once with the large-data plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    builder = EdgeCaseTableBuilder(seed=1)
    rows_by_table = {name: getattr(builder, name)() for name in INPUT_TABLES}
    return write_tables(tmp_path_factory.mktemp("awkward"), **rows_by_table)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "restricted"), str(tmp_path / "shared"))
