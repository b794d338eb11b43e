"""Shared fixtures. The Spark session uses an unusual time zone, which must not affect results."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from railboard.session import build_session
from railboard.sources.store import Store
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Stage metrics are read after a run, and Spark evicts skipped stages first, even new ones.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_sets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each dataset name to the directory containing its input tables."""
    data_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(data_dir / "sf0.001"),
        "medium": str(data_dir / "sf0.01"),
        "large": str(data_dir / "sf0.1"),
        "odd": odd_tables.write(
            tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
        ),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
