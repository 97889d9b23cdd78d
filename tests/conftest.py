from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from carestrata.session import start_session
from tests.builders import write_feed
from tests.comparison import ReferenceSqlRunner
from tests.odd_feed import build_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    overrides = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a large UTC offset so that any dependence on the session time zone fails a test.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    # Retry failed tasks, as on a cluster.
    session = start_session("local[*, 2]", overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_feed() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feed(tmp_path_factory.mktemp("odd-feed"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_feed(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feed(tmp_path_factory.mktemp("empty-feed"))


@pytest.fixture(scope="session")
def expected_of_sample(sample_feed: str) -> ReferenceSqlRunner:
    return ReferenceSqlRunner(sample_feed)


@pytest.fixture(scope="session")
def expected_of_odd(odd_feed: str) -> ReferenceSqlRunner:
    return ReferenceSqlRunner(odd_feed)
