"""Shared fixtures for the Spark session and the test datasets."""

import os
from pathlib import Path

import hypothesis
import pytest

from tallyhouse.session import build_session, overridden_settings
from tests.messy_book import generate_messy_tables
from tests.support import LARGE_SCALE_SETTINGS, build_arrow_table, write_dataset

# Every example runs Spark jobs, so limit the number of examples and disable the deadline.
hypothesis.settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # The code must not depend on a UTC session time zone or on forced skew join optimization.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with build_session("local[*]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture
def as_if_huge(spark):
    with overridden_settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def table(spark):
    """Build a DataFrame from dicts using the named table's schema; omitted columns are null."""
    return lambda name, *rows: spark.createDataFrame(build_arrow_table(name, rows))


@pytest.fixture(scope="session")
def sample_book():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_book():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def messy_book(tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(params=["sample_book", "messy_book"])
def book(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_book(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))
