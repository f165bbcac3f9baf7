"""Shared pytest fixtures for the Spark session and test data."""

import os
from contextlib import contextmanager

import pytest

from cellwear import schemas
from cellwear.runtime import build_session
from tests.support import make_df


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def catalog(spark):
    rows = [
        ("A", "primary", 1.1, "LiCoO2"),
        ("B", "primary", 1.0, "LiCoO2"),
        ("X", "external", 2.0, "LFP"),
        ("Y", "external", 2.0, None),
    ]
    return make_df(spark, rows, schemas.CELL_SERIES)


@pytest.fixture
def session_options(spark):
    """Return a context manager that temporarily overrides Spark session options."""

    @contextmanager
    def override_options(options):
        original_options = {name: spark.conf.get(name, None) for name in options}
        for name, value in options.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_options.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)

    return override_options
