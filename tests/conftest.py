"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from cohorta.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone. This one has a DST change in the request log's date range.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_dataset_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def data_dir():
    return _get_dataset_dir("sf0.01")


@pytest.fixture(scope="session")
def small_data_dir():
    return _get_dataset_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir():
    if not os.path.isdir(_get_dataset_dir("odd")):
        pytest.skip(
            "TEST_DATA_DIR has no folder 'odd' of tables with nulls and repeats"
        )
    return _get_dataset_dir("odd")


@pytest.fixture
def spark_settings(spark):
    """Yield a function that overrides Spark session settings. The original values are restored on teardown."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
