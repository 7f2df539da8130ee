"""Fixtures shared by all tests."""

import os
from itertools import count

import pytest

from farelake.session import build_session
from tests import awkward, rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return rows.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=7))


@pytest.fixture
def folder_with(tmp_path):
    """Return a factory that writes a data directory with the given tables and default lookups.

    All other tables are empty.
    """
    counter = count()

    def write_data_dir(**tables: list[dict]) -> str:
        return rows.write_tables(
            tmp_path / f"data-{next(counter)}", rows.LOOKUPS | tables
        )

    return write_data_dir


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
