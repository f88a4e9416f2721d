"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from curbcast.session import create_session
from curbcast.sources.table_set import TableSet
from tests import awkward
from tests.samples import append_input_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Chicago",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("curbcast-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the test tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def new_store(spark, tmp_path_factory):
    """Return a factory for empty table sets."""
    return lambda: TableSet(spark, str(tmp_path_factory.mktemp("store")))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    """Write the edge-case tables from `tests.awkward` as Parquet and return their folder."""
    folder = tmp_path_factory.mktemp("awkward")
    for table, rows in awkward.tables().items():
        append_input_file(folder, table, rows)
    return folder


@pytest.fixture(scope="session", params=["sample", "awkward"])
def folder(request) -> Path:
    """Return a folder with all input tables, parametrized over the sample and edge-case datasets."""
    if request.param == "sample":
        return request.getfixturevalue("data_root") / "sf0.01"
    return request.getfixturevalue("awkward_folder")


@pytest.fixture
def with_setting(spark):
    """Yield a function that overrides Spark settings until the end of the test."""
    original_settings: dict[str, str | None] = {}

    def override_setting(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
