"""Shared fixtures. Set ``TEST_DATA_DIR`` to the directory containing the sample feeds."""

import os
from pathlib import Path

import pytest

from footfall.session import build_session
from tests import awkward
from tests.support import write_feeds


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # A half-hour offset and DST expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("footfall tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_feeds():
    return awkward.generate_feeds(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_feeds):
    return write_feeds(tmp_path_factory.mktemp("awkward"), **awkward_feeds)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("empty"))
