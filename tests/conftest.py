"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from lotmend.session import build_session
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            # This zone has a DST transition in March, which must not affect naive timestamps.
            "spark.sql.session.timeZone": "Europe/Berlin",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def get_supplied_data_path(dataset_name):
    data_root = os.environ.get("TEST_DATA_DIR")
    if not data_root:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(data_root) / dataset_name)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest supplied dataset."""
    return get_supplied_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Path to a supplied dataset large enough to measure the accuracy of estimates."""
    return get_supplied_data_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small dataset with nulls, ties, duplicates, malformed JSON and hot keys."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.make_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a dataset in which every table is empty."""
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
