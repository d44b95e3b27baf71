"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from boughline.session import build_session
from tests.odd_tables import write_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so run the tests in an unusual one.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataDirs(dict):
    """Data directories by name. The sample path is resolved lazily, so only tests that use it require it."""

    def __missing__(self, name):
        if name != "sample":
            raise KeyError(name)
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail("Set TEST_DATA_DIR to the folder that holds the sample tables.")
        return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    return DataDirs(
        odd=write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
