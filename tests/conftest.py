"""Shared fixtures: one local Spark session, the test-data folders, a DuckDB view of them."""

from __future__ import annotations

import os

import pytest
from oracle import duck_connection

from martflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = build_session(master="local[4]", app_name="martflow-tests", shuffle_partitions=8,
                            conf={"spark.checkpoint.dir": str(scratch / "checkpoints"),
                                  "spark.local.dir": str(scratch / "local"),
                                  "spark.sql.warehouse.dir": str(scratch / "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_small(small_dir):
    con = duck_connection(small_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_medium(medium_dir):
    con = duck_connection(medium_dir)
    yield con
    con.close()


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    con = duck_connection(odd_dir)
    yield con
    con.close()
