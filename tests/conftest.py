from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    from basalt.session import build_session

    spark = build_session("basalt-tests", master="local[4]",
                          conf={"spark.sql.shuffle.partitions": "8",
                                "spark.driver.memory": "4g"})
    # tests run without a cluster-provided shared folder: give the session its own
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="basalt-test-ckpt-"))
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    from tests.oracle import duck

    return duck(sf001)
