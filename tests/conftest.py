import os
import tempfile

import pytest

from plumline.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="plumline-test-", dir="/tmp")
    session = build_session(master="local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.checkpoint.dir": f"{shared}/shared",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch() -> str:
    """A fresh folder for one test's written tables."""
    return tempfile.mkdtemp(prefix="plumline-case-", dir="/tmp")
