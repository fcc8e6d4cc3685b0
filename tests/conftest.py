import os
import tempfile

import pytest

from gridwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[8]", "gridwatch-tests", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{scratch}/checkpoints",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
