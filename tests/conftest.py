import os
import tempfile

import pytest

from starweave.session import build_session, new_run_dir


@pytest.fixture(scope="session")
def spark():
    shared = tempfile.mkdtemp(prefix="starweave-test-")
    session = build_session(
        "starweave-tests",
        master="local[8]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": shared,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def smallest(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture
def workdir(spark):
    return new_run_dir(spark, "test")
