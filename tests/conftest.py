import os
import tempfile

import pytest

from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tidemark-tests", shuffle_partitions=4,
                            # One long session holds the plans and cached tables of all tests.
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
