import os
import tempfile

import pytest

from barworks.session import WORK_DIR_CONF, build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="barworks-tests")
    session.sparkContext.setLogLevel("ERROR")
    folder = tempfile.mkdtemp(prefix="barworks-tests-")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(folder, "checkpoints"))
    session.conf.set(WORK_DIR_CONF, os.path.join(folder, "work"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="barworks-case-")
