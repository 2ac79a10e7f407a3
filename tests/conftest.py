import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from tillroll.session import local_session

    session = local_session("*", shuffle_partitions=8, app="tillroll-tests")
    session.sparkContext.setLogLevel("ERROR")
    # tests run without a cluster; give checkpoints a folder only when none is configured
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
