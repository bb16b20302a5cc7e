import os
import tempfile
from pathlib import Path

import pytest

from giftrank.session import build_session


def data_dir(scale: str) -> str:
    """A folder of the sample tables; TEST_DATA_DIR names their parent."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("giftrank-tests", master="local[4]", shuffle_partitions=8, driver_memory="4g")
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="giftrank-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture()
def store():
    return tempfile.mkdtemp(prefix="giftrank-test-store-")
