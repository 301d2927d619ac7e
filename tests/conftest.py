import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from glyphmill.session import local_session

    checkpoint = tempfile.mkdtemp(prefix="glyphmill-test-ckpt-")
    session = local_session(cores=4, shuffle_partitions=8, app="glyphmill-tests", checkpoint=checkpoint)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-")
