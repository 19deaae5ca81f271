import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from custodia.session import local_session

    session = local_session(cores=4, shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
