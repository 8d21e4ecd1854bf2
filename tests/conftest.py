import pytest

from pipekit.session import build_session, checkpoint_root
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="pipekit-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def tables():
    """Folder of the sf0.01 test tables."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables():
    """Folder of the small tables with nulls, repeated rows and repeated keys."""
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
