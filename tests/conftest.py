import tempfile

import pytest

from civicmart.config import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="civicmart-tests", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="civicmart-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's tables."""
    return tempfile.mkdtemp(prefix="civicmart-test-")
