import os

import pytest

from marketpulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="marketpulse-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
