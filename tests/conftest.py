import os
import tempfile

import pytest

from sitepulse.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", shuffle_partitions=4, app="sitepulse-tests", shared_dir=tempfile.mkdtemp(prefix="sitepulse-")
    )
    session.sparkContext.setLogLevel("FATAL")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
