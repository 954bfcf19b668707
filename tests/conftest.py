from __future__ import annotations

import os
import tempfile

import pytest

from mercato.session import local_session
from tests.compare import duck_connection

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="mercato-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mercato-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_path("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_path("odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd):
    return duck_connection(odd)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="mercato-test-")
