"""Shared Spark session and input folders for the test suite."""

from __future__ import annotations

import os
import tempfile

import pytest

from vitrine.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(8, tempfile.mkdtemp(prefix="vitrine-test-ck-", dir="/tmp"), app="tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
