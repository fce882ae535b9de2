"""Shared fixtures: one local Spark session and the folders of landed test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from siteplan.session import local_session, prepare_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-")
    session = local_session(os.path.join(work, "checkpoints"), cores=4, shuffle_partitions=8)
    session.conf.set("siteplan.layers.dir", os.path.join(work, "layers"))
    prepare_session(session)
    yield session
    session.stop()
