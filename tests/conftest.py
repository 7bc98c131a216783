"""Shared fixtures: one local Spark session and the folders of test tables."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from lotline.session import local_session


def tables_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=8, checkpoint_dir=f"{scratch}/checkpoints", app="lotline-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(tables_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(tables_root() / "sf0.001")
