"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from ``TEST_DATA_DIR``)."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from paysplit.session import build_session

    session = build_session("local[4]", shuffle_partitions=8, app_name="paysplit-tests",
                            checkpoint=str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root() / "odd")
