from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from martcraft.session import build_session

    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = build_session("local[4]", "martcraft-tests", shuffle_partitions=4, checkpoint_root=checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Folder holding the sample tables at sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture()
def store(spark, tmp_path):
    from martcraft.sources.store import TableStore

    return TableStore(spark, str(tmp_path / "store"))
