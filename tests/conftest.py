import os

import pytest

from berth.session import build_session, ensure_checkpoint_dir

DATA_DIR = os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app="berth-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def dataset(name: str) -> str:
    """A data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    if not DATA_DIR:
        pytest.skip("TEST_DATA_DIR names no data folder")
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} data folder under {DATA_DIR}")
    return path
