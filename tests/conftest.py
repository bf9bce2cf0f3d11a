import os
from pathlib import Path

import pytest

from foldframe.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one test-data scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", "foldframe-tests", **{"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()
