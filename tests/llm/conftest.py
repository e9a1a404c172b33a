import os
from pathlib import Path

import pytest

from tests.llm.corpus import Corpus


@pytest.fixture(scope="session")
def corpus() -> Corpus:
    return Corpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def no_broadcasts(configure, monkeypatch) -> None:
    """Disable broadcast joins to simulate a corpus whose tables are all too large to broadcast."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for module in ("frames", "line_dedup"):
        monkeypatch.setattr(f"tallyhouse.llm.{module}.MAX_BROADCAST_VALUES", -1)
