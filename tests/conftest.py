import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.blocks import HOT_GROUP_ROWS
from tallyhouse.session import create_local_session
from tests.awkward import generate_edge_case_feeds
from tests.support import Dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Results must not depend on the time zone, so use one with a UTC offset and DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def supplied() -> Callable[[str], Dataset]:
    """Return a loader for the supplied feeds at a given scale factor, such as "sf0.01"."""
    return lambda scale: Dataset(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> Dataset:
    return Dataset.write(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory) -> Dataset:
    return Dataset.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["supplied", "awkward"])
def dataset(request, configure) -> Dataset:
    """Provide the supplied feeds, then the edge-case feeds with hot keys split into blocks."""
    if request.param == "supplied":
        return request.getfixturevalue("supplied")("sf0.01")
    configure(HOT_GROUP_ROWS, 12)
    return request.getfixturevalue("awkward")
