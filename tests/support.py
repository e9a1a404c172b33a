"""Helpers for building test data, comparing results and collecting Spark task metrics."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.feeds import FEEDS


class Dataset:
    """A directory of Parquet feeds that tests can also query with DuckDB, independently of Spark."""

    def __init__(self, directory: Path):
        self.folder = directory
        self.path = str(directory)

    @classmethod
    def write(cls, directory: Path, feeds: Mapping[str, list[dict]]) -> "Dataset":
        """Write the given rows as feeds. Omitted columns are null and omitted feeds are empty."""
        dataset = cls(directory)
        for name in FEEDS:
            dataset.add_file(name, feeds.get(name, []))
        return dataset

    def add_file(self, feed: str, rows: list[dict]) -> None:
        feed_dir = self.folder / f"{feed}.parquet"
        feed_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(rows, _ddl_to_arrow_schema(FEEDS[feed].ddl))
        pq.write_table(
            table, feed_dir / f"part-{len(list(feed_dir.iterdir())):03d}.parquet"
        )

    @cached_property
    def _duckdb(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in FEEDS:
            path = self.folder / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection

    def query(self, sql: str) -> list[dict]:
        result = self._duckdb.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def rows(self, feed: str, predicate: str = "true") -> list[dict]:
        """Return the feed's distinct rows that match the predicate, ordered by ID."""
        return self.query(f"SELECT DISTINCT * FROM {feed} WHERE {predicate} ORDER BY 1")

    def assert_matches(self, df: DataFrame, sql: str) -> None:
        expected = self._duckdb.sql(sql)
        assert df.columns == expected.columns
        assert_rows(df, expected.fetchall())


def create_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = _ddl_to_arrow_schema(ddl)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table, StructType.fromDDL(ddl))


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(rows_of(df))
    expected_counts = Counter(map(tuple, expected))
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not extra and not missing, f"extra: {extra[:5]}, missing: {missing[:5]}"


def count_rows_read(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Run `action` and count the input rows its tasks read. `log_dir` must not exist yet."""
    return sum(
        task["Input Metrics"]["Records Read"]
        for task in collect_task_metrics(spark, log_dir, action)
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return per-task metrics from an event log. `log_dir` must not exist yet."""
    log_dir.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return list(filter(None, (event.get("Task Metrics") for event in events)))


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
