"""Exactly-once ingestion of a stream into a store.

Rows can be arbitrarily late or redelivered, so no watermark would be safe. Instead, each
micro-batch is deduplicated against the IDs received so far, which are committed in the same version
as the batch's writes. Rerunning a batch after a restart is therefore idempotent.

The first batch is the backfill and scans its inputs in full. The cost of later batches scales with
the keys they affect: every table is sorted by its lookup key, as is the stored copy of each
reference feed that the job reads.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import semi_join, skew_join
from tallyhouse.operators.lookups import KeyLookup
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.schema import Feed, Layout
from tallyhouse.sources.feeds import REQUESTS, Feeds, select_requests
from tallyhouse.sources.store import Transaction, open_job_store

RECEIVED = "received"

RowFinder = Callable[[DataFrame], DataFrame]


class StreamConsumer(ABC):
    """Base class for a streaming job whose tables and checkpoint live in ``store_dir/name``.

    ``consults`` lists the reference feeds that it reads besides its stream, and ``orders`` maps
    each of its tables to the sort columns that batches use as the lookup key.
    """

    name: ClassVar[str]
    feed: ClassVar[Feed] = REQUESTS
    request_types: ClassVar[tuple[str, ...]] = ()
    consults: ClassVar[tuple[Feed, ...]]
    orders: ClassVar[Mapping[str, tuple[str, ...]]]

    def __init__(
        self, spark: SparkSession, data_dir: str, store_dir: str | None = None
    ):
        self.spark = spark
        self.feeds = Feeds(spark, data_dir)
        self._initial = self.opening_tables(self.feeds)
        self.store = open_job_store(spark, store_dir, self.name, self._initial)
        sort_keys = {RECEIVED: (self.feed.key,), **self.orders}
        self._layouts = {
            name: Layout(order_by=sort_key) for name, sort_key in sort_keys.items()
        }

    @abstractmethod
    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        """Return the initial state of the tables that the job updates."""

    def reference_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        """Return the read-only lookup tables built from the reference feeds."""
        return {}

    def unheld(self, name: str, df: DataFrame) -> DataFrame:
        """Filter rows from new source files to those that should be appended to the table."""
        return df

    @abstractmethod
    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        """Process previously unseen rows. ``self.store`` does not yet reflect writes to ``tx``."""

    def start(
        self, files_per_batch: int = 0, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, which processes the available files and then stops.

        With a ``trigger_interval``, such as "1 minute", it keeps running instead.
        """
        stream_df = self.feeds.stream(self.feed, files_per_batch)
        if self.request_types:
            stream_df = select_requests(stream_df, *self.request_types)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(self.take_batch)
            .option("checkpointLocation", f"{self.store.root}/_stream")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, table_name: str, files_per_batch: int = 0) -> DataFrame:
        """Process all available files and return the given table."""
        self.start(files_per_batch).awaitTermination()
        return self.store[table_name]

    def take_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        key = self.feed.key
        with scratch_scope(), self.store.as_one_version():
            self._follow_consulted_feeds()
            new_df = materialize(batch_df.distinct())
            if RECEIVED in self.store:
                seen_df = KeyLookup(new_df, key)(self.store[RECEIVED])
                new_df = materialize(new_df.join(seen_df, key, "left_anti"))
            if not new_df.isEmpty():
                with self.store.transaction(layouts=self._layouts) as tx:
                    if RECEIVED not in self.store:
                        tx.prepare(*self.reference_tables(self.feeds))
                        tx.note_sources(self.feeds.listing(self.consults))
                    tx.append(RECEIVED, new_df.select(key))
                    self.apply(tx, new_df)

    def finder(self, batch_df: DataFrame, *key: str) -> RowFinder:
        """Return a function that filters a table to the keys present in the batch."""
        if RECEIVED in self.store:
            return KeyLookup(batch_df, *key)
        return lambda df: semi_join(df, batch_df, key)

    def narrowed(self, name: str, batch_df: DataFrame, key: str) -> DataFrame:
        """Return a table pruned to the batch's keys, or the full table during the backfill."""
        df = self.store[name]
        return KeyLookup(batch_df, key)(df) if RECEIVED in self.store else df

    def _follow_consulted_feeds(self) -> None:
        """Append rows from new reference feed files to the tables derived from those feeds."""
        self.feeds.relist()
        self._initial |= self.opening_tables(self.feeds) | self.reference_tables(
            self.feeds
        )
        if new_feeds := self.feeds.since(self.store.source_files()):
            with self.store.transaction(layouts=self._layouts) as tx:
                for name, df in (
                    self.opening_tables(new_feeds) | self.reference_tables(new_feeds)
                ).items():
                    if name in self.store and df.inputFiles():
                        tx.append(name, self.unheld(name, df))
                tx.note_sources(self.feeds.listing(self.consults))


def find_requests_to_replay(
    stored_df: DataFrame, new_df: DataFrame, key: str
) -> DataFrame:
    """Return stored requests that a new request for the same key precedes and may invalidate.

    When requests arrive in order there are none, and the scan skips even a hot key's rows.
    """
    min_ids_df = new_df.groupBy(key).agg(F.min("request_id").alias("_first_new"))
    recent_df = stored_df.filter(
        F.col("request_id") >= new_df.agg(F.min("request_id")).first()[0]
    )
    return (
        skew_join(recent_df, min_ids_df, key)
        .filter("request_id >= _first_new")
        .select(stored_df.columns)
    )
