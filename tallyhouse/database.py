"""Base class for a database of declared tables, loaded from feeds and modified in batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from functools import wraps
from typing import ClassVar
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_or_now
from tallyhouse.ledger import RequestLedger
from tallyhouse.loader import TableLoader
from tallyhouse.operators import deletion, validation
from tallyhouse.operators.changes import highest, with_defaults
from tallyhouse.operators.joins import flag_parent_exists, union_all
from tallyhouse.operators.timeline import Timeline
from tallyhouse.operators.validation import accepted, reject_where, refused
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans import catalog
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.plans.parallel import SparkThreadPool
from tallyhouse.schema import Feed, Layout, Schema, TableProvider
from tallyhouse.sources.feeds import (
    DELETE_REQUESTS,
    REQUESTS,
    Feeds,
    normalize_requests,
    with_argument_columns,
)
from tallyhouse.sources.layout import get_partition_column
from tallyhouse.sources.parquet import create_empty_df
from tallyhouse.sources.store import Store, Transaction

DELETE_LEDGER = RequestLedger(
    "delete_requests", tuple(DELETE_REQUESTS.values()), successes=("deleted",)
)


def change(method: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a write method so that it ingests new feed files before it runs."""

    @wraps(method)
    def wrapper(database: "Database", *args, **kwargs) -> DataFrame:
        database.take_arrivals()
        return method(database, *args, **kwargs)

    return wrapper


class Database(Store, ABC):
    """The tables of one schema, stored under ``store_dir`` in a directory named after the schema.

    ``database[name]`` returns the stored table. A table that has not been stored yet falls back to
    the unvalidated rows in ``data_dir``, or is empty if there is no ``data_dir``. Every job and
    report can therefore run on the raw feeds as well as on a built database. Each version is still
    a snapshot: the first write records the list of feed files, and files that arrive later are
    ingested only by ``take_arrivals``.

    Subclasses add the business rules: ``check`` and ``check_update`` reject invalid rows, while
    ``after_insert`` and ``after_update`` maintain derived values such as stock and totals. They
    also add one method per request type, which takes a batch in the format described in
    ``pending`` and returns the outcomes of its new requests.
    """

    schema: ClassVar[Schema]
    ledgers: ClassVar[tuple[RequestLedger, ...]]
    definitions: ClassVar[tuple[catalog.SqlDefinition, ...]]
    builds_on_requests: ClassVar[bool] = False

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        store_dir: str | None = None,
        version: int | None = None,
    ):
        super().__init__(
            spark, store_dir and f"{store_dir}/{self.schema.name}", version=version
        )
        self.feeds = Feeds(spark, data_dir, self.source_files()) if data_dir else None
        # Session config key that identifies which database backs this schema's SQL views.
        self._views_setting = f"spark.tallyhouse.views.{self.schema.name}"
        self._identity = str(store_dir or uuid4()).rstrip("/")

    @property
    def table_feeds(self) -> list[Feed]:
        return list(
            dict.fromkeys(table.feed for table in self.schema.tables if table.feed)
        )

    @contextmanager
    def transaction(self, *args, **kwargs) -> Iterator[Transaction]:
        with super().transaction(*args, **kwargs) as tx:
            yield tx
            if self.feeds and tx.sources is None:
                tx.note_sources(self.feeds.listing(self.table_feeds))

    def published(self, changed: Sequence[str]) -> None:
        super().published(changed)
        if self.spark.conf.get(self._views_setting, None) == self._identity:
            self.offer_tables()
            self.offer_views()

    def initial(self, name: str) -> DataFrame | None:
        if name not in self.schema:
            return None
        if self.feeds:
            return self.submitted(name)
        return create_empty_df(self.spark, self.schema[name].ddl)

    def submitted(self, name: str) -> DataFrame:
        """Read a table from the raw feeds and compute its derived columns."""
        return self.feeds.rows_for(self.schema[name])

    def with_copies(self, name: str) -> DataFrame:
        """Return a table for duplicate-insensitive work, skipping a raw feed's deduplication shuffle."""
        if self._has_copies(name):
            return self.feeds.rows_for(self.schema[name], copies=True)
        return self[name]

    def narrow(self, name: str, *columns: str) -> DataFrame:
        """Select a table's key and the given columns, so deduplication reads only those columns."""
        df = self.with_copies(name).select(self.schema[name].key, *columns)
        return df.distinct() if self._has_copies(name) else df

    def pending(
        self,
        ledger: RequestLedger,
        requests: DataFrame | None = None,
        request_type: str | None = None,
    ) -> DataFrame:
        """Return the unprocessed requests from ``requests``, or from the feed if it is omitted.

        Supplied requests need a ``request_id``, which defines their order, and the argument columns
        of their type. The type is ``request_type`` if given, otherwise the ledger's only type, and
        otherwise the value of the ``request_type`` column.
        """
        request_types = [request_type] if request_type else ledger.request_types
        if requests is not None:
            batch = normalize_requests(requests, *request_types)
        elif self.feeds:
            batch = self._latest_feeds().requests(*request_types)
        else:
            raise ValueError("A database without feeds has to be given its requests")
        return self._unrecorded(
            ledger, with_argument_columns(batch, *ledger.request_types)
        )

    def last_id(self, name: str) -> Column:
        """Return the highest id ever assigned in a table; ids of deleted rows are not reused."""
        return highest(self.schema[name].key, *self.used_ids(name))

    def used_ids(self, name: str) -> list[DataFrame]:
        """Return the DataFrames that contain a table's used ids: stored, deleted and raw feed rows."""
        table = self.schema[name]
        id_dfs = [
            self[table_name]
            for table_name in (name, f"deleted_{name}")
            if table_name in self
        ]
        if self.feeds and table.feed:
            return [*id_dfs, self.feeds.rows_for(table, copies=True)]
        return id_dfs or [self[name]]

    def build(self, label: str | None = None) -> None:
        """Rebuild the database from the valid feed rows and publish its reports and views.

        Rejected rows are written to ``refused_<table>`` and reports to ``report_<name>``. The commit
        is atomic, so an interrupted build can safely be rerun.
        """
        self.feeds = self._latest_feeds()
        with scratch_scope(), self.transaction(
            True, label, self._layouts(validated=True)
        ) as tx:
            self._load(tx)
            for name, report in self.reports(tx):
                tx.replace(f"report_{name}", report)
            self.spark.conf.set(self._views_setting, self._identity)

    def load_validated(self) -> None:
        """Overwrite the database with validated tables, without applying requests or building reports."""
        self.feeds = Feeds(self.spark, self.feeds.data_dir, only={REQUESTS.name: []})
        with scratch_scope(), self.transaction(
            True, layouts=self._layouts(validated=True)
        ) as tx:
            self._load(tx)

    def load_unvalidated(self) -> None:
        """Overwrite the database with the raw feed rows, writing each table in its declared layout."""
        self.feeds = self._latest_feeds()
        with self.transaction(reset=True, layouts=self._layouts(validated=False)) as tx:
            for table in self.schema.tables:
                tx.replace(table.name, self.submitted(table.name))

    def take_arrivals(self) -> None:
        """Incrementally ingest the feed files that arrived since the last write.

        Rows get the same validation and side effects, such as stock updates, as in ``insert``.
        Rejected rows are written to ``refused_new_<table>``: for example, a row whose id has been
        assigned in the meantime, along with the rows that reference that id.
        """
        if self.feeds is None or self._is_holding:
            return
        latest_feeds = self._latest_feeds()
        if new_feeds := latest_feeds.since(self.source_files()):
            with scratch_scope(), self.transaction() as tx:
                names = [
                    table.name
                    for table in self.schema.tables
                    if table.feed and new_feeds.files(table.feed)
                ]
                self.after_arrivals(
                    tx,
                    new_feeds,
                    {name: self._take_rows(tx, name, new_feeds) for name in names},
                )
                tx.note_sources(latest_feeds.listing(self.table_feeds))
        self.feeds = latest_feeds

    def sql_name(self, name: str) -> str:
        return f"{self.schema.name}_db_{name}"

    def offer(self, name: str, rows: DataFrame) -> DataFrame:
        """Register a temp view and its SQL function, if any. Both are refreshed after every write."""
        self.spark.conf.set(self._views_setting, self._identity)
        rows.createOrReplaceTempView(name)
        for definition in self.definitions:
            if definition.name == name and definition.key:
                self.spark.sql(definition.function("TEMPORARY FUNCTION", name, name))
        return rows

    def offer_tables(self) -> None:
        """Register each table as a temp view under its ``sql_name``."""
        for table in self.schema.tables:
            self.offer(self.sql_name(table.name), self[table.name])

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the tables (by unprefixed name), views and functions."""
        self.offer_tables()
        self.offer_views()
        names = [table.name for table in self.schema.tables]
        aliases = ", ".join(
            f"{name} AS (TABLE {self.sql_name(name)})" for name in names
        )
        return self.spark.sql(
            f"WITH {aliases} (\n{query.rstrip().removesuffix(';')}\n)"
        )

    def register(self, namespace: str) -> None:
        """Register the current snapshot of each table in a Spark catalog database.

        The views and functions are created in the same namespace. With a shared catalog, any session
        or tool can then query them without this library.
        """
        with self.transaction() as tx:
            for table in self.schema.tables:
                tx.compact(table.name)
        # Dropping a catalog database deletes its directory, so it must not be the store's directory.
        catalog.create_database(self.spark, namespace, self.path("_catalog"))
        for table in self.schema.tables:
            stored_table = self.tables[table.name]
            partition_col = stored_table.laid_out and get_partition_column(
                stored_table.laid_out
            )
            catalog.register_external_table(
                self.spark,
                namespace,
                table,
                self.path(stored_table.base),
                partition_col,
            )
        for definition in self.definitions:
            definition.declare(self.spark, namespace)

    def reindex(self) -> None:
        """Rewrite each table that declares a layout in that layout, compacting its patches."""
        is_built = any(f"refused_{table.name}" in self for table in self.schema.tables)
        with self.transaction(
            layouts=self._layouts(is_built or self.feeds is None)
        ) as tx:
            for name in tx.layouts:
                tx.replace(name, self[name])

    @change
    def insert(
        self,
        name: str,
        rows: DataFrame,
        order: str = "seq",
        now: datetime | None = None,
        strict: bool = False,
    ) -> DataFrame:
        """Validate and insert a batch; return all its rows, with a ``reason`` on the rejected ones.

        Omitted columns get their defaults. If the key is omitted, ids are generated in the order of
        the unique numeric column named by ``order``; a rejected row leaves a gap in the sequence. If
        several rows supply the same id, the first one gets it. With ``strict``, any rejection raises
        ``BatchRejectedError`` and nothing is written.
        """
        table = self.schema[name]
        if table.key in rows.columns:
            rows = validation.check_types(rows, table.fields)
            provided_fields = [
                field for field in table.fields if field.name in rows.columns
            ]
            rows = validation.check_primary_key(
                rows, table.key, self[name], order, provided_fields
            )
        else:
            rows = with_sequential_ids(rows, order, table.key, after=self.last_id(name))
            rows = validation.check_types(rows, table.fields)
        rows = with_defaults(rows, table, timestamp_or_now(now)).select(
            *table.columns, "reason"
        )
        checked_df = self._settled(
            name, self.check(name, rows, self, self[name]), strict
        )
        with scratch_scope(), self.transaction() as tx:
            tx.append(name, accepted(checked_df))
            self.after_insert(tx, name, accepted(checked_df), timestamp_or_now(now))
        return checked_df

    @change
    def update(
        self,
        name: str,
        where: Column,
        values: Mapping[str, Column],
        strict: bool = False,
    ) -> DataFrame:
        """Update the rows that match ``where``, subject to the table's constraints.

        Returns the proposed rows, with their previous values in the ``old`` struct and a ``reason``
        on the rejected ones. A row cannot take a unique key value that another row currently holds,
        even if that row is updated in the same batch.
        """
        table = self.schema[name]
        if table.key in values:
            raise ValueError(f"The key of {name} cannot be updated")
        rows = (
            self[name]
            .filter(where)
            .withColumns({**values, "old": F.struct(*table.columns)})
        )
        rows = validation.validate_update(rows, table, list(values), self)
        checked_df = self._settled(name, self.check_update(name, rows), strict)
        with scratch_scope(), self.transaction() as tx:
            tx.merge(name, accepted(checked_df), [table.key])
            self.after_update(tx, name, accepted(checked_df))
        return checked_df

    @change
    def delete(self, name: str, where: Column, strict: bool = False) -> DataFrame:
        """Delete the rows that match ``where``; return them, with a ``reason`` on the blocked ones.

        Each foreign key's delete action (cascade, set null or restrict) applies to referencing rows.
        The ids of all deleted rows are appended to ``deleted_<table>``. Stock and totals are not
        adjusted.
        """
        rows = self[name].filter(where)
        key = self.schema[name].key
        to_delete = deletion.resolve_cascade_deletes(
            self.schema, self, {name: rows.selectExpr(key, "0L AS turn")}
        )
        rows = reject_where(
            flag_parent_exists(rows, key, to_delete[name], "_goes"),
            "NOT _goes",
            "still in use",
        )
        checked_df = self._settled(name, rows.drop("_goes"), strict)
        with scratch_scope(), self.transaction() as tx:
            deletion.write_deletes(tx, self.schema, self, to_delete)
        return checked_df

    @change
    def delete_requested(self, requests: DataFrame | None = None) -> DataFrame:
        """Apply delete requests for people, books, products and lookup entries in request id order.

        The ``outcome`` is 'deleted', 'blocked' if other rows still depend on the row, or 'not_found'
        if the row is not in this database at that point. ``rows_deleted`` includes cascaded deletes.
        """
        with scratch_scope(), self.transaction() as tx:
            requests = materialize(self.pending(DELETE_LEDGER, requests))
            targets = deletion.find_delete_targets(self.schema, self, requests)
            to_delete = deletion.resolve_cascade_deletes(self.schema, self, targets)
            deletion.write_deletes(tx, self.schema, self, to_delete)
            results_df = deletion.compute_delete_outcomes(
                targets, to_delete
            ).withColumnRenamed("turn", "request_id")
            outcomes_df = requests.join(results_df, "request_id", "left")
            DELETE_LEDGER.record(
                tx, outcomes_df.fillna({"outcome": "not_found", "rows_deleted": 0})
            )
            return tx.appended(DELETE_LEDGER.name)

    @change
    def apply_all_requests(self) -> DataFrame:
        """Atomically apply all new requests in the feed, as if run sequentially in request id order.

        Returns the ``RequestLedger.summary`` of all requests so far. A request ordered after a row's
        delete, or before its insert, is treated as referencing an unknown row.
        """
        with scratch_scope(), self.as_one_version():
            timeline = Timeline(self.schema, self, self.asked(DELETE_LEDGER))
            self.apply_between_deletes(timeline)
            self.delete_requested(timeline.deletes)
        return union_all(
            ledger.summary(self[ledger.name])
            for ledger in (*self.ledgers, DELETE_LEDGER)
        )

    def asked(self, ledger: RequestLedger) -> DataFrame:
        """Return a ledger's unprocessed requests from the most recently listed feed files."""
        requests = with_argument_columns(
            self.feeds.requests(*ledger.request_types), *ledger.request_types
        )
        return self._unrecorded(ledger, requests)

    @abstractmethod
    def apply_between_deletes(self, timeline: Timeline) -> None:
        """Apply each new non-delete request to the rows that exist at its position in the timeline."""

    @abstractmethod
    def load_tables(self, loader: TableLoader, tx: Transaction) -> None:
        """Write every table of a build, parents before children."""

    @abstractmethod
    def reports(self, tables: TableProvider) -> Iterator[tuple[str, DataFrame]]:
        """Yield a (name, DataFrame) pair for each report that a build publishes."""

    @abstractmethod
    def offer_views(self) -> None:
        """Register the database's SQL views and functions in the session."""

    def check(
        self,
        name: str,
        rows: DataFrame,
        tables: TableProvider,
        existing: DataFrame | None = None,
    ) -> DataFrame:
        """Validate new rows of a table, setting ``reason`` on the rejected ones."""
        return validation.validate(rows, self.schema[name], tables, existing)

    def check_update(self, name: str, rows: DataFrame) -> DataFrame:
        """Validate updated rows against rules that compare them with their ``old`` values."""
        return rows

    def after_insert(
        self, tx: Transaction, name: str, rows: DataFrame, now: Column
    ) -> None:
        """Hook for writing the side effects of inserting these rows."""

    def after_update(self, tx: Transaction, name: str, rows: DataFrame) -> None:
        """Hook for writing the side effects of updating these rows from their ``old`` values."""

    def after_arrivals(
        self, tx: Transaction, new_feeds: Feeds, ingested: Mapping[str, DataFrame]
    ) -> None:
        """Hook for populating tables that have no feed after new files have been ingested."""

    def _load(self, tx: Transaction) -> None:
        with SparkThreadPool(self.spark) as pool:
            loader = TableLoader(self, tx, pool)
            self.load_tables(loader, tx)
            loader.wait()

    def _take_rows(self, tx: Transaction, name: str, new_feeds: Feeds) -> DataFrame:
        table = self.schema[name]
        rows = with_defaults(
            new_feeds.rows_for(table), table, timestamp_or_now()
        ).select(table.columns)
        rows = validation.check_primary_key(rows, table.key, self._taken_ids(name))
        for fk in self.schema.links:
            if fk.child == name and (rejects_table := f"refused_new_{fk.parent}") in tx:
                duplicates_df = tx[rejects_table].filter(
                    F.col("reason") == f"{fk.parent_key}: duplicate"
                )
                duplicate_ids = duplicates_df.select(fk.parent_key).distinct()
                rows = flag_parent_exists(
                    rows, fk.column, duplicate_ids, "_lost", fk.parent_key
                )
                rows = reject_where(rows, "_lost", f"{fk.column}: refused").drop(
                    "_lost"
                )
        checked_df = materialize(self.check(name, rows, tx, tx[name]))
        tx.append(f"refused_new_{name}", refused(checked_df))
        tx.append(name, accepted(checked_df))
        self.after_insert(tx, name, accepted(checked_df), timestamp_or_now())
        return accepted(checked_df)

    def _taken_ids(self, name: str) -> DataFrame:
        deleted_dfs = [self[f"deleted_{name}"]] if f"deleted_{name}" in self else []
        return union_all([self[name].select(self.schema[name].key), *deleted_dfs])

    def _latest_feeds(self) -> Feeds:
        return Feeds(self.spark, self.feeds.data_dir)

    def _layouts(self, validated: bool) -> dict[str, Layout]:
        """Return the declared layouts. Only validated statuses are safe as partition directory names."""
        declared_layouts = {
            table.name: table.layout for table in self.schema.tables if table.layout
        }
        free_text_layouts = {
            name: replace(layout, free_text=True)
            for name, layout in declared_layouts.items()
        }
        return declared_layouts if validated else free_text_layouts

    def _unrecorded(self, ledger: RequestLedger, requests: DataFrame) -> DataFrame:
        if ledger.name not in self:
            return requests
        return requests.join(self[ledger.name], "request_id", "left_anti")

    def _has_copies(self, name: str) -> bool:
        feed = self.schema[name].feed
        return bool(self.feeds and feed and feed.resent) and name not in self

    def _settled(self, name: str, checked_df: DataFrame, strict: bool) -> DataFrame:
        checked_df = materialize(checked_df)
        if strict:
            validation.require_no_violations(
                refused(checked_df), f"A row of {name} was refused"
            )
        return checked_df
