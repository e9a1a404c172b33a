"""A versioned store of Parquet tables with atomic multi-table commits.

Every write goes to a new subdirectory. A numbered manifest, written last, lists the subdirectories
that make up each table, so a failed job exposes no partial writes and earlier versions stay
readable. Files are never overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.changes import conform_to_schema, upsert_by_key
from tallyhouse.operators.joins import skew_join, union_all
from tallyhouse.plans.lineage import shared_folder
from tallyhouse.plans.parallel import SparkThreadPool
from tallyhouse.schema import Layout
from tallyhouse.sources.files import ScratchFolder, SharedPath
from tallyhouse.sources.layout import read_partition, write_with_layout, write_patch
from tallyhouse.sources.parquet import create_empty_df, create_parquet_writer

log = logging.getLogger(__name__)

# At this many patches, a table's most recent patches are compacted into one to limit small files.
MAX_PATCHES = 30

# Metadata columns on patch rows: patch sequence number, upsert flag and tombstone flag.
_PATCH_COLUMNS = "_patch int, _replaces boolean, _gone boolean"


@dataclass(frozen=True)
class StoredTable:
    """Manifest entry for a table: a full snapshot in ``base``, then its patches, oldest first.

    ``key`` holds the merge key columns, and is set once a patch replaces earlier rows.
    """

    name: str
    ddl: str
    base: str
    layout: dict | None = None
    patches: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    last_patch: int = 0

    @property
    def folders(self) -> list[str]:
        return [self.base, *self.patches]

    @property
    def laid_out(self) -> Layout | None:
        return Layout(**self.layout) if self.layout else None


def create_run_folder(spark: SparkSession) -> str:
    """Create a temporary run directory on shared storage, removed when the application exits."""
    folder = ScratchFolder(spark, shared_folder(spark))
    folder.make_folder()
    folder.remove_at_exit()
    return folder.location


def open_job_store(
    spark: SparkSession,
    store_dir: str | None,
    name: str,
    initial: Mapping[str, DataFrame] | None = None,
) -> Store:
    """Open the store for a job that keeps its tables separate from the databases."""
    return Store(spark, store_dir and f"{store_dir}/{name}", initial)


class Store:
    """The tables in a directory, as of the latest or the given version.

    ``initial`` provides each table's rows until its first write. That write copies them, so a
    stored table depends on nothing outside the directory. Without a ``root`` the store is new,
    and a directory is created on shared storage at its first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None,
        initial: Mapping[str, DataFrame] | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self._root = root
        self._initial = initial or {}
        self._is_holding = False
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._manifest(self.version).read_text()) if self.version else {}
        )
        self.label: str | None = manifest.get("label")
        self.sources: str | None = manifest.get("sources")
        self.tables = {
            table["name"]: StoredTable(**table) for table in manifest.get("tables", [])
        }

    @cached_property
    def root(self) -> str:
        return self._root or create_run_folder(self.spark)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def __getitem__(self, name: str) -> DataFrame:
        df = self.rows_of(self.tables[name]) if name in self else self.initial(name)
        if df is None:
            raise KeyError(f"No table {name!r} in {self.root}")
        return df

    def initial(self, name: str) -> DataFrame | None:
        return self._initial.get(name)

    def source_files(self) -> dict[str, list[str]]:
        """Return the input files ingested as of this version, as recorded by ``note_sources``."""
        if self.sources is None:
            return {}
        return json.loads(SharedPath(self.spark, self.path(self.sources)).read_text())

    def only(self, name: str, value: str | None) -> DataFrame:
        """Read the partition with this value from a partitioned table, pruning the others."""
        table = self.tables[name]
        layout = table.laid_out
        base_df = read_partition(
            self.spark, self.path(table.base), table.ddl, layout, value
        )
        return self.rows_of(table, base_df).filter(
            F.col(layout.split_by).eqNullSafe(value)
        )

    @contextmanager
    def transaction(
        self,
        reset: bool = False,
        label: str | None = None,
        layouts: Mapping[str, Layout] | None = None,
    ) -> Iterator[Transaction]:
        """Collect writes and commit them as one version, unless the block or a write fails.

        With ``reset``, the new version contains only the tables written in the block. ``label``
        describes the contents and persists until the next reset. Tables that are written in full
        take their layout from ``layouts``.
        """
        with self.as_one_version(), SparkThreadPool(self.spark) as threads:
            transaction = Transaction(self, threads, reset, layouts or {})
            yield transaction
            self.tables, self.sources = transaction.finish(), transaction.sources
            self.label = label or (None if reset else self.label)

    @contextmanager
    def as_one_version(self) -> Iterator[None]:
        """Commit the block's transactions atomically. Each sees the writes of the earlier ones."""
        if self._is_holding:
            yield
            return
        next_manifest = self._manifest(self.version + 1)
        snapshot = self.tables, self.sources, self.label
        self._is_holding = True
        try:
            yield
            tables = [asdict(table) for table in self.tables.values()]
            manifest = {"label": self.label, "sources": self.sources, "tables": tables}
            next_manifest.create_text(json.dumps(manifest, indent=1))
        except BaseException:
            self.tables, self.sources, self.label = snapshot
            raise
        finally:
            self._is_holding = False
        self.version += 1
        self.published(
            [name for name, t in self.tables.items() if t != snapshot[0].get(name)]
        )

    def published(self, changed_tables: Sequence[str]) -> None:
        """Post-commit hook, called with the names of the tables that the new version changed."""
        log.info(
            "Published version %d of %s: %s",
            self.version,
            self.root,
            ", ".join(changed_tables),
        )

    def scan(self, ddl: str, *folders: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(*map(self.path, folders))

    def path(self, folder: str) -> str:
        return f"{self.root}/{folder}"

    def rows_of(
        self, table: StoredTable, base_df: DataFrame | None = None
    ) -> DataFrame:
        """Apply a table's patches to its base snapshot, or to the given subset (merge-on-read)."""
        if base_df is None:
            base_df = self.scan(table.ddl, table.base)
        if table.layout:
            base_df = base_df.select(create_empty_df(self.spark, table.ddl).columns)
        if not table.patches:
            return base_df
        patches_df = self.scan(f"{table.ddl}, {_PATCH_COLUMNS}", *table.patches)
        df = union_all([base_df.withColumn("_patch", F.lit(0)), patches_df])
        if table.key:
            upserts_by_key = patches_df.filter("_replaces").groupBy(table.key)
            latest_patch_df = upserts_by_key.agg(F.max("_patch").alias("_newest"))
            df = skew_join(df, latest_patch_df, table.key, "left", shares_filters=True)
            df = df.filter("_gone IS NULL AND _patch >= coalesce(_newest, 0)")
        return df.select(base_df.columns)

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:08d}.json")

    def _latest_version(self) -> int:
        names = (
            SharedPath(self.spark, self.path("_versions")).names() if self._root else []
        )
        return max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )


class Transaction:
    """A set of writes that run concurrently and are committed atomically.

    ``transaction[name]`` waits for that table's pending writes and returns it as it will be
    committed. Reading a result back this way also truncates its lineage.
    """

    def __init__(
        self,
        store: Store,
        threads: SparkThreadPool,
        reset: bool,
        layouts: Mapping[str, Layout],
    ):
        self._store = store
        self._threads = threads
        self._reset = reset
        self.layouts = layouts
        self.sources = None if reset else store.sources
        self._tables = {} if reset else dict(store.tables)
        self._writes: list[tuple[str, Future]] = []

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        df = self._current(name)
        if df is None:
            raise KeyError(f"No table {name!r} has been written")
        return df

    def replace(self, name: str, rows: DataFrame, layout: Layout | None = None) -> None:
        """Overwrite the table with the given rows."""
        if layout := layout or self.layouts.get(name):
            folder = self._start(
                name, lambda path: write_with_layout(rows, path, layout)
            )
        else:
            folder = self._start(name, create_parquet_writer(rows).save)
        self._tables[name] = StoredTable(
            name, _to_ddl(rows), folder, layout and asdict(layout)
        )

    def narrow(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Restrict a newly written table's schema to ``columns``; return it with all columns."""
        df = self[name]
        self._tables[name] = replace(
            self._tables[name], ddl=_to_ddl(df.select(*columns))
        )
        return df

    def note_sources(self, files: Mapping[str, Sequence[str]]) -> None:
        """Record the input files ingested as of the new version."""
        self.sources = f"_sources/{uuid4().hex}.json"
        SharedPath(self._store.spark, self._store.path(self.sources)).create_text(
            json.dumps(files)
        )

    def split(
        self,
        name: str,
        rows: DataFrame,
        columns: Sequence[str],
        matched_name: str,
        where: Column,
    ) -> None:
        """Overwrite two tables in one pass, splitting the rows on the ``where`` condition.

        Matching rows go to ``matched_name``. The rest go to ``name``, with only the given columns.
        """
        flagged_df = rows.withColumn("aside", where.eqNullSafe(True))

        def write_partitions(path: str) -> None:
            create_parquet_writer(flagged_df).partitionBy("aside").save(path)
            for partition in ("aside=false", "aside=true"):
                SharedPath(self._store.spark, f"{path}/{partition}").make_folder()

        folder = self._start(name, write_partitions)
        self._tables[name] = StoredTable(
            name, _to_ddl(rows.select(*columns)), f"{folder}/aside=false"
        )
        self._tables[matched_name] = StoredTable(
            matched_name, _to_ddl(rows), f"{folder}/aside=true"
        )

    def prepare(self, *names: str) -> None:
        """Start writing the tables' initial rows now, rather than on their first ``append``."""
        for name in names:
            if name not in self and (initial_df := self._current(name)) is not None:
                self.replace(name, initial_df)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append the rows. If the table is already stored, only the new rows are written."""
        self.prepare(name)
        if name not in self:
            self.replace(name, rows)
            return
        if self._is_overgrown(self._tables[name]):
            self.compact(name)
        self._patch(name, self._conformed(name, rows))

    def appended(self, name: str) -> DataFrame:
        """Read back the rows written by the last ``append`` to a table."""
        table = self._tables[name]
        self._wait_for(table.folders[-1:])
        return self._store.scan(table.ddl, table.folders[-1])

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        touched: DataFrame | None = None,
    ) -> None:
        """Upsert the rows and delete any other ``touched`` keys, as ``upsert_by_key`` does.

        The first change to a table writes it in full; later ones write only the changed rows.
        """
        key, table = list(key), self._tables.get(name)
        if table is None or table.key not in ([], key) or self._is_overgrown(table):
            current_df = self._current(name)
            merged_df = (
                rows
                if current_df is None
                else upsert_by_key(current_df, rows, key, touched)
            )
            self._rewrite(name, merged_df)
            return
        patch_df = self._conformed(name, rows)
        if touched is not None:
            patch_df = union_all(
                [patch_df, touched.select(*key, F.lit(True).alias("_gone"))]
            )
        self._tables[name] = replace(table, key=key)
        self._patch(name, patch_df.withColumn("_replaces", F.lit(True)))

    def adjust(
        self,
        name: str,
        key: str,
        update_fn: Callable[..., DataFrame],
        deltas_df: DataFrame,
    ) -> None:
        """Update rows with ``update_fn(table, deltas_df, whole)``, which acts like ``apply_deltas``.

        Equivalent to a ``merge``, but a table that must be written in full needs only one join.
        """
        if name in self:
            self.merge(name, update_fn(self[name], deltas_df, whole=False), [key])
        else:
            self.replace(name, update_fn(self[name], deltas_df, whole=True))

    def compact(self, name: str) -> None:
        """Compact a table into a single directory that any Parquet reader can open."""
        table = self._tables.get(name)
        if table is None or table.patches:
            self._rewrite(name, self[name])

    def finish(self) -> dict[str, StoredTable]:
        for _, future in self._writes:
            future.result()
        return self._tables

    def _current(self, name: str) -> DataFrame | None:
        table = self._tables.get(name)
        if table is None:
            return None if self._reset else self._store.initial(name)
        self._wait_for(table.folders)
        return self._store.rows_of(table)

    def _rewrite(self, name: str, rows: DataFrame) -> None:
        table = self._tables.get(name)
        self.replace(name, rows, table and table.laid_out)

    def _is_overgrown(self, table: StoredTable) -> bool:
        """Return whether a keyed table's patches exceed its base in size, calling for a rewrite.

        This makes full rewrites rare enough to keep the amortized cost per change constant.
        """
        if not table.key:
            return False
        base_size, *patch_sizes = self._sizes(table.folders)
        return sum(patch_sizes) > base_size

    def _patch(self, name: str, rows: DataFrame) -> None:
        if len(self._tables[name].patches) >= MAX_PATCHES:
            self._fold_patches(self._tables[name])
        table = self._tables[name]
        patch_id = max(table.last_patch, len(table.patches)) + 1
        self._add_patch(
            replace(table, last_patch=patch_id),
            rows.withColumn("_patch", F.lit(patch_id)),
        )

    def _fold_patches(self, table: StoredTable) -> None:
        """Compact the most recent patches, stopping at one more than twice their combined size."""
        sizes = self._sizes(table.patches)
        start = len(sizes) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        df = self._store.scan(f"{table.ddl}, {_PATCH_COLUMNS}", *table.patches[start:])
        self._add_patch(
            replace(table, patches=table.patches[:start]), df.hint("rebalance")
        )

    def _add_patch(self, table: StoredTable, rows: DataFrame) -> None:
        folder = self._start(
            table.name, lambda path: write_patch(rows, path, table.laid_out)
        )
        self._tables[table.name] = replace(table, patches=[*table.patches, folder])

    def _sizes(self, folders: Sequence[str]) -> list[int]:
        self._wait_for(folders)
        return [
            SharedPath(self._store.spark, self._store.path(f)).size() for f in folders
        ]

    def _conformed(self, name: str, rows: DataFrame) -> DataFrame:
        return conform_to_schema(
            rows, create_empty_df(self._store.spark, self._tables[name].ddl)
        )

    def _start(self, name: str, write_fn: Callable[[str], None]) -> str:
        folder = f"{name}/v{self._store.version + 1}-{uuid4().hex[:12]}"
        self._writes.append(
            (folder, self._threads.submit(write_fn, self._store.path(folder)))
        )
        return folder

    def _wait_for(self, folders: Sequence[str]) -> None:
        for output_folder, future in self._writes:
            if any(folder.startswith(output_folder) for folder in folders):
                future.result()


def _to_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in rows.dtypes)
