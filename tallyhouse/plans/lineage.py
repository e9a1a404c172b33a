"""Truncate lineage via shared storage, so executor loss causes task retries, not job failure."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import ScratchFolder, SharedPath
from tallyhouse.sources.parquet import create_parquet_writer

_scope: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This library's folder under ``spark.checkpoint.dir``, or else under the warehouse.

    A warehouse on the local disk serves only a session that runs on one machine.
    """
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        base_dir = SharedPath(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        ).qualified()
        if base_dir.startswith("file:") and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
    return f"{base_dir.rstrip('/')}/tallyhouse"


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write the rows to a scratch Parquet table and return a DataFrame that reads from it.

    Unlike ``checkpoint()``, Parquet gives downstream steps column pruning and accurate size
    statistics for join planning. The table is deleted when the enclosing ``scratch_scope`` exits,
    or at application exit if there is none. ``split_by`` partitions the table by that column, so
    each value can be read separately.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark))
    create_parquet_writer(rows).save(folder.location, partitionBy=split_by)
    folder.remove_at_exit()
    if (scratch_folders := _scope.get()) is not None:
        scratch_folders.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.location)


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[None]:
    """Persist the rows to executor disks so that all plans within the context reuse one copy.

    Lineage is preserved, so partitions on a lost executor are recomputed. A DataFrame that the
    caller has already cached is left unchanged.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield
        return
    try:
        # Fill the cache eagerly, or concurrent writes would each compute the uncached partitions.
        rows.persist(StorageLevel.DISK_ONLY).count()
        yield
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created within the context on exit.

    Yields a variant of ``materialize`` for results that must outlive this scope.
    """
    scratch_folders: list[ScratchFolder] = []
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    token = _scope.set(scratch_folders)
    try:
        yield materialize_in_outer_scope
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.remove()
