"""DataFrame helpers for operators that pass the caller's columns through."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize, scratch_scope

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Maximum number of IDs or line numbers to broadcast. Larger tables use a shuffle join.
MAX_BROADCAST_VALUES = 1_000_000

_SPARK_CONF = {
    # Otherwise shuffle files stay until garbage collection, and disk usage accumulates across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: both the JVM and Python hold each one, and neither releases that memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def sanitize_text(column: Column | str = "text") -> Column:
    """Make text safe for Python by replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_columns = {column.lower() for column in df.columns}
    while any(column.endswith(name) for column in existing_columns):
        name += "_"
    return name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join a lookup table on ``join_key`` and add columns derived from the matching row.

    ``lookup_df`` must have a unique column named ``key``. ``derive_columns`` receives its other
    columns as a struct, which is null for unmatched rows. The join handles skewed keys in ``df``.
    """
    key_col = unique_column_name(df, "key")
    match_col = unique_column_name(df, "found")
    values = F.struct(*(name for name in lookup_df.columns if name != "key"))
    entries = lookup_df.select(F.col("key").alias(key_col), values.alias(match_col))
    joined = skew_join(df.withColumn(key_col, join_key), entries, key_col, "left")
    return joined.withColumns(derive_columns(F.col(match_col))).drop(key_col, match_col)


def filter_by_doc_ids(
    docs: DataFrame, ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep documents whose ``doc_id`` is in ``ids``, or exclude them if ``how`` is "left_anti".

    Documents are shuffled only if there are too many IDs to broadcast.
    """
    id_col = unique_column_name(docs, "listed_id")
    ids = materialize(ids.select(F.col("doc_id").alias(id_col)))
    can_broadcast = ids.count() <= MAX_BROADCAST_VALUES
    return docs.join(
        F.broadcast(ids) if can_broadcast else ids,
        F.col("doc_id") == F.col(id_col),
        how,
    )


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a ``scratch_scope`` with Spark settings temporarily tuned for large text workloads."""
    original_conf = {name: spark.conf.get(name) for name in _SPARK_CONF}
    try:
        for name, value in _SPARK_CONF.items():
            spark.conf.set(name, value)
        with scratch_scope() as keep:
            yield keep
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
