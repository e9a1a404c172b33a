"""File layouts that use partition pruning and data skipping in place of indexes."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallyhouse.schema import Layout
from tallyhouse.sources.parquet import create_parquet_writer

_PARTITION_COLUMN = "folder"

# Readers skip data using page-level statistics, so a point lookup reads about this many rows.
_MAX_ROWS_PER_PAGE = 1000


def _encode_partition_value(value: Column) -> Column:
    """Encode an arbitrary string as a short, path-safe partition value.

    Spark's default partition paths convert empty strings to null, fail on long strings and collide
    on case-insensitive file systems. The original value therefore stays in the data files, and the
    directory name uses a sanitized prefix and a hash.
    """
    prefix = F.regexp_replace(F.left(value, F.lit(24)), "[^A-Za-z0-9]", "_")
    return F.coalesce(
        F.concat(prefix, F.lit("-"), F.hex(F.xxhash64(value))), F.lit("none")
    )


def get_partition_column(layout: Layout) -> str | None:
    """Return the layout's partition column, or None if it is unpartitioned."""
    return (
        _PARTITION_COLUMN if layout.split_by and layout.free_text else layout.split_by
    )


def write_with_layout(df: DataFrame, path: str, layout: Layout) -> None:
    """Write ``df`` to a new directory using the given layout.

    The table's key is the last range-partitioning column, so even heavily skewed values are spread
    across many tasks. A layout with only a Bloom filter needs no sort and therefore no shuffle.
    """
    partition_cols = [get_partition_column(layout)] if layout.split_by else []
    if _PARTITION_COLUMN in partition_cols:
        df = df.withColumn(
            _PARTITION_COLUMN, _encode_partition_value(F.col(layout.split_by))
        )
    if partition_cols or layout.order_by:
        sort_cols = list(
            dict.fromkeys([*partition_cols, *layout.order_by, df.columns[0]])
        )
        df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    writer = _create_paged_writer(df, layout).partitionBy(*partition_cols)
    if layout.bloom_filter:
        writer = writer.option(
            f"parquet.bloom.filter.enabled#{layout.bloom_filter}", True
        )
        writer = writer.option("parquet.bloom.filter.adaptive.enabled", True)
    writer.save(path)


def write_patch(df: DataFrame, path: str, layout: Layout | None) -> None:
    """Write a small set of table rows without a shuffle, sorting each file in the layout's order."""
    if layout and layout.order_by:
        df = df.sortWithinPartitions(*layout.order_by)
    _create_paged_writer(df, layout).save(path)


def _create_paged_writer(df: DataFrame, layout: Layout | None) -> DataFrameWriter:
    writer = create_parquet_writer(df)
    is_sorted = layout and layout.order_by
    return (
        writer.option("parquet.page.row.count.limit", _MAX_ROWS_PER_PAGE)
        if is_sorted
        else writer
    )


def read_partition(
    spark: SparkSession, path: str, ddl: str, layout: Layout, value: str | None
) -> DataFrame:
    """Read the rows whose ``split_by`` column equals ``value``, pruning all other partitions."""
    target_value = F.lit(value).cast("string")
    predicate = F.col(layout.split_by).eqNullSafe(target_value)
    if not layout.free_text:
        return spark.read.schema(ddl).parquet(path).filter(predicate)
    df = spark.read.schema(f"{ddl}, {_PARTITION_COLUMN} string").parquet(path)
    return df.filter(
        (F.col(_PARTITION_COLUMN) == _encode_partition_value(target_value)) & predicate
    ).drop(_PARTITION_COLUMN)
