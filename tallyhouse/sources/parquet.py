"""Parquet encoding settings, I/O helpers and empty DataFrames for tables not yet written."""

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# These tables are mostly high-cardinality ids. A small dictionary page triggers an early fallback
# to Parquet v2 delta encoding, which halves file sizes and speeds up writes.
_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 64 * 1024,
}

# Narrow tables of mostly sorted ids would compress so well that Spark, which estimates from on-disk
# size, might broadcast tens of millions of rows. Such tables keep the default encoding.
_MIN_COLUMNS = 4


def create_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that fails if the output path already exists."""
    writer = df.write.format("parquet")
    return (
        writer.options(**_ENCODING_OPTIONS)
        if len(df.columns) >= _MIN_COLUMNS
        else writer
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) LIMIT 0")


def read_files(spark: SparkSession, ddl: str, files: Sequence[str]) -> DataFrame:
    """Read exactly the given files, specified as URIs in ``DataFrame.inputFiles`` format."""
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file)) for file in files]
    return (
        spark.read.schema(ddl).parquet(*escaped_paths)
        if files
        else create_empty_df(spark, ddl)
    )
