"""Copies of the large feeds with storage layouts optimized for selective reads."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clinic.tables import APPOINTMENTS
from tallyhouse.library.tables import BOOKS, ISSUED_BOOKS
from tallyhouse.operators.joins import union_all
from tallyhouse.schema import Table
from tallyhouse.shop.tables import ORDERS, PRODUCTS
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.store import open_job_store

INDEXED_TABLES = (ORDERS, ISSUED_BOOKS, BOOKS, APPOINTMENTS, PRODUCTS)


def write_indexed_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write five feeds in their tables' layouts; return row counts and ID ranges per partition.

    ``Store.only`` can then read one status or genre from the ``indexed`` directory without
    scanning the others.
    """
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "indexed")
    with store.transaction(reset=True) as tx:
        for table in INDEXED_TABLES:
            # The feeds are unvalidated, so even a status column can contain arbitrary text.
            layout = replace(table.layout, free_text=True)
            tx.replace(table.feed.name, feeds.read(table.feed), layout)
    return union_all(
        _summarize_table(table, store[table.feed.name]) for table in INDEXED_TABLES
    )


def _summarize_table(table: Table, df: DataFrame) -> DataFrame:
    partition_columns = [table.layout.split_by] if table.layout.split_by else []
    metrics = {
        "row_count": F.count("*"),
        "min_id": F.min(table.key),
        "max_id": F.max(table.key),
    }
    stats_df = df.groupBy(partition_columns).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    partition_expr = f"CAST({table.layout.split_by or 'NULL'} AS string) AS split_value"
    return stats_df.selectExpr(
        f"'{table.feed.name}' AS table_name", partition_expr, *metrics
    )
