"""Jobs that run across the five databases."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clinic.database import ClinicDatabase
from tallyhouse.database import DELETE_LEDGER, Database
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.hr.database import HrDatabase
from tallyhouse.library.database import LibraryDatabase
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.catalog import SqlDefinition, drop_database_objects
from tallyhouse.plans.lineage import materialize
from tallyhouse.plans.parallel import SparkThreadPool
from tallyhouse.schema import Schema, Table
from tallyhouse.school.database import School
from tallyhouse.shop.database import Shop
from tallyhouse.sources.feeds import REQUESTS
from tallyhouse.sources.files import SharedPath

log = logging.getLogger(__name__)

DATABASES = {
    db_class.schema.name: db_class
    for db_class in (Shop, HrDatabase, ClinicDatabase, LibraryDatabase, School)
}
TABLES = [table for db_class in DATABASES.values() for table in db_class.schema.tables]
FEED_FOREIGN_KEYS = [
    fk for db_class in DATABASES.values() for fk in db_class.schema.feed_links
]

_MONITORED_VALUES_SQL = f"""
SELECT source, person_id, CAST(value AS {MONEY_TYPE}) AS value FROM (
    SELECT 'order_summary' AS source, customer_id AS person_id, coalesce(orders, 0) AS value
    FROM shop_db_customers LEFT JOIN (
        SELECT customer_id, count(*) AS orders
        FROM shop_order_summary JOIN shop_db_orders USING (order_id) GROUP BY customer_id
    ) USING (customer_id)
    UNION ALL
    SELECT 'customer_spend', customer_id, shop_customer_spend(customer_id) FROM shop_db_customers
    UNION ALL
    SELECT 'employee_details', employee_id, salary FROM hr_employee_details)
"""


def build_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = tuple(DATABASES),
    force: bool = False,
) -> DataFrame:
    """Build the given databases in parallel; return valid and rejected row counts per table.

    A database whose input fingerprint is unchanged is skipped unless ``force`` is set, so
    rerunning after an interruption builds only what is missing.
    """

    def build(database: Database) -> DataFrame:
        fingerprint = _compute_input_fingerprint(database)
        if force or database.label != fingerprint:
            database.build(label=fingerprint)
        else:
            log.info("%s is already built from these files", database.root)
        return _count_rows(database)

    return _map_databases(spark, data_dir, store_dir, names, build)


def delete_requested(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = tuple(DATABASES),
) -> DataFrame:
    """Apply new delete requests to the databases in order, enforcing all foreign keys.

    Deleting a customer can unblock a later request to delete a product. Returns the requests that
    matched a row, with their outcome ('deleted' or 'blocked') and the number of rows deleted.
    """

    def delete(database: Database) -> DataFrame:
        database.delete_requested()
        matched_df = database[DELETE_LEDGER.name].filter("outcome != 'not_found'")
        database_col = F.lit(database.schema.name).alias("database")
        return matched_df.select("request_id", database_col, "outcome", "rows_deleted")

    return _map_databases(spark, data_dir, store_dir, names, delete)


def apply_all_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = tuple(DATABASES),
) -> DataFrame:
    """Apply all new requests to the databases in one sequence; return each request's outcome.

    A database with no tables is first built from the feeds without applying any requests. Each
    database commits its inserts, updates and deletes as one version, so an interrupted run is
    safe to retry. ``database`` is null for a delete that matches no row in any database.
    """

    def apply(database: Database) -> DataFrame:
        if not database.tables:
            database.load_validated()
        database_col = F.when(F.col("outcome") != "not_found", database.schema.name)
        return database.apply_all_requests().withColumn("database", database_col)

    outcomes_df = _map_databases(spark, data_dir, store_dir, names, apply)
    # Each delete is sent to every database, but at most one contains the target row.
    matched_outcome = F.max(F.struct("database", "outcome", "took_effect")).alias(
        "found"
    )
    requests_df = outcomes_df.groupBy("request_id", "request_type").agg(matched_outcome)
    return requests_df.select("request_id", "request_type", "found.*")


def watch_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Place orders and raise salaries; return per-person SQL query results before and after.

    The views and the SQL function are defined once and are not refreshed between the two queries.
    """
    shop = Shop(spark, data_dir, store_dir)
    hr = HrDatabase(spark, data_dir, store_dir)
    for database in (shop, hr):
        database.offer_tables()
        database.offer_views()
    before_df = materialize(spark.sql(_MONITORED_VALUES_SQL)).withColumnRenamed(
        "value", "value_before"
    )
    with SparkThreadPool(spark) as pool:
        for future in [pool.submit(shop.place_orders), pool.submit(hr.raise_salaries)]:
            future.result()
    after_df = spark.sql(_MONITORED_VALUES_SQL).withColumnRenamed(
        "value", "value_after"
    )
    return before_df.join(after_df, ["source", "person_id"], "full")


def reindex_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = tuple(DATABASES),
) -> DataFrame:
    """Rewrite the databases' tables in their declared layouts; return each table's row counts."""

    def reindex(database: Database) -> DataFrame:
        database.reindex()
        return _count_rows(database)

    return _map_databases(spark, data_dir, store_dir, names, reindex)


def register_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = tuple(DATABASES),
    prefix: str = "tallyhouse_",
) -> DataFrame:
    """Register each database and its typed tables in the Spark catalog for other tools to read.

    Returns each table's row count, queried through the catalog.
    """

    def register(database: Database) -> DataFrame:
        namespace = f"{prefix}{database.schema.name}"
        database.register(namespace)
        qualified_names = [
            f"{namespace}.{table.name}" for table in database.schema.tables
        ]
        return union_all(
            spark.table(name).selectExpr(
                f"'{name}' AS table_name", "count(*) AS row_count"
            )
            for name in qualified_names
        )

    return _map_databases(spark, data_dir, store_dir, names, register)


def create_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = tuple(DATABASES),
    prefix: str = "tallyhouse_",
) -> DataFrame:
    """Drop and re-register each database's catalog objects; return a profile of every column.

    Data types, row counts and null counts are queried through the catalog. No files are deleted.
    """

    def create(database: Database) -> DataFrame:
        namespace = f"{prefix}{database.schema.name}"
        drop_database_objects(spark, namespace)
        database.register(namespace)
        return union_all(
            _profile_columns(database, namespace, table)
            for table in database.schema.tables
        )

    return _map_databases(spark, data_dir, store_dir, names, create)


def publish_all(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    names: Sequence[str] = tuple(DATABASES),
    prefix: str = "tallyhouse_",
) -> DataFrame:
    """Publish each database to the catalog; return the row counts of its views and functions.

    A database with no tables is loaded from the unvalidated feeds directly into its declared
    layouts. The counts run in a new session, calling each function for every person it applies to.
    """

    def publish(database: Database) -> DataFrame:
        namespace = f"{prefix}{database.schema.name}"
        if not database.tables:
            database.load_unvalidated()
        database.register(namespace)
        reader_session = spark.newSession()
        # Spark resolves table functions only by unqualified name, so set the current database.
        reader_session.catalog.setCurrentDatabase(namespace)
        queries = (
            _build_count_query(database.schema, definition)
            for definition in database.definitions
        )
        return spark.createDataFrame(
            union_all(map(reader_session.sql, queries)).toArrow()
        )

    return _map_databases(spark, data_dir, store_dir, names, publish)


def _map_databases(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    names: Sequence[str],
    func: Callable[[Database], DataFrame],
) -> DataFrame:
    databases = [DATABASES[name](spark, data_dir, store_dir) for name in names]
    with SparkThreadPool(spark) as pool:
        return union_all(pool.map(func, databases))


def _compute_input_fingerprint(database: Database) -> str:
    feeds = database.table_feeds + ([REQUESTS] if database.builds_on_requests else [])
    paths = map(database.feeds.path, feeds)
    return " ".join(
        f"{path}@{SharedPath(database.spark, path).fingerprint()}" for path in paths
    )


def _build_count_query(schema: Schema, definition: SqlDefinition) -> str:
    from_clause = name = definition.name
    if key := definition.key:
        person_table = next(table.name for table in schema.tables if table.key == key)
        amounts_subquery = f"(SELECT {name}({key}) AS amount FROM {person_table}) WHERE amount IS NOT NULL"
        from_clause = (
            amounts_subquery
            if definition.amount
            else f"{person_table} person, LATERAL {name}(person.{key})"
        )
    return f"""SELECT '{definition.name}' AS object_name,
        '{"routine" if key else "view"}' AS object_type, count(*) AS row_count FROM {from_clause}"""


def _profile_columns(database: Database, namespace: str, table: Table) -> DataFrame:
    df = database.spark.table(f"{namespace}.{table.name}").select(table.columns)
    profile_exprs = (
        f"struct('{name}' AS column_name, '{dtype}' AS data_type, count_if({name} IS NULL) AS nulls)"
        for name, dtype in df.dtypes
    )
    profile_df = df.selectExpr(
        "count(*) AS row_count", f"array({', '.join(profile_exprs)}) AS columns"
    )
    source_exprs = (
        f"'{database.schema.name}' AS database",
        f"'{table.name}' AS table_name",
    )
    return profile_df.selectExpr(*source_exprs, "inline(columns)", "row_count")


def _count_rows(database: Database) -> DataFrame:
    table_names = [table.name for table in database.schema.tables]
    table_name_col = F.explode(F.lit(table_names)).alias("table_name")
    tagged_dfs = [database.spark.range(1, numPartitions=1).select(table_name_col)]
    for name in table_names:
        tagged_dfs.append(
            database[name].selectExpr(f"'{name}' AS table_name", "true AS kept")
        )
        if f"refused_{name}" in database:
            rejected_df = database[f"refused_{name}"]
            tagged_dfs.append(
                rejected_df.selectExpr(f"'{name}' AS table_name", "false AS kept")
            )
    grouped = union_all(tagged_dfs).groupBy(
        F.lit(database.schema.name).alias("database"), "table_name"
    )
    return grouped.agg(
        F.expr("count_if(kept) AS kept_rows"),
        F.expr("count_if(NOT kept) AS refused_rows"),
    )
