"""Expose results to SQL users as views, functions and tables, in a session or in the catalog."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallyhouse.schema import Table
from tallyhouse.sources.files import SharedPath


@dataclass(frozen=True)
class SqlDefinition:
    """A view or SQL function defined by a query on the tables in ``{db}``.

    Setting ``key`` defines a function that takes an ID and returns the rows with that key. If
    ``amount`` is also set, it returns the sum of that column instead, defaulting to 0.
    """

    name: str
    query: str
    key: str | None = None
    amount: str | None = None

    def declare(self, spark: SparkSession, database: str) -> None:
        """Create or replace the view or function in a catalog database."""
        name = f"{database}.{self.name}"
        query = self.query.format(db=database)
        view_ddl = f"CREATE OR REPLACE VIEW {name} AS {query}"
        spark.sql(
            self.function("FUNCTION", name, f"({query})") if self.key else view_ddl
        )

    def function(self, object_type: str, name: str, relation: str) -> str:
        """Build the DDL statement that defines the function over ``relation``.

        Spark resolves column names before parameter names, so the parameter is called ``arg_id``
        to avoid colliding with any column.
        """
        header = f"CREATE OR REPLACE {object_type} {name}(arg_id BIGINT)"
        predicate = f"{self.key} = arg_id"
        if not self.amount:
            return f"{header} RETURNS TABLE RETURN SELECT * FROM {relation} WHERE {predicate}"
        sum_query = f"SELECT sum({self.amount}) FROM {relation} WHERE {predicate}"
        return f"{header} RETURNS DECIMAL(38,2) RETURN coalesce(({sum_query}), 0)"


def create_database(spark: SparkSession, name: str, path: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_format_location(spark, path)}"
    )


def drop_database_objects(spark: SparkSession, name: str) -> None:
    """Drop a database's views, functions and external tables, if it exists. Data files are kept."""
    if not spark.catalog.databaseExists(name):
        return
    for (function,) in spark.sql(f"SHOW USER FUNCTIONS IN {name}").collect():
        if "." in function:
            spark.sql(f"DROP FUNCTION {function}")
    for table in spark.catalog.listTables(name):
        if not table.isTemporary:
            _drop_table_or_view(spark, f"{name}.`{table.name}`", table.tableType)


def register_external_table(
    spark: SparkSession,
    database: str,
    table: Table,
    path: str,
    partition_col: str | None = None,
) -> None:
    """Create or replace an external table over a directory of Parquet files."""
    name = f"{database}.{table.name}"
    columns_ddl = table.ddl
    if spark.catalog.tableExists(name):
        _drop_table_or_view(spark, name, spark.catalog.getTable(name).tableType)
    if partition_col and partition_col not in table.columns:
        columns_ddl += f", {partition_col} string"
    partitioning = f"PARTITIONED BY ({partition_col})" if partition_col else ""
    location = _format_location(spark, path)
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet {partitioning} LOCATION {location}"
    )
    if partition_col:
        spark.catalog.recoverPartitions(name)


def _drop_table_or_view(spark: SparkSession, name: str, table_type: str) -> None:
    if table_type not in ("EXTERNAL", "VIEW"):
        raise ValueError(
            f"{name} is not an external table, so replacing it could lose data"
        )
    spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")


def _format_location(spark: SparkSession, path: str) -> str:
    return repr(SharedPath(spark, path).qualified())
