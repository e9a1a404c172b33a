"""Tests for catalog tables, views and functions, as seen from a new Spark session."""

import pytest

from tallyhouse.cli import JOBS
from tallyhouse.shop.database import Shop
from tallyhouse.upkeep.databases import DATABASES, create_all, publish_all
from tests.expected import assert_result_schema
from tests.support import assert_rows, rows_of

DEFINITIONS_BY_NAME = {
    defn.name: (db_cls, defn)
    for db_cls in DATABASES.values()
    for defn in db_cls.definitions
}


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("published"))


@pytest.fixture(scope="module")
def counts(spark, awkward, store_dir) -> dict[str, int]:
    published_df = publish_all(spark, awkward.path, store_dir, prefix="open_")
    assert_result_schema(publish_all, published_df)
    return {name: count for name, _, count in rows_of(published_df)}


@pytest.mark.parametrize("name", DEFINITIONS_BY_NAME)
def test_catalog_entry_matches_corresponding_job(
    spark, awkward, store_dir, counts, name
):
    (db_cls, definition), session = DEFINITIONS_BY_NAME[name], spark.newSession()
    session.catalog.setCurrentDatabase(f"open_{db_cls.schema.name}")
    expected_df = JOBS[name.replace("_", ".", 1)](spark, awkward.path)
    query = f"TABLE {name}"
    if key := definition.key:
        entity_table = next(
            table.name for table in db_cls.schema.tables if table.key == key
        )
        entity_df = db_cls(spark, awkward.path)[entity_table]
        expected_df = expected_df.join(entity_df, key, "left_semi").select(
            expected_df.columns
        )
        query = f"SELECT called.* FROM {entity_table} p, LATERAL {name}(p.{key}) called"
        if definition.amount:
            query = f"SELECT {key}, {name}({key}) AS {definition.amount} FROM {entity_table}"
    assert session.sql(query).dtypes == expected_df.dtypes
    assert_rows(session.sql(query), expected_rows := rows_of(expected_df))
    assert counts[name] == len(expected_rows) > 0


def test_tables_are_written_once_and_status_filter_reads_one_partition(
    spark, awkward, store_dir, counts
):
    shop = Shop(spark, awkward.path, store_dir)
    assert {table.base.split("/")[1][:3] for table in shop.tables.values()} == {"v1-"}
    files_df = shop.only("orders", "Shipped").selectExpr("input_file_name()").distinct()
    assert [("folder=Shipped" in file) for (file,) in rows_of(files_df)].count(
        False
    ) == 0
    republished_df = publish_all(
        spark, awkward.path, store_dir, ["shop"], prefix="open_"
    )
    assert all(counts[name] == count for name, _, count in rows_of(republished_df))


def test_create_all_drops_existing_objects_and_profiles_columns(
    spark, awkward, tmp_path
):
    spark.sql("CREATE DATABASE fresh_school")
    spark.range(3).write.saveAsTable("fresh_school.stray", path=str(tmp_path / "stray"))
    spark.sql("CREATE VIEW fresh_school.old AS SELECT 1 AS one")
    spark.sql("CREATE FUNCTION fresh_school.twice(n INT) RETURNS INT RETURN 2 * n")
    profile_df = create_all(spark, awkward.path, names=["school"], prefix="fresh_")

    tables = DATABASES["school"].schema.tables
    declared_columns = [
        (table.name, field.name, field.type)
        for table in tables
        for field in table.fields
    ]
    assert_rows(
        profile_df.select("table_name", "column_name", "data_type"), declared_columns
    )
    marks = [row["marks"] for row in awkward.rows("enrollments")]
    marks_stats_df = profile_df.filter("column_name = 'marks'").select(
        "nulls", "row_count"
    )
    assert_rows(marks_stats_df, [(marks.count(None), len(marks))])
    catalog_names = {
        table.name
        for table in spark.catalog.listTables("fresh_school")
        if not table.isTemporary
    }
    assert catalog_names == {"school_results", *(table.name for table in tables)}
    assert not spark.catalog.functionExists("fresh_school.twice")
    assert spark.read.parquet(str(tmp_path / "stray")).count() == 3
