"""Integration tests that build all five databases from the edge-case feeds and query them."""

import pytest

from tallyhouse.hr import jobs as hr
from tallyhouse.library import jobs as library
from tallyhouse.library.database import LibraryDatabase
from tallyhouse.operators.references import with_dangling_references
from tallyhouse.school.database import School
from tallyhouse.shop import jobs as shop
from tallyhouse.upkeep.databases import DATABASES, build_all, register_all, reindex_all
from tests.support import Dataset, assert_rows, rows_of


@pytest.fixture(scope="module")
def store_dir(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("databases"))


@pytest.fixture(scope="module")
def counts(spark, awkward, store_dir) -> dict:
    build_summary = rows_of(build_all(spark, awkward.path, store_dir))
    return {
        (database, table): (accepted, rejected)
        for database, table, accepted, rejected in build_summary
    }


@pytest.fixture
def open_database(spark, awkward, store_dir, counts):
    return lambda name: DATABASES[name](spark, awkward.path, store_dir)


def test_every_input_row_is_accepted_or_rejected(awkward, counts):
    assert len(counts) == 24
    for name, database_cls in DATABASES.items():
        for table in filter(lambda table: table.feed, database_cls.schema.tables):
            input_rows = awkward.rows(
                table.feed.name, f"kind = '{table.kind}'" if table.kind else "true"
            )
            assert (
                sum(counts[name, table.name]) >= len(input_rows)
                or table.name == "enrollments"
            )
            if table.name not in ("issued_books", "enrollments"):
                assert sum(counts[name, table.name]) == len(input_rows), table.name
    assert counts["clinic", "audit_log"] == (counts["clinic", "doctors"][0], 0)


@pytest.mark.parametrize("name", DATABASES)
def test_tables_match_schema_and_have_no_dangling_references(open_database, name):
    database = open_database(name)
    for table in database.schema.tables:
        df = database[table.name]
        assert df.dtypes == [(field.name, field.type) for field in table.fields]
        if foreign_keys := [
            fk for fk in database.schema.links if fk.child == table.name
        ]:
            assert (
                with_dangling_references(df, foreign_keys, database)
                .filter("size(dangling) > 0")
                .isEmpty()
            )


def test_build_publishes_all_report_tables(open_database):
    report_counts = {
        name: sum(table.startswith("report_") for table in open_database(name).tables)
        for name in DATABASES
    }
    assert report_counts == {"shop": 6, "hr": 5, "clinic": 6, "library": 5, "school": 3}


def test_report_on_stored_tables_matches_published_report(
    spark, awkward, store_dir, open_database
):
    published_rows = rows_of(open_database("shop")["report_customer_rank"])
    assert_rows(shop.customer_rank(spark, awkward.path, store_dir), published_rows)


def test_stock_is_reduced_by_accepted_order_items(awkward, open_database):
    database = open_database("shop")
    units_sold = dict(
        rows_of(database["order_items"].groupBy("product_id").sum("quantity"))
    )
    opening_stock = {
        row["product_id"]: row["stock"] for row in awkward.rows("products")
    }
    for product_id, stock in rows_of(
        database["products"].select("product_id", "stock")
    ):
        assert 0 <= stock == opening_stock[product_id] - units_sold.get(product_id, 0)


def test_negative_salaries_are_rejected_with_reason(open_database):
    negative_salary_df = open_database("hr")["refused_employees"].filter("salary < 0")
    assert_rows(
        negative_salary_df.select("reason").distinct(), [("Salary cannot be negative",)]
    )


def test_invalid_lookup_row_is_kept_and_flagged_when_referenced(open_database):
    hr_database = open_database("hr")
    flagged_df = hr_database["flagged_departments"]
    assert not flagged_df.isEmpty()
    assert flagged_df.join(
        hr_database["departments"], "department_id", "left_anti"
    ).isEmpty()


def test_status_report_uses_partition_pruning(
    spark, awkward, store_dir, counts, capsys
):
    library.active_loans(spark, awkward.path, store_dir).explain("formatted")
    plan = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("PartitionFilters") and "issued" in line for line in plan
    )


def test_requests_applied_during_build_are_not_reapplied(
    spark, awkward, store_dir, open_database
):
    before = rows_of(open_database("hr")["employees"])
    hr.raise_salaries(spark, awkward.path, store_dir)
    assert_rows(open_database("hr")["employees"], before)


@pytest.mark.parametrize("name", ["shop", "hr", "clinic", "library"])
def test_reindex_preserves_all_rows(
    spark, awkward, store_dir, counts, open_database, name
):
    before = open_database(name)
    expected = [
        (*table, *row_counts)
        for table, row_counts in counts.items()
        if table[0] == name
    ]
    assert_rows(reindex_all(spark, awkward.path, store_dir, [name]), expected)
    after = open_database(name)
    assert after.tables != before.tables
    for table in filter(lambda table: table.layout, after.schema.tables):
        assert_rows(after[table.name], rows_of(before[table.name]))


def test_register_updates_catalog_after_reindex(
    spark, awkward, store_dir, open_database
):
    expected = {
        table.name: open_database("library")[table.name]
        for table in LibraryDatabase.schema.tables
    }
    for _ in range(2):
        counts_df = register_all(
            spark, awkward.path, store_dir, names=["library"], prefix="town_"
        )
        expected_counts = [
            (f"town_library.{name}", df.count()) for name, df in expected.items()
        ]
        assert_rows(counts_df, expected_counts)
        for name, df in expected.items():
            catalog_df = spark.newSession().table(f"town_library.{name}")
            assert_rows(catalog_df.select(df.columns), rows_of(df))
        open_database("library").reindex()


def test_register_does_not_replace_managed_table(spark, open_database):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.students")
    with pytest.raises(ValueError, match="not an external table"):
        open_database("school").register("taken")
    assert spark.table("taken.students").count() == 3


def test_failed_build_resumes_and_new_files_trigger_rebuild(
    spark, tmp_path, monkeypatch
):
    data = Dataset.write(tmp_path / "feeds", {})
    store_dir = str(tmp_path / "store")

    def build_and_get_versions():
        build_all(spark, data.path, store_dir, names=["library", "school"])
        return [
            database_cls(spark, data.path, store_dir).version
            for database_cls in (LibraryDatabase, School)
        ]

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(School, "reports", lambda *_: 1 / 0)
        build_and_get_versions()
    assert School(spark, data.path, store_dir).tables == {}
    assert build_and_get_versions() == [1, 1]
    data.add_file("books", [{"book_id": 1, "title": "New"}])
    assert build_and_get_versions() == [2, 1]


def test_second_build_reads_new_files(spark, tmp_path):
    data = Dataset.write(tmp_path, {})
    school = School(spark, data.path)
    for course_id in (1, 2):
        row = {
            "lookup_id": course_id,
            "kind": "course",
            "entry_name": "Logic",
            "credits": 3,
        }
        data.add_file("lookups", [row])
        school.build()
    assert_rows(school["courses"].select("course_id"), [(1,), (2,)])


def test_new_requests_do_not_rebuild_databases_that_do_not_read_them(spark, tmp_path):
    data = Dataset.write(tmp_path / "feeds", {})
    store_dir = str(tmp_path / "store")
    names = ["shop", "clinic"]
    for request_id in (1, 2):
        data.add_file(
            "requests", [{"request_id": request_id, "request_type": "withdraw"}]
        )
        build_all(spark, data.path, store_dir, names)
    assert [DATABASES[name](spark, data.path, store_dir).version for name in names] == [
        1,
        1,
    ]


def test_database_is_rebuilt_after_source_files_move(spark, tmp_path):
    data = Dataset.write(tmp_path / "feeds", {})
    store_dir = str(tmp_path / "store")
    School(spark, data.path, store_dir).load_unvalidated()
    moved_dir = data.folder.rename(tmp_path / "moved")
    School(spark, str(moved_dir), store_dir).load_unvalidated()
    assert School(spark, str(moved_dir), store_dir).version == 2
