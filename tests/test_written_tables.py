"""Tests for the tables each job writes to its store, and for how reruns affect them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyhouse.clinic import jobs as clinic
from tallyhouse.hr import jobs as hr
from tallyhouse.library import jobs as library
from tallyhouse.operators.validation import BatchRejectedError
from tallyhouse.school import jobs as school
from tallyhouse.shop import jobs as shop
from tallyhouse.sources.feeds import FEEDS
from tallyhouse.sources.store import Store
from tallyhouse.upkeep import checks, deletes
from tallyhouse.upkeep.databases import DATABASES
from tests.awkward import generate_edge_case_feeds
from tests.expected import assert_expected_result, job_name
from tests.support import Dataset, assert_rows, rows_of

REQUEST_JOBS = [
    shop.place_orders,
    hr.raise_salaries,
    hr.reject_salary_drop,
    hr.change_salaries,
    clinic.open_bills,
    clinic.refresh_bill_totals,
    library.issue_books,
    library.restock,
    library.import_books,
    school.enroll,
    school.correct_marks,
    school.withdraw,
    school.import_students,
]


def create_standalone_store(spark, dataset: Dataset, output_dir: Path) -> Store:
    (store_dir,) = output_dir.iterdir()
    if store_dir.name in DATABASES:
        return DATABASES[store_dir.name](spark, dataset.path, str(output_dir))
    return Store(spark, str(store_dir))


@pytest.fixture
def run(spark, awkward, tmp_path):
    """Return a function that runs a job on the edge-case feeds and returns its result and store."""

    def run_job(job):
        return job(spark, awkward.path, str(tmp_path)), create_standalone_store(
            spark, awkward, tmp_path
        )

    return run_job


def assert_same_rows(actual_df, expected_df) -> None:
    assert_rows(actual_df, rows_of(expected_df))


@pytest.mark.parametrize("job", REQUEST_JOBS, ids=job_name)
def test_rerun_applies_only_new_requests(spark, tmp_path, job):
    feeds = generate_edge_case_feeds(seed=3)
    requests = sorted(feeds["requests"], key=lambda request: request["request_id"])
    midpoint = len(requests) // 2
    dataset = Dataset.write(
        tmp_path / "feeds", {**feeds, "requests": requests[:midpoint]}
    )
    job(spark, dataset.path, str(tmp_path / "store"))
    dataset.add_file("requests", requests[midpoint:])
    assert_expected_result(
        job, job(spark, dataset.path, str(tmp_path / "store")), dataset
    )


def test_rerun_does_not_duplicate_doctor_audit_entries(run, awkward):
    run(clinic.audit_inserts)
    audit_log_df, store = run(clinic.audit_inserts)
    assert_expected_result(clinic.audit_inserts, audit_log_df, awkward)
    assert store["doctors"].count() == audit_log_df.count()


@pytest.mark.parametrize(
    "job", [checks.row_rules, hr.reject_salary_drop, school.enroll], ids=job_name
)
def test_strict_mode_fails_and_writes_nothing(spark, awkward, tmp_path, job):
    with pytest.raises(BatchRejectedError):
        job(spark, awkward.path, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_place_orders_writes_orders_and_items_and_reduces_stock(run, awkward):
    result_df, store = run(shop.place_orders)
    placed_df = result_df.filter("outcome = 'placed'").select(
        "order_id", "total_amount"
    )
    is_new_order = F.col("order_id") > awkward.rows("shop_orders")[-1]["order_id"]
    pending_df = store["orders"].filter(is_new_order).filter("status = 'Pending'")
    assert_same_rows(pending_df.select(placed_df.columns), placed_df)
    last_item_id = awkward.rows("order_items")[-1]["order_item_id"]
    new_items_df = store["order_items"].filter(F.col("order_item_id") > last_item_id)
    assert_same_rows(new_items_df.selectExpr("order_id", "quantity * price"), placed_df)
    units_sold = dict(rows_of(new_items_df.groupBy("product_id").sum("quantity")))
    stock = {row["product_id"]: row["stock"] for row in awkward.rows("products")}
    stock.update(
        {
            product_id: stock[product_id] - units
            for product_id, units in units_sold.items()
        }
    )
    assert_rows(store["products"].select("product_id", "stock"), stock.items())
    rejected_df = result_df.filter("outcome != 'placed'").select(
        "request_id", "outcome"
    )
    assert_same_rows(
        store["refused_order_requests"].select("request_id", "reason"), rejected_df
    )


def test_checkout_is_recorded_or_quarantined_atomically(run, awkward):
    result_df, store = run(shop.checkout)
    recorded_df = result_df.filter("outcome = 'recorded'")
    assert_same_rows(store["orders"].select("order_id"), recorded_df.select("order_id"))
    for table, count_col in (
        ("order_items", "line_count"),
        ("payments", "payment_count"),
    ):
        counts_df = store[table].groupBy("order_id").count()
        assert_same_rows(
            counts_df,
            recorded_df.filter(F.col(count_col) > 0).select("order_id", count_col),
        )
    item_count = store["order_items"].count() + store["refused_order_items"].count()
    assert item_count == len(awkward.rows("order_items"))
    assert not store["refused_order_items"].filter("reason = 'unknown_order'").isEmpty()


def test_visit_is_recorded_or_quarantined_atomically(run, awkward):
    result_df, store = run(clinic.record_visits)
    treated_df = result_df.filter("treatment_count > 0").select(
        "appointment_id", "treatment_count"
    )
    assert_same_rows(
        store["patient_treatments"].groupBy("appointment_id").count(), treated_df
    )
    bills_df = result_df.filter("billed").selectExpr(
        "appointment_id", "total_amount", "'Pending'"
    )
    assert_same_rows(store["billing"].drop("bill_id"), bills_df)
    treatment_count = (
        store["patient_treatments"].count()
        + store["refused_patient_treatments"].count()
    )
    assert treatment_count == len(awkward.rows("patient_treatments"))


def test_rejected_items_and_remaining_stock_are_written(spark, awkward, tmp_path):
    reduced_df = shop.reduce_stock(spark, awkward.path, str(tmp_path))
    rejected_df = Store(spark, f"{tmp_path}/shop_stock")["refused_order_items"]
    counts_df = (
        rejected_df.filter("reason != 'product_id: unknown'")
        .groupBy("product_id")
        .count()
    )
    assert_same_rows(
        counts_df,
        reduced_df.filter("lines_refused > 0").select("product_id", "lines_refused"),
    )

    allocated_df = shop.allocate_stock(spark, awkward.path, str(tmp_path)).agg(
        F.sum("units_taken")
    )
    remaining_df = Store(spark, f"{tmp_path}/shop_allocation")["products"].agg(
        F.sum("stock")
    )
    opening_stock = sum(row["stock"] or 0 for row in awkward.rows("products"))
    assert allocated_df.first()[0] + remaining_df.first()[0] == opening_stock


def test_salaries_reflect_latest_applied_request(run, awkward):
    result_df, store = run(hr.reject_salary_drop)
    employees = awkward.rows("people", "kind = 'employee'")
    salaries = {row["person_id"]: row["salary"] for row in employees}
    applied_df = result_df.filter("outcome = 'applied'").orderBy("request_id")
    salaries.update(rows_of(applied_df.select("employee_id", "salary_after")))
    assert_rows(store["employees"].select("employee_id", "salary"), salaries.items())
    decreases_df = store["refused_salary_requests"].filter("outcome = 'decrease'")
    assert_rows(
        decreases_df.select("reason").distinct(), [("Salary decrease not allowed",)]
    )


def test_issue_books_writes_loans_with_null_issue_date_and_status(run, awkward):
    result_df, store = run(library.issue_books)
    last_id = awkward.rows("issued_books")[-1]["issue_id"]
    new_loans_df = store["issued_books"].filter(F.col("issue_id") > last_id)
    with_nulls_df = new_loans_df.filter("issue_date IS NULL AND status IS NULL").select(
        "issue_id", "due_date"
    )
    assert_same_rows(
        with_nulls_df,
        result_df.filter("outcome = 'issued'").select("issue_id", "due_date"),
    )
    unavailable_df = store["refused_issue_requests"].filter("outcome = 'not_available'")
    assert_rows(unavailable_df.select("reason").distinct(), [("Book not available",)])


@pytest.mark.parametrize(
    "job",
    [
        checks.row_rules,
        checks.unique_emails,
        checks.unique_pairs,
        checks.foreign_keys,
        checks.product_json,
        deletes.cascade,
    ],
    ids=job_name,
)
def test_union_of_retained_and_removed_rows_equals_input(run, awkward, job):
    _, store = run(job)
    for name in store.tables.keys() & FEEDS.keys():
        removed_df = store[
            f"deleted_{name}" if job is deletes.cascade else f"refused_{name}"
        ]
        union_df = (
            store[name]
            .select(FEEDS[name].columns)
            .union(removed_df.select(FEEDS[name].columns))
        )
        assert union_df.orderBy(FEEDS[name].key).toArrow().to_pylist() == awkward.rows(
            name
        )


def test_valid_enum_values_are_written_in_canonical_form(run):
    _, store = run(checks.enums)
    methods_df = (
        store["shop_orders"].selectExpr("explode(payments.payment_method)").distinct()
    )
    assert_rows(methods_df, [("Card",), ("UPI",), ("NetBanking",), ("Cash",), (None,)])
    statuses_df = store["issued_books"].select("status").distinct()
    assert_rows(statuses_df, [("Issued",), ("Returned",), ("Late",), (None,)])


def test_cleared_foreign_keys_are_null_in_snapshot(run):
    cleared_df, store = run(deletes.set_null)
    people_by_id = {
        row["person_id"]: row for row in store["people"].toArrow().to_pylist()
    }
    cleared_refs = rows_of(
        cleared_df.filter("table_name = 'people'").select("row_id", "column_name")
    )
    assert cleared_refs and all(
        people_by_id[row_id][column] is None for row_id, column in cleared_refs
    )


def test_delete_restrict_retains_referenced_rows(spark, supplied, tmp_path):
    dataset = supplied("sf0.01")
    outcomes_df = deletes.restrict(spark, dataset.path, str(tmp_path)).filter(
        "target = 'product'"
    )
    deleted_ids = set(
        rows_of(outcomes_df.filter("outcome = 'deleted'").select("target_id"))
    )
    assert 0 < len(deleted_ids) < outcomes_df.count()
    remaining_ids = {
        (row["product_id"],) for row in dataset.rows("products")
    } - deleted_ids
    assert_rows(
        create_standalone_store(spark, dataset, tmp_path)["products"].select(
            "product_id"
        ),
        remaining_ids,
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (checks.primary_keys, "check_primary_keys"),
        (checks.unique_pairs, "check_unique_pairs"),
        (deletes.set_null, "delete_set_null"),
    ],
)
def test_published_feed_columns_match_schema(spark, empty, tmp_path, job, folder):
    job(spark, empty.path, str(tmp_path))
    store = Store(spark, str(tmp_path / folder))
    published_feeds = store.tables.keys() & FEEDS.keys()
    assert published_feeds and all(
        store[name].columns == FEEDS[name].columns for name in published_feeds
    )
