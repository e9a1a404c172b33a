"""Tests for processing request DataFrames and querying the resulting tables with SQL.

All names and emails are synthetic test data.
"""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import AnalysisException

from tallyhouse.clinic.database import ClinicDatabase
from tallyhouse.hr.database import HrDatabase
from tallyhouse.library.database import LibraryDatabase
from tallyhouse.school.database import School
from tallyhouse.shop.database import ORDER_REQUESTS, Shop
from tallyhouse.sources.feeds import ORDER_ITEMS, SHOP_ORDERS
from tests.support import Dataset, assert_rows, create_df, rows_of

CUSTOMER, EMPLOYEE, PATIENT, DOCTOR, MEMBER, STUDENT = range(1, 7)
SAW, NAIL = 1, 2
SCAN, CAST, COURSE = 1, 2, 3
BOOK_ID = 1


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> str:
    kinds = enumerate(
        ("customer", "employee", "patient", "doctor", "member", "student"), start=1
    )
    rows_by_feed = {
        "people": [
            {"person_id": person_id, "kind": kind, "salary": 100}
            for person_id, kind in kinds
        ],
        "products": [
            {"product_id": SAW, "product_name": "Saw", "price": 40, "stock": 5},
            {"product_id": NAIL, "product_name": "Nail", "price": 1, "stock": 100},
        ],
        "lookups": [
            {"lookup_id": SCAN, "kind": "treatment", "cost": 200},
            {"lookup_id": CAST, "kind": "treatment", "cost": 150},
            {"lookup_id": COURSE, "kind": "course"},
        ],
        "books": [{"book_id": BOOK_ID, "available_copies": 1}],
    }
    return Dataset.write(tmp_path_factory.mktemp("feeds"), rows_by_feed).path


@pytest.fixture
def batch(spark):
    """Return a factory for request DataFrames whose request IDs keep incrementing across calls."""
    request_ids = count(1)

    def create_batch(ddl: str, *rows: tuple):
        return create_df(
            spark, f"request_id int, {ddl}", [(next(request_ids), *row) for row in rows]
        )

    return create_batch


def collect_outcomes(result_df) -> list[str]:
    return [
        outcome
        for _, outcome in sorted(
            rows_of(result_df.select(result_df.columns[0], "outcome"))
        )
    ]


def test_orders_are_idempotent_and_block_product_delete_until_customer_is_deleted(
    spark, feeds, batch, tmp_path
):
    shop = Shop(spark, feeds, str(tmp_path))
    order_rows = [(CUSTOMER, SAW, quantity) for quantity in (4, 3, 1)]
    requests_df = batch("customer_id int, product_id int, quantity int", *order_rows)
    assert collect_outcomes(shop.place_orders(requests_df)) == [
        "placed",
        "out_of_stock",
        "placed",
    ]
    assert collect_outcomes(shop.place_orders(requests_df)) == []
    query = """WITH sold AS (SELECT product_id, sum(quantity) AS units FROM order_items GROUP BY 1)
               SELECT product_name, units, stock, shop_customer_spend(1)
               FROM products LEFT JOIN sold USING (product_id) ORDER BY product_name;"""
    assert rows_of(shop.sql(query)) == [("Nail", None, 100, 200), ("Saw", 5, 0, 200)]

    delete_saw = ("delete_product", None, SAW, 0, 0)
    delete_customer = ("delete_person", CUSTOMER, None, 0, 0)
    request_ddl = (
        "request_type string, person_id int, product_id int, book_id int, lookup_id int"
    )
    result_df = shop.delete_requested(
        batch(request_ddl, delete_saw, delete_customer, delete_saw, delete_saw)
    )
    expected = [("blocked", 0), ("deleted", 5), ("deleted", 1), ("not_found", 0)]
    assert (
        rows_of(result_df.orderBy("request_id").select("outcome", "rows_deleted"))
        == expected
    )
    assert_rows(shop["products"].select("product_id"), [(NAIL,)])
    assert shop["order_items"].isEmpty()


def test_open_database_picks_up_new_requests(spark, tmp_path):
    dataset = Dataset.write(tmp_path, {})
    shop = Shop(spark, dataset.path)
    assert shop.pending(ORDER_REQUESTS).isEmpty()
    dataset.add_file("requests", [{"request_id": 1, "request_type": "place_order"}])
    assert shop.pending(ORDER_REQUESTS).count() == 1


def test_batch_missing_required_column_raises(spark, feeds, batch, tmp_path):
    with pytest.raises(AnalysisException, match="quantity"):
        Shop(spark, feeds, str(tmp_path)).place_orders(
            batch("customer_id int, product_id int")
        )


def test_checkout_deducts_stock_atomically(spark, feeds, tmp_path):
    shop = Shop(spark, feeds, str(tmp_path))
    payments = [{"amount": Decimal(9), "payment_method": "cash"}]
    order_ddl = f"order_id bigint, customer_id int, payments {SHOP_ORDERS.field('payments').type}"
    orders_df = create_df(
        spark, order_ddl, [(order_id, CUSTOMER, payments) for order_id in (1, 2, 3)]
    )
    items = [
        (1, SAW, 4, 40),
        (2, SAW, 2, 40),
        (2, NAIL, 60, 1),
        (3, SAW, 1, 40),
        (3, NAIL, 70, 1),
    ]
    items_df = create_df(
        spark, ORDER_ITEMS.ddl, [(50 + n, *item) for n, item in enumerate(items)]
    )
    assert collect_outcomes(shop.check_out(orders_df, items_df)) == [
        "recorded",
        "out_of_stock",
        "recorded",
    ]
    expected_on_retry = ["order_id: duplicate", "out_of_stock", "order_id: duplicate"]
    assert collect_outcomes(shop.check_out(orders_df, items_df)) == expected_on_retry

    totals_df = shop["orders"].select("order_id", "status", "total_amount")
    assert_rows(totals_df, [(1, "Pending", 160), (3, "Pending", 110)])
    assert_rows(
        shop["order_items"].select("order_item_id", "order_id"),
        [(1, 1), (2, 3), (3, 3)],
    )
    assert_rows(shop["payments"], [(1, 1, None, 9, "Cash"), (2, 3, None, 9, "Cash")])
    assert_rows(shop["products"].select("product_id", "stock"), [(SAW, 0), (NAIL, 30)])


def test_mixed_salary_changes_are_applied_in_request_order(
    spark, feeds, batch, tmp_path
):
    hr = HrDatabase(spark, feeds, str(tmp_path))
    hr.raise_salaries(batch("employee_id int, raise_pct int", (EMPLOYEE, 10)))
    changes = [
        ("set_salary", 105),
        ("set_salary", 200),
        ("raise_salary", 5),
        ("set_salary", 209),
    ]
    requests_df = batch(
        "request_type string, employee_id int, raise_pct int, new_salary int",
        *((request_type, EMPLOYEE, value, value) for request_type, value in changes),
    )
    assert collect_outcomes(hr.change_salaries(requests_df)) == [
        "decrease",
        "applied",
        "applied",
        "decrease",
    ]
    assert_rows(hr.sql("SELECT salary FROM employees"), [(210,)])


def test_visit_is_billed_when_recorded_as_completed_or_completed_later(
    spark, feeds, batch, tmp_path
):
    clinic = ClinicDatabase(spark, feeds, str(tmp_path))
    statuses = enumerate(("completed", "Completed", "Scheduled"), start=7)
    visit_ddl = "appointment_id bigint, patient_id int, doctor_id int, status string"
    visits_df = create_df(
        spark, visit_ddl, [(n, PATIENT, DOCTOR, status) for n, status in statuses]
    )
    treatments = [(1, 7, SCAN), (2, 8, SCAN), (3, 8, 99), (4, 9, SCAN)]
    treatments_df = create_df(
        spark, "pt_id int, appointment_id int, treatment_id int", treatments
    )
    outcomes = collect_outcomes(clinic.record_visits(visits_df, treatments_df))
    assert outcomes == ["recorded", "unknown_treatment", "recorded"]
    assert_rows(clinic["patient_treatments"], [(1, 7, SCAN, 1), (2, 9, SCAN, 1)])

    clinic.update_appointments(
        batch("appointment_id int, status string", (9, "Completed"))
    )
    clinic.add_treatments(
        batch("appointment_id int, treatment_id int, quantity int", (9, CAST, 2))
    )
    assert_rows(clinic["billing"], [(1, 7, 200, "Pending"), (2, 9, 500, "Pending")])


def test_book_is_reissued_only_after_issued_loan_is_returned(
    spark, feeds, batch, tmp_path
):
    library = LibraryDatabase(spark, feeds, str(tmp_path))
    loan_ddl = "member_id int, book_id int, due_date string"
    loan = (MEMBER, BOOK_ID, "2026-02-01")
    assert collect_outcomes(library.issue_books(batch(loan_ddl, loan, loan))) == [
        "issued",
        "not_available",
    ]
    updates = [(1, "Issued", None), (1, "Returned", date(2026, 2, 3))]
    library.update_loans(
        batch("issue_id int, status string, return_date date", *updates)
    )
    assert collect_outcomes(library.issue_books(batch(loan_ddl, loan))) == ["issued"]
    assert_rows(
        library.sql("SELECT issue_id, days_late FROM library_late_returns"), [(1, 2)]
    )


def test_reenrollment_after_withdrawal_gets_new_id(spark, feeds, batch, tmp_path):
    school = School(spark, feeds, str(tmp_path))
    enrollment_ddl = "student_id int, course_id int, marks int"
    changes = [
        (STUDENT, COURSE, 50, None, action)
        for action in ("enroll", "withdraw", "correct_marks")
    ]
    requests_df = batch(
        f"{enrollment_ddl}, grade string, request_type string", *changes
    )
    assert collect_outcomes(school.change_enrollments(requests_df)) == [
        "enrolled",
        "withdrawn",
        "not_enrolled",
    ]
    school.enroll(batch(enrollment_ddl, (STUDENT, COURSE, 85)))
    assert_rows(
        school["enrollments"].select("enrollment_id", "marks", "grade"), [(2, 85, "A")]
    )
