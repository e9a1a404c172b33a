"""End-to-end tests for each domain, on datasets small enough to verify every report by hand.

Expected values come from section 2 of FIXTURES.md. People, products and books are named by ID.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.clinic.database import ClinicDatabase
from tallyhouse.hr.database import HrDatabase
from tallyhouse.library.database import LibraryDatabase
from tallyhouse.school.database import School
from tallyhouse.shop.database import Shop
from tallyhouse.sources import feeds
from tests.support import Dataset, assert_rows, create_df

NOW = datetime(2025, 3, 1, 10)


def build_feed_rows(columns: str, *rows: tuple, **constants) -> list[dict]:
    """Build feed rows with the given columns, filling the first with sequential IDs from 1."""
    rows_with_ids = ((row_id, *row) for row_id, row in enumerate(rows, start=1))
    return [
        {**dict(zip(columns.split(), row, strict=True)), **constants}
        for row in rows_with_ids
    ]


def people(kind: str, columns: str, *rows: tuple, first_id: int = 1) -> list[dict]:
    records = build_feed_rows(f"person_id {columns}", *rows, kind=kind)
    for person_id, person in enumerate(records, start=first_id):
        person.update(
            person_id=person_id,
            full_name=f"P{person_id}",
            email=f"p{person_id}@example.org",
        )
    return records


def build_lookup_rows(**rows_by_kind: list[dict]) -> list[dict]:
    """Build lookup rows, assigning sequential IDs from 1 across all lookup kinds."""
    entries = [
        {**entry, "kind": kind} for kind, rows in rows_by_kind.items() for entry in rows
    ]
    return [
        {**row, "lookup_id": n, "entry_name": f"L{n}"}
        for n, row in enumerate(entries, start=1)
    ]


@pytest.fixture
def build(spark, tmp_path):
    def build_database(database_cls, **feed_rows):
        database = database_cls(
            spark, Dataset.write(tmp_path / "feeds", feed_rows).path, str(tmp_path)
        )
        database.build()
        return database

    return build_database


@pytest.fixture
def request_for(spark):
    def create_request_df(request_id: int, **fields):
        values = {"request_id": request_id, "requested_at": NOW.isoformat(), **fields}
        return spark.range(1).select(
            *(F.lit(value).alias(name) for name, value in values.items())
        )

    return create_request_df


def test_shop(spark, build, request_for):
    products = [("G1", 999, 50, 2), ("G2", 1200, 30, 3), ("G3", 25, 200, 4)]
    shop = build(
        Shop,
        people=people("customer", "", (), (), ()),
        lookups=build_lookup_rows(
            category=[{}, {"parent_id": 1}, {"parent_id": 1}, {}]
        ),
        products=build_feed_rows(
            "product_id product_name price stock category_id", *products
        ),
    )
    payment = {"payment_date": NOW, "amount": 1998, "payment_method": "Card"}
    order_df = create_df(
        spark, feeds.SHOP_ORDERS.ddl, [(1, 1, NOW, "Pending", [payment])]
    )
    shop.check_out(
        order_df, create_df(spark, feeds.ORDER_ITEMS.ddl, [(1, 1, 1, 2, 999)])
    )
    reports = dict(shop.reports(shop))
    assert_rows(reports["customer_rank"], [(1, 1998, 1)])
    assert_rows(reports["high_value_orders"], [(1, 1998)])
    assert_rows(reports["daily_sales"], [(NOW.date(), 1998, 1998)])
    assert_rows(reports["monthly_revenue"], [("2025-03", 1998)])
    assert_rows(reports["top_products"], [("G1", 2)])
    assert_rows(reports["customers_without_orders"], [(2, "P2"), (3, "P3")])

    shop.place_orders(request_for(1, customer_id=2, product_id=3, quantity=5))
    assert_rows(shop["products"].select("stock"), [(48,), (30,), (195,)])
    assert_rows(shop.sql("SELECT shop_customer_spend(1)"), [(1998,)])
    expected_orders = [(1, "P1", NOW, "Pending", 1998), (2, "P2", NOW, "Pending", 125)]
    assert_rows(shop.order_summary(), expected_orders)
    assert_rows(shop.product_sales(), [("G1", 2), ("G3", 5)])


def test_hr(build, request_for):
    employees = [
        (90000, 1, None),
        (80000, 1, 1),
        (75000, 2, None),
        (70000, 3, None),
        (65000, 4, None),
    ]
    completed_project = {"budget": 150000, "end_date": date(2023, 8, 1)}
    projects = [{"budget": 500000}, completed_project, {"budget": 250000}]
    assignments = [(1, 5), (2, 5), (3, 6), (4, 7)]
    hr = build(
        HrDatabase,
        people=people("employee", "salary department_id manager_id", *employees),
        lookups=build_lookup_rows(hr_department=[{}] * 4, project=projects),
        employee_projects=build_feed_rows(
            "emp_proj_id employee_id project_id", *assignments
        ),
    )
    ranks_df = hr["report_salary_rank"].select("employee_id", "salary_rank")
    assert_rows(ranks_df, enumerate([1, 2, 1, 1, 1], start=1))
    payroll_df = hr["report_cumulative_salary"].select(
        "employee_id", "cumulative_salary"
    )
    assert_rows(payroll_df, enumerate([90000, 170000, 75000, 70000, 65000], start=1))
    assert_rows(hr["report_unassigned_employees"], [(5, "P5")])
    assert_rows(hr["report_ongoing_projects"], [(5, "L5", 500000), (7, "L7", 250000)])
    assert_rows(hr["report_top_department"], [("L1", 85000)])
    assert_rows(
        hr.sql("SELECT * FROM hr_employee_projects(1)"), [(1, 1, "L5", None, None)]
    )

    hr.raise_salaries(request_for(1, employee_id=2, raise_pct=10))
    with_manager_df = hr.employee_details().filter("manager_name IS NOT NULL")
    assert_rows(with_manager_df, [(2, "P2", 88000, "L1", "P1")])
    single_employee_depts = [
        (f"L{dept_id}", 1, salary, salary) for salary, dept_id, _ in employees[2:]
    ]
    assert_rows(
        hr.department_summary(), [("L1", 2, 89000, 90000), *single_employee_depts]
    )


def test_clinic(spark, build):
    doctor_values = [(150000, 1, None), (120000, 1, 1), (140000, 2, None)]
    doctors = people("doctor", "salary department_id manager_id", *doctor_values)
    treatments = [{"cost": cost} for cost in (200, 800, 150)]
    clinic = build(
        ClinicDatabase,
        people=doctors + people("patient", "", (), (), first_id=4),
        lookups=build_lookup_rows(clinic_department=[{}] * 3, treatment=treatments),
    )
    assert clinic["audit_log"].count() == 3
    visit_df = create_df(spark, feeds.APPOINTMENTS.ddl, [(1, 4, 1, NOW, "Completed")])
    clinic.record_visits(
        visit_df, create_df(spark, feeds.PATIENT_TREATMENTS.ddl, [(1, 1, 4, 1)])
    )
    assert_rows(clinic["billing"], [(1, 1, 200, "Pending")])

    reports = dict(clinic.reports(clinic))
    assert_rows(
        reports["doctor_rank"].select("doctor_id", "salary_rank"),
        [(1, 1), (2, 2), (3, 1)],
    )
    assert_rows(reports["running_revenue"], [(1, 200, 200)])
    assert_rows(reports["high_value_bills"], [])
    assert_rows(reports["top_doctor"], [(1, "P1")])
    assert_rows(reports["patients_without_appointments"], [(5, "P5")])
    assert_rows(reports["monthly_revenue"], [("2025-03", 200)])
    assert_rows(clinic.appointment_summary(), [(1, "P4", "P1", "Completed", 200)])
    assert_rows(
        clinic.department_report(),
        [("L1", 2, 135000), ("L2", 1, 140000), ("L3", 0, None)],
    )
    history_df = clinic.sql(
        "SELECT *, clinic_doctor_revenue(1) FROM clinic_patient_history(4)"
    )
    assert_rows(history_df, [(1, 4, NOW, "P1", "Completed", 200, 200)])


def test_library(build, request_for):
    def build_loan(member_id: int, book_id: int, *month_days: str) -> tuple:
        issue_date, due_date, *return_dates = (
            date.fromisoformat(f"2024-{day}") for day in month_days
        )
        return_fields = (
            (return_dates[0], "Returned") if return_dates else (None, "Issued")
        )
        return member_id, book_id, issue_date, due_date, *return_fields

    loans = [
        build_loan(1, 1, "01-05", "01-15", "01-14"),
        build_loan(2, 2, "01-10", "01-20", "01-19"),
        build_loan(3, 3, "01-12", "01-22", "01-28"),
        build_loan(4, 4, "01-15", "01-25", "01-30"),
        build_loan(5, 5, "02-01", "02-10"),
        build_loan(6, 6, "02-03", "02-13"),
        build_loan(1, 7, "01-18", "01-25", "02-01"),
        build_loan(2, 8, "01-20", "01-30", "02-02"),
        build_loan(3, 9, "02-10", "02-20"),
        build_loan(4, 10, "02-12", "02-22"),
    ]
    books = [(f"B{n}", copies) for n, copies in enumerate([3, 2, 1, 1, 2] * 2, start=1)]
    loan_columns = "issue_id member_id book_id issue_date due_date return_date status"
    library = build(
        LibraryDatabase,
        people=people("member", "", *[()] * 6),
        books=build_feed_rows("book_id title available_copies", *books),
        issued_books=build_feed_rows(loan_columns, *loans),
    )
    copies_df = library["books"].select("book_id", "available_copies")
    assert_rows(copies_df, enumerate([2, 1, 0, 0, 1] * 2, start=1))
    expected_ranks = [
        *((member_id, 2, 1) for member_id in range(1, 5)),
        (5, 1, 5),
        (6, 1, 5),
    ]
    assert_rows(library["report_member_rank"], expected_ranks)
    latest_loans_df = library["report_latest_loan"].select("member_id", "issue_id")
    assert_rows(latest_loans_df, enumerate([7, 8, 9, 10, 5, 6], start=1))
    assert_rows(library["report_most_borrowed"], [(title, 1) for title, _ in books])
    assert_rows(
        library["report_repeat_borrowers"], [(n, f"P{n}", 2) for n in range(1, 5)]
    )
    assert_rows(library["report_out_of_stock"], [(n, f"B{n}", 0) for n in (3, 4, 8, 9)])
    late_returns_df = library.late_returns().select("issue_id", "days_late")
    assert_rows(late_returns_df, [(3, 6), (4, 5), (7, 7), (8, 3)])

    due_date = date(2024, 3, 10)
    library.issue_books(request_for(1, member_id=2, book_id=1, due_date=due_date))
    assert_rows(
        library["issued_books"].filter("issue_id > 10"),
        [(11, 2, 1, None, None, due_date, None)],
    )
    assert_rows(
        library["books"].filter("book_id = 1").select("available_copies"), [(1,)]
    )
    assert_rows(library.active_loans().select("issue_id"), [(5,), (6,), (9,), (10,)])
    assert_rows(
        library.sql("SELECT issue_id FROM library_member_history(1)"), [(1,), (7,)]
    )


def test_school(build, request_for):
    enrollments = [(1, 1, 85), (1, 2, 92), (2, 1, 78), (3, 3, 88)]
    school = build(
        School,
        people=people("student", "dob", *[(date(2002, 5, 10),)] * 4),
        lookups=build_lookup_rows(
            course=[{"credits": credits} for credits in (3, 4, 3)]
        ),
        enrollments=build_feed_rows(
            "enrollment_id student_id course_id marks", *enrollments
        ),
    )
    grade_cols = ["enrollment_id", "grade"]
    assert_rows(
        school["enrollments"].select(grade_cols),
        enumerate(["A", "A+", "B", "A"], start=1),
    )

    school.correct_marks(
        request_for(1, student_id=1, course_id=1, marks=95, grade="A+")
    )
    school.withdraw(request_for(2, student_id=2, course_id=1))
    school.enroll(request_for(3, student_id=4, course_id=1, marks=73))
    assert_rows(
        school["enrollments"].select(grade_cols),
        [(1, "A+"), (2, "A+"), (4, "A"), (5, "B")],
    )
    reports = dict(school.reports(school))
    assert_rows(
        reports["top_students"],
        [(1, "P1", Decimal("93.5")), (3, "P3", 88), (4, "P4", 73)],
    )
    assert_rows(reports["course_headcount"], [("L1", 2), ("L2", 1), ("L3", 1)])
    assert_rows(reports["failed"], [])
    assert school.results().count() == 4
