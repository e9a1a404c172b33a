"""End-to-end tests that start each database empty and run inserts, updates, deletes and reports.

All names and emails are synthetic test data.
"""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.clinic.database import ClinicDatabase
from tallyhouse.database import Database
from tallyhouse.functions.money import increase_by_percent
from tallyhouse.hr.database import HrDatabase
from tallyhouse.library.database import LibraryDatabase
from tallyhouse.operators.validation import BatchRejectedError
from tallyhouse.school.database import School
from tallyhouse.shop.database import Shop
from tests.support import assert_rows, create_df, rows_of

NOW = datetime(2026, 1, 5, 9, 30)


def insert(
    database: Database, table: str, ddl: str, *rows: tuple, **options
) -> list[str | None]:
    """Insert rows in order and return each row's rejection reason, or None if it was accepted."""
    batch_df = create_df(
        database.spark, f"seq int, {ddl}", [(n, *row) for n, row in enumerate(rows)]
    )
    result_df = database.insert(table, batch_df, now=NOW, **options)
    return [
        reason
        for (reason,) in rows_of(
            result_df.orderBy(result_df.columns[0]).select("reason")
        )
    ]


def update(database: Database, table: str, where: str, **values) -> list[str | None]:
    assignments = {name: F.lit(value) for name, value in values.items()}
    result_df = database.update(table, F.expr(where), assignments)
    return [
        reason
        for (reason,) in rows_of(
            result_df.orderBy(result_df.columns[0]).select("reason")
        )
    ]


def people(*names: str) -> list[tuple[str, str]]:
    return [(name, f"{name}@example.org") for name in names]


def test_shop_end_to_end(spark, tmp_path):
    shop = Shop(spark, store_dir=str(tmp_path))
    customers = people("Ida", "Oz", "ÍDA")
    reasons = insert(shop, "customers", "full_name string, email string", *customers)
    assert reasons == [None, None, "email: duplicate"]
    category_ddl = "category_name string, parent_category_id int"
    insert(shop, "categories", category_ddl, ("Tools", None), ("Saws", 1))
    product_ddl = "product_name string, price bigint, stock int, category_id int, attributes string"
    reasons = insert(
        shop,
        "products",
        product_ddl,
        ("Bandsaw", 999, 50, 2, '{"volts": 230}'),
        ("Nail", 25, 200, 1, None),
        ("Free", 0, 1, 1, None),
        ("Dear", 10**9, 1, 1, None),
        ("Vague", 5, 1, 1, "{volts}"),
    )
    assert reasons == [
        None,
        None,
        "price: range",
        "price: type",
        "attributes: malformed",
    ]

    insert(shop, "orders", "customer_id int", (1,))
    item_ddl = "order_id int, product_id int, quantity int, price int"
    insert(shop, "order_items", item_ddl, (1, 1, 2, 999))
    reasons = insert(
        shop, "order_items", item_ddl, (1, 1, 1, 999), (1, 2, 201, 25), (1, 2, 5, 25)
    )
    assert reasons == [
        "order_id, product_id: duplicate",
        "quantity: out of stock",
        None,
    ]
    insert(
        shop,
        "payments",
        "order_id int, amount int, payment_method string",
        (1, 1998, "card"),
    )
    assert_rows(shop["products"].select("product_id", "stock"), [(1, 48), (2, 195)])
    assert_rows(shop["payments"], [(1, 1, NOW, 1998, "Card")])
    assert_rows(shop.order_summary(), [(1, "Ida", NOW, "Pending", 2123)])
    reports = dict(shop.reports(shop))
    assert_rows(reports["daily_sales"], [(NOW.date(), 2123, 2123)])
    assert_rows(reports["customers_without_orders"], [(2, "Oz")])

    blocked_df = shop.delete("products", F.expr("product_id = 1"))
    assert_rows(blocked_df.select("reason"), [("still in use",)])
    shop.delete("categories", F.expr("category_id = 1"))
    assert_rows(shop["categories"], [(2, "Saws", None)])
    shop.delete("customers", F.expr("customer_id = 1"))
    assert all(shop[name].isEmpty() for name in ("orders", "order_items", "payments"))
    assert_rows(shop["products"].select("stock", "category_id"), [(48, 2), (195, None)])
    insert(shop, "orders", "customer_id int, status string", (2, None))
    assert_rows(shop["orders"], [(2, 2, NOW, None, 0)])


def test_hr_end_to_end(spark, tmp_path):
    hr = HrDatabase(spark, store_dir=str(tmp_path))
    insert(hr, "departments", "department_name string", ("Design",), ("Empty",))
    employee_ddl = (
        "name string, email string, salary int, department_id int, manager_id int"
    )
    details = [
        (90000, 1, None),
        (80000, 1, 1),
        (-1, 1, None),
        (100, 1, 3),
        (100, 9, None),
    ]
    contacts = people("Al", "Bea", "Cy", "Di", "Ed")
    rows = [(*contact, *detail) for contact, detail in zip(contacts, details)]
    with pytest.raises(BatchRejectedError):
        insert(hr, "employees", employee_ddl, *rows, strict=True)
    assert "employees" not in hr
    rejection_reasons = [
        "Salary cannot be negative",
        "manager_id: unknown",
        "department_id: unknown",
    ]
    assert insert(hr, "employees", employee_ddl, *rows) == [
        None,
        None,
        *rejection_reasons,
    ]
    assert insert(
        hr, "employees", employee_ddl, ("Flo", "flo@example.org", 0, None, 2)
    ) == [None]

    update(
        hr,
        "employees",
        "employee_id = 2",
        salary=increase_by_percent(F.col("salary"), F.lit(10)),
    )
    assert update(hr, "employees", "name = 'Al'", salary=1) == [
        "Salary decrease not allowed"
    ]
    reasons = update(hr, "employees", "name < 'C'", email="AL@example.org")
    assert reasons == [None, "email: duplicate"]
    assert_rows(
        hr.department_summary(), [("Design", 2, 89000, 90000), ("Empty", 0, None, None)]
    )
    hr.delete("employees", F.expr("name = 'Al'"))
    expected = [(2, "Bea", 88000, "Design", None), (3, "Flo", 0, None, "Bea")]
    assert_rows(hr.employee_details(), expected)


def test_clinic_end_to_end(spark, tmp_path):
    clinic = ClinicDatabase(spark, store_dir=str(tmp_path))
    doctors = [("Gus", 150), ("Hal", None), ("Io", 0)]
    insert(clinic, "doctors", "full_name string, salary int", *doctors)
    assert_rows(clinic["audit_log"], [(n, "INSERT", "doctors", NOW) for n in (1, 2)])
    insert(clinic, "patients", "full_name string", ("Jo",), ("Kit",))
    insert(
        clinic,
        "treatments",
        "treatment_name string, cost int",
        ("Scan", 200),
        ("Cast", 150),
    )
    appointment_ddl = "patient_id int, doctor_id int, appointment_date string"
    insert(clinic, "appointments", appointment_ddl, (1, 1, "2025-03-01 10:00:00"))

    patient_treatment_ddl = "appointment_id int, treatment_id int"
    insert(clinic, "patient_treatments", patient_treatment_ddl, (1, 1))
    assert_rows(clinic.appointment_summary(), [(1, "Jo", "Gus", "Scheduled", None)])
    for _ in range(2):
        update(clinic, "appointments", "appointment_id = 1", status="completed")
    assert_rows(clinic["billing"], [(1, 1, 0, "Pending")])
    insert(clinic, "patient_treatments", patient_treatment_ddl, (1, 2))
    assert_rows(clinic.appointment_summary(), [(1, "Jo", "Gus", "Completed", 350)])
    assert_rows(clinic.doctor_revenue(), [(1, 350), (2, 0)])
    reports = dict(clinic.reports(clinic))
    assert_rows(reports["monthly_revenue"], [("2025-03", 350)])
    assert_rows(reports["patients_without_appointments"], [(2, "Kit")])
    clinic.delete("patients", F.expr("full_name = 'Jo'"))
    assert all(
        clinic[name].isEmpty()
        for name in ("appointments", "patient_treatments", "billing")
    )


def test_library_end_to_end(spark, tmp_path):
    library = LibraryDatabase(spark, store_dir=str(tmp_path))
    insert(library, "members", "name string, email string", *people("Lee"))
    insert(library, "books", "title string", ("Tides",))
    loan_ddl = "member_id int, book_id int, due_date string, status string"
    loans = [
        (1, 1, "2024-01-22", status) for status in ("Issued", "Late", None, "Returned")
    ]
    insert(library, "issued_books", loan_ddl, *loans)
    assert_rows(library["books"].select("available_copies", "total_copies"), [(-3, 1)])
    assert_rows(library.active_loans().select("issue_id"), [(1,)])

    return_fields = {"status": "Returned", "return_date": date(2024, 1, 28)}
    update(library, "issued_books", "issue_id < 4", **return_fields)
    assert_rows(library["books"].select("available_copies"), [(-2,)])
    assert_rows(
        library.late_returns().select("issue_id", "days_late"), [(1, 6), (2, 6), (3, 6)]
    )

    books_with_ids = [(None, "a"), (1, "b"), (7, "c"), (7, "d"), (9, "e")]
    reasons = insert(library, "books", "book_id int, title string", *books_with_ids)
    assert list(filter(None, reasons)) == [
        "book_id: required",
        *["book_id: duplicate"] * 2,
    ]
    assert_rows(
        library["books"].select("book_id", "title"), [(1, "Tides"), (7, "c"), (9, "e")]
    )


def test_school_end_to_end(spark, tmp_path):
    school = School(spark, store_dir=str(tmp_path))
    students = [(*person, "2002-05-10") for person in people("Mo", "Nia")]
    insert(school, "students", "name string, email string, dob string", *students)
    marks = [90, 89, 80, 70, 60, 59, 40, 39, None, 101]
    insert(
        school,
        "courses",
        "course_name string, credits int",
        *[("Logic", 3)] * len(marks),
    )
    rows = [(1, course_id, mark, "Z") for course_id, mark in enumerate(marks, start=1)]
    enrollment_ddl = "student_id int, course_id int, marks int, grade string"
    assert insert(school, "enrollments", enrollment_ddl, *rows) == [
        *[None] * 9,
        "marks: range",
    ]
    grades = ["A+", "A", "A", "B", "C", "F", "F", "F", "F"]
    assert_rows(school["enrollments"].select("marks", "grade"), zip(marks, grades))

    update(school, "enrollments", "marks = 59", marks=95)
    assert_rows(school["enrollments"].filter("marks = 95").select("grade"), [("F",)])
    school.delete("enrollments", F.expr("marks < 39 OR marks = 40"))
    reports = dict(school.reports(school))
    assert_rows(reports["top_students"], [(1, "Mo", Decimal("74.71"))])
    assert_rows(reports["course_headcount"], [("Logic", 8)])
    assert_rows(reports["failed"].select("marks"), [(39,)])
