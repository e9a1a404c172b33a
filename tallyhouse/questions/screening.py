"""Run a single validation rule against a table's source rows before loading them.

Every row is returned, with ``reason`` set on those that fail validation.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.clinic.tables import PATIENTS
from tallyhouse.hr.tables import EMPLOYEES
from tallyhouse.operators.validation import (
    check_primary_key,
    check_foreign_key,
    check_types,
    check_unique,
    check_values,
)
from tallyhouse.schema import Field
from tallyhouse.school.tables import ENROLLMENTS, STUDENTS
from tallyhouse.shop.tables import CUSTOMERS, ORDERS
from tallyhouse.sources.feeds import BOOKS, ISSUED_BOOKS, Feeds


def screen_incomplete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag students with a missing required value."""
    fields = [
        Field(field.name, field.type, required=field.required)
        for field in STUDENTS.fields
    ]
    students = Feeds(spark, data_dir).rows_for(STUDENTS)
    return check_values(students, fields).select("student_id", "reason")


def screen_out_of_range_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag enrollments whose marks are outside the range 0 to 100."""
    marks = (
        Feeds(spark, data_dir).rows_for(ENROLLMENTS).select("enrollment_id", "marks")
    )
    return check_values(marks, [ENROLLMENTS.field("marks")])


def screen_employee_field_overflows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag employees whose salary overflows ``decimal(10,2)`` or whose phone number is too long."""
    employees = (
        Feeds(spark, data_dir)
        .rows_for(EMPLOYEES)
        .select("employee_id", "salary", "phone")
    )
    type_checked = check_types(employees, [Field("salary", "decimal(10,2)")])
    return check_values(type_checked, [EMPLOYEES.field("phone")])


def screen_invalid_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize patient genders to the schema's spelling and flag values that are not allowed."""
    genders = Feeds(spark, data_dir).rows_for(PATIENTS).select("patient_id", "gender")
    return check_values(genders, [PATIENTS.field("gender")])


def malformed_book_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ``add_book`` requests whose payload is present but not valid JSON."""
    payloads = (
        Feeds(spark, data_dir).requests("add_book").select("request_id", "payload")
    )
    return check_values(payloads, [Field("payload", "string", json=True)]).drop(
        "payload"
    )


def screen_duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag loans in the raw feed that duplicate an earlier row's ID."""
    loans = Feeds(spark, data_dir).as_sent(ISSUED_BOOKS).select("issue_id")
    return check_primary_key(loans, "issue_id", existing=loans.limit(0))


def screen_duplicate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag books that duplicate an earlier book's title and author, ignoring case and accents."""
    books = Feeds(spark, data_dir).read(BOOKS).select("book_id", "title", "author")
    return check_unique(books, "book_id", ["title", "author"])


def screen_orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orders that reference a nonexistent customer."""
    feeds = Feeds(spark, data_dir)
    orders = feeds.rows_for(ORDERS).select("order_id", "customer_id")
    return check_foreign_key(orders, "customer_id", feeds.rows_for(CUSTOMERS))
