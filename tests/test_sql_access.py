"""Tests for the SQL views and functions registered by the jobs."""

import pytest
from pyspark.sql import functions as F

from tallyhouse.clinic import jobs as clinic
from tallyhouse.hr import jobs as hr
from tallyhouse.library import jobs as library
from tallyhouse.school import jobs as school
from tallyhouse.shop import jobs as shop
from tests.expected import job_name
from tests.support import assert_rows, rows_of

UNKNOWN_ID = -123456


def sql_name(job) -> str:
    return job_name(job).replace(".", "_")


@pytest.mark.parametrize(
    "job",
    [
        shop.order_summary,
        shop.product_sales,
        hr.employee_details,
        hr.department_summary,
        clinic.appointment_summary,
        clinic.department_report,
        library.active_loans,
        library.late_returns,
        school.results,
    ],
    ids=sql_name,
)
def test_view_matches_job_output(spark, awkward, job):
    rows = rows_of(job(spark, awkward.path))
    assert rows
    assert_rows(spark.table(sql_name(job)), rows)


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (hr.employee_projects, "employee_id"),
        (clinic.patient_history, "patient_id"),
        (library.member_history, "member_id"),
        (school.student_average, "student_id"),
    ],
)
def test_table_function_filters_by_id(spark, awkward, job, key):
    full_df = job(spark, awkward.path)
    sample_id = full_df.select(key).first()[0]
    filtered_df = spark.sql(f"SELECT * FROM {sql_name(job)}({sample_id})")
    assert_rows(filtered_df, rows_of(full_df.filter(F.col(key) == sample_id)))
    assert filtered_df.count() < full_df.count()
    assert spark.sql(f"SELECT * FROM {sql_name(job)}({UNKNOWN_ID})").isEmpty()


@pytest.mark.parametrize(
    "job", [shop.customer_spend, clinic.doctor_revenue], ids=sql_name
)
def test_scalar_function_returns_amount_or_zero_for_unknown_id(spark, awkward, job):
    expected_df = job(spark, awkward.path)
    name = sql_name(job)
    key = expected_df.columns[0]
    assert_rows(
        spark.sql(f"SELECT {key}, {name}({key}) FROM {name}"), rows_of(expected_df)
    )
    assert_rows(spark.sql(f"SELECT {name}({UNKNOWN_ID})"), [(0,)])
