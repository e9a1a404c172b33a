"""Queries on employees, pay and projects."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import MONEY_TYPE, increase_by_percent
from tallyhouse.hr.database import HrDatabase
from tallyhouse.operators.joins import null_aware_anti_join


def employees_without_manager(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return employees with no recorded manager."""
    employees = HrDatabase(spark, data_dir, store_dir)["employees"]
    return employees.filter(F.col("manager_id").isNull()).select("employee_id", "name")


def employees_without_reports(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return employees with no direct reports."""
    employees = HrDatabase(spark, data_dir, store_dir)["employees"]
    managers = employees.selectExpr("manager_id AS employee_id").dropna()
    return null_aware_anti_join(
        employees.select("employee_id", "name"), managers, "employee_id"
    )


def hires_per_year(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the employees hired in each year."""
    employees = HrDatabase(spark, data_dir, store_dir)["employees"]
    return employees.groupBy(F.year("hire_date").alias("year")).agg(
        F.count("*").alias("hires")
    )


def raise_preview(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    percent: Decimal = Decimal("3.5"),
) -> DataFrame:
    """Return each employee's salary increase under a company-wide raise, rounded to cents."""
    employees = HrDatabase(spark, data_dir, store_dir)["employees"]
    increase = increase_by_percent(F.col("salary"), F.lit(percent)) - F.col("salary")
    return employees.select(
        "employee_id", "salary", increase.cast(MONEY_TYPE).alias("increase")
    )


def monthly_pay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each salary divided by 12 and rounded to cents (half away from zero)."""
    employees = HrDatabase(spark, data_dir, store_dir)["employees"]
    monthly_salary = F.round(F.col("salary") / 12, 2).cast("decimal(12,2)")
    return employees.select("employee_id", monthly_salary.alias("monthly_pay"))


def contact_sheet(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each employee's phone number, falling back to their email address."""
    employees = HrDatabase(spark, data_dir, store_dir)["employees"]
    return employees.select(
        "employee_id", "name", F.coalesce("phone", "email").alias("contact")
    )


def project_rosters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return project assignments with the project name, employee name and role."""
    db = HrDatabase(spark, data_dir, store_dir)
    joined = db["employee_projects"].join(db["projects"], "project_id")
    joined = joined.join(db["employees"], "employee_id")
    return joined.select("emp_proj_id", "project_name", "name", "role")


def assignment_counts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count project assignments per employee, including employees with none."""
    db = HrDatabase(spark, data_dir, store_dir)
    employees = db["employees"].alias("e")
    assignments = db["employee_projects"].alias("a")
    correlated = assignments.filter(
        F.col("a.employee_id") == F.col("e.employee_id").outer()
    )
    count = correlated.select(F.count("*")).scalar()
    return employees.select("employee_id", "name", count.alias("assignments"))
