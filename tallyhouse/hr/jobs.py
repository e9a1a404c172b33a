"""HR job entry points. Jobs use the database in ``store_dir`` if given, otherwise the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.hr import reports, salaries
from tallyhouse.hr.database import SALARY_LEDGER, HrDatabase
from tallyhouse.hr.tables import EMPLOYEES
from tallyhouse.sources.feeds import PEOPLE, Feeds


def build_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the HR database from valid rows, apply raises, and return the employee details."""
    db = HrDatabase(spark, data_dir, store_dir)
    db.build()
    return db.employee_details().withColumn(
        "salary", F.col("salary").cast("decimal(10,2)")
    )


def raise_salaries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending percentage raises in order, rounding each to cents and rejecting decreases."""
    db = HrDatabase(spark, data_dir, store_dir)
    db.raise_salaries()
    return _process_salary_requests(db, "raise_salary")


def reject_salary_drop(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply pending salary updates in order, rejecting any that would lower the current salary.

    With ``strict``, any decrease raises ``BatchRejectedError`` and nothing is written.
    """
    db = HrDatabase(spark, data_dir, store_dir)
    db.set_salaries(strict=strict)
    return _process_salary_requests(db, "set_salary")


def change_salaries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply pending raises and salary updates as one sequence, each building on earlier changes.

    With ``strict``, any decrease raises ``BatchRejectedError`` and nothing is written.
    """
    db = HrDatabase(spark, data_dir, store_dir)
    db.change_salaries(strict=strict)
    return _process_salary_requests(db, *SALARY_LEDGER.request_types)


def reject_negative_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salary from the feed, with a rejection reason if it is negative."""
    employees = (
        Feeds(spark, data_dir).rows_for(EMPLOYEES).select("employee_id", "salary")
    )
    return salaries.reject_negative_salaries(employees)


def employee_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each employee with their department and manager. Also exposed as a SQL view."""
    return HrDatabase(spark, data_dir, store_dir).employee_details()


def department_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return headcount, average and highest salary per department. Also exposed as a SQL view."""
    return HrDatabase(spark, data_dir, store_dir).department_summary()


def employee_projects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return assignments with role and date. Also exposed as a SQL function of the employee ID."""
    return HrDatabase(spark, data_dir, store_dir).employee_projects()


def salary_rank(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank employees by salary within their department."""
    return reports.salary_rank(HrDatabase(spark, data_dir, store_dir)["employees"])


def cumulative_salary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the running salary total per department, in descending salary order."""
    return reports.cumulative_salary(
        HrDatabase(spark, data_dir, store_dir)["employees"]
    )


def unassigned_employees(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return employees with no assignments or with an assignment whose project is null."""
    db = HrDatabase(spark, data_dir, store_dir)
    return reports.unassigned_employees(db["employees"], db["employee_projects"])


def ongoing_projects(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return projects that have no end date, with their budgets."""
    return reports.ongoing_projects(HrDatabase(spark, data_dir, store_dir)["projects"])


def top_department(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the department with the highest average salary."""
    db = HrDatabase(spark, data_dir, store_dir)
    return reports.top_department(db["employees"], db["departments"])


def project_staffing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the headcount, shared staff count, payroll and budget of each ongoing project."""
    db = HrDatabase(spark, data_dir, store_dir)
    assignments = db["employee_projects"]
    return reports.project_staffing(db["projects"], assignments, db["employees"])


def team_payroll(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the headcount and payroll of each manager's direct and indirect reports."""
    return reports.team_payroll(HrDatabase(spark, data_dir, store_dir)["employees"])


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top-level manager of each employee and doctor, flagging chains that hit a cycle."""
    people = Feeds(spark, data_dir).read(PEOPLE)
    return reports.reporting_chains(
        people.filter(F.col("kind").isin("employee", "doctor"))
    )


def _process_salary_requests(db: HrDatabase, *request_types: str) -> DataFrame:
    requests = db[SALARY_LEDGER.name].filter(F.col("request_type").isin(*request_types))
    return requests.select(salaries.OUTCOME_COLUMNS)
