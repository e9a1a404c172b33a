"""The clinic's views and reports. Revenue is what was billed, paid or not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.money import exact_mean, money_sum, zero_if_null
from tallyhouse.operators.joins import null_aware_anti_join
from tallyhouse.operators.windows import running_sum, with_rank, with_running_aggregates
from tallyhouse.plans.lineage import materialize


def appointment_summary(
    appointments: DataFrame, bills: DataFrame, patients: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Each appointment of a known patient with a known doctor, and its amount if it is billed."""
    return (
        appointments.join(bills, "appointment_id", "left")
        .join(
            patients.selectExpr("patient_id", "full_name AS patient_name"), "patient_id"
        )
        .join(doctors.selectExpr("doctor_id", "full_name AS doctor_name"), "doctor_id")
        .select(
            "appointment_id", "patient_name", "doctor_name", "status", "total_amount"
        )
    )


def patient_history(
    appointments: DataFrame, bills: DataFrame, doctors: DataFrame
) -> DataFrame:
    """Every patient's appointments with a known doctor, and the amounts of the billed ones."""
    columns = ["appointment_id", "patient_id", "appointment_date", "doctor", "status"]
    return (
        appointments.filter("patient_id IS NOT NULL")
        .join(bills, "appointment_id", "left")
        .join(doctors.selectExpr("doctor_id", "full_name AS doctor"), "doctor_id")
        .select(*columns, "total_amount")
    )


def department_report(doctors: DataFrame, departments: DataFrame) -> DataFrame:
    """Doctors and average salary per department name, empty departments included."""
    # An inner join may broadcast the departments, which an outer join that keeps them may not.
    staffed = doctors.join(departments, "department_id")
    rows = staffed.unionByName(departments, allowMissingColumns=True)
    return rows.groupBy("department_name").agg(
        F.count("doctor_id").alias("total_doctors"),
        exact_mean("salary").alias("avg_salary"),
    )


def doctor_rank(doctors: DataFrame) -> DataFrame:
    """Each doctor's rank by salary within the department; those without a salary come last."""
    salaries = doctors.select("doctor_id", "department_id", "full_name", "salary")
    return with_rank(salaries, ["department_id"], "salary", "salary_rank")


def top_doctor(doctors: DataFrame, k: int = 1) -> DataFrame:
    """The best-paid doctors; ties go to the lowest id."""
    return (
        doctors.orderBy(F.desc("salary"), "doctor_id")
        .limit(k)
        .select("doctor_id", "full_name")
    )


def doctor_revenue(
    appointments: DataFrame, bills: DataFrame, doctors: DataFrame
) -> DataFrame:
    """What every doctor's appointments were billed, 0 without bills."""
    billed = appointments.join(bills, "appointment_id").groupBy("doctor_id")
    revenue = billed.agg(money_sum("total_amount").alias("revenue"))
    everyone = doctors.join(revenue, "doctor_id", "left")
    return everyone.select("doctor_id", zero_if_null("revenue").alias("revenue"))


def running_revenue(bills: DataFrame) -> DataFrame:
    """Each bill with the sum of all bills up to it, by appointment id and not by date."""
    amounts = materialize(bills.select("appointment_id", "total_amount"))
    return with_running_aggregates(
        amounts, [], "appointment_id", running_revenue=running_sum("total_amount")
    )


def monthly_revenue(appointments: DataFrame, bills: DataFrame) -> DataFrame:
    """The billed amount per month of the appointment, earliest first."""
    billed = appointments.join(bills, "appointment_id")
    months = billed.groupBy(format_year_month("appointment_date").alias("month"))
    return months.agg(money_sum("total_amount").alias("revenue")).orderBy("month")


def high_value_bills(bills: DataFrame, above: int = 500) -> DataFrame:
    return bills.filter(F.col("total_amount") > above).select(
        "appointment_id", "total_amount"
    )


def patients_without_appointments(
    appointments: DataFrame, patients: DataFrame
) -> DataFrame:
    """Patients who certainly never had an appointment: none, if any appointment lacks a patient."""
    return null_aware_anti_join(
        patients.select("patient_id", "full_name"), appointments, "patient_id"
    )
