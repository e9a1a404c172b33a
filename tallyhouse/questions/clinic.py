"""Queries on appointments, doctors and bills."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clinic.billing import is_completed
from tallyhouse.clinic.database import ClinicDatabase
from tallyhouse.clinic.tables import APPOINTMENTS
from tallyhouse.defaults import REPORT_DAY
from tallyhouse.functions.dates import timestamp_or_now, to_day
from tallyhouse.functions.text import is_one_of
from tallyhouse.operators.changes import with_defaults
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans.lineage import materialize


def appointment_schedule(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all appointments in chronological order, with null dates first."""
    appointments = ClinicDatabase(spark, data_dir, store_dir)["appointments"]
    return appointments.orderBy("appointment_date", "appointment_id")


def missed_appointments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date = REPORT_DAY,
) -> DataFrame:
    """Return appointments dated before ``as_of`` whose status is still Scheduled."""
    appointments = ClinicDatabase(spark, data_dir, store_dir)["appointments"]
    return appointments.filter(
        is_one_of("status", "Scheduled") & (to_day("appointment_date") < as_of)
    )


def daily_appointments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count appointments per day."""
    appointments = ClinicDatabase(spark, data_dir, store_dir)["appointments"]
    by_day = appointments.groupBy(to_day("appointment_date").alias("day"))
    return by_day.agg(F.count("*").alias("appointments"))


def last_visits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the time of each patient's latest completed appointment."""
    appointments = ClinicDatabase(spark, data_dir, store_dir)["appointments"]
    by_patient = appointments.filter(is_completed()).groupBy("patient_id")
    return by_patient.agg(F.max("appointment_date").alias("last_visit"))


def patient_doctor_pairs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the distinct patient-doctor pairs that share an appointment."""
    appointments = ClinicDatabase(spark, data_dir, store_dir)["appointments"]
    return appointments.select("patient_id", "doctor_id").distinct()


def follow_up_drafts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, days: int = 90
) -> DataFrame:
    """Draft a follow-up for each completed appointment, with column defaults but no ID."""
    appointments = ClinicDatabase(spark, data_dir, store_dir)["appointments"]
    follow_up_date = F.col("appointment_date") + F.lit(timedelta(days=days))
    completed = appointments.filter(is_completed())
    drafts = completed.select(
        "patient_id", "doctor_id", follow_up_date.alias("appointment_date")
    )
    return with_defaults(drafts, APPOINTMENTS, timestamp_or_now()).drop(
        APPOINTMENTS.key
    )


def doctor_workload(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count appointments per doctor (by ID, not name), omitting doctors with none."""
    db = ClinicDatabase(spark, data_dir, store_dir)
    counts = (
        db["appointments"].groupBy("doctor_id").agg(F.count("*").alias("appointments"))
    )
    return db["doctors"].select("doctor_id", "full_name").join(counts, "doctor_id")


def supervisors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every doctor with their supervisor's name, or null if they have none."""
    doctors = ClinicDatabase(spark, data_dir, store_dir)["doctors"]
    supervisor_names = doctors.selectExpr(
        "doctor_id AS supervisor_id", "full_name AS supervisor"
    )
    joined = doctors.join(supervisor_names, "supervisor_id", "left")
    return joined.select("doctor_id", "full_name", "supervisor")


def itemised_treatments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return administered treatments with their name and current cost, omitting unknown ones."""
    db = ClinicDatabase(spark, data_dir, store_dir)
    joined = db["patient_treatments"].join(db["treatments"], "treatment_id")
    return joined.select(
        "pt_id", "appointment_id", "treatment_name", "quantity", "cost"
    )


def patients_with_high_bills(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    threshold: int = 500,
) -> DataFrame:
    """Return the count and total of each patient's bills above ``threshold``."""
    db = ClinicDatabase(spark, data_dir, store_dir)
    return spark.sql(
        """WITH high AS (SELECT * FROM {bills} WHERE total_amount > {above})
           SELECT patient_id, count(*) AS high_bills, sum(total_amount) AS billed
           FROM high JOIN {appointments} USING (appointment_id) GROUP BY patient_id""",
        bills=db["billing"],
        appointments=db["appointments"],
        above=threshold,
    )


def invoice_numbers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign consecutive invoice numbers, starting at 1, to bills with a positive total."""
    payable = ClinicDatabase(spark, data_dir, store_dir)["billing"].filter(
        "total_amount > 0"
    )
    amounts = materialize(payable.select("appointment_id", "total_amount"))
    return with_sequential_ids(amounts, "appointment_id", "invoice_number")
