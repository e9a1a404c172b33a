"""Entry points for the clinic jobs.

Report and request jobs use the database in ``store_dir`` and fall back to the raw feeds for any
missing table. In that fallback, every Completed appointment is treated as billed for all of its
treatments. The other jobs read only the feeds and write their tables to a job-specific directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.clinic import billing, reports, tables
from tallyhouse.clinic.audit import build_audit_entries
from tallyhouse.clinic.database import (
    STATUS_UPDATE_LEDGER,
    TREATMENT_LEDGER,
    ClinicDatabase,
)
from tallyhouse.defaults import RUN_TIME
from tallyhouse.functions.dates import timestamp_or_now
from tallyhouse.functions.text import is_one_of
from tallyhouse.operators.changes import highest
from tallyhouse.operators.validation import (
    accepted,
    propagate_group_rejection,
    is_rejected,
)
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.store import open_job_store


def build_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load valid rows, generate bills and the audit log, and return the appointment summary."""
    clinic = ClinicDatabase(spark, data_dir, store_dir)
    clinic.build()
    return clinic.appointment_summary()


def record_visits(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record each appointment atomically with its treatments, and bill it if completed."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "clinic_visits")
    patient_treatments = feeds.rows_for(tables.PATIENT_TREATMENTS)
    parent_dfs = map(
        feeds.rows_for, (tables.PATIENTS, tables.DOCTORS, tables.TREATMENTS)
    )
    visits = billing.validate_visits(
        feeds.rows_for(tables.APPOINTMENTS), patient_treatments, *parent_dfs
    )
    with scratch_scope(), store.transaction(reset=True) as tx:
        visits = materialize(visits)
        patient_treatments = propagate_group_rejection(
            patient_treatments, visits, "appointment_id", no_unit="unknown_appointment"
        )
        for table, df in (
            (tables.APPOINTMENTS, visits),
            (tables.PATIENT_TREATMENTS, patient_treatments),
        ):
            tx.split(
                table.name, df, table.columns, f"refused_{table.name}", is_rejected()
            )
        tx.replace("billing", billing.build_pending_bills(accepted(visits)))
        tx.replace("visits", billing.select_visit_outcomes(visits))
    return store["visits"]


def open_bills(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending status updates and create zero-amount bills for completed, unbilled visits.

    Returns the bills created by status updates, each with the request that triggered it.
    """
    clinic = ClinicDatabase(spark, data_dir, store_dir)
    clinic.update_appointments()
    created_bills = clinic[STATUS_UPDATE_LEDGER.name].filter("bill_id IS NOT NULL")
    initial_values = [
        "CAST(0 AS decimal(12,2)) AS total_amount",
        "'Pending' AS payment_status",
    ]
    return created_bills.selectExpr(
        "appointment_id", "request_id", "bill_number", *initial_values
    )


def refresh_bill_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending treatment requests and recalculate the affected bills at current costs."""
    clinic = ClinicDatabase(spark, data_dir, store_dir)
    clinic.add_treatments()
    recorded = clinic[TREATMENT_LEDGER.name].filter("outcome = 'recorded'")
    counts = recorded.groupBy("appointment_id").agg(
        F.count("*").alias("treatments_added")
    )
    return counts.join(
        clinic["billing"].select("appointment_id", "total_amount"), "appointment_id"
    )


def audit_inserts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Insert new doctors with a non-null name and a positive or null salary; audit each insert."""
    store = open_job_store(spark, store_dir, "clinic_audit")
    doctors = Feeds(spark, data_dir).rows_for(tables.DOCTORS)
    doctors = doctors.filter("full_name IS NOT NULL AND (salary > 0) IS NOT FALSE")
    last_log_id = 0
    if "doctors" in store:
        doctors = doctors.join(store["doctors"], "doctor_id", "left_anti")
        last_log_id = highest("log_id", store["audit_log"])
    with store.transaction() as tx:
        tx.append("doctors", doctors)
        tx.append(
            "audit_log",
            build_audit_entries(
                tx.appended("doctors"), timestamp_or_now(now), last_log_id
            ),
        )
    return store["audit_log"]


def purge_cancelled(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete and return Cancelled appointments, cascading to their treatments and bills."""
    clinic = ClinicDatabase(spark, data_dir, store_dir)
    return accepted(clinic.delete("appointments", is_one_of("status", "Cancelled")))


def appointment_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return appointments with patient, doctor and billed amount, and register the SQL view."""
    return ClinicDatabase(spark, data_dir, store_dir).appointment_summary()


def department_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return doctor count and average salary per department, and register the SQL view."""
    return ClinicDatabase(spark, data_dir, store_dir).department_report()


def patient_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all patients' appointments with doctor and billed amount.

    Also registers a SQL table function that takes a patient ID.
    """
    return ClinicDatabase(spark, data_dir, store_dir).patient_history()


def doctor_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return billed revenue per doctor, and register a SQL function that takes a doctor ID."""
    return ClinicDatabase(spark, data_dir, store_dir).doctor_revenue()


def doctor_rank(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank doctors by salary within each department."""
    return reports.doctor_rank(ClinicDatabase(spark, data_dir, store_dir)["doctors"])


def top_doctor(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the doctor with the highest salary."""
    return reports.top_doctor(ClinicDatabase(spark, data_dir, store_dir)["doctors"])


def running_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the running total of all bills, ordered by appointment ID."""
    return reports.running_revenue(
        ClinicDatabase(spark, data_dir, store_dir)["billing"]
    )


def high_value_bills(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return bills with a total greater than 500."""
    return reports.high_value_bills(
        ClinicDatabase(spark, data_dir, store_dir)["billing"]
    )


def monthly_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the total billed amount by appointment month."""
    clinic = ClinicDatabase(spark, data_dir, store_dir)
    return reports.monthly_revenue(clinic["appointments"], clinic["billing"])


def patients_without_appointments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return patients with no appointments, using SQL ``NOT IN`` null semantics."""
    clinic = ClinicDatabase(spark, data_dir, store_dir)
    return reports.patients_without_appointments(
        clinic["appointments"], clinic["patients"]
    )
