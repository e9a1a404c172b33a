"""Schemas and constraints for the clinic's eight tables."""

from tallyhouse.schema import CASCADE, NOW, SET_NULL, Field, Layout, Schema, Table
from tallyhouse.sources import feeds

# Allowed enum values, in their canonical stored form.
GENDERS = ("Male", "Female", "Other")
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled")
PAYMENT_STATUSES = ("Pending", "Paid")

DEPARTMENTS = Table(
    "departments",
    (
        Field("department_id", "bigint", source="lookup_id"),
        Field(
            "department_name",
            "string",
            source="entry_name",
            required=True,
            max_length=100,
        ),
    ),
    feed=feeds.LOOKUPS,
    kind="clinic_department",
    unique=("department_name",),
)

DOCTORS = Table(
    "doctors",
    (
        Field("doctor_id", "bigint", source="person_id"),
        Field("full_name", "string", required=True, max_length=150),
        Field("specialization", "string", max_length=100),
        Field("salary", "decimal(12,2)", above=0),
        Field("department_id", "bigint", references="departments", on_delete=SET_NULL),
        Field(
            "supervisor_id",
            "bigint",
            source="manager_id",
            references="doctors",
            on_delete=SET_NULL,
        ),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    feed=feeds.PEOPLE,
    kind="doctor",
    layout=Layout(order_by=("department_id",)),
)

PATIENTS = Table(
    "patients",
    (
        Field("patient_id", "bigint", source="person_id"),
        Field("full_name", "string", required=True, max_length=150),
        Field("gender", "string", choices=GENDERS),
        Field("dob", "date"),
        Field("phone", "string", max_length=15),
        Field("address", "string"),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    feed=feeds.PEOPLE,
    kind="patient",
    layout=Layout(order_by=("phone",)),
)

APPOINTMENTS = Table(
    "appointments",
    (
        Field("appointment_id", "bigint"),
        Field("patient_id", "bigint", references="patients", on_delete=CASCADE),
        Field("doctor_id", "bigint", references="doctors", on_delete=CASCADE),
        Field("appointment_date", "timestamp_ntz"),
        Field("status", "string", choices=APPOINTMENT_STATUSES, default="Scheduled"),
    ),
    feed=feeds.APPOINTMENTS,
    layout=Layout(order_by=("appointment_date",)),
)

TREATMENTS = Table(
    "treatments",
    (
        Field("treatment_id", "bigint", source="lookup_id"),
        Field(
            "treatment_name",
            "string",
            source="entry_name",
            required=True,
            max_length=150,
        ),
        Field("cost", "decimal(10,2)", minimum=0),
    ),
    feed=feeds.LOOKUPS,
    kind="treatment",
)

PATIENT_TREATMENTS = Table(
    "patient_treatments",
    (
        Field("pt_id", "bigint"),
        Field("appointment_id", "bigint", references="appointments", on_delete=CASCADE),
        Field("treatment_id", "bigint", references="treatments"),
        Field("quantity", "int", default=1),
    ),
    feed=feeds.PATIENT_TREATMENTS,
    unique=("appointment_id", "treatment_id"),
)

BILLING = Table(
    "billing",
    (
        Field("bill_id", "bigint"),
        Field("appointment_id", "bigint", references="appointments", on_delete=CASCADE),
        Field("total_amount", "decimal(38,2)"),
        Field("payment_status", "string", choices=PAYMENT_STATUSES, default="Pending"),
    ),
    unique=("appointment_id",),
    layout=Layout(split_by="payment_status", order_by=("total_amount",)),
)

AUDIT_LOG = Table(
    "audit_log",
    (
        Field("log_id", "bigint"),
        Field("action_type", "string", max_length=50),
        Field("table_name", "string", max_length=50),
        Field("action_time", "timestamp_ntz", default=NOW),
    ),
)

SCHEMA = Schema(
    "clinic",
    (
        DEPARTMENTS,
        DOCTORS,
        PATIENTS,
        APPOINTMENTS,
        TREATMENTS,
        PATIENT_TREATMENTS,
        BILLING,
        AUDIT_LOG,
    ),
)
