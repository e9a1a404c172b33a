"""Billing logic.

Completing an appointment creates its only bill, and recording a treatment recalculates the total.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.clinic.tables import (
    APPOINTMENT_STATUSES,
    APPOINTMENTS,
    PATIENT_TREATMENTS,
)
from tallyhouse.functions.money import money_sum, zero_if_null
from tallyhouse.functions.text import is_one_of
from tallyhouse.operators.changes import flag_new_keys
from tallyhouse.operators.joins import flag_parent_exists, semi_join, skew_join
from tallyhouse.operators.validation import is_rejected, normalize_enum_values
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans.lineage import materialize


def is_completed() -> Column:
    return is_one_of("status", "Completed")


def with_charges(
    appointments: DataFrame,
    patient_treatments: DataFrame,
    treatments: DataFrame,
    *extra_aggs: Column
) -> DataFrame:
    """Add ``treatment_count``, ``total_amount`` at current costs, and any ``extra_aggs``.

    The total is 0 for an appointment with no treatments, and null if none of its treatments has
    both a cost and a quantity. ``extra_aggs`` are evaluated over ``patient_treatments``, with
    ``listed`` set to true for rows that have a match in ``treatments``.
    """
    costs = treatments.selectExpr("treatment_id", "cost", "true AS listed")
    charges = skew_join(patient_treatments, costs, "treatment_id", "left").groupBy(
        "appointment_id"
    )
    charges = charges.agg(
        F.count("*").alias("treatment_count"),
        money_sum(F.col("cost") * F.col("quantity")).alias("total_amount"),
        *extra_aggs,
    )
    joined = appointments.drop("total_amount").join(charges, "appointment_id", "left")
    total = F.expr("IF(treatment_count IS NULL, 0, total_amount)")
    count = zero_if_null("treatment_count")
    return joined.withColumns({"treatment_count": count, "total_amount": total})


def build_pending_bills(appointment_charges: DataFrame) -> DataFrame:
    """Build one Pending bill per completed appointment, using its ID as the ``bill_id``."""
    return appointment_charges.filter(is_completed()).selectExpr(
        "appointment_id AS bill_id",
        "appointment_id",
        "total_amount",
        "'Pending' AS payment_status",
    )


def build_empty_bills(df: DataFrame) -> DataFrame:
    """Build a zero-amount Pending bill for each row that has a ``bill_id``.

    Existing treatments are not charged until the next treatment triggers a recalculation.
    """
    columns = [
        "bill_id",
        "appointment_id",
        "0 AS total_amount",
        "'Pending' AS payment_status",
    ]
    return df.filter("bill_id IS NOT NULL").selectExpr(*columns)


def recalculate_bills(
    bills: DataFrame,
    new_treatments: DataFrame,
    patient_treatments: DataFrame,
    treatments: DataFrame,
) -> DataFrame:
    """Return the bills affected by ``new_treatments``, recalculated from all their treatments."""
    join_keys = ["appointment_id"]
    affected_bills = bills.join(
        new_treatments.select(join_keys).distinct(), join_keys, "left_semi"
    )
    return with_charges(
        affected_bills,
        semi_join(patient_treatments, new_treatments, join_keys),
        treatments,
    ).select(bills.columns)


def validate_status_updates(
    requests: DataFrame,
    appointments: DataFrame,
    bills: DataFrame,
    last_bill_id: Column | int,
    last_bill_number: Column | int = 0,
) -> DataFrame:
    """Validate appointment status updates and add an ``outcome`` column.

    The first update that completes an unbilled appointment creates a bill. That row is assigned a
    ``bill_id`` and a ``bill_number``, a sequence number over bills created by status updates.
    """
    df = flag_parent_exists(requests, "appointment_id", appointments, "booked")
    outcome = (
        F.when(~F.col("booked"), "unknown_appointment")
        .when(~is_one_of("status", *APPOINTMENT_STATUSES), "bad_status")
        .otherwise("updated")
    )
    is_completion = F.col("booked") & is_completed()
    df = flag_new_keys(
        df, bills, ["appointment_id"], "request_id", "opens", where=is_completion
    )
    df = with_sequential_ids(
        materialize(df), "request_id", "position", where=F.col("opens")
    )
    return df.select(
        *requests.columns,
        outcome.alias("outcome"),
        (F.col("position") + last_bill_id).alias("bill_id"),
        (F.col("position") + last_bill_number).alias("bill_number"),
    )


def validate_treatment_requests(
    requests: DataFrame,
    appointments: DataFrame,
    patient_treatments: DataFrame,
    treatments: DataFrame,
    last_id: Column | int,
) -> DataFrame:
    """Validate treatment requests, adding an ``outcome`` and a new ``pt_id`` for accepted rows.

    Each (``appointment_id``, ``treatment_id``) pair must be unique; the quantity is unrestricted.
    """
    df = flag_parent_exists(requests, "appointment_id", appointments, "booked")
    df = flag_parent_exists(df, "treatment_id", treatments, "listed")
    is_valid = F.col("booked") & F.col("listed")
    df = flag_new_keys(
        df,
        patient_treatments,
        PATIENT_TREATMENTS.unique,
        "request_id",
        "new",
        where=is_valid,
    )
    df = with_sequential_ids(
        materialize(df), "request_id", "pt_id", after=last_id, where=F.col("new")
    )
    outcome = (
        F.when(~F.col("booked"), "unknown_appointment")
        .when(~F.col("listed"), "unknown_treatment")
        .when(~F.col("new"), "repeated_treatment")
        .otherwise("recorded")
    )
    return df.select(*requests.columns, outcome.alias("outcome"), "pt_id")


def validate_visits(
    appointments: DataFrame,
    patient_treatments: DataFrame,
    patients: DataFrame,
    doctors: DataFrame,
    treatments: DataFrame,
) -> DataFrame:
    """Validate each appointment together with its treatments.

    Adds the charges and a rejection ``reason`` that applies to the whole visit (null if valid).
    Null values pass every check.
    """
    visits = with_charges(
        appointments,
        patient_treatments,
        treatments,
        F.expr("count(listed) < count(treatment_id) AS unknown_treatment"),
        F.expr(
            "count(DISTINCT treatment_id) < count(treatment_id) AS repeated_treatment"
        ),
    )
    visits = flag_parent_exists(visits, "patient_id", patients, "registered")
    visits = flag_parent_exists(visits, "doctor_id", doctors, "on_staff")
    reason = (
        F.when(F.expr("patient_id IS NOT NULL AND NOT registered"), "unknown_patient")
        .when(F.expr("doctor_id IS NOT NULL AND NOT on_staff"), "unknown_doctor")
        .when(~is_one_of("status", *APPOINTMENT_STATUSES), "bad_status")
        .when(F.col("unknown_treatment"), "unknown_treatment")
        .when(F.col("repeated_treatment"), "repeated_treatment")
    )
    charge_cols = ["treatment_count", "total_amount"]
    validated = visits.select(
        *appointments.columns, *charge_cols, reason.alias("reason")
    )
    return normalize_enum_values(validated, APPOINTMENTS.fields)


def select_visit_outcomes(visits: DataFrame) -> DataFrame:
    """Return the outcome and billed amount of each validated visit."""
    is_billed = ~is_rejected() & is_completed().eqNullSafe(True)
    return visits.select(
        "appointment_id",
        F.coalesce("reason", F.lit("recorded")).alias("outcome"),
        F.when(~is_rejected(), F.col("treatment_count")).alias("treatment_count"),
        is_billed.alias("billed"),
        F.when(is_billed, F.col("total_amount")).alias("total_amount"),
    )
