"""Audit log of doctor inserts. Entries record the action and time but do not identify anyone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.windows import with_sequential_ids


def build_audit_entries(
    doctors: DataFrame, now: Column, last_log_id: Column | int = 0
) -> DataFrame:
    """Build one audit entry per inserted doctor, numbered in ``doctor_id`` order.

    ``action_time`` is the doctor's ``created_at``, falling back to ``now``.
    """
    return with_sequential_ids(
        doctors, "doctor_id", "log_id", after=last_log_id
    ).select(
        "log_id",
        F.lit("INSERT").alias("action_type"),
        F.lit("doctors").alias("table_name"),
        F.coalesce("created_at", now).alias("action_time"),
    )
