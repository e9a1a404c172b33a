"""Parse and validate new students from CSV records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.dates import iso_date
from tallyhouse.functions.formats import parse_csv_record
from tallyhouse.functions.text import fold_text
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.unique_keys import with_key_holder_id
from tallyhouse.operators.validation import get_violated_constraint
from tallyhouse.plans.lineage import materialize
from tallyhouse.school.tables import STUDENTS

FIELDS = ("name", "email", "dob")


def parse_students(
    lines: DataFrame, students: DataFrame, released_emails: DataFrame | None = None
) -> DataFrame:
    """Parse each CSV ``payload``, adding an ``outcome`` and, if accepted, the student columns.

    Emails are unique: an existing student takes precedence, then the first valid line.
    ``released_emails`` holds the ``email`` and delete position (``turn``) of students deleted
    between lines. Lines after that position can reuse the email.
    """
    df = lines.withColumn("record", parse_csv_record(F.col("payload"), FIELDS)).select(
        "*", "record.*"
    )
    violations = [
        get_violated_constraint(STUDENTS.field(name), name) for name in FIELDS
    ]
    birth_date = iso_date(F.col("dob"))
    rejection_reason = (
        F.when(F.col("record").isNull(), "malformed")
        .when(
            any_of(violation == "required" for violation in violations), "missing_value"
        )
        .when(any_of(violation == "length" for violation in violations), "too_long")
        .when(birth_date.isNull(), "bad_date")
    )
    df = materialize(
        df.withColumns({"fault": rejection_reason, "dob": birth_date}).drop("record")
    )
    df = _with_email_release_count(df, released_emails)
    students = students.withColumn("tenure", F.lit(0))
    df = with_key_holder_id(
        df, "request_id", ["email", "tenure"], "fault IS NULL", students
    )
    outcome = F.expr(
        "coalesce(fault, IF(holder_id IS NULL, 'inserted', 'duplicate_email'))"
    )
    student_cols = (
        F.when(outcome == "inserted", F.col(name)).alias(name) for name in FIELDS
    )
    return df.select(*lines.columns, outcome.alias("outcome"), *student_cols)


def _with_email_release_count(
    lines: DataFrame, released_emails: DataFrame | None
) -> DataFrame:
    """Add ``tenure``, the number of times each line's email was released before its request."""
    if released_emails is None:
        return lines.withColumn("tenure", F.lit(0))
    email_key = fold_text(F.col("email")).alias("folded")
    matched = skew_join(
        lines.select("request_id", email_key),
        released_emails.select("turn", email_key),
        "folded",
    )
    release_counts = (
        matched.filter("turn < request_id")
        .groupBy("request_id")
        .agg(F.count("*").alias("tenure"))
    )
    return lines.join(release_counts, "request_id", "left").fillna({"tenure": 0})
