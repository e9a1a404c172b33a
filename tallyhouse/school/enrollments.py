"""Grade calculation and enrollment changes: enrolling, correcting marks and withdrawing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.blocks import plan_blocks
from tallyhouse.operators.changes import upsert_by_key
from tallyhouse.operators.joins import flag_parent_exists, skew_join
from tallyhouse.operators.validation import get_violated_constraint
from tallyhouse.operators.windows import with_previous_value_in_blocks
from tallyhouse.school.tables import ENROLLMENTS

ENROLLMENT_KEY = list(ENROLLMENTS.unique)
CHANGE_TYPES = ("enroll", "correct_marks", "withdraw")
SUCCESS_OUTCOMES = ("enrolled", "corrected", "withdrawn")

# Minimum marks for each grade. Lower or null marks are graded F.
GRADE_THRESHOLDS = {"A+": 90, "A": 80, "B": 70, "C": 60}


def grade_for_marks() -> Column:
    cases = (
        F.when(F.col("marks") >= cutoff, grade)
        for grade, cutoff in GRADE_THRESHOLDS.items()
    )
    return F.coalesce(*cases, F.lit("F"))


def with_grade(enrollments: DataFrame) -> DataFrame:
    """Derive ``grade`` from ``marks``, overwriting any submitted grade."""
    return enrollments.withColumn("grade", grade_for_marks())


def deduplicate_enrollments(enrollments: DataFrame) -> DataFrame:
    """Return the ``marks`` of the lowest enrollment ID per student and course.

    Rows with a null in either key column are dropped.
    """
    by_key = enrollments.dropna(subset=ENROLLMENT_KEY).groupBy(ENROLLMENT_KEY)
    return by_key.agg(F.min_by("marks", "enrollment_id").alias("marks"))


def evaluate_changes(
    requests: DataFrame, enrollments: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each change request, evaluated in ID order, and grade new enrollments.

    An enrollment key exists after any valid enroll request and is absent after any withdrawal, even
    if the request was a no-op. Each request therefore depends only on the latest such request
    before it, which a window function provides without a sequential replay.
    """
    is_enroll, is_correction, is_withdrawal = (
        F.col("request_type") == name for name in CHANGE_TYPES
    )
    rejection_reason = (
        F.when(is_enroll & ~F.col("admitted"), "unknown_student")
        .when(is_enroll & ~F.col("offered"), "unknown_course")
        .when(~is_withdrawal & _violates_constraint("marks"), "bad_marks")
        .when(is_correction & _violates_constraint("grade"), "bad_grade")
    )
    df = flag_parent_exists(requests, "student_id", students, "admitted")
    df = flag_parent_exists(df, "course_id", courses, "offered").withColumn(
        "fault", rejection_reason
    )
    existing_keys = (
        enrollments.select(ENROLLMENT_KEY).distinct().withColumn("stored", F.lit(True))
    )
    df = skew_join(df, existing_keys, ENROLLMENT_KEY, "left")

    sets_state = F.col("fault").isNull() & ~is_correction
    initial_state = F.col("stored").isNotNull()
    block_plan = plan_blocks(requests, ENROLLMENT_KEY, "request_id")
    df = with_previous_value_in_blocks(
        block_plan, df, "present", is_enroll, sets_state, initial_state
    )
    is_present = F.col("present")
    outcome = F.coalesce(
        "fault",
        F.when(is_enroll & is_present, "already_enrolled")
        .when(is_enroll, "enrolled")
        .when(~is_present, "not_enrolled")
        .when(is_correction, "corrected")
        .otherwise("withdrawn"),
    )
    grade = F.when(outcome == "enrolled", grade_for_marks()).when(
        is_correction, F.col("grade")
    )
    evaluated = df.withColumns({"outcome": outcome, "grade": grade})
    return evaluated.select(*requests.columns, "outcome")


def apply_enrollment_changes(enrollments: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply accepted ``changes`` and return the remaining rows for the affected keys.

    The result has the columns of ``enrollments``, which ``changes`` must also contain. A correction
    sets marks and grade exactly as submitted; other columns keep their stored values or come from
    the key's latest enroll request.
    """
    mutable_cols = ["marks", "grade"]
    immutable_cols = [
        name
        for name in enrollments.columns
        if name not in (*ENROLLMENT_KEY, *mutable_cols)
    ]
    enroll_request_id = F.when(F.col("outcome") == "enrolled", F.col("request_id"))
    net_changes = changes.groupBy(ENROLLMENT_KEY).agg(
        F.max(enroll_request_id).alias("enrolled_by"),
        F.expr("max(request_id) FILTER (WHERE outcome = 'withdrawn') AS withdrawn_by"),
        *(F.max_by(name, "request_id").alias(name) for name in mutable_cols),
        *(F.max_by(name, enroll_request_id).alias(name) for name in immutable_cols),
    )
    corrections = net_changes.filter("enrolled_by IS NULL AND withdrawn_by IS NULL")
    updates = skew_join(
        enrollments.drop(*mutable_cols),
        corrections.drop(*immutable_cols),
        ENROLLMENT_KEY,
    )
    inserts = net_changes.filter("enrolled_by >= coalesce(withdrawn_by, enrolled_by)")
    return updates.select(enrollments.columns).unionByName(
        inserts.select(enrollments.columns)
    )


def upsert_latest(snapshot: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply only the latest request per key to the marks snapshot, without validation."""
    latest = requests.dropna(subset=ENROLLMENT_KEY).groupBy(ENROLLMENT_KEY)
    latest = latest.agg(
        F.max_by("marks", "request_id").alias("marks"),
        F.max_by(F.col("request_type") == "withdraw", "request_id").alias("withdrawn"),
    )
    return upsert_by_key(
        snapshot, latest.filter("NOT withdrawn"), ENROLLMENT_KEY, touched=latest
    )


def _violates_constraint(column: str) -> Column:
    return get_violated_constraint(ENROLLMENTS.field(column), column).isNotNull()
