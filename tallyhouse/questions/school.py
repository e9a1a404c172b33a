"""Queries on marks, grades and enrollments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.functions.money import exact_mean, zero_if_null
from tallyhouse.operators.changes import flag_new_keys
from tallyhouse.operators.joins import flag_parent_exists, union_all
from tallyhouse.operators.validation import propagate_group_rejection
from tallyhouse.operators.windows import with_rank
from tallyhouse.school.database import ENROLLMENT_REQUESTS, School
from tallyhouse.school.enrollments import GRADE_THRESHOLDS, ENROLLMENT_KEY
from tallyhouse.school.reports import PASS_MARK


def passing_marks_graded_f(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return enrollments that reach the pass mark but are still graded F."""
    enrollments = School(spark, data_dir, store_dir)["enrollments"]
    is_passing_f = F.col("marks").between(PASS_MARK, min(GRADE_THRESHOLDS.values()) - 1)
    return enrollments.filter(is_passing_f).select(
        "enrollment_id", *ENROLLMENT_KEY, "marks"
    )


def grade_distribution(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each grade with its minimum marks and enrollment count, including zero counts."""
    enrollments = School(spark, data_dir, store_dir)["enrollments"]
    values_sql = ", ".join(
        f"('{grade}', {cutoff})" for grade, cutoff in GRADE_THRESHOLDS.items()
    )
    grade_scale = spark.sql(
        f"VALUES {values_sql}, ('F', NULL) AS scale(grade, lowest_marks)"
    )
    counts = grade_scale.join(enrollments.groupBy("grade").count(), "grade", "left")
    return counts.select(
        "grade", "lowest_marks", zero_if_null("count").alias("enrollments")
    )


def course_averages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the average marks per course."""
    enrollments = School(spark, data_dir, store_dir)["enrollments"]
    return enrollments.groupBy("course_id").agg(
        exact_mean("marks").alias("average_marks")
    )


def class_ranks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank enrollments by descending marks within each course."""
    enrollments = School(spark, data_dir, store_dir)["enrollments"]
    marks = enrollments.select("enrollment_id", "course_id", "marks")
    return with_rank(marks, ["course_id"], "marks", "class_rank")


def monthly_enrollments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count new enrollments per month."""
    enrollments = School(spark, data_dir, store_dir)["enrollments"]
    by_month = enrollments.groupBy(format_year_month("enrolled_at").alias("month"))
    return by_month.agg(F.count("*").alias("enrollments"))


def expected_rosters(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return enrolled student-course pairs, plus the first pending request for each new pair."""
    db = School(spark, data_dir, store_dir)
    enrolled = db["enrollments"].select(ENROLLMENT_KEY)
    requests = db.pending(ENROLLMENT_REQUESTS, request_type="enroll").dropna(
        subset=ENROLLMENT_KEY
    )
    requests = flag_new_keys(
        requests, enrolled, ENROLLMENT_KEY, "request_id", "new", where=F.lit(True)
    )
    return union_all(
        [enrolled, requests.filter("new").select(*ENROLLMENT_KEY, "request_id")]
    )


def timetable_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate pending enrollment requests, rejecting all of a student's if a course is unknown."""
    db = School(spark, data_dir, store_dir)
    requests = db.pending(ENROLLMENT_REQUESTS, request_type="enroll").select(
        "request_id", *ENROLLMENT_KEY
    )
    by_student = flag_parent_exists(
        requests, "course_id", db["courses"], "offered"
    ).groupBy("student_id")
    reasons = by_student.agg(
        F.when(~F.bool_and("offered"), "unknown_course").alias("reason")
    )
    return propagate_group_rejection(
        requests, reasons, "student_id", no_unit="no_student"
    )
