"""The school's results view and reports.

Students are grouped by ID, while course headcounts combine courses that have the same name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_mean, zero_if_null, rounded_ratio
from tallyhouse.operators.windows import with_rank
from tallyhouse.plans.lineage import materialize
from tallyhouse.school.enrollments import deduplicate_enrollments

# Minimum marks to pass a course. Passing marks below 60 are still graded F.
PASS_MARK = 40


def results(
    enrollments: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return enrollments that match a student and a course, with names, credits and grade."""
    return _join_students_and_courses(enrollments, students, courses).select(
        "student_id",
        "course_id",
        F.col("name").alias("student_name"),
        "course_name",
        "credits",
        "marks",
        "grade",
        "enrolled_at",
    )


def failed(
    enrollments: DataFrame,
    students: DataFrame,
    courses: DataFrame,
    pass_mark: int = PASS_MARK,
) -> DataFrame:
    """Return the enrollments with marks below ``pass_mark``. Null marks do not count as failed."""
    joined = _join_students_and_courses(
        enrollments.filter(F.col("marks") < pass_mark), students, courses
    )
    return joined.select("enrollment_id", "name", "course_name", "marks", "grade")


def student_average(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Return each enrolled student's average marks, not weighted by credits."""
    averages = enrollments.groupBy("student_id").agg(
        exact_mean("marks").alias("average_marks")
    )
    return students.select("student_id", "name").join(averages, "student_id")


def top_students(enrollments: DataFrame, students: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` students by rounded average marks, breaking ties by lowest ID."""
    averages = student_average(enrollments, students).withColumnRenamed(
        "average_marks", "avg_marks"
    )
    return averages.orderBy(F.desc("avg_marks"), "student_id").limit(k)


def course_headcount(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Count enrollments per course name, including courses with no enrollments."""
    counts = enrollments.groupBy("course_id").agg(
        F.count("student_id").alias("students")
    )
    joined = courses.join(counts, "course_id", "left")
    return joined.groupBy("course_name").agg(
        zero_if_null(F.sum("students")).alias("total_students")
    )


def transcripts(
    enrollments: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    """Return each student's credits, credit-weighted average and rank by that average.

    Only courses with positive credits are included, using the student's first valid marks in each.
    """
    marks, credits = F.col("marks"), F.col("credits")
    eligible = deduplicate_enrollments(enrollments.filter(marks.between(0, 100)))
    eligible = eligible.join(courses.filter(credits > 0), "course_id")
    weighted_average = rounded_ratio(
        F.sum(marks.cast("bigint") * credits), F.sum(credits)
    )
    totals = eligible.groupBy("student_id").agg(
        F.count("*").alias("courses"),
        F.sum(credits).alias("credits_taken"),
        zero_if_null(F.sum(F.when(marks >= PASS_MARK, credits))).alias(
            "credits_passed"
        ),
        weighted_average.cast("decimal(5,2)").alias("weighted_average"),
    )
    totals = materialize(totals.join(students.select("student_id"), "student_id"))
    return with_rank(totals, [], "weighted_average", "overall_rank")


def _join_students_and_courses(
    enrollments: DataFrame, students: DataFrame, courses: DataFrame
) -> DataFrame:
    return enrollments.join(courses, "course_id").join(students, "student_id")
