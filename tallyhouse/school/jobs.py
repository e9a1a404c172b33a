"""School job entry points. Jobs run against the database in ``store_dir`` or the raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import HISTORY_END
from tallyhouse.operators.changes import diff_snapshots
from tallyhouse.operators.effects import EffectsModel
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import scratch_scope
from tallyhouse.school import enrollments, forecast, imports, reports
from tallyhouse.school.database import ENROLLMENT_REQUESTS, STUDENT_IMPORTS, School
from tallyhouse.school.enrollments import CHANGE_TYPES, ENROLLMENT_KEY
from tallyhouse.sources.feeds import ENROLLMENTS, Feeds
from tallyhouse.sources.store import open_job_store


def build_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the database from valid rows, apply all change requests and return the results view."""
    school = School(spark, data_dir, store_dir)
    school.build()
    return school.results()


def enroll(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply pending enroll requests, assigning a grade and ID unless the enrollment already exists.

    With ``strict``, any rejected request raises ``BatchRejectedError`` and nothing is written.
    """
    school = School(spark, data_dir, store_dir)
    school.enroll(strict=strict)
    outcomes = school[ENROLLMENT_REQUESTS.name].filter("request_type = 'enroll'")
    return outcomes.select("request_id", "outcome", "enrollment_id", "grade")


def correct_marks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply pending marks and grade corrections; return all enrollments with correction counts."""
    school = School(spark, data_dir, store_dir)
    school.correct_marks()
    counts = (
        school[ENROLLMENT_REQUESTS.name]
        .filter("outcome = 'corrected'")
        .groupBy(ENROLLMENT_KEY)
        .count()
    )
    joined = skew_join(school["enrollments"], counts, ENROLLMENT_KEY, "left")
    return joined.selectExpr(
        "enrollment_id", "marks", "grade", "nvl(count, 0) AS corrections"
    )


def withdraw(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete the enrollments matching pending withdrawals and return the remaining enrollments."""
    school = School(spark, data_dir, store_dir)
    school.withdraw()
    return school["enrollments"].select(ENROLLMENTS.columns)


def enrollment_diff(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the latest change per enrollment key into the marks snapshot and return the diff."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "school_snapshots")
    with store.transaction(reset=True) as tx:
        tx.replace("old", enrollments.deduplicate_enrollments(feeds.read(ENROLLMENTS)))
        tx.replace(
            "new", enrollments.upsert_latest(tx["old"], feeds.requests(*CHANGE_TYPES))
        )
    changes = diff_snapshots(store["old"], store["new"], ENROLLMENT_KEY)
    return changes.selectExpr(
        *ENROLLMENT_KEY, "change_type", "old.marks old_marks", "new.marks new_marks"
    )


def import_students(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import students from CSV records, assigning new IDs and rejecting invalid records."""
    school = School(spark, data_dir, store_dir)
    school.import_students()
    student_cols = ["student_id", *imports.FIELDS]
    return school[STUDENT_IMPORTS.name].select("request_id", "outcome", *student_cols)


def marks_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: date = HISTORY_END,
    retrain: bool = True,
) -> DataFrame:
    """Predict marks for enrollments created on or after ``since``, training on earlier ones.

    The trained model is saved. If ``retrain`` is False, a saved model is reused when available.
    """
    enrollments_df = School(spark, data_dir, store_dir)["enrollments"]
    model_store = open_job_store(spark, store_dir, "school_marks_model")
    if retrain or "model" not in model_store:
        with scratch_scope():
            forecast.train(enrollments_df, since).save(model_store)
    return forecast.score(
        EffectsModel.load(model_store),
        enrollments_df.filter(forecast.enrolled_since(since)),
    )


def assign_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every enrollment in the raw feed with a grade derived from its marks."""
    return enrollments.with_grade(Feeds(spark, data_dir).read(ENROLLMENTS))


def results(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return enrollments with student, course, credits and grade, and register the SQL view."""
    return School(spark, data_dir, store_dir).results()


def student_average(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return average marks per enrolled student and register a SQL function keyed by student ID."""
    return School(spark, data_dir, store_dir).student_average()


def top_students(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the top three students by average marks."""
    school = School(spark, data_dir, store_dir)
    return reports.top_students(school["enrollments"], school["students"])


def course_headcount(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count enrollments per course name, including courses with no enrollments."""
    school = School(spark, data_dir, store_dir)
    return reports.course_headcount(school["enrollments"], school["courses"])


def failed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the enrollments with marks below 40, with student and course names."""
    school = School(spark, data_dir, store_dir)
    return reports.failed(school["enrollments"], school["students"], school["courses"])


def transcripts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each student's credits, credit-weighted average and overall rank."""
    school = School(spark, data_dir, store_dir)
    return reports.transcripts(
        school["enrollments"], school["students"], school["courses"]
    )
