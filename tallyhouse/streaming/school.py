"""School streaming job: processes enrollments, corrections and withdrawals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.changes import upsert_by_key
from tallyhouse.operators.joins import anti_join
from tallyhouse.plans.lineage import materialize
from tallyhouse.school import enrollments
from tallyhouse.school.enrollments import CHANGE_TYPES, SUCCESS_OUTCOMES, ENROLLMENT_KEY
from tallyhouse.school.tables import COURSES, ENROLLMENTS, STUDENTS
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.store import Transaction
from tallyhouse.streaming.consumer import StreamConsumer


class EnrollmentChangeConsumer(StreamConsumer):
    """Maintains ``enrollments``, one row per student and course, as if requests arrived in ID order.

    A late withdrawal can make a rejected enrollment valid, and with it a later correction. Each
    (student, course) pair in a batch is therefore recomputed from its full request history.
    """

    name = "stream_enrollment_changes"
    request_types = CHANGE_TYPES
    consults = (ENROLLMENTS.feed, STUDENTS.feed)
    orders = {
        "students": ("student_id",),
        **dict.fromkeys(
            ("enrollments", "submitted_enrollments", "changes"), tuple(ENROLLMENT_KEY)
        ),
    }

    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {"enrollments": _build_initial_enrollments(feeds.rows_for(ENROLLMENTS))}

    def reference_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {
            "students": feeds.rows_for(STUDENTS).select("student_id"),
            "submitted_enrollments": feeds.rows_for(ENROLLMENTS),
        }

    def unheld(self, name: str, df: DataFrame) -> DataFrame:
        if name != "enrollments":
            return df
        return anti_join(
            df, self.finder(df, *ENROLLMENT_KEY)(self.store[name]), ENROLLMENT_KEY
        )

    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        tx.append("changes", new_df)
        lookup = self.finder(new_df, *ENROLLMENT_KEY)
        initial_df = materialize(
            _build_initial_enrollments(lookup(self.store["submitted_enrollments"]))
        )
        history_df = lookup(tx["changes"])
        students_df = self.narrowed("students", new_df, "student_id")
        decisions_df = enrollments.evaluate_changes(
            history_df, initial_df, students_df, self.feeds.rows_for(COURSES)
        )
        accepted_df = materialize(
            decisions_df.filter(F.col("outcome").isin(*SUCCESS_OUTCOMES))
        )
        changed_df = enrollments.apply_enrollment_changes(initial_df, accepted_df)
        current_df = upsert_by_key(
            initial_df, changed_df, ENROLLMENT_KEY, touched=accepted_df
        )
        tx.merge("enrollments", current_df, ENROLLMENT_KEY, touched=new_df)


def _build_initial_enrollments(submitted_df: DataFrame) -> DataFrame:
    return enrollments.with_grade(enrollments.deduplicate_enrollments(submitted_df))
