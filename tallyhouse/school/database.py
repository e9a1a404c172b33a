"""The school database. An enrollment's grade is derived from its marks only at insert time."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.database import Database, change
from tallyhouse.ledger import RequestLedger
from tallyhouse.loader import TableLoader
from tallyhouse.operators.changes import highest, upsert_by_key
from tallyhouse.operators.joins import semi_join, union_all
from tallyhouse.operators.timeline import Timeline, iterate_to_fixed_point
from tallyhouse.operators.validation import require_no_violations
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.schema import TableProvider
from tallyhouse.school import enrollments, imports, reports
from tallyhouse.school.catalog import DEFINITIONS
from tallyhouse.school.enrollments import CHANGE_TYPES, SUCCESS_OUTCOMES, ENROLLMENT_KEY
from tallyhouse.school.tables import ENROLLMENTS, SCHEMA
from tallyhouse.sources.feeds import PEOPLE
from tallyhouse.sources.landing import land_payloads
from tallyhouse.sources.store import Transaction

ENROLLMENT_REQUESTS = RequestLedger(
    "enrollment_requests", CHANGE_TYPES, SUCCESS_OUTCOMES
)
STUDENT_IMPORTS = RequestLedger(
    "student_imports", ("add_student",), successes=("inserted",)
)


class School(Database):
    schema = SCHEMA
    ledgers = (STUDENT_IMPORTS, ENROLLMENT_REQUESTS)
    definitions = DEFINITIONS
    builds_on_requests = True

    @change
    def enroll(
        self, requests: DataFrame | None = None, strict: bool = False
    ) -> DataFrame:
        """Enroll each ``student_id`` in a ``course_id``, deriving the grade from ``marks``.

        With ``strict``, any rejected request raises ``BatchRejectedError`` and nothing is written.
        """
        return self._apply(
            self.pending(ENROLLMENT_REQUESTS, requests, "enroll"), strict
        )

    @change
    def correct_marks(self, requests: DataFrame | None = None) -> DataFrame:
        """Set ``marks`` and ``grade`` as submitted for each ``student_id`` and ``course_id``."""
        return self._apply(self.pending(ENROLLMENT_REQUESTS, requests, "correct_marks"))

    @change
    def withdraw(self, requests: DataFrame | None = None) -> DataFrame:
        """Withdraw each ``student_id`` from a ``course_id``."""
        return self._apply(self.pending(ENROLLMENT_REQUESTS, requests, "withdraw"))

    @change
    def change_enrollments(self, requests: DataFrame | None = None) -> DataFrame:
        """Apply a mixed batch of enrollments, corrections and withdrawals in request ID order."""
        return self._apply(self.pending(ENROLLMENT_REQUESTS, requests))

    @change
    def import_students(self, requests: DataFrame | None = None) -> DataFrame:
        """Insert a student with a new ID for each valid CSV record in ``payload``."""
        return self._import(self.pending(STUDENT_IMPORTS, requests))

    def apply_between_deletes(self, timeline: Timeline) -> None:
        imported = self._import(
            self.asked(STUDENT_IMPORTS), timeline.deletes_of("students")
        )
        timeline.born("students", imported)
        self._apply(
            timeline.while_present(
                self.asked(ENROLLMENT_REQUESTS), "students", "courses"
            )
        )

    def submitted(self, name: str) -> DataFrame:
        df = super().submitted(name)
        if name == "enrollments":
            return enrollments.with_grade(df).select(ENROLLMENTS.columns)
        return df

    def used_ids(self, name: str) -> list[DataFrame]:
        id_sources = super().used_ids(name)
        # The ID of an enrollment that was created and later withdrawn exists only in the ledger.
        if name == "enrollments" and ENROLLMENT_REQUESTS.name in self:
            id_sources.append(self[ENROLLMENT_REQUESTS.name])
        # Students share an ID space with all other person types.
        if name == "students" and self.feeds:
            id_sources.append(
                self.feeds.read(PEOPLE).selectExpr("person_id AS student_id")
            )
        return id_sources

    def check(
        self,
        name: str,
        df: DataFrame,
        tables: TableProvider,
        existing: DataFrame | None = None,
    ) -> DataFrame:
        if name == "enrollments":
            df = enrollments.with_grade(df)
        return super().check(name, df, tables, existing)

    def load_tables(self, loader: TableLoader, tx: Transaction) -> None:
        loader.load("students")
        loader.load("courses")
        loader.hold("enrollments")
        loaded = loader["enrollments"].select(ENROLLMENTS.columns)
        last_id = highest("enrollment_id", self.submitted("enrollments"))
        accepted = _record_outcomes(
            tx,
            _evaluate_requests(self.feeds.requests(*CHANGE_TYPES), loaded, loader),
            last_id,
        )
        upserts = enrollments.apply_enrollment_changes(loaded, accepted)
        tx.replace(
            "enrollments",
            upsert_by_key(loaded, upserts, ENROLLMENT_KEY, touched=accepted),
        )

    def reports(self, tables: TableProvider) -> Iterator[tuple[str, DataFrame]]:
        enrollments_df = tables["enrollments"]
        students = tables["students"]
        courses = tables["courses"]
        yield "top_students", reports.top_students(enrollments_df, students)
        yield "course_headcount", reports.course_headcount(enrollments_df, courses)
        yield "failed", reports.failed(enrollments_df, students, courses)

    def offer_views(self) -> None:
        self.results()
        self.student_average()

    def results(self) -> DataFrame:
        """Register and return the ``school_results`` view."""
        results = reports.results(
            self["enrollments"], self["students"], self["courses"]
        )
        return self.offer("school_results", results)

    def student_average(self) -> DataFrame:
        """Register the SQL table function ``school_student_average(student_id)``.

        Returns the averages for all enrolled students.
        """
        averages = reports.student_average(self["enrollments"], self["students"])
        return self.offer("school_student_average", averages)

    def _import(
        self, requests: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Import students. Interleaved ``deletes`` release emails for reuse by later requests."""
        students = self["students"]
        last_id = self.last_id("students")
        is_inserted = F.col("outcome") == "inserted"

        def evaluate_imports(released_emails: DataFrame | None) -> DataFrame:
            parsed = materialize(
                imports.parse_students(lines, students, released_emails)
            )
            return with_sequential_ids(
                parsed, "request_id", "student_id", last_id, is_inserted
            )

        def run_iteration(released_emails: DataFrame) -> tuple[DataFrame, DataFrame]:
            outcomes = materialize(evaluate_imports(released_emails))
            return outcomes, _get_released_emails(
                union_all([students, outcomes.filter(is_inserted)]), deletes
            )

        with scratch_scope(), self.transaction() as tx:
            lines = land_payloads(requests, self.path("landed_students"))
            if deletes is None:
                outcomes = evaluate_imports(None)
            else:
                existing = students.selectExpr("*", "bigint(NULL) AS request_id")
                outcomes = iterate_to_fixed_point(
                    run_iteration, _get_released_emails(existing, deletes)
                )
            inserts = STUDENT_IMPORTS.record(tx, outcomes)
            inserts = inserts.withColumnRenamed("requested_at", "created_at")
            tx.merge("students", inserts, ["student_id"])
            return tx.appended(STUDENT_IMPORTS.name)

    def _apply(self, requests: DataFrame, strict: bool = False) -> DataFrame:
        with scratch_scope(), self.transaction() as tx:
            matched = materialize(
                semi_join(self["enrollments"], requests, ENROLLMENT_KEY)
            )
            outcomes = _evaluate_requests(requests, matched, self)
            if strict:
                require_no_violations(
                    ENROLLMENT_REQUESTS.refusals(outcomes), "A request was refused"
                )
            accepted = _record_outcomes(tx, outcomes, self.last_id("enrollments"))
            upserts = enrollments.apply_enrollment_changes(matched, accepted)
            tx.merge("enrollments", upserts, ENROLLMENT_KEY, touched=accepted)
            return tx.appended(ENROLLMENT_REQUESTS.name)


def _get_released_emails(students: DataFrame, deletes: DataFrame) -> DataFrame:
    """Return each deleted student's email and the ``turn`` of the delete that released it.

    This is the student's earliest delete after the request that inserted them, if there was one.
    """
    matched = students.join(deletes, "student_id").filter(
        "request_id IS NULL OR request_id < turn"
    )
    return (
        matched.groupBy("student_id", "email")
        .agg(F.min("turn").alias("turn"))
        .drop("student_id")
    )


def _evaluate_requests(
    requests: DataFrame, existing: DataFrame, tables: TableProvider
) -> DataFrame:
    parent_tables = tables["students"], tables["courses"]
    return materialize(enrollments.evaluate_changes(requests, existing, *parent_tables))


def _record_outcomes(
    tx: Transaction, outcomes: DataFrame, last_id: Column
) -> DataFrame:
    """Assign enrollment IDs, record outcomes and return accepted rows with enrollment columns."""
    is_enrolled = F.col("outcome") == "enrolled"
    outcomes = with_sequential_ids(
        outcomes, "request_id", "enrollment_id", last_id, is_enrolled
    )
    return ENROLLMENT_REQUESTS.record(tx, outcomes).withColumnRenamed(
        "requested_at", "enrolled_at"
    )
