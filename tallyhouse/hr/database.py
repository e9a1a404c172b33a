"""The HR database, which rejects negative salaries and salary decreases."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from tallyhouse.database import Database, change
from tallyhouse.hr import reports, salaries
from tallyhouse.hr.catalog import DEFINITIONS
from tallyhouse.hr.tables import SCHEMA
from tallyhouse.ledger import RequestLedger
from tallyhouse.loader import TableLoader
from tallyhouse.operators.changes import upsert_by_key
from tallyhouse.operators.timeline import Timeline
from tallyhouse.operators.validation import reject_where, require_no_violations
from tallyhouse.plans.lineage import scratch_scope
from tallyhouse.schema import TableProvider
from tallyhouse.sources.feeds import with_argument_columns
from tallyhouse.sources.store import Transaction

SALARY_LEDGER = RequestLedger(
    "salary_requests",
    ("raise_salary", "set_salary"),
    successes=("applied",),
    messages={"decrease": salaries.SALARY_DECREASE_MESSAGE},
)


class HrDatabase(Database):
    schema = SCHEMA
    ledgers = (SALARY_LEDGER,)
    definitions = DEFINITIONS
    builds_on_requests = True

    @change
    def raise_salaries(self, requests: DataFrame | None = None) -> DataFrame:
        """Raise the salary of each ``employee_id`` by ``raise_pct``, rounded to cents."""
        raise_requests = self.pending(SALARY_LEDGER, requests, "raise_salary")
        return self._apply(salaries.judge_raises, raise_requests)

    @change
    def set_salaries(
        self, requests: DataFrame | None = None, strict: bool = False
    ) -> DataFrame:
        """Set the salary of each ``employee_id`` to ``new_salary``, unless that is a decrease.

        With ``strict``, any decrease raises ``BatchRejectedError`` and nothing is written.
        """
        update_requests = self.pending(SALARY_LEDGER, requests, "set_salary")
        return self._apply(salaries.judge_new_salaries, update_requests, strict)

    @change
    def change_salaries(
        self, requests: DataFrame | None = None, strict: bool = False
    ) -> DataFrame:
        """Apply a mixed batch of ``raise_salary`` and ``set_salary`` requests in request id order."""
        return self._apply(
            salaries.judge_changes, self.pending(SALARY_LEDGER, requests), strict
        )

    def apply_between_deletes(self, timeline: Timeline) -> None:
        self.change_salaries(
            timeline.while_present(self.asked(SALARY_LEDGER), "employees")
        )

    def check(
        self,
        name: str,
        rows: DataFrame,
        tables: TableProvider,
        existing: DataFrame | None = None,
    ) -> DataFrame:
        if name == "employees":
            rows = salaries.reject_negative_salaries(rows)
        return super().check(name, rows, tables, existing)

    def check_update(self, name: str, rows: DataFrame) -> DataFrame:
        if name == "employees":
            return reject_where(
                rows, "salary < old.salary", salaries.SALARY_DECREASE_MESSAGE
            )
        return rows

    def load_tables(self, loader: TableLoader, tx: Transaction) -> None:
        loader.load("projects")
        loader.load_list("departments")
        loader.hold("employees")
        loader.load("employee_projects")
        employees = loader["employees"]
        raise_requests = with_argument_columns(
            self.feeds.requests("raise_salary"), *SALARY_LEDGER.request_types
        )
        applied_df = SALARY_LEDGER.record(
            tx, salaries.judge_raises(raise_requests, employees)
        )
        updated_df = salaries.with_final_salaries(employees, applied_df)
        tx.replace("employees", upsert_by_key(employees, updated_df, ["employee_id"]))

    def reports(self, tables: TableProvider) -> Iterator[tuple[str, DataFrame]]:
        yield "ongoing_projects", reports.ongoing_projects(tables["projects"])
        employees = tables["employees"]
        assignments = tables["employee_projects"]
        yield "unassigned_employees", reports.unassigned_employees(
            employees, assignments
        )
        yield "top_department", reports.top_department(employees, tables["departments"])
        yield "salary_rank", reports.salary_rank(employees)
        yield "cumulative_salary", reports.cumulative_salary(employees)

    def offer_views(self) -> None:
        self.employee_details()
        self.department_summary()
        self.employee_projects()

    def employee_details(self) -> DataFrame:
        """Register and return the ``hr_employee_details`` view."""
        details_df = reports.employee_details(self["employees"], self["departments"])
        return self.offer("hr_employee_details", details_df)

    def department_summary(self) -> DataFrame:
        """The view ``hr_department_summary``."""
        summary_df = reports.department_summary(self["employees"], self["departments"])
        return self.offer("hr_department_summary", summary_df)

    def employee_projects(self) -> DataFrame:
        """Register the table function ``hr_employee_projects(employee_id)``; return its unfiltered rows."""
        assignments_df = reports.employee_projects(
            self["employee_projects"], self["projects"]
        )
        return self.offer("hr_employee_projects", assignments_df)

    def _apply(
        self, evaluate: Callable, requests: DataFrame, strict: bool = False
    ) -> DataFrame:
        employees = self["employees"]
        with scratch_scope(), self.transaction() as tx:
            outcomes_df = evaluate(requests, employees)
            if strict:
                require_no_violations(
                    outcomes_df.filter("outcome = 'decrease'"),
                    salaries.SALARY_DECREASE_MESSAGE,
                )
            updated_df = salaries.with_final_salaries(
                employees, SALARY_LEDGER.record(tx, outcomes_df)
            )
            tx.merge("employees", updated_df, ["employee_id"])
            return tx.appended(SALARY_LEDGER.name)
