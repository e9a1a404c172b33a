"""HR streaming job: maintains salaries from raise and new-salary requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.hr import salaries
from tallyhouse.hr.database import SALARY_LEDGER
from tallyhouse.hr.tables import EMPLOYEES
from tallyhouse.operators.changes import update_where
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.store import Transaction
from tallyhouse.streaming.consumer import StreamConsumer, find_requests_to_replay

_DECISIONS_TABLE = SALARY_LEDGER.name
_DECISION_KEY = ("employee_id", "request_id")


class SalaryChangeConsumer(StreamConsumer):
    """Maintains ``employees`` and ``salary_requests`` outcomes as if requests arrived in ID order.

    A late request rolls back and replays the employee's later requests: a raise may now apply to a
    higher salary, and a new salary may have become a decrease.
    """

    name = "stream_salary_changes"
    request_types = SALARY_LEDGER.request_types
    consults = (EMPLOYEES.feed,)
    orders = {"employees": ("employee_id",), _DECISIONS_TABLE: _DECISION_KEY}

    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {"employees": feeds.rows_for(EMPLOYEES)}

    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        requests_df = new_df
        employees_df = self.store["employees"]
        if _DECISIONS_TABLE in self.store:
            lookup = self.finder(new_df, "employee_id")
            replay_df = materialize(
                find_requests_to_replay(
                    lookup(self.store[_DECISIONS_TABLE]), new_df, "employee_id"
                )
            )
            requests_df = new_df.union(replay_df.select(new_df.columns))
            employees_df = materialize(
                _roll_back_salaries(lookup(employees_df), replay_df)
            )
        decisions_df = materialize(salaries.judge_changes(requests_df, employees_df))
        tx.merge(_DECISIONS_TABLE, decisions_df, _DECISION_KEY)
        tx.merge(
            "employees",
            salaries.with_final_salaries(employees_df, decisions_df),
            ["employee_id"],
        )


def _roll_back_salaries(employees_df: DataFrame, replay_df: DataFrame) -> DataFrame:
    """Restore each employee's salary to its value before their first request to be replayed."""
    prior_salaries_df = replay_df.groupBy("employee_id").agg(
        F.min_by("salary_before", "request_id").alias("earlier"),
        F.lit(True).alias("rewinds"),
    )
    df = employees_df.join(prior_salaries_df, "employee_id", "left")
    df = update_where(df, F.col("rewinds"), {"salary": F.col("earlier")})
    return df.select(employees_df.columns)
