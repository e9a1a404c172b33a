"""Salary change validation. Requests are applied in ID order, and decreases are rejected."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    from_hundredths,
    increase_by_percent,
    to_hundredths,
)
from tallyhouse.hr.tables import EMPLOYEES, SALARY_LIMIT
from tallyhouse.operators.balances import compound_raises
from tallyhouse.operators.blocks import BlockPlan, plan_blocks
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.validation import reject_where
from tallyhouse.operators.windows import (
    preceding_max,
    with_running_aggregates_in_blocks,
)
from tallyhouse.plans.lineage import materialize

# Rejection messages for invalid salaries.
NEGATIVE_SALARY_MESSAGE = "Salary cannot be negative"
SALARY_DECREASE_MESSAGE = "Salary decrease not allowed"

OUTCOME_COLUMNS = [
    "request_id",
    "employee_id",
    "outcome",
    "salary_before",
    "salary_after",
]

_SALARY_TYPE = EMPLOYEES.field("salary").type


def reject_negative_salaries(employees: DataFrame) -> DataFrame:
    return reject_where(employees, "salary < 0", NEGATIVE_SALARY_MESSAGE)


def judge_raises(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``outcome``, ``salary_before`` and ``salary_after`` to requests with a ``raise_pct``.

    Each raise compounds on the previous rounded result: 100.05 raised twice by 10% gives
    110.06 and then 121.07.
    """
    return _validate_requests(requests, employees, _apply_prior_raises)


def judge_new_salaries(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``outcome``, ``salary_before`` and ``salary_after`` to requests with a ``new_salary``."""
    return _validate_requests(requests, employees, _apply_prior_salary_updates)


def judge_changes(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Add ``outcome``, ``salary_before`` and ``salary_after`` to mixed raises and salary updates.

    Each request is validated against the salary resulting from earlier requests.
    """
    return _validate_requests(
        requests, employees, _apply_prior_salary_updates, _apply_prior_raises
    )


def with_final_salaries(employees: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the employees referenced in ``outcomes``, updated with their final salaries."""
    final_salaries = outcomes.groupBy("employee_id").agg(
        F.max("salary_after").alias("salary")
    )
    return (
        employees.drop("salary")
        .join(final_salaries, "employee_id")
        .select(employees.columns)
    )


def _validate_requests(
    requests: DataFrame,
    employees: DataFrame,
    *steps: Callable[[BlockPlan, DataFrame], DataFrame]
) -> DataFrame:
    """Initialize ``salary_before`` to the stored salary, apply the steps, and compute outcomes."""
    per_employee = plan_blocks(requests, ["employee_id"], "request_id")
    stored_salaries = employees.selectExpr(
        "employee_id", "salary AS salary_before", "true AS employed"
    )
    rows = skew_join(requests, stored_salaries, "employee_id", "left")
    for step in steps:
        rows = step(per_employee, rows)
    return rows.select(*requests.columns, *_outcome_columns())


def _apply_prior_salary_updates(per_employee: BlockPlan, rows: DataFrame) -> DataFrame:
    """Raise ``salary_before`` to the highest in-range salary requested earlier.

    Decreases are rejected, so that maximum is a lower bound on the current salary.
    """
    new_salary = F.col("new_salary")
    return _update_salary_before(
        per_employee,
        rows,
        F.when(~_is_raise() & (F.abs(new_salary) <= SALARY_LIMIT), new_salary),
    )


def _apply_prior_raises(per_employee: BlockPlan, rows: DataFrame) -> DataFrame:
    basis_points = F.when(_is_raise(), to_hundredths(F.col("raise_pct")))
    salary_cents = to_hundredths(F.col("salary_before"))
    limit_cents = int(SALARY_LIMIT * 100)
    compounded = compound_raises(
        materialize(rows),
        "employee_id",
        "request_id",
        basis_points,
        salary_cents,
        limit_cents,
    )
    return _update_salary_before(
        per_employee, materialize(compounded), from_hundredths(F.col("balance"))
    )


def _update_salary_before(
    per_employee: BlockPlan, rows: DataFrame, candidate_salary: Column
) -> DataFrame:
    """Raise ``salary_before`` to the employee's highest preceding ``candidate_salary``."""
    rows = with_running_aggregates_in_blocks(
        per_employee, rows, peak=preceding_max(candidate_salary)
    )
    salary_before = F.when(F.col("employed"), F.greatest("salary_before", "peak"))
    return rows.withColumn("salary_before", salary_before.cast(_SALARY_TYPE)).drop(
        "peak"
    )


def _is_raise() -> Column:
    return F.col("request_type") == "raise_salary"


def _outcome_columns() -> list[Column]:
    salary_before = F.col("salary_before")
    new_salary = F.col("new_salary")
    proposed_salary = F.when(
        _is_raise(), increase_by_percent(salary_before, F.col("raise_pct"))
    ).otherwise(new_salary)
    magnitude = F.when(_is_raise(), proposed_salary).otherwise(F.abs(new_salary))
    outcome = (
        F.when(F.col("employed").isNull(), "unknown_employee")
        .when(proposed_salary.isNull(), "null_salary")
        .when(proposed_salary < salary_before, "decrease")
        .when(magnitude > SALARY_LIMIT, "overflow")
        .otherwise("applied")
    )
    salary_after = F.when(
        outcome == "applied", proposed_salary.try_cast(_SALARY_TYPE)
    ).otherwise(salary_before)
    return [outcome.alias("outcome"), salary_before, salary_after.alias("salary_after")]
