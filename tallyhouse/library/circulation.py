"""Book loan and return processing.

Every new loan decrements ``available_copies`` regardless of its status, and only a transition from
Issued to Returned increments it. The count is never recomputed from the open loans.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import is_one_of
from tallyhouse.library.tables import ISSUED_BOOKS, LOAN_STATUSES
from tallyhouse.operators.blocks import plan_blocks
from tallyhouse.operators.changes import apply_deltas, apply_latest_updates
from tallyhouse.operators.joins import flag_parent_exists, skew_join
from tallyhouse.operators.validation import normalize_enum_values
from tallyhouse.operators.windows import (
    preceding_max,
    preceding_sum,
    running_sum,
    with_previous_value_in_blocks,
    with_running_aggregates_in_blocks,
)
from tallyhouse.plans.lineage import materialize

# Rejection message for a book that is unknown or out of stock.
NOT_AVAILABLE_MESSAGE = "Book not available"


def take_copies(
    books: DataFrame, new_loans: DataFrame, whole: bool = False
) -> DataFrame:
    """Decrement ``available_copies`` once per loan, allowing negative counts.

    Return only the affected books, or the full table if ``whole`` is set.
    """
    return apply_deltas(books, new_loans, "book_id", whole, available_copies=F.lit(-1))


def give_back_copies(
    books: DataFrame, returns: DataFrame, whole: bool = False
) -> DataFrame:
    """Increment ``available_copies`` once per returned loan.

    Return only the affected books, or the full table if ``whole`` is set.
    """
    return apply_deltas(books, returns, "book_id", whole, available_copies=F.lit(1))


def is_return(old_status: Column | str, new_status: Column | str) -> Column:
    return is_one_of(old_status, "Issued") & is_one_of(new_status, "Returned")


def validate_issue_requests(
    requests: DataFrame, books: DataFrame, members: DataFrame
) -> DataFrame:
    """Validate issue requests in ID order, adding ``outcome`` and, if issued, ``copies_after``."""
    per_book = plan_blocks(requests, ["book_id"], "request_id")
    rows = _with_stock_and_eligibility(requests, books, members)
    rows = with_running_aggregates_in_blocks(
        per_book, rows, asked_before=preceding_sum("asks")
    )
    remaining_copies = zero_if_null("available_copies") - zero_if_null("asked_before")
    outcome = _issue_outcome(remaining_copies > 0)
    copies_after = F.when(outcome == "issued", remaining_copies - 1).alias(
        "copies_after"
    )
    return rows.select(*requests.columns, outcome.alias("outcome"), copies_after)


def validate_issues_with_returns(
    requests: DataFrame, returns: DataFrame, books: DataFrame, members: DataFrame
) -> DataFrame:
    """Like ``validate_issue_requests``, but returned copies are available to later requests.

    A rejected request does not consume a copy, so a running count of requests is not enough. The
    number rejected so far equals the largest shortfall of supply against cumulative demand, so it
    can be computed with a running sum followed by a running maximum.
    """
    returns = returns.selectExpr("request_id", "book_id", "1 AS returned")
    rows = _with_stock_and_eligibility(
        requests.unionByName(returns, allowMissingColumns=True), books, members
    )
    demand = F.when(F.col("returned").isNull(), F.col("asks"))
    rows = materialize(rows.withColumn("asks", zero_if_null(demand)))
    per_book = plan_blocks(rows, ["book_id"], "request_id")
    rows = with_running_aggregates_in_blocks(
        per_book, rows, asked=running_sum("asks"), back=running_sum("returned")
    )
    supply = F.greatest(F.lit(0), F.col("available_copies") + zero_if_null("back"))
    rows = rows.withColumn("shortfall", F.col("asked") - supply)
    rows = with_running_aggregates_in_blocks(
        per_book, rows, worst=preceding_max("shortfall")
    )
    is_available = F.col("shortfall") - F.col("asks") < F.greatest(F.lit(0), "worst")
    outcome = _issue_outcome(is_available)
    remaining_copies = F.greatest(F.lit(0), "worst") - F.col("shortfall")
    copies_after = F.when(outcome == "issued", remaining_copies).alias("copies_after")
    issue_rows = rows.filter("returned IS NULL")
    return issue_rows.select(*requests.columns, outcome.alias("outcome"), copies_after)


def new_loans(issued: DataFrame) -> DataFrame:
    """Build loan rows from issued requests, with null issue date, return date and status."""
    null_column_types = {
        "issue_date": "date",
        "return_date": "date",
        "status": "string",
    }
    null_columns = {
        name: F.lit(None).cast(data_type)
        for name, data_type in null_column_types.items()
    }
    return issued.withColumns(null_columns).select(ISSUED_BOOKS.columns)


def validate_loan_updates(requests: DataFrame, loans: DataFrame) -> DataFrame:
    """Add ``outcome``, ``book_id`` and a ``restocks`` flag to loan status updates.

    Each update is compared with the status set by the previous valid update, so the same loan can
    trigger more than one restock.
    """
    stored_loans = loans.selectExpr(
        "issue_id", "book_id", "status AS stored_status", "true AS on_file"
    )
    outcome = (
        F.when(F.col("on_file").isNull(), "unknown_loan")
        .when(~is_one_of("status", *LOAN_STATUSES), "bad_status")
        .otherwise("updated")
    )
    rows = skew_join(requests, stored_loans, "issue_id", "left").withColumn(
        "outcome", outcome
    )
    is_valid = F.col("outcome") == "updated"
    per_loan = plan_blocks(requests, ["issue_id"], "request_id")
    rows = with_previous_value_in_blocks(
        per_loan, rows, "old", F.col("status"), is_valid, F.col("stored_status")
    )
    restocks = (
        (is_valid & is_return("old", "status")).eqNullSafe(True).alias("restocks")
    )
    return rows.select(*requests.columns, "book_id", "outcome", restocks)


def apply_loan_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the updated loans with the status and return date from their latest valid update."""
    updated_loans = apply_latest_updates(
        loans, updates, "issue_id", "request_id", ["status", "return_date"]
    )
    return normalize_enum_values(updated_loans, ISSUED_BOOKS.fields)


def _with_stock_and_eligibility(
    requests: DataFrame, books: DataFrame, members: DataFrame
) -> DataFrame:
    """Add the book's initial stock and ``asks``, which is 1 for a known or null member, else 0."""
    rows = flag_parent_exists(requests, "member_id", members, "enrolled")
    rows = rows.withColumn("asks", F.expr("IF(enrolled OR member_id IS NULL, 1, 0)"))
    return skew_join(
        rows, books.select("book_id", "available_copies"), "book_id", "left"
    )


def _issue_outcome(is_available: Column) -> Column:
    return (
        F.when(~is_available, "not_available")
        .when(F.col("asks") == 0, "unknown_member")
        .otherwise("issued")
    )
