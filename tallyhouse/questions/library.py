"""Queries on books, loans and members."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day, format_year_month
from tallyhouse.library.database import (
    ISSUE_LEDGER,
    LOAN_UPDATE_LEDGER,
    LibraryDatabase,
)
from tallyhouse.library.tables import ISSUED_BOOKS
from tallyhouse.operators.changes import apply_latest_updates, diff_snapshots
from tallyhouse.operators.validation import accepted, check_values, reject_where


def all_loans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the deduplicated loans with all columns."""
    return LibraryDatabase(spark, data_dir, store_dir)["issued_books"]


def loan_lengths(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the allowed and actual duration of each loan, in days."""
    db = LibraryDatabase(spark, data_dir, store_dir)
    return db.narrow("issued_books", "issue_date", "due_date", "return_date").select(
        "issue_id",
        F.datediff("due_date", "issue_date").alias("days_allowed"),
        F.datediff("return_date", "issue_date").alias("days_kept"),
    )


def books_on_loan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return books with fewer available than total copies, and the number of copies on loan."""
    books = LibraryDatabase(spark, data_dir, store_dir)["books"]
    on_loan = books.filter(F.col("available_copies") < F.col("total_copies"))
    return on_loan.selectExpr(
        "book_id", "title", "total_copies - available_copies AS copies_out"
    )


def books_per_genre(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count books per genre."""
    books = LibraryDatabase(spark, data_dir, store_dir)["books"]
    return books.groupBy("genre").agg(F.count("*").alias("books"))


def returns_per_book(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each borrowed book's loans and how many of them have a return date."""
    db = LibraryDatabase(spark, data_dir, store_dir)
    by_book = db.narrow("issued_books", "book_id", "return_date").groupBy("book_id")
    return by_book.agg(
        F.count("*").alias("loans"), F.count("return_date").alias("returned")
    )


def membership_growth(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return new and cumulative member counts per month.

    The unpartitioned window is safe because its input has only one row per month.
    """
    members = LibraryDatabase(spark, data_dir, store_dir)["members"]
    by_month = members.groupBy(format_year_month("join_date").alias("month"))
    signups = by_month.agg(F.count("*").alias("joined"))
    return signups.withColumn("members", F.sum("joined").over(Window.orderBy("month")))


def requester_loan_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the loan history of every member with a pending loan request."""
    db = LibraryDatabase(spark, data_dir, store_dir)
    db.member_history()
    return spark.sql(
        "SELECT h.* FROM {requesters} r, LATERAL library_member_history(r.member_id) h",
        requesters=db.pending(ISSUE_LEDGER)
        .select("member_id")
        .distinct()
        .hint("rebalance"),
    )


def due_date_check(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, max_days: int = 21
) -> DataFrame:
    """Return pending loan requests, with a rejection reason for those exceeding ``max_days``."""
    requests = LibraryDatabase(spark, data_dir, store_dir).pending(ISSUE_LEDGER)
    exceeds_max_days = F.datediff("due_date", to_day("requested_at")) > max_days
    validated = reject_where(requests, exceeds_max_days, "Loan period too long")
    return validated.select("request_id", "due_date", "reason")


def status_change_preview(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the old and new status of each loan that valid pending updates would change."""
    db = LibraryDatabase(spark, data_dir, store_dir)
    before = db.narrow("issued_books", "status")
    updates = db.pending(LOAN_UPDATE_LEDGER)
    updates = accepted(check_values(updates, [ISSUED_BOOKS.field("status")]))
    after = apply_latest_updates(before, updates, "issue_id", "request_id", ["status"])
    changes = diff_snapshots(before, after, ["issue_id"]).filter(
        "change_type = 'update'"
    )
    return changes.selectExpr(
        "issue_id", "old.status AS old_status", "new.status AS new_status"
    )
