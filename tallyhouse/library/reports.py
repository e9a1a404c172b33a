"""Library views and reports. Status matching is case-insensitive; titles are compared exactly."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.functions.text import is_one_of
from tallyhouse.operators.windows import with_rank
from tallyhouse.plans.lineage import materialize


def active_loans(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Return Issued loans with member name and title. Loans marked Late are excluded."""
    enriched = _join_members_and_books(
        loans.filter(is_one_of("status", "Issued")), members, books
    )
    columns = ["issue_id", "member_name", "title", "issue_date", "due_date"]
    return enriched.select(*columns, F.lit("Issued").alias("status"))


def late_returns(loans: DataFrame, members: DataFrame, books: DataFrame) -> DataFrame:
    """Return loans that were returned after their due date, with the number of days late."""
    late_loans = loans.filter(is_one_of("status", "Returned")).filter(
        "return_date > due_date"
    )
    days_late = F.datediff("return_date", "due_date").alias("days_late")
    columns = ["issue_id", "member_name", "title", "due_date", "return_date"]
    return _join_members_and_books(late_loans, members, books).select(
        *columns, days_late
    )


def member_history(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Return all loans that have a member ID and a matching book, with values as stored."""
    enriched = loans.filter("member_id IS NOT NULL").join(books, "book_id")
    return enriched.select(
        "issue_id", "member_id", "title", "issue_date", "return_date", "status"
    )


def member_rank(loans: DataFrame) -> DataFrame:
    """Rank all borrowers by loan count."""
    counts = materialize(count_loans(loans, "member_id", "total_books"))
    return with_rank(counts, [], "total_books", "borrow_rank")


def latest_loan(loans: DataFrame) -> DataFrame:
    """Return each borrower's latest loan. Null dates sort oldest; the highest ID breaks ties.

    Spark keeps only one loan per borrower in each task before the shuffle, so skew is not an issue.
    """
    recency_window = Window.partitionBy("member_id").orderBy(
        F.desc("issue_date"), F.desc("issue_id")
    )
    return loans.withColumn("rn", F.row_number().over(recency_window)).filter("rn = 1")


def most_borrowed(loans: DataFrame, books: DataFrame) -> DataFrame:
    """Return borrowed titles by descending loan count, combining books with the same title."""
    book_counts = books.join(count_loans(loans, "book_id", "loans"), "book_id")
    title_counts = book_counts.groupBy("title").agg(
        F.sum("loans").alias("times_issued")
    )
    return title_counts.orderBy(F.desc("times_issued"), "title")


def repeat_borrowers(
    loans: DataFrame, members: DataFrame, threshold: int = 1
) -> DataFrame:
    counts = count_loans(loans, "member_id", "books_issued").filter(
        F.col("books_issued") > threshold
    )
    return members.select("member_id", "name").join(counts, "member_id")


def out_of_stock(books: DataFrame) -> DataFrame:
    """Return books with exactly 0 available copies. Negative counts are errors and are excluded."""
    unavailable = books.filter("available_copies = 0")
    return unavailable.select("book_id", "title", F.col("available_copies").cast("int"))


def overdue_members(
    loans: DataFrame, members: DataFrame, books: DataFrame, today: date
) -> DataFrame:
    """Return members with open loans due before ``today``, and their longest-overdue title."""
    open_loans = loans.filter(
        is_one_of("status", "Issued", "Late") & F.col("return_date").isNull()
    )
    overdue = open_loans.filter(F.col("due_date") < today).join(books, "book_id")
    per_member = overdue.groupBy("member_id").agg(
        F.count("*").alias("overdue_loans"),
        F.min_by("title", F.struct("due_date", "issue_id")).alias("oldest_title"),
        F.datediff(F.lit(today), F.min("due_date")).alias("days_overdue"),
    )
    return members.select("member_id", "name").join(per_member, "member_id")


def peak_loans(loans: DataFrame, books: DataFrame, today: date) -> DataFrame:
    """Return each book's peak concurrent loans and days out of stock before ``today``.

    A loan covers the interval [issue_date, return_date). A loan with no return date is treated as
    open unless its status is Returned. Loans are converted to +1/-1 deltas and pre-aggregated by
    book and day, so window partition size is bounded by the number of days, not of loans.
    """
    default_end_date = F.when(
        ~is_one_of("status", "Returned").eqNullSafe(True), F.lit(today)
    )
    intervals = loans.withColumn(
        "until", F.coalesce("return_date", default_end_date)
    ).dropna(subset="until")
    intervals = intervals.withColumn("until", F.least("until", F.lit(today))).filter(
        "issue_date < until"
    )
    deltas = intervals.selectExpr(
        "book_id", "stack(2, issue_date, 1, until, -1) AS (day, step)"
    )
    deltas = deltas.groupBy("book_id", "day").agg(F.sum("step").alias("step"))
    day_window = Window.partitionBy("book_id").orderBy("day")
    duration_days = F.datediff(F.lead("day").over(day_window), "day")
    periods = deltas.withColumns(
        {"out": F.sum("step").over(day_window), "days": duration_days}
    )
    book_periods = books.join(periods.filter("out > 0"), "book_id", "left")
    stockout_days = F.expr("sum(days) FILTER (WHERE out >= total_copies)")
    metrics = book_periods.groupBy("book_id", "total_copies").agg(
        zero_if_null(F.max("out")).alias("peak_loans"),
        F.min_by("day", F.struct(-F.col("out"), "day")).alias("peak_day"),
        zero_if_null(F.sum(F.col("out") * F.col("days"))).alias("loan_days"),
        F.when(F.col("total_copies").isNotNull(), zero_if_null(stockout_days)).alias(
            "days_all_out"
        ),
    )
    return metrics.drop("total_copies")


def count_loans(loans: DataFrame, group_col: str, output_col: str) -> DataFrame:
    return loans.groupBy(group_col).agg(F.count("*").alias(output_col))


def _join_members_and_books(
    loans: DataFrame, members: DataFrame, books: DataFrame
) -> DataFrame:
    borrowers = members.selectExpr("member_id", "name AS member_name")
    return loans.join(borrowers, "member_id").join(books, "book_id")
