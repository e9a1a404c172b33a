"""Library job entry points. Each job runs against the database in ``store_dir`` or the raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import HISTORY_END, REPORT_DAY
from tallyhouse.functions.text import is_one_of
from tallyhouse.library import circulation, imports, late_risk, recommendations, reports
from tallyhouse.library.database import (
    BOOK_IMPORT_LEDGER,
    ISSUE_LEDGER,
    LOAN_UPDATE_LEDGER,
    LibraryDatabase,
)
from tallyhouse.operators.effects import EffectsModel
from tallyhouse.plans.lineage import scratch_scope
from tallyhouse.sources.store import open_job_store


def build_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the database from valid rows, process the requests and return each book's stock."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    library.build()
    issued = library[ISSUE_LEDGER.name].filter("outcome = 'issued'")
    return (
        library["books"]
        .join(
            reports.count_loans(library["issued_books"], "book_id", "loans"),
            "book_id",
            "left",
        )
        .join(reports.count_loans(issued, "book_id", "issued"), "book_id", "left")
        .fillna(0, ["loans", "issued"])
        .selectExpr(
            "book_id",
            "title",
            "loans - issued AS loans_loaded",
            "issued AS loans_issued",
            "available_copies",
        )
    )


def issue_books(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process new loan requests in order, issuing each book only while copies are available."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    library.issue_books()
    return library[ISSUE_LEDGER.name].selectExpr(
        "request_id",
        "outcome",
        "issue_id",
        "IF(outcome = 'issued', due_date, NULL) AS due_date",
        "CAST(copies_after AS int)",
    )


def restock(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply new loan updates, restocking one copy for each change from Issued to Returned."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    library.update_loans()
    returns = reports.count_loans(
        library[LOAN_UPDATE_LEDGER.name].filter("restocks"), "book_id", "back"
    )
    stock = library["books"].join(returns, "book_id", "left")
    return stock.selectExpr(
        "book_id", "nvl(back, 0) AS copies_returned", "available_copies"
    )


def mark_overdue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORT_DAY,
) -> DataFrame:
    """Mark Issued loans that are past their due date as Late and return the updated rows."""
    is_overdue = is_one_of("status", "Issued") & (F.col("due_date") < today)
    library = LibraryDatabase(spark, data_dir, store_dir)
    return library.update("issued_books", is_overdue, {"status": F.lit("Late")}).drop(
        "old", "reason"
    )


def take_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's stock after deducting one copy per submitted loan, even if returned."""
    library = LibraryDatabase(spark, data_dir)
    books = library["books"].select("book_id", "available_copies")
    return circulation.take_copies(
        books, library.narrow("issued_books", "book_id"), whole=True
    )


def import_books(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import books from JSON, applying defaults, assigning IDs and rejecting invalid lines."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    library.import_books()
    book_columns = [
        "book_id",
        *imports.TEXT_FIELDS,
        *imports.COUNT_FIELDS,
        "created_at",
    ]
    return library[BOOK_IMPORT_LEDGER.name].select(
        "request_id", "outcome", *book_columns
    )


def late_return_risk(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    since: date = HISTORY_END,
    retrain: bool = True,
) -> DataFrame:
    """Predict the late-return probability of each loan issued on or after ``since``.

    The model is trained on earlier loans and saved. If ``retrain`` is false and a saved model
    exists, that model is reused.
    """
    library = LibraryDatabase(spark, data_dir, store_dir)
    loans = library["issued_books"]
    books = library["books"]
    model_store = open_job_store(spark, store_dir, "library_late_risk_model")
    if retrain or "model" not in model_store:
        with scratch_scope():
            late_risk.train(loans, books, since).save(model_store)
    new_loans = loans.filter(F.col("issue_date") >= since)
    return late_risk.score(EffectsModel.load(model_store), new_loans, books)


def book_recommendations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    before: date = HISTORY_END,
) -> DataFrame:
    """Recommend five unread books per member, based on loans issued before the cutoff date."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    history = library.with_copies("issued_books").filter(F.col("issue_date") < before)
    history = history.select("member_id", "book_id").distinct()
    history = history.join(library["members"], "member_id", "left_semi")
    return recommendations.recommend(history, library["books"])


def active_loans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return currently issued loans with member name and title. Also available as a SQL view."""
    return LibraryDatabase(spark, data_dir, store_dir).active_loans()


def late_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return late-returned loans with the number of days late. Also available as a SQL view."""
    return LibraryDatabase(spark, data_dir, store_dir).late_returns()


def member_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return every member's loan history. Also available as a SQL function taking a member ID."""
    return LibraryDatabase(spark, data_dir, store_dir).member_history()


def member_rank(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank all borrowers by loan count."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    return reports.member_rank(library.narrow("issued_books", "member_id"))


def latest_loan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the latest loan for each borrower."""
    return reports.latest_loan(
        LibraryDatabase(spark, data_dir, store_dir).with_copies("issued_books")
    )


def most_borrowed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return all borrowed titles, sorted by loan count in descending order."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    return reports.most_borrowed(
        library.narrow("issued_books", "book_id"), library["books"]
    )


def repeat_borrowers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return members with more than one loan."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    return reports.repeat_borrowers(
        library.narrow("issued_books", "member_id"), library["members"]
    )


def out_of_stock(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return books with no available copies."""
    return reports.out_of_stock(LibraryDatabase(spark, data_dir, store_dir)["books"])


def overdue_members(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORT_DAY,
) -> DataFrame:
    """Return the reminder list: members with overdue loans and their longest-overdue title."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    loans = library["issued_books"]
    return reports.overdue_members(loans, library["members"], library["books"], today)


def peak_loans(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    today: date = REPORT_DAY,
) -> DataFrame:
    """Return each book's peak concurrent loans and days out of stock, for capacity planning."""
    library = LibraryDatabase(spark, data_dir, store_dir)
    loans = library.narrow(
        "issued_books", "book_id", "issue_date", "return_date", "status"
    )
    return reports.peak_loans(loans, library["books"], today)
