"""The library database. Loans decrement a book's available copies, and returns increment them."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.database import Database, change
from tallyhouse.ledger import RequestLedger
from tallyhouse.library import circulation, imports, reports
from tallyhouse.library.catalog import DEFINITIONS
from tallyhouse.library.tables import ISSUED_BOOKS, SCHEMA
from tallyhouse.loader import TableLoader
from tallyhouse.operators.changes import highest
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.timeline import (
    Timeline,
    iterate_to_fixed_point,
    mask_ids_outside_lifespan,
)
from tallyhouse.operators.windows import with_sequential_ids
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.schema import TableProvider
from tallyhouse.sources.landing import land_payloads
from tallyhouse.sources.store import Transaction

ISSUE_LEDGER = RequestLedger(
    "issue_requests",
    ("issue_book",),
    ("issued",),
    {"not_available": circulation.NOT_AVAILABLE_MESSAGE},
)
LOAN_UPDATE_LEDGER = RequestLedger(
    "loan_requests", ("update_loan",), successes=("updated",)
)
BOOK_IMPORT_LEDGER = RequestLedger(
    "book_imports", ("add_book",), successes=("inserted",)
)


class LibraryDatabase(Database):
    schema = SCHEMA
    ledgers = (BOOK_IMPORT_LEDGER, ISSUE_LEDGER, LOAN_UPDATE_LEDGER)
    definitions = DEFINITIONS
    builds_on_requests = True

    @change
    def issue_books(self, requests: DataFrame | None = None) -> DataFrame:
        """Create a loan per request (``member_id``, ``book_id``, ``due_date``) if in stock."""
        books = self["books"]
        last_id = self.last_id("issued_books")
        with scratch_scope(), self.transaction() as tx:
            tx.prepare("issued_books")
            issued = _process_issue_requests(
                tx,
                self.pending(ISSUE_LEDGER, requests),
                books,
                self["members"],
                last_id,
            )
            tx.adjust("books", "book_id", circulation.take_copies, issued)
            return tx.appended(ISSUE_LEDGER.name)

    @change
    def update_loans(self, requests: DataFrame | None = None) -> DataFrame:
        """Update ``status`` and ``return_date`` by ``issue_id``, and restock returned books."""
        with scratch_scope(), self.transaction() as tx:
            requests = self.pending(LOAN_UPDATE_LEDGER, requests)
            loans = materialize(semi_join(self["issued_books"], requests, ["issue_id"]))
            updates = LOAN_UPDATE_LEDGER.record(
                tx, circulation.validate_loan_updates(requests, loans)
            )
            tx.merge(
                "issued_books",
                circulation.apply_loan_updates(loans, updates),
                ["issue_id"],
            )
            tx.adjust(
                "books",
                "book_id",
                circulation.give_back_copies,
                _select_returns(updates),
            )
            return tx.appended(LOAN_UPDATE_LEDGER.name)

    @change
    def import_books(self, requests: DataFrame | None = None) -> DataFrame:
        """Insert a book for each valid JSON ``payload``, applying defaults and assigning an ID."""
        with scratch_scope(), self.transaction() as tx:
            lines = land_payloads(
                self.pending(BOOK_IMPORT_LEDGER, requests), f"{self.root}/landed_books"
            )
            parsed = materialize(imports.parse_books(lines))
            is_valid = F.col("outcome") == "inserted"
            outcomes = with_sequential_ids(
                parsed, "request_id", "book_id", self.last_id("books"), is_valid
            )
            tx.merge("books", BOOK_IMPORT_LEDGER.record(tx, outcomes), ["book_id"])
            return tx.appended(BOOK_IMPORT_LEDGER.name)

    def apply_between_deletes(self, timeline: Timeline) -> None:
        timeline.born("books", self.import_books(self.asked(BOOK_IMPORT_LEDGER)))
        issue_requests = timeline.while_present(
            self.asked(ISSUE_LEDGER), "members", "books"
        )
        update_requests = timeline.while_present(
            self.asked(LOAN_UPDATE_LEDGER), "issued_books"
        )
        stored_loans = materialize(
            semi_join(self["issued_books"], update_requests, ["issue_id"])
        )
        books = self["books"]
        members = self["members"]
        last_id = self.last_id("issued_books")

        def evaluate_requests(
            returns: DataFrame,
        ) -> tuple[tuple[DataFrame, ...], DataFrame]:
            """Run one fixed-point iteration over the issue and update requests.

            Iteration is needed because a return frees a copy for a new loan, which may itself be
            returned later.
            """
            issue_outcomes = circulation.validate_issues_with_returns(
                issue_requests, returns, books, members
            )
            issue_outcomes = materialize(_assign_issue_ids(issue_outcomes, last_id))
            issued = issue_outcomes.filter("outcome = 'issued'")
            loans = stored_loans.unionByName(circulation.new_loans(issued))
            lifespans = timeline.spans(issued, "issue_id", "members", "books")
            update_outcomes = circulation.validate_loan_updates(
                mask_ids_outside_lifespan(update_requests, "issue_id", lifespans), loans
            )
            return (issue_outcomes, loans, update_outcomes), _select_returns(
                update_outcomes
            )

        issue_outcomes, loans, update_outcomes = iterate_to_fixed_point(
            evaluate_requests,
            _select_returns(
                circulation.validate_loan_updates(update_requests, stored_loans)
            ),
        )
        with self.transaction() as tx:
            issued = ISSUE_LEDGER.record(tx, issue_outcomes)
            updated = LOAN_UPDATE_LEDGER.record(tx, update_outcomes)
            tx.append("issued_books", circulation.new_loans(issued))
            tx.merge(
                "issued_books",
                circulation.apply_loan_updates(loans, updated),
                ["issue_id"],
            )
            tx.adjust("books", "book_id", circulation.take_copies, issued)
            tx.adjust(
                "books",
                "book_id",
                circulation.give_back_copies,
                _select_returns(updated),
            )

    def after_insert(
        self, tx: Transaction, name: str, rows: DataFrame, now: Column
    ) -> None:
        if name == "issued_books":
            tx.adjust("books", "book_id", circulation.take_copies, rows)

    def after_update(self, tx: Transaction, name: str, rows: DataFrame) -> None:
        if name == "issued_books":
            returns = rows.filter(circulation.is_return("old.status", "status"))
            tx.adjust("books", "book_id", circulation.give_back_copies, returns)

    def load_tables(self, loader: TableLoader, tx: Transaction) -> None:
        loader.load("members")
        loader.hold("books")
        loader.load("issued_books")
        books = circulation.take_copies(
            loader["books"], loader["issued_books"], whole=True
        )
        books = materialize(books)
        last_id = highest("issue_id", self.feeds.rows_for(ISSUED_BOOKS, copies=True))
        issued = _process_issue_requests(
            tx, self.feeds.requests("issue_book"), books, loader["members"], last_id
        )
        tx.replace("books", circulation.take_copies(books, issued, whole=True))

    def reports(self, tables: TableProvider) -> Iterator[tuple[str, DataFrame]]:
        loans = tables["issued_books"]
        yield "latest_loan", reports.latest_loan(loans)
        yield "repeat_borrowers", reports.repeat_borrowers(loans, tables["members"])
        yield "most_borrowed", reports.most_borrowed(loans, tables["books"])
        yield "out_of_stock", reports.out_of_stock(tables["books"])
        yield "member_rank", reports.member_rank(loans)

    def offer_views(self) -> None:
        self.active_loans()
        self.late_returns()
        self.member_history()

    def active_loans(self) -> DataFrame:
        """Register and return the ``library_active_loans`` view."""
        loans = reports.active_loans(
            self["issued_books"], self["members"], self["books"]
        )
        return self.offer("library_active_loans", loans)

    def late_returns(self) -> DataFrame:
        """The view ``library_late_returns``."""
        loans = reports.late_returns(
            self["issued_books"], self["members"], self["books"]
        )
        return self.offer("library_late_returns", loans)

    def member_history(self) -> DataFrame:
        """Register the table function ``library_member_history(member_id)`` and return all rows."""
        history = reports.member_history(self["issued_books"], self["books"])
        return self.offer("library_member_history", history)


def _process_issue_requests(
    tx: Transaction,
    requests: DataFrame,
    books: DataFrame,
    members: DataFrame,
    last_id: Column,
) -> DataFrame:
    """Record issue request outcomes, append the new loans, and return the successful requests."""
    outcomes = circulation.validate_issue_requests(requests, books, members)
    issued = ISSUE_LEDGER.record(tx, _assign_issue_ids(outcomes, last_id))
    tx.append("issued_books", circulation.new_loans(issued))
    return issued


def _assign_issue_ids(outcomes: DataFrame, last_id: Column) -> DataFrame:
    is_issued = F.col("outcome") == "issued"
    return with_sequential_ids(
        materialize(outcomes), "request_id", "issue_id", last_id, is_issued
    )


def _select_returns(updates: DataFrame) -> DataFrame:
    return updates.filter("restocks").select("request_id", "book_id")
