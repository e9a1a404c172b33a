"""Library streaming job: loans and returns, where a returned copy can fulfill a later request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.library import circulation
from tallyhouse.library.tables import BOOKS, ISSUED_BOOKS, MEMBERS
from tallyhouse.operators.changes import apply_deltas
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.lineage import materialize
from tallyhouse.sources.feeds import Feeds
from tallyhouse.sources.store import Transaction
from tallyhouse.streaming.consumer import StreamConsumer, find_requests_to_replay

_REQUEST_KEY = ["request_id"]
_LOAN_KEY = ("issue_id",)
_DECISION_KEY = ("book_id", "request_id")
_ISSUE_COLUMNS = ["request_id", "requested_at", "member_id", "book_id", "due_date"]
_UPDATE_COLUMNS = ["request_id", "requested_at", "issue_id", "status", "return_date"]
_MOVEMENT_COLUMNS = ("returns", "new_loans", "refused_issues")


class CirculationConsumer(StreamConsumer):
    """Maintains ``books``, ``loans`` and ``new_loans`` as if requests arrived in ID order.

    A late request rolls back and replays the later requests for the same book. Because a decision
    can change, a new loan is identified by its request ID. Rejected requests are stored in
    ``refused_issues`` and ``refused_updates``, and updates that restocked a copy in ``returns``.
    """

    name = "stream_library_circulation"
    request_types = ("issue_book", "update_loan")
    consults = (BOOKS.feed, ISSUED_BOOKS.feed, MEMBERS.feed)
    orders = {
        "books": ("book_id",),
        "members": ("member_id",),
        **dict.fromkeys(("loans", "submitted_loans", "updates"), _LOAN_KEY),
        **dict.fromkeys(_MOVEMENT_COLUMNS, _DECISION_KEY),
    }

    def opening_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        counters = (
            f"0L AS {name}" for name in ("granted", "refused", "copies_returned")
        )
        return {
            "books": feeds.rows_for(BOOKS).selectExpr("*", *counters),
            "loans": feeds.rows_for(ISSUED_BOOKS),
        }

    def reference_tables(self, feeds: Feeds) -> dict[str, DataFrame]:
        return {
            "members": feeds.rows_for(MEMBERS).select("member_id"),
            "submitted_loans": feeds.rows_for(ISSUED_BOOKS, copies=True),
        }

    def unheld(self, name: str, df: DataFrame) -> DataFrame:
        if name != "loans":
            return df
        return df.join(self.narrowed(name, df, "issue_id"), "issue_id", "left_anti")

    def apply(self, tx: Transaction, new_df: DataFrame) -> None:
        updates_df = self._update_loans(tx, new_df)
        issues_df = new_df.filter("request_type = 'issue_book'").select(_ISSUE_COLUMNS)
        new_keys_df = union_all(
            [issues_df, updates_df.join(new_df, _REQUEST_KEY, "left_semi")]
        )
        new_keys_df = new_keys_df.select("request_id", "book_id")

        books_df = self.store["books"]
        returns_df = tx["returns"]
        if "returns" in self.store:
            new_keys_df = materialize(new_keys_df)
            lookup = self.finder(new_keys_df, "book_id")
            movements_df = lookup(
                union_all(self.store[name] for name in _MOVEMENT_COLUMNS)
            )
            replay_df = materialize(
                find_requests_to_replay(movements_df, new_keys_df, "book_id")
            )
            books_df = materialize(
                _count(lookup(books_df), [replay_df, new_keys_df], sign=-1)
            )
            issues_df = issues_df.union(
                replay_df.filter("outcome != 'returned'").select(_ISSUE_COLUMNS)
            )
            returns_df = materialize(
                find_requests_to_replay(lookup(returns_df), new_keys_df, "book_id")
            )

        members_df = self.narrowed("members", issues_df, "member_id")
        decisions_df = circulation.validate_issues_with_returns(
            issues_df, returns_df, books_df, members_df
        )
        decisions_df = materialize(decisions_df)
        is_issued = F.col("outcome") == "issued"
        tx.merge(
            "books",
            _count(books_df, [decisions_df, returns_df, new_keys_df], sign=+1),
            ["book_id"],
        )
        tx.merge(
            "new_loans",
            decisions_df.filter(is_issued),
            _DECISION_KEY,
            touched=decisions_df,
        )
        tx.merge(
            "refused_issues",
            decisions_df.filter(~is_issued),
            _DECISION_KEY,
            touched=decisions_df,
        )

    def _update_loans(self, tx: Transaction, new_df: DataFrame) -> DataFrame:
        """Replay the full update history of each loan in the batch and return the decisions."""
        new_df = new_df.filter("request_type = 'update_loan'").select(_UPDATE_COLUMNS)
        tx.append("updates", new_df)
        lookup = self.finder(new_df, *_LOAN_KEY)
        history_df = lookup(tx["updates"]).union(new_df.filter("issue_id IS NULL"))
        loans_df = materialize(lookup(self.store["submitted_loans"]).distinct())
        decisions_df = materialize(
            circulation.validate_loan_updates(history_df, loans_df)
        )
        returns_df = decisions_df.filter("restocks").selectExpr(
            "request_id", "book_id", "'returned' outcome"
        )
        tx.merge("returns", returns_df.dropna(), _DECISION_KEY, touched=decisions_df)
        is_valid = F.col("outcome") == "updated"
        tx.merge(
            "loans",
            circulation.apply_loan_updates(loans_df, decisions_df.filter(is_valid)),
            _LOAN_KEY,
        )
        tx.append(
            "refused_updates",
            decisions_df.filter(~is_valid).join(new_df, _REQUEST_KEY, "left_semi"),
        )
        return decisions_df


def _count(books_df: DataFrame, movement_dfs: list[DataFrame], sign: int) -> DataFrame:
    """Return the affected books with the movements applied, or rolled back if ``sign`` is -1."""

    def delta_for(*outcomes: str) -> Column:
        return F.when(F.col("outcome").isin(*outcomes), sign).otherwise(0)

    return apply_deltas(
        books_df,
        union_all(movement_dfs),
        "book_id",
        granted=delta_for("issued"),
        refused=delta_for("not_available", "unknown_member"),
        copies_returned=delta_for("returned"),
        available_copies=delta_for("returned") - delta_for("issued"),
    )
