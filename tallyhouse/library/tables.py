"""Schemas and constraints for the library's three tables."""

from tallyhouse.schema import CASCADE, NOW, Field, Layout, Schema, Table
from tallyhouse.sources import feeds

# Allowed status values, in their canonical stored form.
LOAN_STATUSES = ("Issued", "Returned", "Late")

MEMBERS = Table(
    "members",
    (
        Field("member_id", "bigint", source="person_id"),
        Field("name", "string", source="full_name", required=True, max_length=100),
        Field("email", "string", required=True, max_length=100),
        Field("join_date", "date", source="joined_on"),
    ),
    feed=feeds.PEOPLE,
    kind="member",
    unique=("email",),
    layout=Layout(bloom_filter="email"),
)

BOOKS = Table(
    "books",
    (
        Field("book_id", "bigint"),
        Field("title", "string", required=True, max_length=150),
        Field("author", "string", max_length=100),
        Field("genre", "string", max_length=50),
        # Wider than the source type: every loan and return updates this count, and it is unbounded.
        Field("available_copies", "bigint", default=1),
        Field("total_copies", "int", default=1),
        Field("created_at", "timestamp_ntz", default=NOW),
    ),
    feed=feeds.BOOKS,
    layout=Layout(split_by="genre", free_text=True),
)

ISSUED_BOOKS = Table(
    "issued_books",
    (
        Field("issue_id", "bigint"),
        Field("member_id", "bigint", references="members", on_delete=CASCADE),
        Field("book_id", "bigint", references="books", on_delete=CASCADE),
        Field("issue_date", "date"),
        Field("return_date", "date"),
        Field("due_date", "date"),
        Field("status", "string", choices=LOAN_STATUSES),
    ),
    feed=feeds.ISSUED_BOOKS,
    layout=Layout(split_by="status"),
)

SCHEMA = Schema("library", (MEMBERS, BOOKS, ISSUED_BOOKS))
