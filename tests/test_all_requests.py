"""Tests for applying mixed inserts, updates and deletes in order. Names and emails are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyhouse.database import Database
from tallyhouse.operators.references import with_dangling_references
from tallyhouse.upkeep.databases import DATABASES, apply_all_requests
from tests.support import Dataset, assert_rows

PERSON_KINDS = {
    1: "customer",
    2: "customer",
    3: "employee",
    4: "patient",
    5: "member",
    6: "student",
}
LOOKUP_KINDS = {1: "treatment", 2: "treatment", 3: "treatment", 4: "course"}
TEN = Decimal(10)

FEEDS = {
    "people": [
        {"person_id": n, "kind": kind, "full_name": "Al", "email": f"{n}@example.org"}
        | {"salary": TEN, "dob": date(2000, 1, 1)}
        for n, kind in PERSON_KINDS.items()
    ],
    "lookups": [
        {"lookup_id": n, "kind": kind, "entry_name": "Basic", "cost": TEN, "credits": 1}
        for n, kind in LOOKUP_KINDS.items()
    ],
    "products": [{"product_id": 1, "product_name": "Nail", "price": TEN, "stock": 9}],
    "appointments": [{"appointment_id": 1, "patient_id": 4}]
    + [{"appointment_id": n} for n in (2, 3)],
    "books": [{"book_id": 1, "title": "Tides", "available_copies": 1}],
    "issued_books": [{"issue_id": 1, "book_id": 1, "status": "Issued"}],
}

DUPLICATE_EMAIL_REQUEST = {"payload": "Bo,6@EXAMPLE.org,2001-01-01"}

REQUEST_SCENARIO = [
    ("place_order", {"person_id": 1, "product_id": 1, "quantity": 2}, "placed"),
    ("delete_product", {"product_id": 1}, "blocked"),
    ("place_order", {"person_id": 1, "product_id": 1, "quantity": 1}, "placed"),
    ("delete_person", {"person_id": 1}, "deleted"),
    (
        "place_order",
        {"person_id": 1, "product_id": 1, "quantity": 1},
        "unknown_customer",
    ),
    ("delete_product", {"product_id": 1}, "deleted"),
    (
        "place_order",
        {"person_id": 2, "product_id": 1, "quantity": 1},
        "unknown_product",
    ),
    ("raise_salary", {"person_id": 3, "raise_pct": TEN}, "applied"),
    ("set_salary", {"person_id": 3, "salary": TEN}, "decrease"),
    ("delete_person", {"person_id": 3}, "deleted"),
    ("raise_salary", {"person_id": 3, "raise_pct": TEN}, "unknown_employee"),
    ("add_treatment", {"appointment_id": 1, "lookup_id": 1}, "recorded"),
    ("delete_lookup", {"lookup_id": 1}, "blocked"),
    ("delete_person", {"person_id": 4}, "deleted"),
    (
        "update_appointment",
        {"appointment_id": 1, "status": "Completed"},
        "unknown_appointment",
    ),
    ("delete_lookup", {"lookup_id": 1}, "deleted"),
    ("add_treatment", {"appointment_id": 2, "lookup_id": 1}, "unknown_treatment"),
    ("add_treatment", {"appointment_id": 2, "lookup_id": 2, "quantity": 1}, "recorded"),
    ("add_treatment", {"appointment_id": 3, "lookup_id": 2, "quantity": 1}, "recorded"),
    ("update_appointment", {"appointment_id": 2, "status": "Completed"}, "updated"),
    ("update_appointment", {"appointment_id": 3, "status": "Completed"}, "updated"),
    ("add_treatment", {"appointment_id": 3, "lookup_id": 3, "quantity": 2}, "recorded"),
    ("issue_book", {"person_id": 5, "book_id": 1}, "not_available"),
    ("update_loan", {"issue_id": 2, "status": "Issued"}, "unknown_loan"),
    ("update_loan", {"issue_id": 1, "status": "Returned"}, "updated"),
    ("issue_book", {"person_id": 5, "book_id": 1}, "issued"),
    ("update_loan", {"issue_id": 2, "status": "Issued"}, "updated"),
    ("update_loan", {"issue_id": 2, "status": "Returned"}, "updated"),
    ("issue_book", {"book_id": 1}, "issued"),
    ("issue_book", {"book_id": 2}, "not_available"),
    ("delete_book", {"book_id": 2}, "not_found"),
    ("add_book", {"payload": '{"title": "New"}'}, "inserted"),
    ("delete_person", {"person_id": 5}, "deleted"),
    ("update_loan", {"issue_id": 2, "status": "Late"}, "unknown_loan"),
    ("issue_book", {"person_id": 5, "book_id": 2}, "unknown_member"),
    ("issue_book", {"book_id": 2}, "issued"),
    ("enroll", {"person_id": 7, "lookup_id": 4}, "unknown_student"),
    ("enroll", {"person_id": 6, "lookup_id": 4}, "enrolled"),
    ("add_student", DUPLICATE_EMAIL_REQUEST, "duplicate_email"),
    ("delete_person", {"person_id": 6}, "deleted"),
    ("withdraw", {"person_id": 6, "lookup_id": 4}, "not_enrolled"),
    ("add_student", DUPLICATE_EMAIL_REQUEST, "inserted"),
    ("add_student", DUPLICATE_EMAIL_REQUEST, "duplicate_email"),
    ("delete_person", {"person_id": 7}, "deleted"),
    ("add_student", DUPLICATE_EMAIL_REQUEST, "inserted"),
    ("enroll", {"person_id": 8, "lookup_id": 4, "marks": 90}, "enrolled"),
]


def test_each_request_sees_effects_of_earlier_requests(spark, tmp_path, monkeypatch):
    requests = [
        {
            "request_id": n,
            "request_type": request_type,
            "requested_at": datetime(2026, 1, 1),
            **fields,
        }
        for n, (request_type, fields, _) in enumerate(REQUEST_SCENARIO)
    ]
    data = Dataset.write(
        tmp_path / "feeds", {**FEEDS, "requests": requests[::-1] + requests}
    )
    store_dir = str(tmp_path / "store")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Database, "delete_requested", lambda *_: 1 / 0)
        apply_all_requests(spark, data.path, store_dir, ["hr"])
    assert_rows(
        DATABASES["hr"](spark, data.path, store_dir)["employees"].select("salary"),
        [(10,)],
    )

    outcomes_df = apply_all_requests(spark, data.path, store_dir)
    expected = [
        (n, request_type, outcome)
        for n, (request_type, _, outcome) in enumerate(REQUEST_SCENARIO)
    ]
    assert_rows(outcomes_df.select("request_id", "request_type", "outcome"), expected)
    databases = (
        database_cls(spark, data.path, store_dir) for database_cls in DATABASES.values()
    )
    shop, _, clinic, library, school = databases
    assert_rows(shop["order_items"], [])
    assert_rows(
        clinic["billing"].select("appointment_id", "total_amount"), [(2, 0), (3, 30)]
    )
    assert_rows(
        library["books"].select("book_id", "available_copies"), [(1, 0), (2, 0)]
    )
    assert_rows(
        library["issued_books"].select("issue_id", "book_id"), [(1, 1), (3, 1), (4, 2)]
    )
    assert_rows(school["enrollments"].select("student_id", "grade"), [(8, "A+")])


def test_edge_case_requests_get_one_outcome_each_and_leave_no_orphans(
    spark, awkward, tmp_path
):
    outcomes_df = apply_all_requests(spark, awkward.path, str(tmp_path))
    expected = [
        (row["request_id"], row["request_type"]) for row in awkward.rows("requests")
    ]
    assert_rows(
        outcomes_df.dropna(subset="outcome").select("request_id", "request_type"),
        expected,
    )
    for database_cls in DATABASES.values():
        database = database_cls(spark, awkward.path, str(tmp_path))
        for table_name in {fk.child for fk in database_cls.schema.links}:
            foreign_keys = [
                fk for fk in database_cls.schema.links if fk.child == table_name
            ]
            checked_df = with_dangling_references(
                database[table_name], foreign_keys, database
            )
            assert checked_df.filter("size(dangling) > 0").isEmpty()
