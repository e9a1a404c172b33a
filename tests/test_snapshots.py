"""Tests that snapshots are immutable and late-arriving feed files are validated on ingestion."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.clinic import jobs as clinic
from tallyhouse.clinic.database import ClinicDatabase
from tallyhouse.library import jobs as library
from tallyhouse.library.database import LibraryDatabase
from tallyhouse.shop import jobs as shop
from tallyhouse.shop.database import Shop
from tallyhouse.sources.store import Store
from tests.expected import job_name
from tests.support import Dataset, assert_rows, create_df, rows_of

ONE = Decimal(1)


def request(request_id: int, request_type: str, **fields) -> dict:
    metadata = {"request_id": request_id, "requested_at": datetime(2026, 1, 1)}
    return {**metadata, "request_type": request_type, **fields}


def product(product_id: int) -> dict:
    return {"product_id": product_id, "product_name": "Nail", "price": ONE, "stock": 9}


INITIAL_FEEDS = {
    "people": [{"person_id": 1, "kind": "customer"}],
    "lookups": [{"lookup_id": n, "kind": "treatment", "cost": ONE} for n in (1, 2)],
    "products": [product(1)],
    "shop_orders": [{"order_id": 1, "customer_id": 1, "payments": [{"amount": ONE}]}],
    "books": [{"book_id": 1, "available_copies": 5}],
    "appointments": [{"appointment_id": 9, "status": "Scheduled"}],
    "requests": [
        request(1, "place_order", person_id=1, product_id=1, quantity=2),
        request(2, "issue_book", book_id=1),
        request(3, "update_appointment", appointment_id=9, status="Completed"),
        request(4, "add_treatment", appointment_id=9, lookup_id=1, quantity=1),
    ],
}

# These feeds mix unused IDs with IDs that collide with those a job has generated in the meantime.
LATER_FEEDS = {
    "shop_orders": [
        {"order_id": n, "customer_id": 1, "payments": [{}]} for n in (0, 2)
    ],
    "order_items": [
        {
            "order_item_id": n,
            "order_id": order_id,
            "product_id": 1,
            "quantity": 3,
            "price": ONE,
        }
        for n, order_id in ((1, 1), (7, 0), (8, 2))
    ],
    "issued_books": [{"issue_id": n, "book_id": 1} for n in (1, 7, 7)],
    "appointments": [{"appointment_id": 1, "status": "Completed"}],
    "patient_treatments": [
        {"pt_id": n, "appointment_id": n, "treatment_id": 2} for n in (1, 9)
    ],
}


@pytest.fixture
def feeds(spark, tmp_path) -> Dataset:
    return Dataset.write(tmp_path / "our feeds", INITIAL_FEEDS)


@pytest.mark.parametrize(
    ("job", "kind", "table", "ids"),
    [
        (shop.place_orders, Shop, "orders", [0, 1, 2]),
        (shop.refund_overpayments, Shop, "payments", [1, 2, 3, 4]),
        (library.issue_books, LibraryDatabase, "issued_books", [1, 7]),
        (clinic.open_bills, ClinicDatabase, "billing", [1, 2]),
        (clinic.refresh_bill_totals, ClinicDatabase, "patient_treatments", [1, 9]),
    ],
    ids=lambda value: job_name(value) if getattr(value, "__code__", None) else "",
)
def test_late_files_preserve_snapshots_and_key_uniqueness(
    spark, tmp_path, feeds, job, kind, table, ids
):
    store_dir = str(tmp_path / "store")
    job(spark, feeds.path, store_dir)
    database = kind(spark, feeds.path, store_dir)
    rows_before = {
        table_def.name: rows_of(database[table_def.name])
        for table_def in kind.schema.tables
    }
    assert_rows(Store(spark, database.root)[table], rows_before[table])

    for feed, rows in LATER_FEEDS.items():
        feeds.add_file(feed, rows)
    database.take_arrivals()
    assert_rows(
        Store(spark, database.root)[table].select(kind.schema[table].key), zip(ids)
    )
    snapshot = kind(spark, feeds.path, store_dir, version=1)
    for name, rows in rows_before.items():
        assert_rows(snapshot[name], rows)


def test_new_feed_rows_are_ingested_before_processing_requests(spark, feeds):
    database = Shop(spark, feeds.path)
    database.place_orders()
    for feed, rows in {**LATER_FEEDS, "products": [product(2)]}.items():
        feeds.add_file(feed, rows)
    feeds.add_file(
        "requests", [request(9, "place_order", person_id=1, product_id=2, quantity=1)]
    )
    assert_rows(database.place_orders().select("outcome", "order_id"), [("placed", 3)])
    assert_rows(database["products"].select("product_id", "stock"), [(1, 4), (2, 8)])
    expected_totals = [(0, 3), (1, 0), (2, 2), (3, 1)]
    assert_rows(database["orders"].select("order_id", "total_amount"), expected_totals)
    rejections = [(1, "order_item_id: duplicate"), (8, "order_id: refused")]
    assert_rows(
        database["refused_new_order_items"].select("order_item_id", "reason"),
        rejections,
    )


def test_views_reflect_writes_by_any_job_to_the_same_store(spark, tmp_path, feeds):
    shop.order_summary(spark, feeds.path, str(tmp_path / "store"))
    shop.place_orders(spark, feeds.path, str(tmp_path / "another"))
    assert_rows(spark.sql("SELECT order_id FROM shop_order_summary"), [(1,)])
    shop.place_orders(spark, feeds.path, str(tmp_path / "store"))
    assert_rows(spark.sql("SELECT order_id FROM shop_order_summary"), [(1,), (2,)])


def test_identical_rows_are_deduplicated(spark, feeds):
    books_df = create_df(spark, "book_id int, title string", [(2, "Tides")] * 2)
    result_df = LibraryDatabase(spark, feeds.path).insert("books", books_df)
    assert_rows(result_df.select("reason"), [(None,), ("book_id: duplicate",)])

    database = Shop(spark, feeds.path)
    orders_df = spark.read.parquet(f"{feeds.path}/shop_orders.parquet").replace(
        1, 5, "order_id"
    )
    item_ddl = "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price int"
    outcomes_df = database.check_out(
        orders_df.union(orders_df), create_df(spark, item_ddl, [(1, 5, 1, 4, 1)] * 2)
    )
    assert_rows(
        outcomes_df.select("outcome"), [("recorded",), ("order_id: duplicate",)]
    )
    assert_rows(database["products"].select("stock"), [(5,)])

    visits_df = create_df(
        spark, "appointment_id bigint, status string", [(3, "Completed")] * 2
    )
    treatments_df = create_df(
        spark, "pt_id int, appointment_id bigint, treatment_id bigint", [(1, 3, 1)] * 2
    )
    outcomes_df = ClinicDatabase(spark, feeds.path).record_visits(
        visits_df, treatments_df
    )
    expected = [("recorded", 1), ("appointment_id: duplicate", None)]
    assert_rows(outcomes_df.select("outcome", "total_amount"), expected)


def test_reads_do_not_require_a_writable_directory(spark, feeds, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.shared_folder", lambda _: 1 / 0)
    assert shop.order_summary(spark, feeds.path).count() == 1
