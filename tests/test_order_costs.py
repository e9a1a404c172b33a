"""Tests that order placement avoids recomputation and still handles edge-case rows correctly."""

from decimal import Decimal

import pytest
from pyspark import StorageLevel

from tallyhouse.plans.lineage import computed_once
from tallyhouse.shop import jobs as shop
from tallyhouse.shop.database import Shop
from tests.support import Dataset, assert_rows, count_rows_read, collect_task_metrics

ROW_COUNT = 20_000
ONE = Decimal(1)


def request(request_id, person_id=1, product_id=1, quantity=1) -> dict:
    arguments = {"person_id": person_id, "product_id": product_id, "quantity": quantity}
    return {"request_id": request_id, "request_type": "place_order", **arguments}


def line(order_item_id, order_id=1, quantity=1, price=ONE) -> dict:
    amounts = {"quantity": quantity, "price": price}
    return {"order_item_id": order_item_id, "order_id": order_id, **amounts}


def write_small_shop_dataset(base_dir, **feeds) -> Dataset:
    default_feeds = {
        "people": [{"person_id": 1, "kind": "customer"}],
        "products": [{"product_id": 1, "stock": 5, "price": ONE}, {"product_id": 2}],
        "shop_orders": [{"order_id": n} for n in (1, 2, 3)],
        "requests": [request(1)],
    }
    return Dataset.write(base_dir / "feeds", default_feeds | feeds)


def shuffled(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


EDGE_CASE_REQUESTS = [
    *(request(n, quantity=quantity) for n, quantity in enumerate((4, 3, 1), 1)),
    request(4, person_id=None),
    request(5, product_id=None),
    request(6, quantity=None),
    request(7, product_id=2),
] * 2


def test_first_run_deduplicates_order_items_once(spark, tmp_path):
    data = write_small_shop_dataset(
        tmp_path, order_items=[line(n) for n in range(ROW_COUNT)]
    )
    tasks = collect_task_metrics(
        spark, tmp_path / "log", lambda: shop.place_orders(spark, data.path)
    )
    assert shuffled(tasks) < 1.5 * ROW_COUNT
    assert Shop(spark, data.path)["order_items"].storageLevel == StorageLevel.NONE


def test_request_feed_is_read_once(spark, tmp_path):
    data = write_small_shop_dataset(tmp_path, requests=[request(1)] * ROW_COUNT)
    rows_read = count_rows_read(
        spark, tmp_path / "log", lambda: shop.place_orders(spark, data.path)
    )
    assert rows_read < 1.5 * ROW_COUNT


def test_duplicate_rows_with_nulls_are_stored_once(spark, tmp_path):
    order_items = [
        line(1),
        line(2, quantity=None),
        line(3, order_id=None),
        line(4, 2, price=None),
    ] * 2
    data = write_small_shop_dataset(
        tmp_path, order_items=order_items, requests=EDGE_CASE_REQUESTS
    )
    store_dir = str(tmp_path)
    rejections = {2: "out_of_stock", 4: "unknown_customer", 5: "unknown_product"}
    rejections |= {6: "bad_quantity", 7: "out_of_stock"}
    rejected_rows = [(*rejection, None, None, None) for rejection in rejections.items()]
    placed_rows = [(1, "placed", 4, 4, 1), (3, "placed", 5, 1, 0)]
    assert_rows(
        shop.place_orders(spark, data.path, store_dir), placed_rows + rejected_rows
    )

    database = Shop(spark, store_dir=store_dir)
    totals_df = database["orders"].select("order_id", "total_amount")
    assert_rows(totals_df, enumerate([1, None, 0, 4, 1], 1))
    order_items_df = database["order_items"].select("order_item_id", "order_id")
    assert_rows(order_items_df, enumerate([1, 1, None, 2, 4, 5], 1))


def test_computed_once_unpersists_on_failure_unless_already_cached(spark):
    uncached_df = spark.range(3)
    cached_df = spark.range(4).cache()
    with pytest.raises(ConnectionError), computed_once(uncached_df), computed_once(
        cached_df
    ):
        raise ConnectionError
    assert uncached_df.storageLevel == StorageLevel.NONE
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
