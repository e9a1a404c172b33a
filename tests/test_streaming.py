"""Tests that streaming results are unaffected by batching, late data, duplicates and restarts."""

from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.sources.store import Store
from tallyhouse.streaming import jobs
from tallyhouse.streaming.consumer import StreamConsumer, find_requests_to_replay
from tallyhouse.streaming.shop import OrderTotalsConsumer
from tests.awkward import generate_edge_case_feeds
from tests.expected import assert_expected_result, job_name
from tests.support import Dataset, assert_rows, create_df

FEED_BY_JOB = {
    jobs.place_orders: "requests",
    jobs.order_totals: "order_items",
    jobs.daily_sales: "order_items",
    jobs.salary_changes: "requests",
    jobs.clinic_billing: "requests",
    jobs.library_circulation: "requests",
    jobs.enrollment_changes: "requests",
}


@pytest.mark.parametrize("job", FEED_BY_JOB, ids=job_name)
def test_handles_late_and_duplicate_rows_across_restart(
    spark, tmp_path, monkeypatch, job
):
    feeds = generate_edge_case_feeds(seed=2)
    feed = FEED_BY_JOB[job]
    store_dir = str(tmp_path / "store")
    first_batch, *later_batches = map(
        list, batched(feeds[feed], len(feeds[feed]) // 3 + 1)
    )
    dataset = Dataset.write(tmp_path / "feeds", {**feeds, feed: first_batch})
    assert_expected_result(job, job(spark, dataset.path, store_dir), dataset)

    for rows in later_batches:
        dataset.add_file(feed, rows + first_batch[:50])
    original_take_batch = StreamConsumer.take_batch

    def process_batch_then_fail(*args):
        original_take_batch(*args)
        raise ConnectionError("stopped before the stream could note the batch as done")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StreamConsumer, "take_batch", process_batch_then_fail)
        job(spark, dataset.path, store_dir, files_per_batch=1)
    assert_expected_result(
        job, job(spark, dataset.path, store_dir, files_per_batch=1), dataset
    )


def test_late_request_reallocates_stock_from_placed_order(spark, tmp_path):
    def make_request(request_id, quantity):
        order = {"request_type": "place_order", "person_id": 1, "product_id": 1}
        return {"request_id": request_id, "quantity": quantity, **order}

    feeds = {
        "people": [{"person_id": 1, "kind": "customer"}],
        "products": [{"product_id": 1, "stock": 5}],
        "requests": [make_request(2, 5), make_request(3, 1)],
    }
    dataset = Dataset.write(tmp_path / "feeds", feeds)
    store_dir = str(tmp_path / "store")
    assert_rows(jobs.place_orders(spark, dataset.path, store_dir), [(1, 1, 1, 5, 0)])
    dataset.add_file("requests", [make_request(1, 3)])
    assert_rows(jobs.place_orders(spark, dataset.path, store_dir), [(1, 2, 1, 4, 1)])
    store = Store(spark, f"{store_dir}/stream_order_placement")
    assert_rows(store["placed_orders"].select("request_id"), [(1,), (3,)])
    assert_rows(
        store["refused_requests"].select("request_id", "outcome"), [(2, "out_of_stock")]
    )


def test_late_arriving_return_fulfills_previously_rejected_request(spark, tmp_path):
    feeds = {
        "books": [{"book_id": 1, "available_copies": 0}],
        "issued_books": [{"issue_id": 9, "book_id": 1, "status": "issued"}],
        "requests": [
            {"request_id": n, "request_type": "issue_book", "book_id": 1}
            for n in (1, 3)
        ],
    }
    dataset = Dataset.write(tmp_path / "feeds", feeds)
    store_dir = str(tmp_path / "store")
    assert_rows(
        jobs.library_circulation(spark, dataset.path, store_dir), [(1, 0, 2, 0, 0)]
    )
    update = {
        "request_id": 2,
        "request_type": "update_loan",
        "issue_id": 9,
        "status": "RETURNED",
    }
    dataset.add_file("requests", [update])
    assert_rows(
        jobs.library_circulation(spark, dataset.path, store_dir), [(1, 1, 1, 1, 0)]
    )
    store = Store(spark, f"{store_dir}/stream_library_circulation")
    assert_rows(store["new_loans"].select("request_id"), [(3,)])
    assert_rows(store["refused_issues"].select("request_id"), [(1,)])
    assert_rows(store["loans"].select("issue_id", "status"), [(9, "Returned")])


def test_consumer_picks_up_orders_added_after_start(spark, tmp_path):
    dataset = Dataset.write(tmp_path, {})
    consumer = OrderTotalsConsumer(spark, dataset.path)
    for order_id in (1, 2):
        dataset.add_file("shop_orders", [{"order_id": order_id}])
        dataset.add_file(
            "order_items", [{"order_item_id": order_id, "order_id": order_id}]
        )
        totals_df = consumer.catch_up("order_totals")
    assert_rows(totals_df, [(1, 1, None), (2, 1, None)])


def test_replays_only_requests_ordered_after_a_new_request_with_the_same_key(spark):
    ddl = "request_id bigint, product_id bigint"
    stored_df = create_df(spark, ddl, [(1, 7), (5, 7), (6, 8), (8, 9)])
    new_df = create_df(spark, ddl, [(3, 7), (9, 8)])
    assert_rows(find_requests_to_replay(stored_df, new_df, "product_id"), [(5, 7)])
