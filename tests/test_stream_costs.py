"""Tests that the cost of processing a late row is independent of the stream's history size."""

from datetime import datetime
from decimal import Decimal

import pytest

from tallyhouse.plans.parallel import SparkThreadPool
from tallyhouse.streaming import jobs
from tests.expected import job_name
from tests.support import Dataset, count_rows_read

ONE = Decimal(1)
LATE = 1500


def orders(n: int) -> dict:
    item = {"order_item_id": n, "order_id": n, "quantity": 1, "price": ONE}
    return {
        "shop_orders": {"order_id": n, "order_date": datetime(2025, 1, 1)},
        "order_items": item,
    }


def purchases(n: int) -> dict:
    request = {
        "request_id": n,
        "request_type": "place_order",
        "person_id": n,
        "product_id": n,
    }
    return {
        "people": {"person_id": n, "kind": "customer"},
        "products": {"product_id": n, "stock": 1},
        "requests": {**request, "quantity": 1},
    }


def raises(n: int) -> dict:
    request = {
        "request_id": n,
        "request_type": "raise_salary",
        "person_id": n,
        "raise_pct": ONE,
    }
    return {
        "people": {"person_id": n, "kind": "employee", "salary": ONE},
        "requests": request,
    }


def completions(n: int) -> dict:
    request = {
        "request_id": n,
        "request_type": "update_appointment",
        "appointment_id": n,
    }
    return {
        "appointments": {"appointment_id": n},
        "patient_treatments": {"pt_id": n, "appointment_id": n},
        "requests": {**request, "status": "Completed"},
    }


def returns(n: int) -> dict:
    request = {
        "request_id": n,
        "request_type": "update_loan",
        "issue_id": n,
        "status": "Returned",
    }
    return {
        "books": {"book_id": n, "available_copies": 0},
        "issued_books": {"issue_id": n, "book_id": n, "status": "Issued"},
        "requests": request,
    }


def corrections(n: int) -> dict:
    request = {
        "request_id": n,
        "request_type": "correct_marks",
        "person_id": n,
        "lookup_id": 1,
    }
    return {
        "people": {"person_id": n, "kind": "student"},
        "enrollments": {"enrollment_id": n, "student_id": n, "course_id": 1},
        "requests": request,
    }


HISTORY_BY_JOB = {
    jobs.order_totals: orders,
    jobs.daily_sales: orders,
    jobs.place_orders: purchases,
    jobs.salary_changes: raises,
    jobs.clinic_billing: completions,
    jobs.library_circulation: returns,
    jobs.enrollment_changes: corrections,
}


@pytest.mark.parametrize("job", HISTORY_BY_JOB, ids=job_name)
def test_rows_read_stay_bounded_with_10x_history(spark, tmp_path, job):
    make_event = HISTORY_BY_JOB[job]
    *_, streamed_feed = feeds = list(make_event(0))

    def prepare_dataset(size: int) -> Dataset:
        shuffled_events = [make_event(n * 7919 % size) for n in range(size)]
        rows_by_feed = {
            feed: [event[feed] for event in shuffled_events] for feed in feeds
        }
        rows_by_feed[streamed_feed].remove(make_event(LATE)[streamed_feed])
        dataset = Dataset.write(tmp_path / str(size), rows_by_feed)
        job(spark, dataset.path, dataset.path)
        dataset.add_file(streamed_feed, [make_event(LATE)[streamed_feed]])
        return dataset

    def measure_rows_read(dataset: Dataset) -> int:
        return count_rows_read(
            spark,
            dataset.folder / "log",
            lambda: job(spark, dataset.path, dataset.path),
        )

    with SparkThreadPool(spark) as pool:
        datasets = list(pool.map(prepare_dataset, (10_000, 100_000)))
    rows_read_small, rows_read_large = map(measure_rows_read, datasets)
    assert 0 < rows_read_large <= 1.25 * rows_read_small
    assert rows_read_large < 20_000
