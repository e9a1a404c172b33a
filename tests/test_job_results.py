"""Tests for every job with a deterministic result, on regular, edge-case and empty feeds."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future
from datetime import datetime

import pytest

from tallyhouse.clinic import jobs as clinic
from tallyhouse.library import jobs as library
from tallyhouse.operators.blocks import HOT_GROUP_ROWS
from tallyhouse.plans.parallel import SparkThreadPool
from tallyhouse.questions.clinic import appointment_schedule
from tallyhouse.shop import jobs as shop
from tests.expected import EXPECTED_RESULTS, assert_expected_result, job_name
from tests.support import Dataset, rows_of


@pytest.fixture(scope="module", params=["supplied", "awkward", "empty"])
def runs(request, spark) -> Iterator[dict[Callable, Future]]:
    """Run and check the selected jobs concurrently, each in its own Spark session.

    Query planning dominates on feeds this small, so running jobs sequentially leaves cores idle.
    """
    data = request.getfixturevalue(request.param)
    data_dir = data("sf0.01").folder if request.param == "supplied" else data.folder

    def run_and_check(job: Callable) -> None:
        session = spark.newSession()
        if request.param == "awkward":
            session.conf.set(HOT_GROUP_ROWS, "12")
        assert_expected_result(job, job(session, str(data_dir)), Dataset(data_dir))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_result
    ]
    jobs = [
        params["job"] for params in selected_params if params["runs"] == request.param
    ]
    pool = SparkThreadPool(spark, threads=4)
    yield {job: pool.submit(run_and_check, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_RESULTS, ids=job_name)
def test_result(runs, job):
    runs[job].result()


@pytest.mark.parametrize(
    "report", [shop.monthly_revenue, clinic.monthly_revenue], ids=job_name
)
def test_monthly_revenue_is_sorted_by_month_nulls_first(spark, tmp_path, report):
    timestamps = list(enumerate([datetime(2025, 3, 1), None, datetime(2024, 12, 31)]))
    appointments = [
        {"appointment_id": n, "appointment_date": ts} for n, ts in timestamps
    ]
    feeds = {
        "shop_orders": [{"order_id": n, "order_date": ts} for n, ts in timestamps],
        "appointments": [
            {**appointment, "status": "Completed"} for appointment in appointments
        ],
    }
    months = [
        month
        for month, _ in rows_of(report(spark, Dataset.write(tmp_path, feeds).path))
    ]
    assert months == [None, "2024-12", "2025-03"]


def test_most_borrowed_is_sorted_by_count_descending(spark, awkward):
    counts = [count for _, count in rows_of(library.most_borrowed(spark, awkward.path))]
    assert counts == sorted(counts, reverse=True)


def test_appointment_schedule_is_sorted_by_time_nulls_first(spark, supplied):
    schedule_df = appointment_schedule(spark, supplied("sf0.01").path)
    timestamps = [ts for (ts,) in rows_of(schedule_df.select("appointment_date"))]
    assert timestamps[0] is None
    assert timestamps == sorted(timestamps, key=lambda ts: (ts is not None, ts))
