"""Entry points for the streaming jobs.

Each job processes the files added to its feed since its last run against ``store_dir`` and returns
its main table. Results are unaffected by batch boundaries, late data or duplicate delivery.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.streaming.clinic import BillingConsumer
from tallyhouse.streaming.hr import SalaryChangeConsumer
from tallyhouse.streaming.library import CirculationConsumer
from tallyhouse.streaming.school import EnrollmentChangeConsumer
from tallyhouse.streaming.shop import (
    DailySalesConsumer,
    OrderPlacementConsumer,
    OrderTotalsConsumer,
)


def place_orders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Process order requests without overselling; return stock and counts per requested product."""
    stock_df = OrderPlacementConsumer(spark, data_dir, store_dir).catch_up(
        "stock", files_per_batch
    )
    return stock_df.filter("orders_placed + orders_refused > 0").selectExpr(
        "product_id",
        "orders_placed",
        "orders_refused",
        "units_sold",
        "stock AS stock_after",
    )


def order_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Incrementally update order totals as order lines arrive."""
    return OrderTotalsConsumer(spark, data_dir, store_dir).catch_up(
        "order_totals", files_per_batch
    )


def daily_sales(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update daily sales and their running total, restating past days for late order lines."""
    return DailySalesConsumer(spark, data_dir, store_dir).catch_up(
        "daily_sales", files_per_batch
    )


def salary_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Apply raise and new-salary requests, rejecting any that would lower a salary."""
    employees_df = SalaryChangeConsumer(spark, data_dir, store_dir).catch_up(
        "employees", files_per_batch
    )
    return employees_df.select("employee_id", "salary")


def clinic_billing(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Open and price bills as appointment updates and treatments arrive."""
    return BillingConsumer(spark, data_dir, store_dir).catch_up(
        "billing", files_per_batch
    )


def library_circulation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Process loan and return requests; return the circulation counts for each book."""
    books_df = CirculationConsumer(spark, data_dir, store_dir).catch_up(
        "books", files_per_batch
    )
    return books_df.select(
        "book_id", "granted", "refused", "copies_returned", "available_copies"
    )


def enrollment_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    files_per_batch: int = 0,
) -> DataFrame:
    """Update enrollments from enrollment, mark correction and withdrawal requests."""
    return EnrollmentChangeConsumer(spark, data_dir, store_dir).catch_up(
        "enrollments", files_per_batch
    )
