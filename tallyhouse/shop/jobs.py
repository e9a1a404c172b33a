"""Entry points for the shop jobs.

Report and request jobs use the database in ``store_dir`` and fall back to the raw feeds for missing
tables. The other jobs read only the feeds and write their tables to a job-specific directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.defaults import RUN_TIME
from tallyhouse.operators.validation import (
    accepted,
    propagate_group_rejection,
    is_rejected,
    normalize_enum_values,
)
from tallyhouse.plans.lineage import materialize, scratch_scope
from tallyhouse.shop import (
    baskets,
    checkouts,
    estimates,
    orders,
    reports,
    stock,
    tables,
)
from tallyhouse.shop.database import ORDER_REQUESTS, Shop
from tallyhouse.sources.feeds import ORDER_ITEMS, SHOP_ORDERS, Feeds
from tallyhouse.sources.store import Transaction, open_job_store


def build_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load valid rows into the database, update stock and totals, and return the order summary."""
    shop = Shop(spark, data_dir, store_dir)
    shop.build()
    return shop.order_summary()


def place_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Create Pending single-line orders from new requests, in ID order and without overselling."""
    shop = Shop(spark, data_dir, store_dir)
    shop.place_orders()
    columns = ["request_id", "outcome", "order_id", "total_amount", "stock_after"]
    return shop[ORDER_REQUESTS.name].select(columns)


def refund_overpayments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Insert a negative payment that settles each overpaid order, and return those payments."""
    shop = Shop(spark, data_dir, store_dir)
    unsettled = reports.payment_reconciliation(shop.paid_orders())
    refunds = unsettled.filter("finding = 'overpaid'").selectExpr(
        "order_id", "balance AS amount"
    )
    return shop.insert("payments", materialize(refunds), order="order_id", now=now)


def checkout(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record each fully valid order with its lines and payments, and quarantine the rest."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "shop_checkouts")
    with scratch_scope(), store.transaction(reset=True) as tx:
        _write_checkouts(tx, _validate_checkouts(feeds), feeds.read(ORDER_ITEMS))
    return store["checkouts"]


def checkout_with_stock(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Record valid checkouts in ID order, rejecting any with insufficient stock for a line."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "shop_stocked_checkouts")
    products = feeds.rows_for(tables.PRODUCTS)
    lines = feeds.as_sent(ORDER_ITEMS)
    with scratch_scope(), store.transaction(reset=True) as tx:
        validated = checkouts.reject_out_of_stock(
            _validate_checkouts(feeds), lines, products
        )
        _write_checkouts(tx, validated, feeds.read(ORDER_ITEMS))
        tx.replace(
            "products", stock.take_stock(products, tx["order_items"], whole=True)
        )
    return store["checkouts"]


def reduce_stock(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduct order lines from stock in sequence, rejecting any that exceed the remaining stock."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "shop_stock")
    products = feeds.rows_for(tables.PRODUCTS)
    with scratch_scope(), store.transaction(reset=True) as tx:
        lines = materialize(feeds.read(ORDER_ITEMS))
        tx.replace("refused_order_items", stock.find_rejected_lines(lines, products))
        tx.replace(
            "products",
            stock.compute_stock_movements(products, lines, tx["refused_order_items"]),
        )
    count_columns = ["lines_taken", "lines_refused", "units_taken"]
    return store["products"].selectExpr(
        "product_id", *count_columns, "stock AS stock_after"
    )


def allocate_stock(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Allocate stock to orders in sequence. Each order is filled completely or not at all."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "shop_allocation")
    all_orders = feeds.rows_for(tables.ORDERS)
    products = feeds.rows_for(tables.PRODUCTS)
    with scratch_scope(), store.transaction(reset=True) as tx:
        demand = materialize(
            stock.compute_order_demand(all_orders, feeds.read(ORDER_ITEMS), products)
        )
        tx.replace("allocations", stock.allocate_orders(all_orders, demand, products))
        allocated = demand.join(
            tx["allocations"].filter("NOT filled"), "order_id", "left_anti"
        )
        tx.replace("products", stock.take_stock(products, allocated, whole=True))
    return store["allocations"]


def refresh_order_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute each order's total from its lines at the prices charged."""
    feeds = Feeds(spark, data_dir)
    store = open_job_store(spark, store_dir, "shop_order_totals")
    priced_orders = orders.with_totals(feeds.read(SHOP_ORDERS), feeds.read(ORDER_ITEMS))
    with store.transaction(reset=True) as tx:
        tx.replace("orders", priced_orders)
    return store["orders"].select("order_id", "line_count", "total_amount")


def order_summary(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each order with its customer name and total. Also registers a SQL view."""
    return Shop(spark, data_dir, store_dir).order_summary()


def product_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return units sold per product name. Also registers a SQL view."""
    return Shop(spark, data_dir, store_dir).product_sales()


def customer_spend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return lifetime spend per customer. Also registers a SQL function taking a customer ID."""
    return Shop(spark, data_dir, store_dir).customer_spend()


def customer_rank(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank customers with at least one order by total spend."""
    return reports.customer_rank(Shop(spark, data_dir, store_dir)["orders"])


def customers_without_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return customers who have never placed an order."""
    shop = Shop(spark, data_dir, store_dir)
    return reports.customers_without_orders(shop["orders"], shop["customers"])


def daily_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return sales per day with a running total."""
    return reports.daily_sales(Shop(spark, data_dir, store_dir)["orders"])


def monthly_revenue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return order revenue per calendar month."""
    return reports.monthly_revenue(Shop(spark, data_dir, store_dir)["orders"])


def high_value_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return orders with a total above 1000."""
    return reports.high_value_orders(Shop(spark, data_dir, store_dir)["orders"])


def top_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the top three product names by units sold."""
    shop = Shop(spark, data_dir, store_dir)
    return reports.top_products(shop["order_items"], shop["products"])


def payment_reconciliation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return orders that are unpaid, underpaid, overpaid or unpriced."""
    shop = Shop(spark, data_dir, store_dir)
    return reports.payment_reconciliation(shop.paid_orders())


def category_rollup(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Roll up product count, units and revenue per category, including all its descendants."""
    shop = Shop(spark, data_dir, store_dir)
    return reports.category_rollup(
        shop["categories"], shop["products"], shop["order_items"]
    )


def attribute_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flatten the products' JSON attributes into a table and return sales per attribute value."""
    shop = Shop(spark, data_dir, store_dir)
    store = open_job_store(spark, store_dir, "shop_attributes")
    with store.transaction(reset=True) as tx:
        tx.replace("product_attributes", reports.product_attributes(shop["products"]))
    attributes = store["product_attributes"]
    return reports.aggregate_sales_by(
        attributes, shop["order_items"], "attribute_name", "attribute_value"
    )


def bought_together(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    min_orders: int = 2,
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    shop = Shop(spark, data_dir, store_dir)
    lines = shop.with_copies("order_items")
    order_ids = shop["orders"].select("order_id")
    return baskets.bought_together(lines, order_ids, shop["products"], min_orders)


def monthly_buyers_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct buyers per month and product category."""
    shop = Shop(spark, data_dir, store_dir)
    lines = shop.with_copies("order_items")
    return estimates.estimate_monthly_buyers(lines, shop["orders"], shop["products"])


def order_value_percentiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each month's order totals."""
    return estimates.order_value_percentiles(Shop(spark, data_dir, store_dir)["orders"])


def frequent_products_approx(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return products that appear on at least 0.02% of order lines, with approximate counts."""
    return estimates.estimate_frequent_products(
        Shop(spark, data_dir, store_dir)["order_items"]
    )


def _validate_checkouts(feeds: Feeds) -> DataFrame:
    dimensions = feeds.rows_for(tables.CUSTOMERS), feeds.rows_for(tables.PRODUCTS)
    return checkouts.validate_checkouts(
        feeds.read(SHOP_ORDERS), feeds.as_sent(ORDER_ITEMS), *dimensions
    )


def _write_checkouts(tx: Transaction, validated: DataFrame, lines: DataFrame) -> None:
    """Write accepted checkouts' orders, lines and payments, and quarantine rejected ones in full."""
    validated = materialize(validated)
    payments = orders.explode_payments_with_ids(accepted(validated))
    validated_lines = propagate_group_rejection(
        lines, validated, "order_id", no_unit="unknown_order"
    )
    tx.split(
        "order_items",
        validated_lines,
        lines.columns,
        "refused_order_items",
        is_rejected(),
    )
    tx.split(
        "orders", validated, tables.ORDERS.columns, "refused_orders", is_rejected()
    )
    tx.replace("payments", normalize_enum_values(payments, tables.PAYMENTS.fields))
    tx.replace("checkouts", checkouts.select_outcomes(validated))
