"""Analytical queries on products, stock, orders and payments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.defaults import RUN_TIME
from tallyhouse.functions.dates import timestamp_or_now
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.changes import apply_deltas
from tallyhouse.operators.joins import anti_join
from tallyhouse.operators.windows import running_sum, with_rank, with_running_aggregates
from tallyhouse.plans.lineage import materialize
from tallyhouse.shop.database import ORDER_REQUESTS, Shop
from tallyhouse.shop.orders import line_amount, line_totals


def mailing_list(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each customer's name and email, using the column names that mail tools expect."""
    customers = Shop(spark, data_dir, store_dir)["customers"]
    return customers.selectExpr(
        "customer_id", "full_name AS recipient", "email AS send_to"
    )


def sold_out_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the products whose stock is exactly 0."""
    products = Shop(spark, data_dir, store_dir)["products"]
    return products.filter(F.col("stock") == 0).select("product_id", "product_name")


def stock_levels(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    threshold: int = 20,
) -> DataFrame:
    """Classify each product's stock as 'unknown', 'none', 'low' or 'ample'."""
    stock = F.col("stock")
    level = (
        F.when(stock.isNull(), "unknown")
        .when(stock <= 0, "none")
        .when(stock < threshold, "low")
    )
    products = Shop(spark, data_dir, store_dir)["products"]
    return products.select(
        "product_id", "stock", level.otherwise("ample").alias("stock_level")
    )


def stock_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime | None = RUN_TIME,
) -> DataFrame:
    """Return each product's stock, timestamped with ``now``, or the current time if it is None."""
    products = Shop(spark, data_dir, store_dir)["products"]
    return products.select(
        "product_id", "stock", timestamp_or_now(now).alias("counted_at")
    )


def stock_value(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the total stock value per category at current prices."""
    by_category = Shop(spark, data_dir, store_dir)["products"].groupBy("category_id")
    return by_category.agg(
        money_sum(F.col("stock") * F.col("price")).alias("stock_value")
    )


def stock_after_demand(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the projected stock of requested products if all pending requests were fulfilled.

    A negative value means the product needs restocking.
    """
    shop = Shop(spark, data_dir, store_dir)
    demand = shop.pending(ORDER_REQUESTS).filter("quantity > 0")
    stock = shop["products"].selectExpr("product_id", "CAST(stock AS bigint)")
    return apply_deltas(stock, demand, "product_id", stock=-F.col("quantity"))


def price_quotes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each pending order request with the current price, or null for an unknown product."""
    shop = Shop(spark, data_dir, store_dir)
    quotes = shop.pending(ORDER_REQUESTS).join(shop["products"], "product_id", "left")
    return quotes.select("request_id", "product_id", "quantity", "price")


def catalogue(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each product with its price and category name, if any."""
    shop = Shop(spark, data_dir, store_dir)
    joined = shop["products"].join(shop["categories"], "category_id", "left")
    return joined.select("product_id", "product_name", "price", "category_name")


def unsold_products(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the products that do not appear on any order line."""
    shop = Shop(spark, data_dir, store_dir)
    products = shop["products"].select("product_id", "product_name", "stock")
    return anti_join(products, shop.with_copies("order_items"), ["product_id"])


def invoice_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return order lines with their customer, product and optional category.

    Lines without a matching order or product are dropped.
    """
    shop = Shop(spark, data_dir, store_dir)
    return (
        shop["order_items"]
        .join(shop["orders"], "order_id")
        .join(shop["products"].drop("price"), "product_id")
        .join(shop["categories"], "category_id", "left")
        .select(
            "order_item_id", "customer_id", "product_name", "category_name", "price"
        )
    )


def discounted_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the order lines priced below the product's current price, with the discount."""
    shop = Shop(spark, data_dir, store_dir)
    list_prices = shop["products"].selectExpr("product_id", "price AS list_price")
    lines = shop["order_items"].join(list_prices, "product_id")
    return lines.selectExpr("order_item_id", "list_price - price AS discount").filter(
        "discount > 0"
    )


def sales_total(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return a single row with the count, total value and total units of all order lines."""
    lines = Shop(spark, data_dir, store_dir)["order_items"]
    return lines.agg(*line_totals(), F.sum("quantity").alias("units"))


def revenue_by_status(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return order count and revenue per status for known customers, via the order summary view."""
    Shop(spark, data_dir, store_dir).order_summary()
    return spark.sql("""SELECT status, count(*) AS orders, sum(total_amount) AS revenue
           FROM shop_order_summary GROUP BY status""")


def net_payments_by_method(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return total payments net of refunds per payment method, without normalizing method names."""
    by_method = (
        Shop(spark, data_dir, store_dir).payments_made().groupBy("payment_method")
    )
    return by_method.agg(money_sum("amount").alias("takings"))


def product_revenue_rank(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank all products with sales by revenue."""
    by_product = Shop(spark, data_dir, store_dir)["order_items"].groupBy("product_id")
    revenue = materialize(by_product.agg(money_sum(line_amount()).alias("revenue")))
    return with_rank(revenue, [], "revenue", "revenue_rank")


def largest_orders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top ``k`` orders by total amount, breaking ties by lowest ID."""
    orders = Shop(spark, data_dir, store_dir)["orders"]
    top_orders = orders.orderBy(F.desc("total_amount"), "order_id").limit(k)
    return top_orders.select("order_id", "customer_id", "total_amount")


def regular_customers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    threshold: int = 10,
) -> DataFrame:
    """Return the customers with more than ``threshold`` orders."""
    orders = Shop(spark, data_dir, store_dir)["orders"].filter(
        "customer_id IS NOT NULL"
    )
    counts = orders.groupBy("customer_id").agg(F.count("*").alias("orders"))
    return counts.filter(F.col("orders") > threshold)


def order_sequence(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Number each customer's orders from 1, ordered by order ID."""
    orders = Shop(spark, data_dir, store_dir)["orders"].select(
        "order_id", "customer_id"
    )
    return with_running_aggregates(
        orders, ["customer_id"], "order_id", nth_order=running_sum(F.lit(1))
    )


def cumulative_spend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return each customer's running spend by order ID, including the current order."""
    orders = Shop(spark, data_dir, store_dir)["orders"]
    totals = materialize(orders.select("order_id", "customer_id", "total_amount"))
    return with_running_aggregates(
        totals, ["customer_id"], "order_id", spent=running_sum("total_amount")
    )


def running_sales(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the running total of all sales by order ID, including the current order."""
    orders = Shop(spark, data_dir, store_dir)["orders"]
    totals = materialize(orders.select("order_id", "total_amount"))
    return with_running_aggregates(
        totals, [], "order_id", sold=running_sum("total_amount")
    )


def requester_lifetime_spend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return lifetime spend per customer with a pending order request; 0 for unknown customers."""
    shop = Shop(spark, data_dir, store_dir)
    shop.customer_spend()
    return spark.sql(
        "SELECT customer_id, shop_customer_spend(customer_id) AS total_spend FROM {requesters}",
        requesters=shop.pending(ORDER_REQUESTS).select("customer_id").distinct(),
    )
