"""Views and reports for the shop database.

Revenue is the sum of order totals, regardless of order status or payments. Names are compared
by exact match, and null grouping keys form their own group.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import to_day, format_year_month
from tallyhouse.functions.formats import parse_json_members
from tallyhouse.functions.money import MONEY_TYPE, money_sum, zero_if_null
from tallyhouse.operators.hierarchy import compute_subtree_totals
from tallyhouse.operators.windows import with_rank
from tallyhouse.plans.lineage import materialize
from tallyhouse.shop.orders import line_amount


def order_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orders that have a matching customer, along with the customer's name."""
    joined = orders.join(customers, "customer_id")
    return joined.select(
        "order_id", "full_name", "order_date", "status", "total_amount"
    )


def product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return units sold per product name.

    Products that share a name are aggregated together. Products without order lines are excluded.
    """
    units_by_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    joined = products.join(units_by_product, "product_id")
    return joined.groupBy("product_name").agg(F.sum("units").alias("total_sold"))


def top_products(lines: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` product names by units sold, breaking ties by ascending name."""
    return (
        product_sales(lines, products)
        .orderBy(F.desc("total_sold"), "product_name")
        .limit(k)
    )


def buyers(orders: DataFrame) -> DataFrame:
    """Return the ``total_spend`` of each customer with at least one order."""
    return orders.groupBy("customer_id").agg(
        money_sum("total_amount").alias("total_spend")
    )


def customer_rank(orders: DataFrame) -> DataFrame:
    """Rank customers with at least one order by total spend."""
    return rank_buyers(materialize(buyers(orders)))


def rank_buyers(materialized_buyers: DataFrame) -> DataFrame:
    return with_rank(materialized_buyers, [], "total_spend", "spending_rank")


def customer_spend(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's lifetime spend, or 0 for customers without orders."""
    spend = customers.join(buyers(orders), "customer_id", "left")
    return spend.select("customer_id", zero_if_null("total_spend").alias("total_spend"))


def customers_without_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with no orders. Orders with a null ``customer_id`` are ignored."""
    return exclude_customers(orders.select("customer_id").distinct(), customers)


def exclude_customers(excluded_ids: DataFrame, customers: DataFrame) -> DataFrame:
    return customers.join(excluded_ids, "customer_id", "left_anti").select(
        "customer_id", "full_name"
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Return daily sales with a running total. Null order dates form one group that sorts first."""
    by_day = orders.groupBy(to_day("order_date").alias("order_day"))
    return with_running_total(
        by_day.agg(money_sum("total_amount").alias("daily_sales"))
    )


def with_running_total(daily_totals: DataFrame) -> DataFrame:
    """Add the cumulative sum of ``daily_sales``.

    The unpartitioned window is safe because the input has only one row per calendar day.
    """
    return daily_totals.withColumn(
        "running_total", F.sum("daily_sales").over(Window.orderBy("order_day"))
    )


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Return revenue per month in chronological order.

    The result is small, so it is sorted in one partition to avoid range-partition sampling.
    """
    by_month = orders.groupBy(format_year_month("order_date").alias("month"))
    revenue = by_month.agg(money_sum("total_amount").alias("revenue"))
    return revenue.coalesce(1).sortWithinPartitions("month")


def high_value_orders(orders: DataFrame, threshold: int = 1000) -> DataFrame:
    return orders.filter(F.col("total_amount") > threshold).select(
        "order_id", "total_amount"
    )


def payment_reconciliation(paid_orders: DataFrame) -> DataFrame:
    """Return orders whose ``paid_amount`` does not match their ``total_amount``."""
    balance = F.col("balance")
    discrepancy_type = (
        F.when(balance.isNull(), "unpriced")
        .when(balance < 0, "overpaid")
        .when(F.col("paid_amount") == 0, "unpaid")
        .otherwise("underpaid")
    )
    return (
        paid_orders.select("order_id", "total_amount", "paid_amount")
        .withColumn(
            "balance", (F.col("total_amount") - F.col("paid_amount")).cast(MONEY_TYPE)
        )
        .filter(~balance.eqNullSafe(0))
        .withColumn("finding", discrepancy_type)
    )


def category_rollup(
    categories: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Roll up product count, units sold and revenue over each category and its subcategories."""
    direct_sales = aggregate_sales_by(products, lines, "category_id")
    measures = ["category_count", "product_count", "units_sold", "revenue"]
    nodes = categories.withColumn("category_count", F.lit(1)).join(
        direct_sales, "category_id", "left"
    )
    nodes = nodes.selectExpr(
        "category_id AS node", "parent_category_id AS parent", *measures
    )
    totals = compute_subtree_totals(nodes, measures).withColumnRenamed(
        "node", "category_id"
    )
    return categories.join(totals, "category_id").select(
        "category_id",
        "category_name",
        *(zero_if_null(name).alias(name) for name in measures)
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """Explode product attributes into one row per key, skipping those that are not a JSON object.

    For duplicate keys, the last value is kept. The value is null for a JSON null, array or object.
    """
    members = F.posexplode(parse_json_members(F.col("attributes"))).alias(
        "place", "member"
    )
    attribute_name = F.col("member.name").alias("attribute_name")
    by_attribute = products.select("product_id", members).groupBy(
        "product_id", attribute_name
    )
    return by_attribute.agg(F.max_by("member.value", "place").alias("attribute_value"))


def aggregate_sales_by(
    products: DataFrame, lines: DataFrame, *group_cols: str
) -> DataFrame:
    """Return product count (including unsold products), units sold and revenue per group."""
    sales_by_product = lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units_sold"), money_sum(line_amount()).alias("revenue")
    )
    grouped = products.join(sales_by_product, "product_id", "left").groupBy(*group_cols)
    totals = (
        zero_if_null(F.sum(name)).alias(name) for name in ("units_sold", "revenue")
    )
    return grouped.agg(F.count("*").alias("product_count"), *totals)
