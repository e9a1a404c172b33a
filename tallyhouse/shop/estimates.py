"""Approximate sales metrics from mergeable sketches, whose size is independent of order volume."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import format_year_month
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MERGE_GROUPS = 64


def estimate_monthly_buyers(
    lines: DataFrame, orders: DataFrame, products: DataFrame, precision: int = 13
) -> DataFrame:
    """Estimate distinct buyers per month and product category using HyperLogLog sketches.

    A sketch has 2^precision registers, which by default gives a standard error of about 1%.
    """
    dated_orders = orders.dropna(subset=["customer_id", "order_date"])
    dated_orders = dated_orders.select(
        "order_id", "customer_id", format_year_month("order_date").alias("month")
    )
    category_lines = lines.join(
        products.select("product_id", "category_id"), "product_id"
    )
    buyer_count = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision))
    grouped = category_lines.join(dated_orders, "order_id").groupBy(
        "month", "category_id"
    )
    return grouped.agg(buyer_count.alias("buyers"))


def order_value_percentiles(orders: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50, p90 and p99 of order totals per month, with a rank error of 1/accuracy."""
    totals = orders.dropna(subset=["order_date", "total_amount"])
    totals = materialize(
        totals.select(format_year_month("order_date").alias("month"), "total_amount")
    )
    total_as_double = F.col("total_amount").cast("double")
    percentiles = totals.groupBy("month").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            total_as_double, list(_PERCENTILES.values()), accuracy
        ).alias("picks"),
    )
    # The sketch stores doubles, which lose cents on very large totals. Join back for exact values.
    matched = skew_join(totals, percentiles, "month").filter(
        F.array_contains("picks", total_as_double)
    )
    return matched.groupBy("month", "order_count").agg(
        *(
            F.min(
                F.when(total_as_double == F.col("picks")[index], F.col("total_amount"))
            ).alias(name)
            for index, name in enumerate(_PERCENTILES)
        )
    )


def estimate_frequent_products(
    lines: DataFrame, min_share: float = 0.0002
) -> DataFrame:
    """Find the products on at least ``min_share`` of the lines using a frequent-items sketch.

    Products below half that share are never returned. Each count is accurate to within
    ``min_share / 4`` of the total line count, since a sketch that tracks m items has an error below
    3.5/m of its input size.
    """
    max_tracked = math.ceil(4 * 3.5 / min_share)
    top_k = math.ceil(2 / min_share)
    # A two-stage merge keeps the final task's input small regardless of the input partition count.
    partials = lines.filter("product_id IS NOT NULL").groupBy(
        F.spark_partition_id() % _MERGE_GROUPS
    )
    partials = partials.agg(
        F.count("*").alias("lines"),
        F.expr(f"approx_top_k_accumulate(product_id, {max_tracked}) AS part"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    sketch = partials.groupBy(F.lit(True)).agg(
        F.sum("lines").alias("all_lines"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(part, {max_tracked}), {top_k}) AS top"
        ),
    )
    return (
        sketch.selectExpr("all_lines", "inline(top) AS (product_id, estimated_lines)")
        .filter(F.col("estimated_lines") >= 0.75 * min_share * F.col("all_lines"))
        .drop("all_lines")
    )
