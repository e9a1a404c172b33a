"""Market basket analysis: find products that are frequently bought together."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize

ROWS_PER_TASK = 1_000_000

_PAIR = ("one", "other")
_COUNTS = ("orders_together", "with_own", "with_other")


def bought_together(
    lines: DataFrame, orders: DataFrame, products: DataFrame, min_orders: int = 2
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence and lift.

    A basket is the set of known products with a positive quantity in a known order, so ``lines``
    may contain duplicates. Infrequent products are pruned before pairs are generated. Each pair is
    generated once and mirrored at the end, so the result contains both directions.

    Most pairs occur only once, so an aggregation task holds nearly all of its input in memory. The
    partition count therefore scales with the pair count, computed up front from the basket sizes.
    Only frequent pairs are joined to the per-product basket counts.
    """
    baskets = materialize(_build_baskets(lines, orders, products, min_orders))
    sizes = baskets.selectExpr("bigint(size(products)) AS n")
    basket_count, pair_count = sizes.selectExpr(
        "count(*)", "sum(n * (n - 1) div 2)"
    ).first()
    basket_items = baskets.select(F.explode("products").alias("product_id"))
    product_counts = materialize(basket_items.groupBy("product_id").count())

    pairs = _count_frequent_pairs(baskets, pair_count or 0, min_orders)
    for side in _PAIR:
        pairs = skew_join(pairs, product_counts.toDF(side, f"with_{side}"), side)
    directed_pairs = pairs.selectExpr(
        """stack(2, one, other, with_one, with_other, other, one, with_other, with_one)
           AS (product_id, other_product_id, with_own, with_other)""",
        "count AS orders_together",
    )
    n_both, n_product, n_other = (F.col(name).cast("double") for name in _COUNTS)
    scores = {
        "confidence": n_both / n_product,
        "lift": n_both * basket_count / (n_product * n_other),
    }
    return directed_pairs.withColumns(scores).drop("with_own", "with_other")


def _build_baskets(
    lines: DataFrame, orders: DataFrame, products: DataFrame, min_orders: int
) -> DataFrame:
    """Return one row per basket with its candidate ``products`` for frequent pairs, rarest first.

    ``sales`` holds an upper bound on each product's basket count: its number of lines, or 1 if they
    all belong to one order. Unlike the exact count, this is available before deduplication.
    """
    items = lines.filter("quantity > 0").select("order_id", "product_id")
    line_count = items.count()
    sales = F.expr("IF(min(order_id) = max(order_id), 1, count(order_id)) AS sales")
    product_sales = (
        items.groupBy("product_id").agg(sales).join(products, "product_id", "left_semi")
    )
    items = _spread(
        skew_join(items, product_sales, "product_id"), line_count, "order_id"
    )
    # Join the orders here so that the join and the aggregation share one shuffle of the lines.
    order_ids = _spread(orders.select("order_id"), line_count, "order_id").distinct()
    items = items.join(order_ids, "order_id")

    candidate = F.when(F.col("sales") >= min_orders, F.struct("sales", "product_id"))
    baskets = items.groupBy("order_id").agg(
        F.sort_array(F.collect_set(candidate)).alias("items")
    )
    return baskets.selectExpr(
        "order_id", "items.product_id AS products", "items.sales AS sales"
    )


def _count_frequent_pairs(
    baskets: DataFrame, pair_count: int, min_orders: int
) -> DataFrame:
    """Return the pairs that occur at least ``min_orders`` times, with their ``count``.

    Each product is shuffled with the array of products that follow it in its basket, and pairs are
    exploded in the task that counts them. Pairs are thus partitioned by their rarer product, which
    leaves best sellers with few. A product whose pairs with other best sellers could still overload
    a task is salted and aggregated in two stages.
    """
    items = baskets.selectExpr("*", "posexplode(products) AS (place, one)")
    num_salts = F.ceil(F.expr("sales[place]") / ROWS_PER_TASK)
    pair_groups = items.filter("place + 1 < size(products)").select(
        "one",
        F.when(num_salts > 1, F.pmod(F.xxhash64("order_id"), num_salts)).alias("part"),
        F.expr("slice(products, place + 2, size(products)) AS others"),
    )
    pair_groups = _spread(pair_groups, pair_count, "one", "part")
    pairs = pair_groups.select("one", "part", F.explode("others").alias("other"))
    counts = pairs.groupBy(*_PAIR, "part").count()
    unsalted = counts.filter("part IS NULL").drop("part")
    salted = (
        counts.filter("part IS NOT NULL")
        .groupBy(*_PAIR)
        .agg(F.sum("count").alias("count"))
    )
    return unsalted.unionByName(salted).filter(F.col("count") >= min_orders)


def _spread(rows: DataFrame, estimated_rows: int, *key: str) -> DataFrame:
    """Repartition by key, aiming for at most ``ROWS_PER_TASK`` of ``estimated_rows`` per task."""
    min_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(min_partitions, math.ceil(estimated_rows / ROWS_PER_TASK)), *key
    )
