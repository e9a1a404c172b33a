"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

from tallyhouse.shop import estimates
from tallyhouse.shop import jobs as shop
from tallyhouse.shop.expected_sql import PRICED_ORDERS
from tests.support import rows_of


def assert_frequency_estimates(
    estimated: dict, exact: Counter, min_share: float
) -> None:
    total = exact.total()
    assert {
        product for product, count in exact.items() if count >= min_share * total
    } <= set(estimated)
    for product, estimate in estimated.items():
        assert exact[product] >= min_share / 2 * total
        assert abs(estimate - exact[product]) <= min_share / 4 * total


def test_monthly_buyers(spark, dataset):
    exact = dataset.query(
        """SELECT strftime(order_date, '%Y-%m') AS month, category_id, count(DISTINCT customer_id) n
           FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""
    )
    result = rows_of(shop.monthly_buyers_approx(spark, dataset.path))
    buyer_counts = {(month, category): count for month, category, count in result}
    assert len(result) == len(exact)
    for row in exact:
        assert abs(buyer_counts[row["month"], row["category_id"]] - row["n"]) <= max(
            2, 0.05 * row["n"]
        )


def test_monthly_buyers_at_high_cardinality(spark):
    ids_df = spark.range(400_000)
    order_items_df = ids_df.selectExpr("id AS order_id", "id % 8 AS product_id")
    orders_df = ids_df.selectExpr(
        "id AS order_id", "id AS customer_id", "localtimestamp() AS order_date"
    )
    products_df = spark.range(8).selectExpr("id AS product_id", "id AS category_id")
    counts = [
        count
        for _, _, count in rows_of(
            estimates.estimate_monthly_buyers(order_items_df, orders_df, products_df)
        )
    ]
    assert len(counts) == 8 and all(47_500 <= count <= 52_500 for count in counts)


def test_percentiles_are_observed_totals_within_rank_error(spark, dataset):
    totals = defaultdict(list)
    for row in dataset.query(f"FROM {PRICED_ORDERS} WHERE order_date IS NOT NULL"):
        if row["total_amount"] is not None:
            totals[f"{row['order_date']:%Y-%m}"].append(row["total_amount"])
    result = rows_of(shop.order_value_percentiles(spark, dataset.path))
    assert sorted(row[0] for row in result) == sorted(totals)
    for month, count, *percentiles in result:
        assert count == len(totals[month]) and percentiles == sorted(percentiles)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in totals[month]
            assert (
                sum(total < value for total in totals[month])
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(total <= value for total in totals[month])
                >= (quantile - 0.002) * count - 1
            )


def test_frequent_products(spark, dataset):
    order_items = dataset.rows("order_items", "product_id IS NOT NULL")
    estimated = dict(rows_of(shop.frequent_products_approx(spark, dataset.path)))
    assert_frequency_estimates(
        estimated, Counter(item["product_id"] for item in order_items), 0.0002
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    order_items_df = spark.range(300_000).selectExpr(
        "bigint(pow(rand(1), 6) * 200000) AS product_id"
    )
    counts = Counter(dict(rows_of(order_items_df.groupBy("product_id").count())))
    assert len(counts) > 10 * 14 / 0.002
    assert_frequency_estimates(
        dict(rows_of(estimates.estimate_frequent_products(order_items_df, 0.002))),
        counts,
        0.002,
    )
