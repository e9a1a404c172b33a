"""Tests that market basket analysis bounds the pairs counted per task, whatever the total."""

import pytest

from tallyhouse.shop import baskets, expected_sql, jobs
from tests.support import assert_rows, create_df, collect_task_metrics

ORDER_LINES_SCHEMA = "order_id bigint, product_id bigint, quantity int"


def test_task_memory_does_not_grow_with_pair_count(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", 1)
    # Twelve baskets of 1,000 products produce six million pairs and share only products 0 and 1.
    large_baskets_df = spark.range(12_000).selectExpr(
        "id div 1000", "IF(id % 1000 < 2, id % 1000, id)", "1"
    )
    # All other products also get a single-item order, so none is pruned as infrequent.
    single_item_df = (
        spark.range(12_000).filter("id % 1000 >= 2").selectExpr("id + 12", "id", "1")
    )
    lines_df = large_baskets_df.union(single_item_df).toDF(
        "order_id", "product_id", "quantity"
    )
    orders_df = spark.range(12_012).toDF("order_id")
    products_df = spark.range(12_000).toDF("product_id")

    def check_pairs() -> None:
        pairs_df = baskets.bought_together(lines_df, orders_df, products_df)
        assert_rows(pairs_df, [(0, 1, 12, 1.0, 999.0), (1, 0, 12, 1.0, 999.0)])

    task_metrics = collect_task_metrics(spark, tmp_path / "log", check_pairs)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        < 1_100_000
    )
    assert max(task["Peak Execution Memory"] for task in task_metrics) < 400 * 2**20


def test_partial_pair_counts_sum_to_expected_totals(
    spark, awkward, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    order_counts_sql = """SELECT count(DISTINCT order_id) AS n
        FROM order_items JOIN shop_orders USING (order_id) JOIN products USING (product_id)
        WHERE quantity > 0 GROUP BY product_id ORDER BY n DESC"""
    monkeypatch.setattr(
        baskets, "ROWS_PER_TASK", awkward.query(order_counts_sql)[3]["n"] - 1
    )
    awkward.assert_matches(
        jobs.bought_together(spark, awkward.path), expected_sql.BOUGHT_TOGETHER
    )


def test_individual_pairs_are_not_shuffled(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Ten baskets of 200 products produce 199,000 pairs. Each product also gets a single-item order.
    large_baskets_df = spark.range(2000).selectExpr("id div 200", "id", "1")
    lines_df = large_baskets_df.union(
        spark.range(2000).selectExpr("id + 10", "id", "1")
    )
    lines_df = lines_df.toDF("order_id", "product_id", "quantity")
    orders_df = spark.range(2010).toDF("order_id")
    products_df = spark.range(2000).toDF("product_id")

    def check_pairs() -> None:
        assert_rows(baskets.bought_together(lines_df, orders_df, products_df), [])

    task_metrics = collect_task_metrics(spark, tmp_path / "log", check_pairs)
    assert (
        sum(
            task["Shuffle Write Metrics"]["Shuffle Records Written"]
            for task in task_metrics
        )
        < 40_000
    )


def test_best_sellers_do_not_cause_partition_skew(
    spark, configure, monkeypatch, tmp_path
):
    configure("spark.sql.shuffle.partitions", 16)
    monkeypatch.setattr(baskets, "ROWS_PER_TASK", 1000)
    # Every basket contains products 0 and 1, plus a product shared with exactly one other basket.
    lines_df = spark.range(12_000).selectExpr(
        "id", "explode(array(0, 1, id div 2 + 2))", "1"
    )
    lines_df = lines_df.toDF("order_id", "product_id", "quantity")
    orders_df = spark.range(12_000).toDF("order_id")
    products_df = spark.range(6002).toDF("product_id")
    pairs_df = baskets.bought_together(lines_df, orders_df, products_df)

    def check_pairs() -> None:
        assert_rows(
            pairs_df.groupBy("orders_together").count(), [(12_000, 2), (2, 24_000)]
        )

    task_metrics = collect_task_metrics(spark, tmp_path / "log", check_pairs)
    assert (
        max(task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics)
        < 4000
    )


@pytest.mark.parametrize("min_orders", [1, 2, 3])
def test_ignores_invalid_lines_and_counts_duplicates_once(spark, min_orders):
    valid = [
        (1, 1, 1),
        (1, 2, 1),
        (2, 1, 1),
        (2, 2, 1),
        (2, 3, 1),
        (3, 1, 1),
        (4, 4, 1),
    ]
    duplicates = [(1, 2, 1), (1, 2, 5), (2, 3, 1), (4, 4, 1)]
    nulls = [(None, 1, 1), (None, 3, 1), (1, None, 1), (5, None, 1), (3, 2, None)]
    orphans = [(9, 1, 1), (9, 3, 1), (1, 9, 1), (2, 9, 1), (5, 9, 1)]
    lines_df = create_df(
        spark,
        ORDER_LINES_SCHEMA,
        [*valid, *duplicates, *nulls, *orphans, (3, 3, 0), (5, 1, -1)],
    )
    ids = [(1,), (1,), (2,), (3,), (4,), (5,), (None,)]
    orders_df = create_df(spark, "order_id bigint", ids)
    products_df = create_df(spark, "product_id bigint", ids)
    pairs = [
        (1, 2, 2, 2 / 3, 4 / 3),
        (2, 1, 2, 1.0, 4 / 3),
        (1, 3, 1, 1 / 3, 4 / 3),
        (3, 1, 1, 1.0, 4 / 3),
        (2, 3, 1, 0.5, 2.0),
        (3, 2, 1, 1.0, 2.0),
    ]
    frequent_pairs = [pair for pair in pairs if pair[2] >= min_orders]
    assert_rows(
        baskets.bought_together(lines_df, orders_df, products_df, min_orders),
        frequent_pairs,
    )
