"""Tests that loads and deletes minimize scans and shuffles of order_items, the largest table."""

import pytest

from tallyhouse.operators.deletion import resolve_cascade_deletes
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.validation import refused
from tallyhouse.shop.stock import check_new_lines
from tallyhouse.shop.tables import ORDER_ITEMS, SCHEMA
from tests.support import assert_rows, create_df, collect_task_metrics

LINE_COUNT = 40_000


@pytest.fixture
def tables(spark):
    """Create orders with four line items each, across 1,000 products with sufficient stock."""
    order_items_df = spark.range(LINE_COUNT, numPartitions=2).selectExpr(
        "id", "id div 4", "id % 1000", "1", "CAST(1 AS decimal(10, 2))"
    )
    return {
        "order_items": order_items_df.toDF(*ORDER_ITEMS.columns),
        "orders": spark.range(LINE_COUNT // 4).toDF("order_id"),
        "products": spark.range(1000).selectExpr("id AS product_id", "100 AS stock"),
    }


def shuffled(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def test_few_invalid_order_items_cause_no_extra_scans_or_shuffles(
    spark, tables, tmp_path
):
    invalid_rows = [
        (LINE_COUNT, 0, 1, 1, None),
        (LINE_COUNT + 1, -1, 1, 1, None),
        (LINE_COUNT + 2, 0, 9, 99, None),
    ]
    order_items_df = tables["order_items"].union(
        create_df(spark, ORDER_ITEMS.ddl, invalid_rows)
    )
    reasons = [
        "order_id, product_id: duplicate",
        "order_id: unknown",
        "quantity: out of stock",
    ]

    def run_validation() -> None:
        validated_df = check_new_lines(order_items_df, tables, None)
        assert_rows(
            refused(validated_df).select("order_item_id", "reason"),
            enumerate(reasons, LINE_COUNT),
        )

    tasks = collect_task_metrics(spark, tmp_path / "log", run_validation)
    assert shuffled(tasks) < LINE_COUNT
    assert sum(task["Input Metrics"]["Records Read"] for task in tasks) < 6 * LINE_COUNT


def test_deleting_products_shuffles_only_their_order_items(spark, tables, tmp_path):
    delete_requests = {
        "products": create_df(
            spark, "product_id bigint, turn bigint", [(7, 1), (1000, 2)]
        )
    }

    def run_delete() -> None:
        assert_rows(
            resolve_cascade_deletes(SCHEMA, tables, delete_requests)["products"],
            [(1000, 2)],
        )

    assert shuffled(collect_task_metrics(spark, tmp_path / "log", run_delete)) < 100


@pytest.mark.parametrize("threshold", [-1, "10m"], ids=["shuffled", "broadcast"])
def test_skew_join_matches_keys_exactly_across_bigint_range(
    spark, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    ids = [-(2**63), -1, 0, 1, 2**32, 2**63 - 1, None]
    left_df = create_df(spark, "id bigint", [(key,) for key in [*ids, 5]])
    right_df = create_df(
        spark, "id bigint, name string", [(key, str(key)) for key in ids]
    )
    matched_rows = [(key, str(key)) for key in ids[:-1]]
    assert_rows(
        skew_join(left_df, right_df, "id", "left"),
        [*matched_rows, (None, None), (5, None)],
    )
