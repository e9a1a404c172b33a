"""Tests for all-or-nothing allocation, using tiny batches to force the parallel passes."""

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import allocation
from tallyhouse.operators.allocation import refused_orders
from tallyhouse.operators.blocks import HOT_GROUP_ROWS
from tests.support import assert_rows, create_df


def random_orders():
    rng = random.Random(11)
    pairs = {(rng.randrange(400), rng.choice((0, *range(60)))) for _ in range(900)}
    stock = {item: rng.choice((None, -1, 0, *range(5, 40))) for item in range(60)}
    return [(seq, item, rng.randint(1, 4)) for seq, item in pairs], stock


def a_chain_in_which_each_order_waits_on_the_last():
    demand = [(seq, item, 1) for seq in range(120) for item in (seq, seq + 1)]
    return demand, dict.fromkeys(range(121), 1)


def many_short_chains():
    first_items = {seq: seq % 40 * 100 + seq // 40 for seq in range(400)}
    demand = [
        (seq, item, 1)
        for seq, first in first_items.items()
        for item in (first, first + 1)
    ]
    return demand, {item: 1 for _, item, _ in demand}


def orders_larger_than_a_portion():
    demand = [
        (seq, item, 1) for seq in range(4) for item in range(seq * 60, seq * 60 + 120)
    ]
    return demand, dict.fromkeys(range(300), 1)


@pytest.mark.parametrize(
    "case",
    [
        random_orders,
        a_chain_in_which_each_order_waits_on_the_last,
        many_short_chains,
        orders_larger_than_a_portion,
    ],
)
def test_matches_sequential_allocation(spark, configure, case):
    configure(HOT_GROUP_ROWS, 4)
    demand, stock = case()
    remaining = {item: count or 0 for item, count in stock.items()}
    expected = []
    for seq, rows in groupby(sorted(demand), key=lambda row: row[0]):
        requested = {item: qty for _, item, qty in rows}
        if out_of_stock := [
            item for item, qty in requested.items() if qty > remaining[item]
        ]:
            expected.append((seq, min(out_of_stock)))
        else:
            remaining.update(
                {item: remaining[item] - qty for item, qty in requested.items()}
            )
    result_df = refused_orders(
        create_df(spark, "turn bigint, item bigint, need bigint", demand),
        create_df(spark, "item bigint, stock int", stock.items()),
    )
    assert_rows(result_df, expected)


def test_independent_chains_are_allocated_in_one_parallel_pass(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_counts = []
    original_served = allocation._served

    def served_spy(demand_df):
        result_df = original_served(demand_df)
        partition_counts.append(
            result_df.select(F.spark_partition_id()).distinct().count()
        )
        return result_df

    monkeypatch.setattr(allocation, "_served", served_spy)
    demand, stock = many_short_chains()
    refused_orders(
        create_df(spark, "turn bigint, item bigint, need bigint", demand),
        create_df(spark, "item bigint, stock int", stock.items()),
    )
    assert partition_counts == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
