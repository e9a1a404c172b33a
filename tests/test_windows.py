"""Tests that the block-wise window operators match Spark's built-in window functions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import windows
from tallyhouse.operators.blocks import BLOCK, HOT_GROUP_ROWS, plan_blocks
from tests.support import assert_rows, create_df, rows_of

GROUPINGS = pytest.mark.parametrize("by", [[], ["team"]], ids=["whole table", "groups"])


@pytest.fixture
def rows(spark, configure):
    """Return skewed data with two hot keys (one null), many small groups, and many ties and nulls."""
    configure(HOT_GROUP_ROWS, 50)
    rng = random.Random(7)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5000, 5000), 1200)]
    values = (None, 5, 5, 5, *range(-3, 9))
    records = [
        (n, rng.choice((1, None, rng.randrange(99))), rng.choice(values)) for n in ids
    ]
    return create_df(spark, "id bigint, team bigint, value int", records)


@GROUPINGS
def test_running_aggregates(rows, by):
    running_window = Window.partitionBy(*by).orderBy("id")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*",
        F.sum("value").over(running_window),
        F.sum("value").over(preceding_window),
        F.max("value").over(preceding_window),
    )
    result_df = windows.with_running_aggregates(
        rows,
        by,
        "id",
        so_far=windows.running_sum("value"),
        before=windows.preceding_sum("value"),
        peak=windows.preceding_max("value"),
    )
    assert_rows(result_df, rows_of(expected_df))


@GROUPINGS
def test_ties_have_equal_rank_and_running_sum(rows, by):
    desc_window = Window.partitionBy(*by).orderBy(F.desc("value"))
    ranks_df, sums_df = (
        rows.select("*", expr.over(desc_window)) for expr in (F.rank(), F.sum("value"))
    )
    assert_rows(windows.with_rank(rows, by, "value", "rank"), rows_of(ranks_df))
    assert_rows(
        windows.with_descending_running_sum(rows, by, "value", "total"),
        rows_of(sums_df),
    )


def test_previous_value_preserves_nulls_and_skips_excluded_rows(rows):
    last_value_by_team, expected = {}, []
    for row_id, team, value in sorted(rows_of(rows)):
        expected.append((row_id, team, value, last_value_by_team.get(team, 99)))
        if value != 5:
            last_value_by_team[team] = value
    is_included = ~F.col("value").eqNullSafe(5)
    blocks = plan_blocks(rows, ["team"], "id")
    result_df = windows.with_previous_value_in_blocks(
        blocks, rows, "old", F.col("value"), is_included, F.lit(99)
    )
    assert_rows(result_df, expected)


def test_blocks_planned_on_a_subset_give_the_same_result(rows):
    blocks = plan_blocks(rows.filter("id > 0 AND team = 1"), ["team"], "id")
    result_df = windows.with_running_aggregates_in_blocks(
        blocks, rows, total=windows.running_sum("value")
    )
    expected_total = F.sum("value").over(Window.partitionBy("team").orderBy("id"))
    assert blocks.cuts
    assert_rows(result_df, rows_of(rows.select("*", expected_total)))


def test_sequential_ids_are_contiguous_and_independent_of_partitioning(rows):
    matching_ids = sorted(row_id for row_id, _, value in rows_of(rows) if value == 5)
    result_df = windows.with_sequential_ids(
        rows.repartition(7), "id", "new_id", 40, F.col("value") == 5
    )
    assert result_df.count() == rows.count()
    assert_rows(
        result_df.select("new_id", "id").dropna(), enumerate(matching_ids, start=41)
    )


def test_only_skewed_groups_are_split_and_block_sizes_are_bounded(rows):
    assigned_df = plan_blocks(rows, ["team"], "id").assign(rows)
    block_sizes = rows_of(assigned_df.groupBy("team", BLOCK).count())
    assert {team for team, block, _ in block_sizes if block is not None} == {1, None}
    assert max(size for _, _, size in block_sizes) <= 50
    assert not plan_blocks(rows.filter("team > 1"), ["team"], "id").cuts
