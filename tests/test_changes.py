"""Tests for join and batch change operators, with a focus on null handling."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_or_now
from tallyhouse.operators import changes
from tallyhouse.operators.joins import null_aware_anti_join, skew_join
from tallyhouse.shop.tables import ORDERS
from tests.support import assert_rows, create_df, rows_of

PAIRS_SCHEMA = "id bigint, value int"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, how):
    left_df = create_df(spark, PAIRS_SCHEMA, [(1, 1), (1, 2), (2, 3), (None, 4)])
    right_df = create_df(
        spark, "id int, label string", [(1, "one"), (3, "three"), (None, "null")]
    )
    assert_rows(
        skew_join(left_df, right_df, "id", how),
        rows_of(left_df.join(right_df, "id", how)),
    )


@pytest.mark.parametrize(
    ("others", "expected"), [([1, 1], [2]), ([1, None], []), ([], [1, 2, None])]
)
def test_null_aware_anti_join_follows_not_in_semantics(spark, others, expected):
    df = create_df(spark, "id bigint", zip([1, 2, None]))
    assert_rows(
        null_aware_anti_join(df, create_df(spark, "id bigint", zip(others)), "id"),
        zip(expected),
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    input_df = create_df(spark, "order_id bigint, status string", [(1, None)])
    now = datetime(2026, 1, 2)
    filled_df = changes.with_defaults(input_df, ORDERS, timestamp_or_now(now))
    assert_rows(filled_df.select(ORDERS.columns), [(1, None, now, None, 0)])


def test_max_defaults_to_zero_only_when_all_values_are_null(spark):
    df = create_df(spark, PAIRS_SCHEMA, [(-4, None), (-9, None)])
    max_columns = [changes.highest(name, df).alias(name) for name in df.columns]
    assert_rows(spark.range(1).select(max_columns), [(-4, 0)])


def test_flag_new_keys_marks_first_eligible_row_of_each_new_key(spark):
    batch_df = create_df(spark, "turn int, id bigint", [(1, 7), (2, 8), (3, 8), (4, 8)])
    existing_df = create_df(spark, PAIRS_SCHEMA, [(7, 0), (7, 1)])
    flagged_df = changes.flag_new_keys(
        batch_df, existing_df, ["id"], "turn", "new", F.col("turn") != 2
    )
    assert_rows(
        flagged_df.select("turn", "new"),
        [(1, False), (2, False), (3, True), (4, False)],
    )


def test_update_where_uses_original_values_and_skips_null_condition(spark):
    df = create_df(spark, PAIRS_SCHEMA, [(1, 2), (3, None)])
    assignments = {"id": F.col("value"), "value": F.col("id")}
    assert_rows(
        changes.update_where(df, F.col("value") > 0, assignments), [(2, 1), (3, None)]
    )


def test_apply_deltas_preserves_null_counters(spark):
    counters_df = create_df(spark, PAIRS_SCHEMA, [(1, 10), (2, None), (3, 5), (4, 1)])
    events_df = create_df(
        spark, "id bigint, by int", [(1, -3), (1, 1), (2, 1), (3, None), (9, 1)]
    )
    updated_df = changes.apply_deltas(counters_df, events_df, "id", value=F.col("by"))
    assert_rows(updated_df, [(1, 8), (2, None), (3, 5)])


def test_diff_snapshots_distinguishes_null_value_from_missing_row(spark):
    before_df = create_df(
        spark, PAIRS_SCHEMA, [(1, None), (2, None), (3, None), (4, 4)]
    )
    after_df = create_df(spark, PAIRS_SCHEMA, [(1, None), (2, 0), (4, 4), (5, None)])
    diff_df = changes.diff_snapshots(before_df, after_df, ["id"]).select(
        "id", "change_type"
    )
    assert_rows(diff_df, [(2, "update"), (3, "delete"), (5, "insert")])
