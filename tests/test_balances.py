"""Tests that parallel balance replay matches a sequential loop, including on worst-case inputs."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import balances
from tallyhouse.operators.blocks import HOT_GROUP_ROWS
from tests.support import assert_rows, create_df

CLAIMS_SCHEMA = "id bigint, item bigint, wanted int, stock int, buyer bigint"


@pytest.fixture(autouse=True)
def small_blocks(configure):
    configure(HOT_GROUP_ROWS, 20)


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per pass over hot keys."""
    calls, original_forecast = [], balances._forecast
    monkeypatch.setattr(
        balances, "_forecast", lambda *args: calls.append(1) or original_forecast(*args)
    )
    return calls


def grant_claims_sequentially(claims, once_per_buyer=False):
    remaining, granted_keys = {}, set()
    for claim_id, item, quantity, stock, buyer in sorted(claims):
        balance = remaining.get(item, stock or 0)
        if (
            item is not None
            and 1 <= (quantity or 0) <= balance
            and (item, buyer) not in granted_keys
        ):
            remaining[item] = balance - quantity
            if once_per_buyer and buyer is not None:
                granted_keys.add((item, buyer))
            yield claim_id, remaining[item]


def get_balance_changes(result_df, events):
    """Assert that all input events are preserved, then return those that changed a balance."""
    assert_rows(result_df.drop("balance"), events)
    return result_df.select("id", "balance").dropna()


def run_draw_down(spark, claims, once_per=None):
    claims_df = create_df(spark, CLAIMS_SCHEMA, claims)
    return get_balance_changes(
        balances.allocate_stock(claims_df, "item", "id", "wanted", "stock", once_per),
        claims,
    )


def run_compound(spark, raises, limit):
    raises_df = create_df(
        spark, "id bigint, key bigint, points int, at_least bigint", raises
    )
    result_df = balances.compound_raises(
        raises_df, "key", "id", F.col("points"), F.col("at_least"), limit
    )
    return get_balance_changes(result_df, raises)


def test_rejected_claim_leaves_stock_for_smaller_claim(spark):
    claims = [(1, 7, 4, 5, None), (2, 7, 3, 5, None), (3, 7, 1, 5, None)]
    assert_rows(run_draw_down(spark, claims), [(1, 1), (3, 0)])


@pytest.mark.parametrize("once_per", [None, "buyer"])
def test_hot_and_cold_keys_with_edge_case_claims(spark, passes, once_per):
    rng = random.Random(3)
    stock_by_item = {1: 700, 2: 90, 3: None, 4: -5, 5: 2**31 - 1, None: 9}
    stock_by_item |= dict.fromkeys(range(6, 60), 9)
    items = rng.choices([*[1, 2, 5] * 20, *stock_by_item], k=1500)
    quantities = (None, 0, -1, 2, 3, 3, 8, 21, 55, 400, 2**30)
    claims = [
        (
            n,
            item,
            rng.choice(quantities),
            stock_by_item[item],
            rng.choice((None, *range(40))),
        )
        for n, item in enumerate(items)
    ]
    assert_rows(
        run_draw_down(spark, claims, once_per),
        grant_claims_sequentially(claims, bool(once_per)),
    )
    assert passes


def test_claims_just_above_remaining_stock_do_not_each_add_a_pass(spark, passes):
    quantities = [
        quantity for allocated in range(900) for quantity in (1, 1000 - allocated)
    ]
    claims = [(n, 1, quantity, 1000, None) for n, quantity in enumerate(quantities)]
    assert_rows(run_draw_down(spark, claims), grant_claims_sequentially(claims))
    assert len(passes) <= (1000).bit_length()


def test_pass_count_is_logarithmic_despite_repeated_mispredictions(spark, passes):
    quantities = [quantity for quantity in (33, 17, 9, 3, 1) for _ in range(200)]
    claims = [(n, 1, quantity, 63, None) for n, quantity in enumerate(quantities)]
    assert_rows(run_draw_down(spark, claims), grant_claims_sequentially(claims))
    assert 1 < len(passes) <= (63).bit_length()


def test_raises_round_at_every_step_and_stop_at_the_limit(spark, passes):
    rng, limit = random.Random(5), 10**7
    opening_balances = {1: 10_005, 2: -90_000, 3: 0, 4: 3, 5: limit + 1, 6: None}
    basis_points = (None, 0, 1, 50, 1000, 2500, -300, -15_000)
    raises = [
        (n, rng.choice(list(opening_balances)), rng.choice(basis_points))
        for n in range(700)
    ]
    current, expected = dict(opening_balances), []
    for event_id, key, raise_bps in raises:
        if None not in (current[key], raise_bps):
            unrounded = Decimal(current[key] * (10_000 + raise_bps)) / 10_000
            if (
                current[key]
                < (new_balance := int(unrounded.quantize(1, ROUND_HALF_UP)))
                <= limit
            ):
                current[key] = new_balance
                expected.append((event_id, new_balance))
    events = [(*row, opening_balances[row[1]]) for row in raises]
    assert_rows(run_compound(spark, events, limit), expected)
    assert passes


def test_raise_applies_to_greater_of_balance_and_floor(spark, passes):
    floors = (
        [None] * 10 + [-400] * 10 + [0] * 10 + [1000] * 30 + [1100] * 30 + [9000] * 30
    )
    events = [
        (n, 1, -15_000 if n == 12 else 100, floor) for n, floor in enumerate(floors)
    ]
    balance, expected = 200, [(12, 200)]
    for event_id, _, _, floor in events[13:]:
        balance = (max(balance, floor) * 101 + 50) // 100
        expected.append((event_id, balance))
    assert_rows(run_compound(spark, events, limit=10**7), expected)
    assert passes
