"""Running balances where the effect of each event depends on the current balance.

For example, with 5 units in stock, claims for 4, 3 and 1 are granted, rejected and granted, which a
running sum cannot express. The same applies to a salary that is rounded after every raise. Each
key's events are therefore replayed sequentially over sorted Arrow batches.

Hot keys are parallelized speculatively. Their events are split into blocks, and each block starts
from a forecast of its opening balance. All blocks up to and including the first that deviates from
the forecast started from the correct balance and are final. Later blocks are replayed in another
pass, excluding events that can no longer have an effect. The result always matches a sequential
replay.

The input is read more than once, so it should be materialized. The result should be read only once.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.blocks import BLOCK, BlockPlan, plan_blocks
from tallyhouse.operators.joins import union_all
from tallyhouse.plans.lineage import materialize

log = logging.getLogger(__name__)

# Columns read by the replay loop. At most one event is granted per key and ``_claimant``;
# ``_served`` marks claimants that were already granted one in an earlier block.
_LOOP_INPUTS = [
    "_key",
    BLOCK,
    "_opening",
    "_amount",
    "_floor",
    "_claimant",
    "_served",
    "_expected",
]


@dataclass(frozen=True)
class _BalanceRule:
    """Defines how an event's ``_amount`` updates a balance that started at ``_opening``.

    ``step(balance, amount, floor)`` returns the new balance. ``can_move`` may be false only for
    events that can never change it. ``expected`` forecasts the change; an inaccurate forecast
    causes extra passes but does not affect correctness.
    """

    step: Callable[[int, int, int], int]
    can_move: Column
    expected: Column


def allocate_stock(
    claims: DataFrame,
    key: str,
    order: str,
    amount: str,
    stock: str,
    once_per: str | None = None,
) -> DataFrame:
    """Grant each key's claims in order if they fit the remaining stock; rejected claims use none.

    Every claim carries its key's opening ``stock`` and is uniquely identified by ``order``. Claims
    below 1 or with a null input are rejected. With ``once_per``, at most one claim is granted per
    key and non-null value of that column. Adds ``balance``, the stock remaining after a granted
    claim, which is null for rejected claims.

    The forecast assumes that claims of up to half the stock are granted and larger ones rejected.
    Either misprediction leaves less than half of the stock, so the number of passes is bounded by
    the stock's bit length.
    """
    rule = _BalanceRule(
        step=lambda balance, requested, floor: (
            balance - requested if balance - requested >= floor else balance
        ),
        can_move=F.expr("_amount BETWEEN 1 AND _opening"),
        expected=F.expr("IF(_amount * 2 <= _opening, -_amount, 0)"),
    )
    input_columns = {
        "_amount": F.col(amount),
        "_opening": F.col(stock),
        "_floor": F.lit(0),
    }
    return _with_balances(claims, key, order, rule, input_columns, once_per)


def compound_raises(
    raises: DataFrame,
    key: str,
    order: str,
    basis_points: Column,
    min_balance: Column,
    limit: int,
) -> DataFrame:
    """Compound each key's integer balance by relative raises in order, rounding after each one.

    A raise applies to the greater of the previous result and its own ``min_balance``, which is the
    opening balance or a later external increase and must be non-decreasing within a key. Rounding
    is half away from zero. A raise that would lower the balance or take it above ``limit`` is
    ignored. Adds the new ``balance`` for raises that changed it, and null for the others.
    """

    def apply_raise(balance: int, bps: int, floor: int) -> int:
        current = max(balance, floor)
        scaled = current * (10_000 + bps)
        rounded = (abs(scaled) + 5_000) // 10_000
        new_balance = rounded if scaled >= 0 else -rounded
        return new_balance if current < new_balance <= limit else balance

    bps = F.col("_amount")
    base_balance = F.greatest("_opening", "_floor")
    # A positive balance never decreases, so a raise that exceeds the limit now always will.
    within_limit = base_balance * (bps + 10_000) < limit * 10_000 + 5_000
    can_increase = F.when(base_balance > 0, (bps > 0) & within_limit).otherwise(
        bps != 0
    )
    rule = _BalanceRule(
        apply_raise,
        can_move=F.col("_floor").isNotNull() & can_increase,
        expected=F.lit(0),
    )
    input_columns = {
        "_amount": basis_points,
        "_opening": min_balance,
        "_floor": min_balance,
    }
    return _with_balances(raises, key, order, rule, input_columns)


def _with_balances(
    events: DataFrame,
    key: str,
    order: str,
    rule: _BalanceRule,
    input_columns: Mapping[str, Column],
    once_per: str | None = None,
) -> DataFrame:
    claimant = F.col(once_per) if once_per else F.lit(None)
    input_columns = {
        "_key": F.col(key),
        "_turn": F.col(order),
        "_claimant": claimant,
        **input_columns,
    }
    pending = events.withColumns(
        {name: value.cast("bigint") for name, value in input_columns.items()}
    )
    is_active = (rule.can_move & F.col("_key").isNotNull()).eqNullSafe(True)
    output_columns = [
        *events.columns,
        F.expr("IF(_change != 0, _balance, NULL) AS balance"),
    ]

    finalized_dfs = []
    while True:
        finalized_dfs.append(pending.filter(~is_active).select(events.columns))
        pending = pending.filter(is_active)
        blocks = plan_blocks(pending, ["_key"], "_turn")
        if not blocks.cuts:
            break
        log.info("Replaying %d hot values of %s in blocks", len(blocks.hot), key)
        replayed = materialize(
            _replay_events(_forecast(pending, blocks, rule, bool(once_per)), rule)
        )
        finalized, to_retry = _split_at_first_mismatch(replayed)
        finalized_dfs.append(finalized.select(output_columns))
        pending = to_retry.select(pending.columns)
        if pending.filter(is_active).isEmpty():
            return union_all([*finalized_dfs, pending.select(events.columns)])
        if once_per:
            pending = materialize(_zero_already_granted_claims(pending, finalized))

    single_block = pending.selectExpr(
        "*", f"0 AS {BLOCK}", "false AS _served", "0L AS _expected"
    )
    return union_all(
        [_replay_events(single_block, rule).select(output_columns), *finalized_dfs]
    )


def _forecast(
    events: DataFrame, blocks: BlockPlan, rule: _BalanceRule, has_claimants: bool
) -> DataFrame:
    """Compute each block's opening state, assuming all earlier events match their forecast."""
    events = blocks.assign(events).withColumns(
        {"_expected": rule.expected.cast("bigint"), "_served": F.lit(False)}
    )
    columns = events.columns
    if has_claimants:
        first_grants = (
            events.filter(f"{BLOCK} IS NOT NULL AND _claimant IS NOT NULL")
            .groupBy("_key", "_claimant")
            .agg(
                F.expr("min(_turn) FILTER (WHERE _expected != 0) AS _first_turn"),
                F.expr(f"min({BLOCK}) FILTER (WHERE _expected != 0) AS _first_block"),
                F.max("_turn").alias("_last_turn"),
            )
            .filter("_last_turn > _first_turn")
        )
        events = events.join(
            materialize(first_grants), ["_key", "_claimant"], "left"
        ).withColumns(
            {
                "_expected": F.expr("IF(_turn > _first_turn, 0, _expected)"),
                "_served": F.expr(f"({BLOCK} > _first_block) IS TRUE"),
            }
        )
    events = blocks.carry(events, {"_earlier": (F.sum, "_expected")})
    return events.withColumn(
        "_opening", F.col("_opening") + zero_if_null("_earlier")
    ).select(columns)


def _replay_events(events: DataFrame, rule: _BalanceRule) -> DataFrame:
    """Replay each block from its opening balance, adding ``_change`` and ``_balance`` per event.

    ``_surprised`` is true from the first event in the block that deviates from its forecast.
    """
    step = rule.step

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        balance = 0
        granted_claimants = set()
        diverged = False
        for batch in batches:
            changes, balances, diverged_flags = [], [], []
            values = (
                (
                    column.to_pylist()
                    if column.null_count
                    else column.to_numpy(False).tolist()
                )
                for column in batch.select(_LOOP_INPUTS).columns
            )
            for (
                key,
                block,
                opening,
                amount,
                floor,
                claimant,
                already_granted,
                expected,
            ) in zip(*values):
                if (key, block) != current_group:
                    current_group = (key, block)
                    balance = opening
                    granted_claimants = set()
                    diverged = False
                is_duplicate = already_granted or claimant in granted_claimants
                change = 0 if is_duplicate else step(balance, amount, floor) - balance
                if change and claimant is not None:
                    granted_claimants.add(claimant)
                balance += change
                diverged = diverged or change != expected
                changes.append(change)
                balances.append(balance)
                diverged_flags.append(diverged)
            batch = batch.append_column("_change", pa.array(changes, pa.int64()))
            batch = batch.append_column("_balance", pa.array(balances, pa.int64()))
            yield batch.append_column(
                "_surprised", pa.array(diverged_flags, pa.bool_())
            )

    added_fields = (
        StructType()
        .add("_change", "long")
        .add("_balance", "long")
        .add("_surprised", "boolean")
    )
    sorted_events = events.repartition("_key", BLOCK).sortWithinPartitions(
        "_key", BLOCK, "_turn"
    )
    return sorted_events.mapInArrow(
        replay_partition, StructType([*events.schema, *added_fields])
    )


def _split_at_first_mismatch(replayed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the finalized events, and the events to replay with their ``_opening`` corrected."""
    diverged_by_key = replayed.filter(f"{BLOCK} IS NOT NULL AND _surprised").groupBy(
        "_key"
    )
    end_of_first_block = F.struct(-F.col(BLOCK), "_turn")
    first_mismatches = diverged_by_key.agg(
        F.min(BLOCK).alias("_last_final"),
        F.max_by("_balance", end_of_first_block).alias("_closing"),
    )
    # Safe to broadcast: one row per hot key, and there are no more hot keys than blocks.
    events = replayed.join(F.broadcast(materialize(first_mismatches)), "_key", "left")
    is_final = F.expr(f"({BLOCK} > _last_final) IS NOT TRUE")
    return events.filter(is_final), events.filter(~is_final).withColumn(
        "_opening", F.col("_closing")
    )


def _zero_already_granted_claims(pending: DataFrame, finalized: DataFrame) -> DataFrame:
    """Set ``_amount`` to 0 for pending claims whose claimant already has a finalized grant."""
    join_keys = ["_key", "_claimant"]
    granted = finalized.filter(f"{BLOCK} IS NOT NULL AND _change != 0")
    flagged = pending.join(
        granted.selectExpr(*join_keys, "true AS _served"), join_keys, "left"
    )
    return flagged.withColumn("_amount", F.expr("IF(_served, 0, _amount)")).select(
        pending.columns
    )
