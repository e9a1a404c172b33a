"""Running totals, ranks and row numbers that never put a large group into one task.

Each block of a large group gets its own window, and what the earlier blocks add up to is carried
in. Planning the blocks reads the input before the result does, so pass rows that are stored or
cheap to compute. Null sorts lowest and is an ordinary value of a group's key.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.blocks import BLOCK, Aggregate, BlockPlan, plan_blocks
from tallyhouse.operators.joins import union_all


@dataclass(frozen=True)
class RunningAggregate:
    """A sum or maximum of the non-null values so far, null while there is none."""

    aggregate: Aggregate
    value: Column | str
    includes_current: bool

    def over(self, ordered: WindowSpec) -> Column:
        last = Window.currentRow if self.includes_current else -1
        return self.aggregate(self.value).over(
            ordered.rowsBetween(Window.unboundedPreceding, last)
        )

    def combine(self, carried: Column, own: Column) -> Column:
        if self.aggregate is F.max:
            return F.greatest(carried, own)
        return F.coalesce(carried + own, carried, own)


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.sum, value, includes_current=True)


def preceding_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.sum, value, includes_current=False)


def preceding_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(F.max, value, includes_current=False)


def with_running_aggregates(
    rows: DataFrame, by: Sequence[str], order: str, /, **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates in ascending ``order``, a number that is unique within a group."""
    return _accumulate(rows, plan_blocks(rows, by, order), columns)


def with_running_aggregates_in_blocks(
    blocks: BlockPlan, rows: DataFrame, /, **columns: RunningAggregate
) -> DataFrame:
    """The same in the groups and order of blocks that are already planned."""
    return _accumulate(rows, blocks, columns)


def with_previous_value_in_blocks(
    blocks: BlockPlan,
    rows: DataFrame,
    name: str,
    value: Column,
    where: Column,
    initial: Column,
) -> DataFrame:
    """Add the ``value``, null or not, of the group's last earlier row that meets ``where``.

    Rows that have no such predecessor get ``initial``.
    """
    setting = F.when(where, F.struct(blocks.order, value.alias("value")))
    rows = _accumulate(rows, blocks, {name: preceding_max(setting)})
    last = F.col(name)
    return rows.withColumn(
        name, F.when(last.isNull(), initial).otherwise(last["value"])
    )


def with_sequential_ids(
    rows: DataFrame,
    order: str,
    name: str,
    after: Column | int = 0,
    where: Column | None = None,
) -> DataFrame:
    """Number the rows that meet ``where`` from ``after + 1`` on, in ``order`` and without gaps.

    Other rows get null. The numbers depend on the rows only, never on how they are partitioned.
    """
    if where is not None:
        others = rows.filter(~where.eqNullSafe(True))
        return union_all(
            [with_sequential_ids(rows.filter(where), order, name, after), others]
        )
    rows = with_running_aggregates(rows, [], order, **{name: running_sum(F.lit(1))})
    return rows.withColumn(name, F.col(name) + after)


def with_rank(rows: DataFrame, by: Sequence[str], value: str, name: str) -> DataFrame:
    """Add 1 plus the number of rows in the group with a higher value: ties share a rank."""
    blocks = plan_blocks(rows, by, value)
    if not blocks.cuts:
        return rows.withColumn(
            name, F.rank().over(_descending_window(by, value)).cast("bigint")
        )
    # A value too common for one block is null or one of the cuts. Each such value becomes a block
    # of its own, in which all rows rank first, so they may be spread over any tasks.
    is_cut = F.col(BLOCK).isNotNull()
    tied = is_cut & F.coalesce(
        F.col(value).cast("double").isin(*blocks.cuts), F.lit(True)
    )
    finer = F.struct(
        BLOCK, (~tied).alias("above"), F.when(tied, F.col(value)).alias("tie")
    )
    spread = F.when(tied, F.hash(*rows.columns))
    split = blocks.assign(rows).withColumns(
        {BLOCK: F.when(is_cut, finer), "_spread": spread}
    )
    split = blocks.carry(split, {"_higher": (F.sum, F.lit(1))}, descending=True)
    parts = [*by, BLOCK, "_spread"]
    rank = zero_if_null("_higher") + F.rank().over(_descending_window(parts, value))
    return split.repartition(*parts).select(*rows.columns, rank.alias(name))


def with_descending_running_sum(
    rows: DataFrame, by: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the sum of the group's values that are at least this row's: ties share a sum."""
    blocks = plan_blocks(rows, by, value)
    if not blocks.cuts:
        return rows.withColumn(name, F.sum(value).over(_descending_window(by, value)))
    return _accumulate_ties(rows, blocks, F.sum(value), name, running_sum("_tied"))


def _descending_window(by: Sequence[str], value: str) -> WindowSpec:
    return Window.partitionBy(*by).orderBy(F.desc(value))


def _accumulate(
    rows: DataFrame,
    blocks: BlockPlan,
    columns: dict[str, RunningAggregate],
    descending: bool = False,
) -> DataFrame:
    by = blocks.by
    direction = F.desc(blocks.order) if descending else F.asc(blocks.order)
    if not blocks.cuts:
        whole = Window.partitionBy(*by).orderBy(direction)
        return rows.withColumns(
            {name: running.over(whole) for name, running in columns.items()}
        )
    carried = {
        f"_carried_{name}": (running.aggregate, running.value)
        for name, running in columns.items()
    }
    rows = blocks.carry(blocks.assign(rows), carried, descending)
    # Rows that are already partitioned by the group alone would otherwise be left that way.
    rows = rows.repartition(*by, BLOCK)
    block = Window.partitionBy(*by, BLOCK).orderBy(direction)
    combined = {
        name: running.combine(F.col(f"_carried_{name}"), running.over(block))
        for name, running in columns.items()
    }
    return rows.withColumns(combined).drop(BLOCK, *carried)


def _accumulate_ties(
    rows: DataFrame,
    blocks: BlockPlan,
    tied: Column,
    name: str,
    running: RunningAggregate,
) -> DataFrame:
    """Accumulate from the top over one row per distinct value, since no cut can part equal ones."""
    keys = {key: f"_tie_{key}" for key in (*blocks.by, blocks.order)}
    ties = rows.groupBy(*keys).agg(tied.alias("_tied"))
    ties = _accumulate(ties, blocks, {name: running}, descending=True)
    same_value = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in keys.items()]
    return rows.join(ties.withColumnsRenamed(keys), same_value).select(
        *rows.columns, name
    )
