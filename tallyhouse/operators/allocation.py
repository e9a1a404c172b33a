"""All-or-nothing stock allocation: orders are processed in sequence and never partially filled.

Multi-item orders create dependencies between items, so the problem cannot be partitioned by item.
Instead it is reduced iteratively. Only items whose demand exceeds their stock are relevant. An
order is always rejected if it needs more than the remaining stock, and always filled if it fits
even when every earlier pending order is filled. Removing those leaves a smaller instance of the
same problem.

Iteration continues while each pass at least halves the problem. The remaining orders are grouped
into connected components by shared items. Components run in parallel, and the orders within each
run sequentially. A component too large for one task is split once into chunks by ``turn``, and only
its stock is carried from one chunk to the next.
"""

import logging
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.blocks import BlockPlan, get_hot_group_threshold, plan_blocks
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import anti_join, skew_join, union_all
from tallyhouse.operators.windows import (
    preceding_sum,
    running_sum,
    with_running_aggregates,
    with_running_aggregates_in_blocks,
)
from tallyhouse.plans.lineage import materialize

log = logging.getLogger(__name__)

# Maximum number of order lines per task, as a multiple of the hot group threshold.
_PORTION_FACTOR = 20


def refused_orders(needs: DataFrame, stock: DataFrame) -> DataFrame:
    """Return the orders that cannot be filled, each with its lowest item short at that point.

    ``needs`` has one row per ``turn`` (the order's sequence number) and ``item``, with a positive
    quantity in ``need``, and is read more than once. ``stock`` has the ``stock`` of every such
    ``item``; null is treated as zero. The result has the columns ``turn`` and ``short_item``.
    """
    demand = needs.groupBy("item").agg(F.sum("need").alias("demand"))
    scarce_items = demand.join(stock, "item").withColumn(
        "stock", zero_if_null("stock").cast("bigint")
    )
    scarce_items = materialize(
        scarce_items.where("demand > stock").select("item", "stock")
    )
    scarce_lines = materialize(needs.join(scarce_items, "item"))
    block_plan = plan_blocks(scarce_lines, ["item"], "turn")
    return _find_short_items(
        block_plan, scarce_lines, _find_rejected_turns(block_plan, scarce_lines)
    )


def _find_rejected_turns(block_plan: BlockPlan, pending: DataFrame) -> DataFrame:
    threshold, pending_count, rejected_dfs = (
        get_hot_group_threshold(pending.sparkSession),
        pending.count(),
        [],
    )
    while pending_count > threshold:
        unfillable = pending.where("need > stock")
        rejected_dfs.append(unfillable)
        pending = materialize(anti_join(pending, unfillable, ["turn"]))
        pending = materialize(
            _get_pending_demand(pending, _find_guaranteed_fills(block_plan, pending))
        )
        previous_count = pending_count
        pending_count = pending.count()
        log.info("%d needs are undecided", pending_count)
        if 2 * pending_count > previous_count:
            break
    rejected_dfs += _reject_sequentially(
        _assign_components(pending), _PORTION_FACTOR * threshold
    )
    return materialize(union_all(df.select("turn") for df in rejected_dfs).distinct())


def _find_guaranteed_fills(block_plan: BlockPlan, needs: DataFrame) -> DataFrame:
    """Return ``turn`` and ``filled`` for orders that fit even if all earlier orders are filled."""
    cumulative_demand = with_running_aggregates_in_blocks(
        block_plan, needs, claimed=running_sum("need")
    )
    orders = cumulative_demand.groupBy("turn").agg(
        F.expr("bool_and(claimed <= stock) AS filled")
    )
    return orders.where("filled")


def _get_pending_demand(needs: DataFrame, filled_orders: DataFrame) -> DataFrame:
    """Return the pending order lines for items that remain scarce after deducting filled orders.

    Filling a later order first cannot affect an earlier one: it was only filled because there is
    enough stock for all of them.
    """
    with_status = needs.join(filled_orders, "turn", "left")
    item_totals = with_status.groupBy("item").agg(
        (
            F.max("stock") - zero_if_null(F.expr("sum(need) FILTER (WHERE filled)"))
        ).alias("stock"),
        F.expr("sum(need) FILTER (WHERE filled IS NULL) AS demand"),
    )
    pending = with_status.where("filled IS NULL").select("turn", "item", "need")
    return skew_join(
        pending, item_totals.where("demand > stock").drop("demand"), "item"
    )


def _assign_components(needs: DataFrame) -> DataFrame:
    """Add ``component``, the lowest item connected to each line's item through shared orders."""
    min_items = needs.groupBy("turn").agg(F.min("item").alias("lowest"))
    components = find_connected_components(
        needs.join(min_items, "turn").select("item", "lowest")
    ).toDF("item", "root")
    with_root = skew_join(needs, components, "item", "left")
    return materialize(
        with_root.select(*needs.columns, F.coalesce("root", "item").alias("component"))
    )


def _reject_sequentially(needs: DataFrame, chunk_size: int) -> list[DataFrame]:
    """Return the rejected orders per chunk, processing the nth chunk of all components together."""
    if needs.groupBy("component").count().where(F.col("count") > chunk_size).isEmpty():
        return [_served(needs).where("NOT filled")]
    order_sizes = materialize(needs.groupBy("component", "turn").count())
    order_sizes = with_running_aggregates(
        order_sizes, ["component"], "turn", earlier=preceding_sum("count")
    )
    chunk_ids = order_sizes.select(
        "turn", F.floor(zero_if_null("earlier") / chunk_size).alias("portion")
    )
    needs = materialize(needs.join(chunk_ids, "turn"))
    last_chunk_by_item = needs.groupBy("item").agg(
        F.max("portion").alias("last_portion")
    )
    needs = materialize(
        skew_join(needs, last_chunk_by_item, "item"), split_by="portion"
    )

    rejected_dfs = []
    used_stock = needs.selectExpr("item", "last_portion", "need AS used").limit(0)
    for chunk_id in range(needs.agg(F.max("portion")).first()[0] + 1):
        chunk = needs.where(F.col("portion") == chunk_id)
        chunk = chunk.join(used_stock.drop("last_portion"), "item", "left")
        processed = materialize(
            _served(chunk.withColumn("stock", F.col("stock") - zero_if_null("used")))
        )
        rejected_dfs.append(processed.where("NOT filled"))
        allocated = processed.where("filled").selectExpr(
            "item", "last_portion", "need AS used"
        )
        open_items = used_stock.union(allocated).where(F.col("last_portion") > chunk_id)
        used_stock = open_items.groupBy("item", "last_portion").agg(
            F.sum("used").alias("used")
        )
        used_stock = materialize(used_stock)
    return rejected_dfs


def _served(needs: DataFrame) -> DataFrame:
    """Flag whether each line's order is ``filled``. Each component is processed by one task."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for output_rows in batched(allocate_orders(rows), 10_000):
            yield pa.RecordBatch.from_pylist(list(output_rows), arrow_schema)

    def allocate_orders(rows: Iterator[dict]) -> Iterator[dict]:
        for _, component in groupby(rows, key=itemgetter("component")):
            remaining_stock = {}
            for _, (*lines,) in groupby(component, key=itemgetter("turn")):
                new_stock = {
                    line["item"]: remaining_stock.get(line["item"], line["stock"])
                    - line["need"]
                    for line in lines
                }
                filled = min(new_stock.values()) >= 0
                if filled:
                    remaining_stock.update(new_stock)
                yield from ({**line, "filled": filled} for line in lines)

    output_schema = needs.withColumn("filled", F.lit(True)).schema
    arrow_schema = to_arrow_schema(output_schema)
    sorted_lines = needs.repartition("component").sortWithinPartitions(
        "component", "turn"
    )
    return sorted_lines.mapInArrow(process_partition, output_schema)


def _find_short_items(
    block_plan: BlockPlan, scarce_lines: DataFrame, refused: DataFrame
) -> DataFrame:
    lines = scarce_lines.join(
        refused.selectExpr("turn", "true AS refused"), "turn", "left"
    )
    previously_allocated = preceding_sum(
        F.when(F.col("refused").isNull(), F.col("need"))
    )
    lines = with_running_aggregates_in_blocks(
        block_plan, lines, taken=previously_allocated
    )
    shortages = lines.where(
        F.col("refused") & (F.col("need") > F.col("stock") - zero_if_null("taken"))
    )
    return shortages.groupBy("turn").agg(F.min("item").alias("short_item"))
