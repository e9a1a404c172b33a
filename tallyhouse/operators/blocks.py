"""Split large ordered groups into consecutive blocks that can be processed in parallel.

A window function sends each group to a single task. That works for most groups, but not for skewed
keys, such as a product with a third of all orders, or for an unpartitioned window. Such groups are
split at quantiles of their order column. Block assignment depends only on a row's values, so a task
retried after an executor loss sees the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = "_block"

# Session config key for the row count above which a group is split into blocks.
HOT_GROUP_ROWS = "spark.tallyhouse.hotGroupRows"

_BLOCKS_PER_PARTITION = 4
_MAX_BROADCAST_ROWS = 500_000

Aggregate = Callable[[Column | str], Column]


def get_hot_group_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_GROUP_ROWS, "10000"))


@dataclass(frozen=True)
class BlockPlan:
    """The key hashes of the groups to split (``hot``) and the block boundaries (``cuts``).

    If ``cuts`` is empty, no group is split. Any plan gives correct results, so one computed on rows
    that are cheap to read can be reused for the same rows after joins, or for a subset of them.
    """

    by: Sequence[str]
    order: str
    hot: Sequence[int] = ()
    cuts: Sequence[float] = ()

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK``, which increases with the order column and is null for unsplit groups."""
        splits = [-math.inf, *self.cuts, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="_place", outputCol="_bucket")
        order_value = F.coalesce(F.col(self.order).cast("double"), F.lit(-math.inf))
        block = F.when(_is_hot_key(self.by, self.hot), F.col("_bucket").cast("int"))
        bucketed = bucketizer.transform(df.withColumn("_place", order_value))
        return bucketed.select(*df.columns, block.alias(BLOCK))

    def carry(
        self,
        df: DataFrame,
        aggregations: Mapping[str, tuple[Aggregate, Column | str]],
        descending: bool = False,
    ) -> DataFrame:
        """Add sums or maxima over each group's preceding blocks. ``df`` must have ``BLOCK``."""
        block_totals = df.filter(F.col(BLOCK).isNotNull()).groupBy(*self.by, BLOCK)
        block_totals = block_totals.agg(
            *(
                agg_fn(value).alias(name)
                for name, (agg_fn, value) in aggregations.items()
            )
        )
        # This window processes one row per block, regardless of the input size.
        preceding_blocks = (
            Window.partitionBy(*self.by)
            .orderBy(F.desc(BLOCK) if descending else BLOCK)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        key_aliases = {key: f"_of_{key}" for key in (*self.by, BLOCK)}
        preceding_totals = block_totals.select(
            *(F.col(key).alias(alias) for key, alias in key_aliases.items()),
            *(
                agg_fn(name).over(preceding_blocks).alias(name)
                for name, (agg_fn, _) in aggregations.items()
            ),
        )
        if max(len(self.hot), 1) * (len(self.cuts) + 1) <= _MAX_BROADCAST_ROWS:
            preceding_totals = F.broadcast(preceding_totals)
        join_condition = [
            F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
        ]
        return df.join(preceding_totals, join_condition, "left").drop(
            *key_aliases.values()
        )


def plan_blocks(df: DataFrame, group_by: Sequence[str], order: str) -> BlockPlan:
    """Compute block boundaries for the groups that are too large for a single task.

    If ``group_by`` is empty, all rows form one group, which is always split. With n blocks, the n
    largest groups are split, so no unsplit group is larger than a block. ``order`` must be numeric.
    """
    spark = df.sparkSession
    num_blocks = _BLOCKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_groups = {}
    if group_by:
        threshold = get_hot_group_threshold(spark)
        group_sizes = (
            df.groupBy(F.xxhash64(*group_by)).count().filter(F.col("count") > threshold)
        )
        hot_groups = dict(group_sizes.orderBy(F.desc("count")).take(num_blocks))
        if not hot_groups:
            return BlockPlan(group_by, order)
        num_blocks = min(
            num_blocks, 2 * math.ceil(sum(hot_groups.values()) / threshold)
        )
    order_values = df.filter(_is_hot_key(group_by, list(hot_groups))).select(
        F.col(order).cast("double")
    )
    boundaries = order_values.approxQuantile(
        order, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    return BlockPlan(
        group_by, order, list(hot_groups), sorted(set(boundaries)) or [0.0]
    )


def _is_hot_key(group_by: Sequence[str], hot_hashes: Sequence[int]) -> Column:
    return F.xxhash64(*group_by).isin(*hot_hashes) if group_by else F.lit(True)
