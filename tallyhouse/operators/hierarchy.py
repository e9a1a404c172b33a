"""Operators for parent-pointer hierarchies of any depth, which may contain cycles.

Both operators use pointer doubling: each iteration joins every node to the ancestor it has reached
so far, so depth d takes about log2(d) iterations over one row per node. This avoids building the
transitive closure, whose size grows quadratically with depth.

The input has a unique ``node`` column and a ``parent`` column. A node whose parent is null or does
not exist is a root.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import flag_parent_exists, skew_join, union_all
from tallyhouse.plans.lineage import materialize


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` with its root (``top``) and ``depth``, both null in or below a cycle."""
    pointers = materialize(
        flag_parent_exists(nodes, "parent", nodes, "linked", key="node").selectExpr(
            "node",
            "IF(linked, parent, node) AS reached",
            "IF(linked, 1L, 0L) AS depth",
            "NOT linked AS done",
        )
    )
    resolved, pending_count = [], None
    while True:
        resolved.append(pointers.filter("done"))
        pending = pointers.filter("NOT done")
        previous_count = pending_count
        pending_count = pending.count()
        # Depths are contiguous, so if an iteration resolves no nodes, no later iteration will.
        if pending_count in (0, previous_count):
            break
        ancestors = union_all([*resolved, pending]).selectExpr(
            "node AS reached", "reached AS next", "depth AS further", "done AS arrives"
        )
        pointers = materialize(
            pending.join(ancestors, "reached").selectExpr(
                "node", "next AS reached", "depth + further AS depth", "arrives AS done"
            )
        )
    rooted_nodes = union_all(resolved).selectExpr("node", "reached AS top", "depth")
    return union_all([rooted_nodes, pending.select("node")])


def compute_subtree_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum each measure over every ``node`` and its descendants, counting each of them once.

    Most nodes are leaves, so leaves are added to their parents up front and skip the iterations.
    """
    parents = nodes.select("parent").distinct()
    nodes = materialize(
        flag_parent_exists(nodes, "node", parents, "is_branch", key="parent")
    )
    leaves = nodes.filter("NOT is_branch")
    branches = nodes.filter("is_branch")
    pointers = flag_parent_exists(
        branches, "parent", branches, "linked", key="node"
    ).selectExpr(
        "node", "IF(linked, parent, NULL) AS jump", "node AS lowest", *measures
    )
    initial_totals = _merge_node_totals(
        [pointers, leaves.selectExpr("parent AS node", *measures)], measures
    )
    # A nonexistent parent appears only through its leaves' sums, so its ``lowest`` is null.
    totals = _compute_branch_totals(
        materialize(initial_totals.filter("lowest IS NOT NULL")), measures
    )
    return totals.unionByName(leaves.select("node", *measures))


def _compute_branch_totals(
    initial_totals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute the subtree totals of non-leaf nodes by pointer doubling.

    After k iterations, a node holds the sum over all nodes fewer than 2^k levels below it. The next
    iteration adds that sum to ``jump``, the ancestor 2^k levels up, and doubles the pointer. Only
    cycle nodes remain targets indefinitely; ``lowest``, the minimum id visited, identifies a cycle.
    """
    totals, target_count = initial_totals, None
    while True:
        totals = materialize(_propagate_to_ancestors(totals, measures))
        progress = totals.filter("jump IS NOT NULL").selectExpr(
            "count(DISTINCT jump)", "count_if(found_lower)"
        )
        previous_count, (target_count, changed_count) = target_count, progress.first()
        if target_count == 0:
            return totals.select("node", *measures)
        if target_count == previous_count and not changed_count:
            break
    cycle_totals = _compute_cycle_totals(initial_totals, totals, measures)
    acyclic_totals = totals.join(
        totals.selectExpr("jump AS node").distinct(), "node", "left_anti"
    )
    return acyclic_totals.select("node", *measures).unionByName(cycle_totals)


def _propagate_to_ancestors(totals: DataFrame, measures: Sequence[str]) -> DataFrame:
    active = totals.filter("jump IS NOT NULL")
    ancestors = totals.selectExpr(
        "node AS jump", "jump AS next", "lowest AS lowest_ahead"
    )
    doubled_pointers = active.join(ancestors, "jump").selectExpr(
        "node",
        "next AS jump",
        "least(lowest, lowest_ahead) AS lowest",
        "lowest_ahead < lowest AS found_lower",
    )
    current = totals.select("node", *measures)
    propagated = active.selectExpr("jump AS node", *measures)
    return _merge_node_totals([doubled_pointers, current, propagated], measures)


def _merge_node_totals(dfs: Sequence[DataFrame], measures: Sequence[str]) -> DataFrame:
    """Merge to one row per node, summing the measures. Other columns each come from one input."""
    combined = union_all(dfs)
    columns = [name for name in combined.columns if name != "node"]
    aggregates = (
        (F.sum if name in measures else F.max)(name).alias(name) for name in columns
    )
    return combined.groupBy("node").agg(*aggregates)


def _compute_cycle_totals(
    initial_totals: DataFrame, totals: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute each cycle's totals from the nodes leading into it, as propagation overcounts."""
    cycle_nodes = totals.join(
        totals.selectExpr("jump AS node").distinct(), "node", "left_semi"
    )
    cycle_nodes = cycle_nodes.selectExpr("node", "lowest AS ring")
    contributions = initial_totals.select("node", *measures).join(
        totals.select("node", "jump"), "node"
    )
    cycle_totals = (
        skew_join(contributions, cycle_nodes.withColumnRenamed("node", "jump"), "jump")
        .groupBy("ring")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    return skew_join(cycle_nodes, cycle_totals, "ring").drop("ring")
