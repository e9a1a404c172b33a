"""Resolve a sequence of deletes across tables according to their foreign key actions.

Each delete has a sequence number, ``turn``. A row is deleted at the earliest turn that targets it
directly or cascades to it from a parent. Under a RESTRICT foreign key, a row can be deleted only
after all rows that reference it. Turns are therefore propagated through the tables in a single
pass, and no delete has to be executed individually.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import semi_join, skew_join, union_all
from tallyhouse.operators.references import clear_references
from tallyhouse.plans.lineage import materialize
from tallyhouse.schema import (
    CASCADE,
    RESTRICT,
    SET_NULL,
    ForeignKey,
    Schema,
    Table,
    TableProvider,
)
from tallyhouse.sources.feeds import DELETE_REQUESTS
from tallyhouse.sources.store import Transaction


def find_delete_targets(
    schema: Schema, tables: TableProvider, requests: DataFrame
) -> dict[str, DataFrame]:
    """Return, per table, the key and ``turn`` of each delete request that matches an existing row."""
    return {
        table.name: deletes_of(table, requests).join(
            tables[table.name], table.key, "left_semi"
        )
        for table in schema.tables
        if table.feed in DELETE_REQUESTS
    }


def deletes_of(table: Table, requests: DataFrame) -> DataFrame:
    """Return the key and ``turn`` of the delete requests that may target a row of this table."""
    delete_requests = requests.filter(
        F.col("request_type") == DELETE_REQUESTS[table.feed]
    )
    return delete_requests.selectExpr(
        f"{table.feed.key} AS {table.key}", "request_id AS turn"
    )


def resolve_cascade_deletes(
    schema: Schema, tables: TableProvider, targets: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the key and ``turn`` of the rows to delete from each table the deletes can reach.

    ``targets`` maps each table name to the key and ``turn`` of the deletes that target it directly.
    """
    restrict_links = schema.links_with(RESTRICT)
    restricted_tables = {link.parent for link in restrict_links}
    resolved_deletes: dict[str, DataFrame] = {}
    # Nothing cascades from a restricted table, so it can be resolved after its children.
    for table in sorted(
        schema.tables, key=lambda table: table.name in restricted_tables
    ):
        candidates = [
            _find_child_rows(resolved_deletes[link.parent], link, schema, tables)
            for link in schema.links_with(CASCADE)
            if link.child == table.name and link.parent in resolved_deletes
        ]
        if (deletes := targets.get(table.name)) is not None:
            for link in restrict_links:
                if link.parent == table.name:
                    deletes = _filter_unblocked_deletes(
                        deletes, link, schema, tables, resolved_deletes
                    )
            candidates.append(deletes)
        if candidates:
            earliest_turns = (
                union_all(candidates)
                .groupBy(table.key)
                .agg(F.min("turn").alias("turn"))
            )
            resolved_deletes[table.name] = materialize(earliest_turns)
    return resolved_deletes


def compute_delete_outcomes(
    targets: Mapping[str, DataFrame], resolved_deletes: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each targeted delete's ``outcome`` and its ``rows_deleted`` across all tables."""
    outcome_sql = """CASE WHEN turn = gone_at THEN 'deleted' WHEN turn > gone_at THEN 'not_found'
                      ELSE 'blocked' END AS outcome"""
    outcomes = []
    for name, deletes in targets.items():
        key = resolved_deletes[name].columns[0]
        deleted = resolved_deletes[name].withColumnRenamed("turn", "gone_at")
        outcomes.append(
            deletes.join(deleted, key, "left").selectExpr("turn", outcome_sql)
        )
    turns = union_all(df.select("turn") for df in resolved_deletes.values())
    counts = turns.groupBy("turn").agg(F.count("*").alias("rows_deleted"))
    return union_all(outcomes).join(counts, "turn", "left")


def write_deletes(
    tx: Transaction,
    schema: Schema,
    tables: TableProvider,
    resolved_deletes: Mapping[str, DataFrame],
) -> None:
    """Delete the rows, append their ids to ``deleted_<table>`` and null the references to them."""
    for table in schema.tables:
        name, key = table.name, [table.key]
        links = schema.links_with(SET_NULL)
        links_to_clear = [
            link
            for link in links
            if link.child == name and link.parent in resolved_deletes
        ]
        if not links_to_clear and name not in resolved_deletes:
            continue
        updates = tables[name].limit(0)
        affected_keys = None
        if links_to_clear:
            cleared = clear_references(tables[name], links_to_clear, resolved_deletes)
            updates = materialize(cleared.filter("size(cleared) > 0"))
        if name in resolved_deletes:
            affected_keys = updates.select(key).union(
                resolved_deletes[name].select(key)
            )
            updates = updates.join(resolved_deletes[name], key, "left_anti")
            tx.append(f"deleted_{name}", resolved_deletes[name].select(key))
        tx.merge(name, updates, key, affected_keys)


def _find_child_rows(
    parents: DataFrame, link: ForeignKey, schema: Schema, tables: TableProvider
) -> DataFrame:
    parent_turns = parents.selectExpr(f"{link.parent_key} AS {link.column}", "turn")
    return (
        tables[link.child]
        .join(parent_turns, link.column)
        .select(schema[link.child].key, "turn")
    )


def _filter_unblocked_deletes(
    deletes: DataFrame,
    link: ForeignKey,
    schema: Schema,
    tables: TableProvider,
    resolved_deletes: Mapping[str, DataFrame],
) -> DataFrame:
    """Keep the deletes whose target is no longer referenced through ``link`` at their turn."""
    child_key = schema[link.child].key
    children = tables[link.child].selectExpr(
        child_key, f"{link.column} AS {link.parent_key}"
    )
    children = semi_join(children, deletes, [link.parent_key])
    if link.child in resolved_deletes:
        children = children.join(resolved_deletes[link.child], child_key, "left")
    else:
        children = children.withColumn("turn", F.lit(None).cast("bigint"))
    restrictions = children.groupBy(link.parent_key).agg(
        F.expr("bool_or(turn IS NULL) AS held_for_good"),
        F.max("turn").alias("held_until"),
    )
    joined = skew_join(deletes, restrictions, link.parent_key, "left")
    return joined.filter("(held_for_good OR held_until >= turn) IS NOT TRUE").select(
        deletes.columns
    )
