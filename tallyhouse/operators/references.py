"""Foreign key operators: find dangling references and apply deletes to referencing rows.

Each operator takes one table's rows and its outgoing or incoming foreign keys. Parent tables,
deleted or not, are looked up by name and must have one row per id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import conditional_array
from tallyhouse.operators.changes import update_where
from tallyhouse.operators.joins import skew_join, union_all
from tallyhouse.schema import ForeignKey, TableProvider


def with_dangling_references(
    df: DataFrame, links: Sequence[ForeignKey], parents: TableProvider
) -> DataFrame:
    """Add ``dangling``, an array of the ``column_name`` and ``value`` of unmatched references."""
    joined = _join_parents(df, links, parents)
    dangling_conditions = [
        _link_applies(link) & _found(link).isNull() for link in links
    ]
    return joined.select(
        *df.columns, _listed(links, dangling_conditions).alias("dangling")
    )


def with_cascade_depth(
    df: DataFrame, links: Sequence[ForeignKey], deleted: TableProvider
) -> DataFrame:
    """Add ``depth``: the minimum depth of any deleted parent plus one, or null if there is none."""
    joined = _join_parents(df, links, deleted, carried="depth + 1")
    depth = F.array_min(F.array(*map(_found, links)))
    return joined.select(*df.columns, depth.alias("depth"))


def clear_references(
    df: DataFrame, links: Sequence[ForeignKey], deleted: TableProvider
) -> DataFrame:
    """Null the references to deleted rows; ``cleared`` lists each ``column_name`` and ``value``."""
    clear_conditions = [
        _link_applies(link) & _found(link).isNotNull() for link in links
    ]
    joined = _join_parents(df, links, deleted).withColumn(
        "cleared", _listed(links, clear_conditions)
    )
    for link, condition in zip(links, clear_conditions):
        joined = update_where(joined, condition, {link.column: F.lit(None)})
    return joined.select(*df.columns, "cleared")


def with_referrer_count(
    df: DataFrame, links: Sequence[ForeignKey], children: TableProvider
) -> DataFrame:
    """Add ``referring_rows``, the number of child rows that reference each parent row in ``df``."""
    key = links[0].parent_key
    references = union_all(
        children[link.child]
        .filter(_link_applies(link))
        .selectExpr(f"{link.column} AS {key}")
        for link in links
    )
    counts = references.groupBy(key).agg(F.count("*").alias("referring_rows"))
    return df.join(counts, key, "left").fillna({"referring_rows": 0})


def _join_parents(
    df: DataFrame,
    links: Sequence[ForeignKey],
    parents: TableProvider,
    carried: str = "0",
) -> DataFrame:
    """Join once per foreign key column, even if its parent table depends on the row's ``kind``."""
    for column in dict.fromkeys(link.column for link in links):
        column_links = [link for link in links if link.column == column]
        parent_keys = union_all(
            _select_parent_keys(link, parents[link.parent], carried)
            for link in column_links
        )
        df = skew_join(df, parent_keys, parent_keys.columns[:-1], "left")
    return df


def _select_parent_keys(
    link: ForeignKey, parents: DataFrame, carried: str
) -> DataFrame:
    if link.parent_kind:
        parents = parents.filter(F.col("kind") == link.parent_kind)
    kind_exprs = [f"'{link.child_kind}' AS kind"] if link.child_kind else []
    key_expr = f"{link.parent_key} AS {link.column}"
    return parents.selectExpr(
        key_expr, *kind_exprs, f"{carried} AS _found_{link.column}"
    )


def _found(link: ForeignKey) -> Column:
    return F.col(f"_found_{link.column}")


def _link_applies(link: ForeignKey) -> Column:
    is_not_null = F.col(link.column).isNotNull()
    return (
        is_not_null & (F.col("kind") == link.child_kind)
        if link.child_kind
        else is_not_null
    )


def _listed(links: Sequence[ForeignKey], conditions: Sequence[Column]) -> Column:
    return conditional_array(
        (
            condition,
            F.expr(f"struct('{link.column}' AS column_name, {link.column} AS value)"),
        )
        for link, condition in zip(links, conditions)
    )
