"""Join helpers that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_COUNTER = count()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    shares_filters: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has one row per key.

    Adaptive query execution splits a hot join key across tasks, unless the join shares its
    partitioning with an adjacent operator, as when either input or the result is grouped by the
    same key. The whole key then goes to one task. Also matching on a hash of the key, with a
    different salt for each join, preserves the result and gives the join its own partitioning.

    A single bigint key is XORed with the salt instead. It stays one number, which Spark sorts and
    looks up much faster than two. However, a later filter on the key is then pushed down only to
    ``df``. Set ``shares_filters`` to use the hash, so that the filter reaches ``lookup_df`` too.
    """
    aliases = {name: f"_their_{name}" for name in ([on] if isinstance(on, str) else on)}
    salt = next(_JOIN_COUNTER)
    key_types = df.select(*aliases).dtypes
    is_single_bigint = [
        dtype for _, dtype in key_types + lookup_df.select(*aliases).dtypes
    ] == ["bigint"] * 2
    if is_single_bigint and not shares_filters:
        conditions = [
            f"({left} ^ {salt}) = ({right} ^ {salt})" for left, right in aliases.items()
        ]
    else:
        conditions = [f"{left} = {right}" for left, right in aliases.items()]
        # Equal values are only guaranteed the same hash if they have the same data type.
        cast_keys = [
            f"try_cast({aliases[name]} AS {dtype})" for name, dtype in key_types
        ]
        conditions.append(
            f"hash({', '.join(aliases)}, '{salt}') = hash({', '.join(cast_keys)}, '{salt}')"
        )
    joined = df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def semi_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other_df``. Null keys never match."""
    return skew_join(df, other_df.select(*key).distinct(), key, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other_df``. Null keys never match."""
    return skew_join(df, other_df.select(*key).distinct(), key, "left_anti")


def null_aware_anti_join(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows that satisfy ``key NOT IN (other_df)`` under SQL null semantics.

    A null in ``other_df`` could equal any key, so it makes the result empty. Spark's ``NOT IN``
    always broadcasts the right side, whatever its size; this shares one flag and shuffles the rest.
    """
    # Null when ``other_df`` is empty, in which case even rows with a null key are kept.
    has_null = other_df.agg(F.bool_or(F.col(key).isNull())).scalar()
    is_candidate = F.coalesce(~has_null, F.lit(True)) & (
        F.col(key).isNotNull() | has_null.isNull()
    )
    return anti_join(df.filter(is_candidate), other_df, [key])


def flag_parent_exists(
    df: DataFrame,
    column: str,
    parents: DataFrame,
    flag_col: str,
    key: str | None = None,
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true if ``column`` matches a parent. Nulls never match.

    ``key`` is the unique id column of ``parents`` and defaults to ``column``.
    """
    parent_ids = parents.selectExpr(
        f"{key or column} AS {column}", f"true AS {flag_col}"
    )
    return skew_join(df, parent_ids, column, "left").withColumn(
        flag_col, F.expr(f"{flag_col} IS NOT NULL")
    )


def flag_id_exists(df: DataFrame, key: str, ids: DataFrame, flag_col: str) -> DataFrame:
    """Flag rows whose own id is in ``ids``. It can't be skewed, so partitioning may be reused."""
    flagged = df.join(ids.selectExpr(key, f"true AS {flag_col}"), key, "left")
    return flagged.select(*df.columns, F.col(flag_col).isNotNull().alias(flag_col))
