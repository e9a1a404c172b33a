"""Resolve unique key conflicts in favour of the lowest row id. Keys with a null never conflict.

Key holders are found with ``groupBy``, which partially aggregates before the shuffle. A window
would send all rows of a hot key, such as a placeholder email, to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.text import fold_text
from tallyhouse.operators.joins import skew_join, union_all
from tallyhouse.plans.lineage import materialize


def with_key_holder_id(
    df: DataFrame,
    id_col: str,
    key: Sequence[str],
    eligible: str = "true",
    existing: DataFrame | None = None,
) -> DataFrame:
    """Add ``holder_id``, the id of the row that already holds this row's key, or null if none does.

    A key is held by its ``existing`` row, or otherwise by the eligible row with the lowest id.
    String comparison is case- and accent-insensitive.
    """
    dtypes = dict(df.dtypes)
    normalized_keys = {
        f"_key_{name}": (
            fold_text(F.col(name)) if dtypes[name] == "string" else F.col(name)
        )
        for name in key
    }
    keyed = df.withColumns(normalized_keys)
    candidates = keyed.select(
        *normalized_keys, id_col, F.expr(f"IF({eligible}, {id_col}, NULL) AS _claim")
    )
    stored = df.limit(0) if existing is None else existing
    stored = stored.withColumns(normalized_keys).selectExpr(
        *normalized_keys, f"{stored.columns[0]} AS _stored"
    )
    conflicts = (
        union_all([candidates, stored])
        .dropna(subset=list(normalized_keys))
        .groupBy(*normalized_keys)
        .agg(
            F.min("_stored").alias("_stored"),
            F.min("_claim").alias("_claim"),
            F.max(id_col).alias("_last"),
        )
        .filter("_last > _claim OR (_last IS NOT NULL AND _stored IS NOT NULL)")
    )
    holder_id = F.expr(
        f"coalesce(_stored, IF(_claim < {id_col}, _claim, NULL)) AS holder_id"
    )
    return skew_join(keyed, conflicts, list(normalized_keys), "left").select(
        *df.columns, holder_id
    )


def deduplicate_by_key(df: DataFrame, id_col: str, key: Sequence[str]) -> DataFrame:
    """Keep the lowest-id row per key, compared exactly; ``has_repeats`` flags keys shared by ids.

    ``df`` may contain exact duplicate rows, which the same aggregation removes.
    """
    null_key_id = F.when(any_of(F.col(name).isNull() for name in key), F.col(id_col))
    value_cols = [name for name in df.columns if name not in (id_col, *key)]
    deduplicated = df.groupBy(*key, null_key_id).agg(
        F.min(id_col).alias(id_col),
        *(F.min_by(name, id_col).alias(name) for name in value_cols),
        (F.min(id_col) < F.max(id_col)).alias("has_repeats"),
    )
    return deduplicated.select(*df.columns, "has_repeats")


def find_duplicate_rows(
    df: DataFrame, deduplicated: DataFrame, id_col: str, key: Sequence[str]
) -> DataFrame:
    """Return the distinct rows that ``deduplicate_by_key`` dropped, each with its ``holder_id``."""
    holders = deduplicated.filter("has_repeats").selectExpr(
        *key, f"{id_col} AS holder_id"
    )
    # Materializing gives the holders a known size, so if it is small the join avoids a shuffle.
    conflicts = skew_join(df, materialize(holders), key)
    return conflicts.filter(F.col(id_col) > F.col("holder_id")).distinct()
