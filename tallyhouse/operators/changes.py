"""Inserts and updates as pure transformations of a table snapshot and a batch of changes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import zero_if_null
from tallyhouse.operators.joins import anti_join, union_all
from tallyhouse.schema import NOW, Table


def conform_to_schema(df: DataFrame, target: DataFrame) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``target``."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in target.dtypes)
    )


def with_defaults(df: DataFrame, table: Table, now: Column) -> DataFrame:
    """Add the table's missing columns with their default values. Explicit nulls are preserved."""
    missing_fields = [field for field in table.fields if field.name not in df.columns]
    return df.withColumns(
        {
            field.name: (now if field.default is NOW else F.lit(field.default)).cast(
                field.type
            )
            for field in missing_fields
        }
    )


def highest(column: str, *dfs: DataFrame) -> Column:
    """Return the maximum of a column across the DataFrames, or 0 if there are no values."""
    values = union_all(df.select(column) for df in dfs)
    return values.agg(zero_if_null(F.max(column))).scalar()


def flag_new_keys(
    batch: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    order: str,
    flag: str,
    where: Column,
) -> DataFrame:
    """Add a boolean ``flag`` column marking the rows to write in an insert-if-not-exists.

    Among the rows matching ``where``, flags the first by ``order`` for each key that is not already
    in the table. Rows matching ``where`` must have non-null keys.
    """
    first_rows = batch.filter(where).groupBy(*key).agg(F.min(order).alias(order))
    first_rows = first_rows.join(table.select(*key).distinct(), list(key), "left_anti")
    flagged = batch.join(
        first_rows.select(order, F.lit(True).alias(flag)), order, "left"
    )
    return flagged.fillna({flag: False})


def upsert_by_key(
    table: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    touched: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the table, replacing all existing rows with matching keys.

    If given, ``touched`` must contain the keys of ``updates`` plus any keys to delete.
    """
    unchanged = anti_join(table, updates if touched is None else touched, key)
    return unchanged.unionByName(conform_to_schema(updates, table))


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Assign ``values`` where ``condition`` is true. Both are evaluated on the original row."""
    dtypes = dict(table.dtypes)
    return table.withColumns(
        {
            name: F.when(condition, value.cast(dtypes[name])).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def apply_deltas(
    table: DataFrame,
    events: DataFrame,
    key: str,
    whole: bool = False,
    /,
    **deltas: Column,
) -> DataFrame:
    """Add the summed deltas to counter columns, returning matched rows, or all rows if ``whole``.

    Null deltas are ignored, and null counters stay null.
    """
    aggregations = [F.sum(delta).alias(f"_{name}") for name, delta in deltas.items()]
    delta_totals = events.groupBy(key).agg(*aggregations)
    updated_columns = {name: F.col(name) + zero_if_null(f"_{name}") for name in deltas}
    return conform_to_schema(
        table.join(delta_totals, key, "left" if whole else "inner").withColumns(
            updated_columns
        ),
        table,
    )


def apply_latest_updates(
    table: DataFrame, updates: DataFrame, key: str, order: str, columns: Sequence[str]
) -> DataFrame:
    """Return the table rows that have updates, with ``columns`` taken from the latest update."""
    latest = updates.groupBy(key).agg(
        *(F.max_by(name, order).alias(name) for name in columns)
    )
    return table.drop(*columns).join(latest, key).select(table.columns)


def diff_snapshots(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ between two snapshots, each with one row per key.

    ``change_type`` is 'insert', 'update' or 'delete'. The ``old`` and ``new`` structs hold the
    non-key columns, and are null if the key is absent from that snapshot. Comparison is null-safe.
    """
    row_image = F.struct(*(name for name in before.columns if name not in key))
    old, new = F.col("old"), F.col("new")
    joined = before.select(*key, row_image.alias("old")).join(
        after.select(*key, row_image.alias("new")), list(key), "full"
    )
    change_type = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return joined.filter(~old.eqNullSafe(new)).select(
        *key, change_type.alias("change_type"), old, new
    )
