"""Validate rows against declared constraints.

Checks never drop rows. They set the ``reason`` column on rejected rows and preserve any earlier
reason, so checks can be chained and the accepted and rejected rows together make up the input.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.formats import json_kind
from tallyhouse.functions.text import normalize_choice, is_one_of
from tallyhouse.operators.hierarchy import find_roots
from tallyhouse.operators.joins import flag_parent_exists, skew_join, union_all
from tallyhouse.operators.unique_keys import with_key_holder_id
from tallyhouse.plans.lineage import materialize
from tallyhouse.schema import Field, Table, TableProvider


class BatchRejectedError(ValueError):
    """Raised when an all-or-nothing batch contains a row that violates a constraint."""


def reject_where(
    df: DataFrame, condition: Column | str, reason: Column | str
) -> DataFrame:
    """Reject rows where ``condition``, a Column or SQL expression, is true. A null result passes."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    return _with_rejection_reason(df, F.when(condition, reason))


def is_rejected() -> Column:
    return F.col("reason").isNotNull()


def accepted(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(~is_rejected()).drop("reason")


def refused(checked_df: DataFrame) -> DataFrame:
    return checked_df.filter(is_rejected())


def require_no_violations(violations: DataFrame, message: str) -> None:
    """Raise ``BatchRejectedError`` with a sample row if ``violations`` is not empty.

    This triggers an action because Spark prunes assertions in unused columns.
    """
    if (sample_row := violations.first()) is not None:
        raise BatchRejectedError(f"{message}: {sample_row.asDict()}")


def get_violated_constraint(field: Field, column: str) -> Column:
    """Return the field constraint that ``column`` violates: 'required', 'length', 'range' or null."""
    constraints = (
        (field.required or None, f"{column} IS NULL", "required"),
        (field.max_length, f"char_length({column}) > {field.max_length}", "length"),
        (field.above, f"{column} <= {field.above}", "range"),
        (field.minimum, f"{column} < {field.minimum}", "range"),
        (field.maximum, f"{column} > {field.maximum}", "range"),
    )
    cases = [
        f"WHEN {condition} THEN '{name}'"
        for bound, condition, name in constraints
        if bound is not None
    ]
    return F.expr(f"CASE {' '.join(cases)} END" if cases else "CAST(NULL AS string)")


def check_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast columns to their declared types, rejecting rows where a cast fails, as on overflow."""
    present_fields = [field for field in fields if field.name in df.columns]
    cast_columns = {
        field.name: F.col(field.name).try_cast(field.type) for field in present_fields
    }
    errors = [
        F.when(F.col(name).isNotNull() & value.isNull(), f"{name}: type")
        for name, value in cast_columns.items()
    ]
    return _with_rejection_reason(df, F.coalesce(*errors)).withColumns(cast_columns)


def check_values(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Check row-level constraints and normalize enum values to their declared spelling."""
    errors = []
    for field in fields:
        errors.append(
            F.concat(
                F.lit(f"{field.name}: "), get_violated_constraint(field, field.name)
            )
        )
        if field.choices:
            errors.append(
                F.when(
                    ~is_one_of(field.name, *field.choices), f"{field.name}: unlisted"
                )
            )
        if field.json:
            json_text = F.col(field.name)
            is_malformed = json_text.isNotNull() & json_kind(json_text).isNull()
            errors.append(F.when(is_malformed, f"{field.name}: malformed"))
    return normalize_enum_values(
        _with_rejection_reason(df, F.coalesce(*errors)), fields
    )


def normalize_enum_values(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Normalize enum values to their declared spelling, leaving unrecognized values unchanged."""
    enum_choices = {field.name: field.choices for field in fields if field.choices}
    return df.withColumns(
        {
            name: F.coalesce(normalize_choice(name, enum_choices[name]), name)
            for name in enum_choices
        }
    )


def check_foreign_key(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Reject rows whose non-null ``column`` matches no id in the first column of ``parents``."""
    df = flag_parent_exists(df, column, parents, "_found", key=parents.columns[0])
    return reject_where(
        df, f"{column} IS NOT NULL AND NOT _found", f"{column}: unknown"
    ).drop("_found")


def check_primary_key(
    df: DataFrame,
    key: str,
    existing: DataFrame,
    order_col: str = "seq",
    fields: Sequence[Field] = (),
) -> DataFrame:
    """Reject rows whose id is null, already exists, or duplicates an earlier row in the batch.

    If a row is sent twice, one copy passes. Rows are ordered by ``order_col`` if present, and
    otherwise by physical position. A rejected row does not reserve its id, nor does a row that
    violates the constraints of ``fields``, which the caller is expected to reject afterwards.
    """
    df = reject_where(df, f"{key} IS NULL", f"{key}: required")
    position = F.struct(
        *({order_col} & set(df.columns)), F.monotonically_increasing_id()
    )
    # Positions depend on the partitioning, so materialize them before they are used.
    indexed = materialize(df.withColumn("_place", position))
    candidates = accepted(check_values(indexed, fields) if fields else indexed).select(
        key, "_place"
    )
    holders = union_all(
        [candidates, existing.selectExpr(key, "true AS _stored")]
    ).groupBy(key)
    holders = holders.agg(
        F.min("_place").alias("_first"), F.max("_stored").alias("_stored")
    )
    flagged = skew_join(indexed, holders.filter("_first IS NOT NULL"), key, "left")
    return reject_where(
        flagged, "_stored OR _place > _first", f"{key}: duplicate"
    ).select(df.columns)


def check_unique(
    df: DataFrame,
    id_col: str,
    key: Sequence[str],
    existing: DataFrame | None = None,
    eligible: str = "true",
) -> DataFrame:
    """Reject rows with a duplicate key. Rejected rows hold no key, so never displace valid ones."""
    if "reason" in df.columns:
        eligible = f"reason IS NULL AND {eligible}"
    df = with_key_holder_id(df, id_col, key, eligible, existing)
    return reject_where(
        df, f"holder_id != {id_col}", f"{', '.join(key)}: duplicate"
    ).drop("holder_id")


def check_self_reference(
    checked_df: DataFrame, id_col: str, column: str, existing: DataFrame | None = None
) -> DataFrame:
    """Check a self-referencing foreign key, cascading each rejection to the row's descendants.

    Intact cycles are accepted, since every row in them has a valid parent.
    """
    checked_df = materialize(checked_df)
    nodes = accepted(checked_df).selectExpr(f"{id_col} AS node", f"{column} AS parent")
    # If a root has a non-null parent, that parent is missing from the accepted rows.
    orphan_candidates = nodes.filter("parent IS NOT NULL")
    if existing is not None:
        existing_ids = existing.selectExpr(f"{id_col} AS parent")
        orphan_candidates = orphan_candidates.join(existing_ids, "parent", "left_anti")
    orphans = find_roots(nodes).join(
        orphan_candidates.selectExpr("node AS top"), "top", "left_semi"
    )
    df = flag_parent_exists(checked_df, id_col, orphans, "_cut_off", key="node")
    return reject_where(df, "_cut_off", f"{column}: unknown").drop("_cut_off")


def check_rows(df: DataFrame, table: Table, parents: TableProvider) -> DataFrame:
    """Check constraints independent of other batch rows: values and foreign keys to other tables."""
    df = check_values(df, [field for field in table.fields if field.name in df.columns])
    for field in table.fields:
        if field.references and field.references != table.name:
            df = check_foreign_key(df, field.name, parents[field.references])
    return df


def validate(
    df: DataFrame,
    table: Table,
    parents: TableProvider,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Check all table constraints on rows to be inserted, in id order, alongside ``existing`` ones."""
    df = check_rows(df, table, parents)
    if table.unique:
        df = check_unique(df, table.key, table.unique, existing)
    for field in table.fields:
        if field.references == table.name:
            df = check_self_reference(df, table.key, field.name, existing)
    return df


def validate_update(
    df: DataFrame, table: Table, updated_cols: Sequence[str], tables: TableProvider
) -> DataFrame:
    """Check the constraints on ``updated_cols`` for the updated rows of a table."""
    fields = [table.field(column) for column in updated_cols]
    df = check_values(check_types(df, fields), fields)
    for field in fields:
        if field.references:
            df = check_foreign_key(df, field.name, tables[field.references])
    if set(updated_cols) & set(table.unique):
        df = check_unique(df, table.key, table.unique, tables[table.name])
    return df


def accept_referenced_rows(
    checked_df: DataFrame, id_col: str, references: Iterable[DataFrame]
) -> DataFrame:
    """Accept rejected rows whose id is in ``references``, downgrading the reason to a ``warning``."""
    referenced_ids = union_all(ids.toDF(id_col) for ids in references).distinct()
    df = flag_parent_exists(checked_df, id_col, referenced_ids, "_in_use")
    updates = {
        "warning": "IF(_in_use, reason, NULL)",
        "reason": "IF(_in_use, NULL, reason)",
    }
    return df.withColumns({name: F.expr(sql) for name, sql in updates.items()}).drop(
        "_in_use"
    )


def propagate_group_rejection(
    members: DataFrame, groups: DataFrame, key: str, no_unit: str
) -> DataFrame:
    """Copy each group's ``reason`` to its members, so a group is accepted or rejected as a whole.

    A member with no matching group is rejected with the reason ``no_unit``.
    """
    joined = skew_join(
        members, groups.selectExpr(key, "reason", "true AS _has_unit"), key, "left"
    )
    return reject_where(joined, "_has_unit IS NULL", no_unit).select(
        *members.columns, "reason"
    )


def _with_rejection_reason(df: DataFrame, reason: Column) -> DataFrame:
    existing_reason = ["reason"] if "reason" in df.columns else []
    return df.withColumn("reason", F.coalesce(*existing_reason, reason))
