"""Parsing and validation of new books from JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of
from tallyhouse.functions.formats import parse_json_members
from tallyhouse.library.tables import BOOKS
from tallyhouse.operators.validation import get_violated_constraint

TEXT_FIELDS = ("title", "author", "genre")
COUNT_FIELDS = ("available_copies", "total_copies")


def parse_books(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``payload``, adding an ``outcome`` and, for valid rows, the book columns.

    Types are not coerced: "3" is not a valid count and 3 is not a valid title. A missing count uses
    its default. For duplicate keys the last value is used, and unknown fields are always ignored.
    """
    rows = lines.withColumn("members", parse_json_members(F.col("payload")))
    rows = rows.withColumns(
        {
            f"sent_{name}": _get_last_json_member(name)
            for name in (*TEXT_FIELDS, *COUNT_FIELDS)
        }
    )

    values = {name: F.col(f"sent_{name}.value") for name in TEXT_FIELDS}
    type_violations = [
        ~F.col(f"sent_{name}.kind").isin("string", "null") for name in TEXT_FIELDS
    ]
    for name in COUNT_FIELDS:
        json_field = F.col(f"sent_{name}")
        is_integer = (json_field["kind"] == "number") & json_field["value"].rlike(
            r"\A-?\d+\z"
        )
        count = F.when(is_integer, json_field["value"].try_cast("int"))
        values[name] = F.when(json_field.isNull(), BOOKS.field(name).default).otherwise(
            count
        )
        type_violations.append((json_field["kind"] != "null") & count.isNull())

    length_violations = (
        get_violated_constraint(BOOKS.field(name), name) == "length"
        for name in TEXT_FIELDS
    )
    outcome = (
        F.when(F.col("members").isNull(), "malformed")
        .when(any_of(type_violations), "bad_type")
        .when(F.col("title").isNull(), "missing_title")
        .when(any_of(length_violations), "too_long")
        .otherwise("inserted")
    )
    values["created_at"] = F.col("requested_at")
    rows = rows.withColumns(values).withColumn("outcome", outcome)
    book_columns = (
        F.when(F.col("outcome") == "inserted", F.col(name)).alias(name)
        for name in values
    )
    return rows.select(*lines.columns, "outcome", *book_columns)


def _get_last_json_member(name: str) -> Column:
    return F.try_element_at(
        F.filter("members", lambda member: member["name"] == name), F.lit(-1)
    )
