"""Strict validation and parsing of JSON and CSV strings.

Spark's parsers are too lenient to use as validators: they ignore trailing text after a JSON value
and repair stray quotes in CSV. Conversely, ``try_parse_json`` rejects duplicate keys, which are legal.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 8259 tokens. Possessive quantifiers prevent regex stack overflows on long inputs.
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_SCALAR = (
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
)
_JSON_WHITESPACE = r"[ \t\n\r]"

# Placeholders for strings and for all other values. Valid JSON cannot contain these control characters.
_TEXT, _VALUE = "\x01", "\x02"
_JSON_ITEM = f"[{_TEXT}{_VALUE}]"
_JSON_MEMBER = f"{_TEXT}:{_JSON_ITEM}"
_JSON_FLAT_CONTAINER = rf"\[(?:{_JSON_ITEM}(?:,{_JSON_ITEM})*+)?\]|\{{(?:{_JSON_MEMBER}(?:,{_JSON_MEMBER})*+)?\}}"

# An RFC 4180 field: either quoted with inner quotes doubled, or free of quotes and delimiters.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'


def json_kind(text: Column) -> Column:
    """Return 'object', 'array' or 'scalar' for exactly one well-formed JSON value, otherwise null.

    Tokens are replaced with placeholders, then containers are collapsed from the innermost outward.
    Well-formed input reduces to a single placeholder.
    """
    tokenized = F.when(~text.rlike(_JSON_ITEM), text)
    for pattern, placeholder in (
        (_JSON_STRING, _TEXT),
        (_JSON_SCALAR, _VALUE),
        (_JSON_WHITESPACE, ""),
    ):
        tokenized = F.regexp_replace(tokenized, pattern, placeholder)

    def collapse_containers(acc: Column, _level: Column) -> Column:
        collapsed = F.regexp_replace(acc, _JSON_FLAT_CONTAINER, _VALUE)
        return F.when(F.octet_length(acc) == 1, acc).when(
            acc.rlike(_JSON_FLAT_CONTAINER), collapsed
        )

    levels = F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"[\[{]")))
    kind = (
        F.when(text.rlike(rf"\A{_JSON_WHITESPACE}*+\{{"), "object")
        .when(text.rlike(rf"\A{_JSON_WHITESPACE}*+\["), "array")
        .otherwise("scalar")
    )
    return F.when(
        F.aggregate(levels, tokenized, collapse_containers).isin(_TEXT, _VALUE), kind
    )


def parse_json_members(text: Column) -> Column:
    """Return a JSON object's members in order, including duplicate keys; null for any other input.

    Each member has a decoded ``name``, a ``kind`` (string, number, boolean, null or nested) and a
    ``value``: the decoded text for strings, the raw literal for numbers and booleans, and otherwise
    null. Nested values are skipped by counting brackets, so there is no limit on nesting depth or
    number length.
    """

    def collect_top_level_token(acc: Column, token: Column) -> Column:
        opens = token.isin("[", "{").cast("int")
        closes = token.isin("]", "}").cast("int")
        is_top_level = (acc["depth"] == 1) & (closes == 0)
        top_level_tokens = F.when(
            is_top_level, F.array_append(acc["own"], token)
        ).otherwise(acc["own"])
        return F.struct(
            (acc["depth"] + opens - closes).alias("depth"),
            top_level_tokens.alias("own"),
        )

    def build_member(name: Column, token: Column) -> Column:
        kind = (
            F.when(token.startswith('"'), "string")
            .when(token.isin("[", "{"), "nested")
            .when(token.isin("true", "false"), "boolean")
            .when(token == "null", "null")
            .otherwise("number")
        )
        raw_value = F.when(kind.isin("number", "boolean"), token)
        value = F.when(kind == "string", _decode_json_string(token)).otherwise(
            raw_value
        )
        return F.struct(
            _decode_json_string(name).alias("name"),
            kind.alias("kind"),
            value.alias("value"),
        )

    def zip_members(acc: Column) -> Column:
        names = F.filter(acc["own"], lambda _, index: index % 2 == 0)
        return F.zip_with(
            names, F.filter(acc["own"], lambda _, index: index % 2 == 1), build_member
        )

    tokens = F.regexp_extract_all(
        text, F.lit(rf"{_JSON_STRING}|{_JSON_SCALAR}|[\[\]{{}}]"), 0
    )
    initial = F.struct(
        F.lit(0).alias("depth"), F.array().cast("array<string>").alias("own")
    )
    return F.when(
        json_kind(text) == "object",
        F.aggregate(tokens, initial, collect_top_level_token, zip_members),
    )


def _decode_json_string(token: Column) -> Column:
    json_array = F.concat(F.lit("["), token, F.lit("]"))
    options = {"maxStringLen": str(2**31 - 1)}
    parsed = F.get(F.from_json(json_array, "array<string>", options), 0)
    unquoted = F.substring(token, 2, F.length(token) - 2)
    return F.when(token.contains("\\"), parsed).otherwise(unquoted)


def parse_csv_record(text: Column, field_names: Sequence[str]) -> Column:
    """Parse a CSV record into a struct of string fields.

    Returns null unless the input is a single record with exactly one field per name. Whitespace is
    not trimmed, and empty fields become null.
    """
    pattern = rf"\A{','.join([_CSV_FIELD] * len(field_names))}\z"

    def decode_field(position: int) -> Column:
        unquoted = F.regexp_replace(
            F.regexp_extract(text, pattern, position), r'\A"|"\z', ""
        )
        return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))

    fields = [
        decode_field(position).alias(name)
        for position, name in enumerate(field_names, start=1)
    ]
    return F.when(text.rlike(pattern), F.struct(*fields))
