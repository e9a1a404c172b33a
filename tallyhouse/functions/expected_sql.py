"""DuckDB SQL fragments shared by each package's ``expected_sql`` module."""


def people(kind: str) -> str:
    return f"(SELECT * FROM people WHERE kind = '{kind}')"


def lookups(kind: str) -> str:
    return f"(SELECT * FROM lookups WHERE kind = '{kind}')"


def requests(*request_types: str) -> str:
    in_list = ", ".join(f"'{name}'" for name in request_types)
    return f"(SELECT DISTINCT * FROM requests WHERE request_type IN ({in_list}))"


def person_exists(column: str, kind: str) -> str:
    return f"coalesce({column} IN (SELECT person_id FROM {people(kind)}), false)"


def lookup_exists(column: str, kind: str) -> str:
    return f"coalesce({column} IN (SELECT lookup_id FROM {lookups(kind)}), false)"


def folded(text: str) -> str:
    return f"strip_accents(nfc_normalize(lower({text})))"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a ratio computed in integer cents, since DuckDB divides decimals as floats."""
    cents = f"CAST(({numerator}) * 100 AS HUGEINT)"
    rounded = f"sign({cents}) * ((2 * abs({cents}) + {denominator}) // nullif(2 * {denominator}, 0))"
    return f"CAST(CAST({rounded} AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(12, 2))"


def exact_mean(value: str) -> str:
    return rounded_ratio(f"sum({value})", f"count({value})")


DISTINCT_ORDER_ITEMS = "(SELECT DISTINCT * FROM order_items)"
DISTINCT_LOANS = "(SELECT DISTINCT * FROM issued_books)"
