"""Exact decimal arithmetic. Amounts are never converted to floating point."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"
CENT = Decimal("0.01")


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(MONEY_TYPE)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def to_hundredths(amount: Column) -> Column:
    return (amount * 100).cast("bigint")


def from_hundredths(hundredths: Column) -> Column:
    return hundredths * F.lit(CENT)


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide and round to two decimals, half away from zero; null unless the denominator is positive.

    Spark's decimal division first rounds to an intermediate scale, and double rounding can be off by
    a cent. Integer division rounds only once.
    """
    half_cents = F.call_function(
        "div",
        F.abs(numerator).cast(MONEY_TYPE) * 200,
        F.when(denominator > 0, denominator),
    )
    cents = F.shiftright(half_cents + 1, 1)
    return from_hundredths(F.when(numerator < 0, -cents).otherwise(cents))


def exact_mean(value: Column | str) -> Column:
    """Aggregate function: return the mean of the non-null values, rounded once to two decimals."""
    return rounded_ratio(F.sum(value), F.count(value)).cast("decimal(12,2)")


def exact_mean_sql(value: str) -> str:
    """Return ``exact_mean`` as a SQL expression for use in catalog definitions."""
    half_cents = (
        f"CAST(abs(sum({value})) AS {MONEY_TYPE}) * 200 DIV nullif(count({value}), 0)"
    )
    cents = f"shiftright({half_cents} + 1, 1) * IF(sum({value}) < 0, -1, 1)"
    return f"CAST({cents} * {CENT} AS decimal(12,2))"


def increase_by_percent(amount: Column, percent: Column) -> Column:
    """Increase ``amount`` by ``percent`` percent and round to cents, half away from zero."""
    return F.round(amount * (percent + 100) * F.lit(CENT), 2)
