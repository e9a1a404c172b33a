"""Helpers for combining boolean column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def conditional_array(entries: Iterable[tuple[Column, Column]]) -> Column:
    """Build an array from (condition, value) pairs, keeping the values whose condition is true.

    Avoids ``F.filter``, which would disable whole-stage code generation for the entire projection.
    """
    return F.concat(
        *(
            F.when(condition, F.array(value)).otherwise(F.array())
            for condition, value in entries
        )
    )
