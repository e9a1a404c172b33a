"""Look up a small batch of keys in a large, sorted table using data skipping.

The batch's ids are covered by a few range predicates, which are pushed down to the scan. Files and
pages whose statistics fall outside the ranges are skipped, so the number of rows read scales with
the batch rather than the table.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import semi_join

# A batch with more ids than this is large enough to justify a full table scan.
_MAX_IDS = 100_000
_MAX_RANGES = 64


class KeyLookup:
    """Filters a table to the rows whose ``key`` is in a batch. The first key column must be an id."""

    def __init__(self, batch: DataFrame, *key: str):
        self._batch, self._key = batch, key
        ids = (
            batch.select(key[0])
            .dropna()
            .distinct()
            .limit(_MAX_IDS + 1)
            .toArrow()[0]
            .to_numpy()
        )
        self._near = (
            _build_range_filter(key[0], np.sort(ids))
            if len(ids) <= _MAX_IDS
            else F.lit(True)
        )

    def __call__(self, df: DataFrame) -> DataFrame:
        return semi_join(df.filter(self._near), self._batch, self._key)


def _build_range_filter(column: str, ids: np.ndarray) -> Column:
    """Build a predicate that covers the ascending ``ids`` with ranges split at the largest gaps."""
    if not len(ids):
        return F.lit(False)
    gaps = np.diff(ids.astype(float))
    gap_indices = np.sort(np.argsort(gaps)[::-1][: _MAX_RANGES - 1])
    chunks = np.split(ids, gap_indices[gaps[gap_indices] > 1] + 1)
    return F.expr(
        _build_balanced_or(
            [f"{column} >= {chunk[0]} AND {column} <= {chunk[-1]}" for chunk in chunks]
        )
    )


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Build a balanced OR tree, since Spark and Parquet both traverse predicates recursively."""
    mid = len(conditions) // 2
    if not mid:
        return conditions[0]
    return f"({_build_balanced_or(conditions[:mid])}) OR ({_build_balanced_or(conditions[mid:])})"
