"""Exact top-k inner product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates and queries are hash-partitioned by id into blocks of bounded size, and each pair of
blocks forms a tile processed by one task. Within a tile, each dimension has a list of candidates
sorted by descending component magnitude, which all queries scan in order. The scanned entries give
partial scores, and the next entry of each list bounds the contribution of the rest. A query stops
when no candidate outside its top k has an upper bound that reaches the k-th lower bound. Exact
scores are then computed only for the remaining candidates.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scan depths, as fractions of the list length, at which bounds are checked. Bounds tighten fastest
# near the end.
_SCAN_DEPTH_FRACTIONS = (0, 1 / 8, 1 / 2, 3 / 4, 7 / 8, 15 / 16, 31 / 32, 1)

_QUERY_BATCH_SIZE = 64

# Bounds are floating-point sums, so widen them by this fraction of the maximum possible score.
_ROUNDING_TOLERANCE = 2.0**-36


def quantize_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    column: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """Return ``id`` and an integer ``vector`` with floor(scale * x) for each component x.

    Rows are dropped if the id or vector is null, if any component is null or non-finite, or if the
    squared norm overflows 64 bits, since the vector's scores could then overflow too.
    """
    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    squared_norm_bound = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + F.pow(F.abs(x) + 1, 2)
    )
    valid_df = df.filter(F.col(id_column).isNotNull() & (squared_norm_bound < 2.0**63))
    vector = F.transform(scaled, lambda x: F.floor(x))
    return valid_df.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    skip_own_id: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's k highest inner products as query_id, rank (1-based), vec_id and score.

    Both inputs must be in the format returned by ``quantize_vectors``. Ties are broken by the
    smaller id, and if there are fewer than k candidates, all are returned. Rows are deduplicated by
    id, and shorter vectors are zero-padded. Other columns are ignored, and the result is empty if
    either input is empty. Each task holds ``block_rows`` rows of each input, so lower it for vectors
    with thousands of dimensions.
    """
    queries, candidates = queries.select("id", "vector"), candidates.select(
        "id", "vector"
    )
    query_blocks, candidate_blocks = (
        math.ceil(df.count() / block_rows) or 1 for df in (queries, candidates)
    )
    query_df = queries.withColumns(
        {
            "row": _assign_block(query_blocks),
            "column": _explode_blocks(candidate_blocks),
        }
    )
    candidate_df = candidates.withColumns(
        {
            "row": _explode_blocks(query_blocks),
            "column": _assign_block(candidate_blocks),
        }
    )
    tiles = query_df.groupBy("row", "column").cogroup(
        candidate_df.groupBy("row", "column")
    )
    matches_df = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k + 1 if skip_own_id else k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    if skip_own_id:
        matches_df = matches_df.filter("query_id != vec_id")
    # Spark limits each task's output to the top k per query before shuffling for this window.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked_df = matches_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """Per-dimension index of a block of vectors, with rows sorted by descending component magnitude."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(-np.abs(vectors), axis=0)
        self._entries = np.take_along_axis(vectors, self._rows, axis=0).astype(float)

    def best(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index with its top-k rows and scores, breaking ties by row order."""
        for query_idx, rows, _ in self.contenders(queries, k):
            scores = self._vectors[rows] @ queries[query_idx]
            top_indices = np.argsort(-scores, kind="stable")[:k]
            yield query_idx, rows[top_indices], scores[top_indices]

    def contenders(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[int, np.ndarray, int]]:
        """Yield each query's index, the candidate rows for its top k, and the scan depth reached."""
        n_rows, n_dims = self._vectors.shape
        k, dims = min(k, n_rows), np.arange(n_dims)
        query_indices = np.arange(len(queries))
        rows = np.arange(n_rows)
        partial_scores = np.zeros((len(queries), n_rows))
        unscanned = np.ones((n_rows, n_dims))
        for start, depth in pairwise(
            sorted({math.ceil(fraction * n_rows) for fraction in _SCAN_DEPTH_FRACTIONS})
        ):
            scanned_values = np.zeros((n_rows, n_dims))
            scanned_values[self._rows[start:depth], dims] = self._entries[start:depth]
            unscanned[self._rows[start:depth], dims] = 0
            weights = queries[query_indices].astype(float)
            partial_scores += weights @ scanned_values[rows].T

            next_magnitudes = np.abs(self._entries[min(depth, n_rows - 1)])
            error_bound = (np.abs(weights) * next_magnitudes) @ unscanned[rows].T
            error_bound += (
                _ROUNDING_TOLERANCE
                * (np.abs(weights) @ np.abs(self._entries[0]))[:, None]
            )
            kth_lower_bound = np.partition(partial_scores - error_bound, -k, axis=1)[
                :, [-k]
            ]
            is_candidate = partial_scores + error_bound >= kth_lower_bound

            is_active = (is_candidate.sum(axis=1) > k) & (depth < n_rows)
            for idx in np.flatnonzero(~is_active):
                yield query_indices[idx], rows[is_candidate[idx]], depth
            if not is_active.any():
                return
            row_mask = is_candidate[is_active].any(axis=0)
            query_indices = query_indices[is_active]
            rows = rows[row_mask]
            partial_scores = partial_scores[np.ix_(is_active, row_mask)]


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _search_tile(query_table: pa.Table, candidate_table: pa.Table, k: int) -> pa.Table:
    results = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        n_dims = pc.max(pc.list_value_length(candidate_table["vector"])).as_py()
        (query_ids, queries), (vec_ids, vectors) = _to_matrix(
            query_table, n_dims
        ), _to_matrix(candidate_table, n_dims)
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            for query_idx, rows, scores in sorted_lists.best(
                queries[start : start + _QUERY_BATCH_SIZE], k
            ):
                results.append(
                    [
                        np.full(len(rows), query_ids[start + query_idx]),
                        vec_ids[rows],
                        scores,
                    ]
                )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and their vectors, zero-padded or truncated to ``n_dims``."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    has_value = np.arange(max(n_dims, lengths.max())) < lengths[:, None]
    vectors = np.zeros(has_value.shape, np.int64)
    vectors[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    ids, first_indices = np.unique(table["id"].to_numpy(), return_index=True)
    return ids, vectors[first_indices, :n_dims]
