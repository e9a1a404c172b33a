"""Exact cosine nearest-neighbour search using a block-max inverted index (Ding and Suel, 2011).

Examples are partitioned into blocks, and each block stores the postings and maximum weight of each
term. These maxima give an upper bound on the score of any example in the block. A block is skipped
without reading its postings if that bound cannot beat the query's current k-th best score.
"""

from typing import NamedTuple

import numpy as np

EXAMPLES_PER_BLOCK = 128

# Round similarities to this many decimals so that floating-point summation order cannot break ties.
_DECIMALS = 10


class BlockMaxIndex(NamedTuple):
    """Postings sorted by block and term. ``starts`` holds the start offset of each block."""

    terms: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    maxima: np.ndarray

    @classmethod
    def of(
        cls,
        example_ids: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
    ) -> "BlockMaxIndex":
        """Index the positive entries of unit vectors. Similar examples should have adjacent IDs."""
        blocks, slots = np.divmod(example_ids, EXAMPLES_PER_BLOCK)
        maxima = np.zeros((blocks.max(initial=-1) + 1, n_terms))
        np.maximum.at(maxima, (blocks, terms), weights)
        order = np.lexsort((terms, blocks))
        starts = np.searchsorted(blocks[order], np.arange(len(maxima) + 1))
        terms = terms.astype(np.min_scalar_type(n_terms))
        slots = slots.astype(np.uint8)
        return cls(terms[order], slots[order], weights[order], starts, maxima)

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and cosine similarities of each query's k nearest examples, nearest first.

        Queries must be unit vectors. Ties go to the lower ID. If fewer than k examples share a term
        with a query, the remaining entries have similarity 0.
        """
        neighbour_ids = np.zeros((len(queries), k), np.int64)
        similarities = np.zeros((len(queries), k))
        for block, upper_bounds in enumerate(
            (self.maxima @ queries.T).round(_DECIMALS)
        ):
            query_indices = np.flatnonzero(upper_bounds > similarities[:, -1])
            if not len(query_indices):
                continue
            scores = self.scores(block, queries[query_indices])
            is_improved = scores.max(axis=1) > similarities[query_indices, -1]
            query_indices = query_indices[is_improved]
            scores = np.hstack([similarities[query_indices], scores[is_improved]])
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            previous_ids = np.take_along_axis(
                neighbour_ids[query_indices], np.minimum(top_k, k - 1), axis=1
            )
            neighbour_ids[query_indices] = np.where(
                top_k < k, previous_ids, block * EXAMPLES_PER_BLOCK + top_k - k
            )
            similarities[query_indices] = np.take_along_axis(scores, top_k, axis=1)
        return neighbour_ids, similarities

    def scores(self, block: int, queries: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each query to each example in a block from its postings."""
        block_slice = slice(*self.starts[block : block + 2])
        terms, term_indices = np.unique(self.terms[block_slice], return_inverse=True)
        postings = np.zeros((len(terms), EXAMPLES_PER_BLOCK))
        postings[term_indices, self.slots[block_slice]] = self.weights[block_slice]
        return (queries[:, terms] @ postings).round(_DECIMALS)
