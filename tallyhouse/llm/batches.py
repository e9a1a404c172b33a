"""Helpers for processing Arrow text batches in a task, with memory independent of batch size."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

_SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 1 << 10

# The odd 64-bit multiplier used in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of about 2 MB and at most about 2,000 rows each."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // _SLICE_BYTES, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def apply_text_udf(
    make_batch_fn: Callable[[], Callable[..., pa.Array]],
    result_type: str,
    text: Column,
    *extra_cols: Column,
) -> Column:
    """Compute a column with an Arrow UDF that processes each batch in slices.

    ``make_batch_fn`` is called once per task. It returns a function that takes an array of texts
    plus one array per extra column, and returns an array of the same length.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch.flatten()
            for row_slice in iter_slices(columns[0]):
                yield batch_fn(*(column[row_slice] for column in columns))

    inputs = F.struct(
        *(column.alias(f"_{i}") for i, column in enumerate((text, *extra_cols)))
    )
    # The UDF is deterministic. The flag only stops Spark from duplicating the call into a filter.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(inputs)


def values(array: pa.Array) -> np.ndarray:
    """Convert an Arrow string or binary array to a NumPy array of Python objects."""
    return array.to_numpy(zero_copy_only=False)


def get_bytes_and_offsets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and their start offsets plus the total length."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


class WordBatch:
    """The words of a batch of texts, flattened and dictionary-encoded.

    For each word, ``codes`` holds its index in the ``distinct`` vocabulary and ``owners`` holds the
    index of its text. The words of text n are at positions ``bounds[n]:bounds[n + 1]``.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_nonempty = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.owners = pc.list_parent_indices(tokens).filter(is_nonempty).to_numpy()
        self.bounds = np.searchsorted(self.owners, np.arange(len(texts) + 1))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of the n-gram at each word, and a mask of full-``width`` n-grams."""
        vocabulary = values(self.distinct.cast(pa.large_binary()))
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]
        remaining = self.bounds[self.owners + 1] - np.arange(len(word_hashes))
        hashes = word_hashes.copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
            hashes[:-offset] += word_hashes[offset:] * (remaining[:-offset] > offset)
        return hashes.view(np.int64), remaining >= width

    def shingles(self, width: int) -> pa.ListArray:
        """Return each text's sorted, distinct shingle hashes. A short, non-blank text yields one."""
        hashes, is_shingle = self.windows(width)
        is_shingle[self.bounds[:-1][np.diff(self.bounds) > 0]] = True
        hashes = hashes[is_shingle]
        parent_indices = self.owners[is_shingle]
        text_indices = np.arange(len(self.bounds))
        for start, end in pairwise(
            np.searchsorted(parent_indices, text_indices).tolist()
        ):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            parent_indices[1:] != parent_indices[:-1]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(parent_indices[is_first], text_indices), hashes[is_first]
        )

    def least(self, hashes: np.ndarray) -> np.ndarray:
        """Return each text's minimum n-gram hash (0 if empty), which most near-duplicates share."""
        has_words = np.diff(self.bounds) > 0
        min_hashes = np.zeros(len(has_words), np.int64)
        min_hashes[has_words] = np.minimum.reduceat(hashes, self.bounds[:-1][has_words])
        return min_hashes
