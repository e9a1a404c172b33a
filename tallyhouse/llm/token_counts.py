"""Count tokens and update the counts incrementally, without re-encoding whole documents after edits.

Each document has a segment tree. Its leaves are runs of whole pre-tokens, about ``LEAF_CHARS`` long,
and every node stores the character and token counts of its subtree, so the root holds the totals.
The leaves affected by an edit are found by descending the character counts. Only those leaves are
re-encoded, and their ancestors are then updated. The trees are ordinary columns and should be stored
alongside the texts. No operation in this module triggers a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import apply_text_udf, record, values
from tallyhouse.llm.frames import sanitize_text, expand_struct
from tallyhouse.llm.tokenizer import Encoder, read_tokenizer, split_segments

LEAF_CHARS = 256

# Edited leaves may grow to this mean length before the tree is rebuilt with more leaves.
_MAX_LEAF_CHARS = 4 * LEAF_CHARS

_TOKEN_COUNT_SCHEMA = (
    "n_tokens bigint, token_tree struct<chars array<int>, tokens array<int>>"
)

Leaf = tuple[int, int]
Edit = tuple[int, int, str]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` and ``token_tree`` columns for each row's ``text``.

    No special tokens are added, so null and empty texts have a count of 0. Each row is counted
    independently, including duplicates, with no length limit. Existing columns with these names are
    overwritten and all others pass through. Empty input produces empty output.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    result_schema = f"struct<{_TOKEN_COUNT_SCHEMA}>"
    result_col = apply_text_udf(
        lambda: partial(_count, Encoder(tokenizer_json)), result_schema, sanitize_text()
    )
    return expand_struct(docs, result_col)


def apply_edits(
    counted_df: DataFrame,
    edits: Column | str = "edits",
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply edits to each ``text``, update ``n_tokens`` and ``token_tree``, and add ``reencoded_chars``.

    ``edits`` is an array of structs. ``start`` and ``end`` are zero-based code point offsets into
    the original text, and ``replacement`` replaces that span. Edits are applied in order of start,
    then end, then array position. Each span is clipped to the text and to exclude earlier edits.

    A null start skips the edit, a null end inserts and a null replacement deletes. Rows without
    edits keep their text, except that null becomes an empty string. A text is fully re-encoded if
    its tree is null or does not match its length. The tokenizer must be the one that built the trees.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    result_schema = (
        f"struct<text string, {_TOKEN_COUNT_SCHEMA}, reencoded_chars bigint>"
    )
    inputs = sanitize_text(), F.col("token_tree"), F.array_compact(edits)
    result_col = apply_text_udf(
        lambda: partial(_apply_edits_batch, Encoder(tokenizer_json)),
        result_schema,
        *inputs,
    )
    return expand_struct(counted_df, result_col)


@dataclass
class _Tree:
    """Segment tree of character and token counts in heap order: node n has children 2n and 2n + 1."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "_Tree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [*[(0, 0)] * capacity, *leaves, *[(0, 0)] * (capacity - len(leaves))]
        tree = cls(*map(list, zip(*nodes)))
        tree._update_sums(capacity, 2 * capacity - 1)
        return tree

    def find(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing, or nearest to, ``position``."""
        position = max(min(position, self.chars[1] - 1), 0)
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def replaced(self, first: int, last: int, leaves: list[Leaf]) -> "_Tree":
        """Replace leaves ``first`` through ``last`` and return the tree.

        The tree is updated in place if the new leaves fit. Otherwise, a new tree is built.
        """
        free_slots = last + 1 - first - len(leaves)
        if free_slots < 0:
            nodes = list(zip(self.chars, self.tokens))
            leaves = [*nodes[len(nodes) // 2 : first], *leaves, *nodes[last + 1 :]]
            return self.over([leaf for leaf in leaves if leaf[0]])
        leaf_slice = slice(first, last + 1)
        self.chars[leaf_slice], self.tokens[leaf_slice] = zip(
            *leaves, *[(0, 0)] * free_slots
        )
        self._update_sums(first, last)
        return self

    def _update_sums(self, first: int, last: int) -> None:
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


@dataclass
class _DirtyRegion:
    """Consecutive leaves to re-encode, with their node range, character span and edits."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def _count(encoder: Encoder, texts: pa.Array) -> pa.Array:
    leaves_per_text = _build_leaves(encoder, texts, [LEAF_CHARS] * len(texts))
    return record(**_tree_columns([_Tree.over(leaves) for leaves in leaves_per_text]))


def _apply_edits_batch(
    encoder: Encoder, texts: pa.Array, stored: pa.Array, requested: pa.Array
) -> pa.Array:
    trees = []
    edited_texts = []
    regions = []
    passages = []
    for text, stored_tree, raw_edits in zip(
        values(texts), stored.to_pylist(), requested.to_pylist()
    ):
        edits = _normalize_edits(raw_edits or [], len(text))
        edited_texts.append(_splice_edits(text, 0, len(text), edits))
        if stored_tree and stored_tree["chars"][1] == len(text):
            tree = _Tree(**stored_tree)
            dirty_regions = _find_dirty_regions(tree, edits)
        else:
            tree = _Tree.over([])
            dirty_regions = [_DirtyRegion(1, 0, 1, len(text), edits)]
        # Process right to left so that updating a region doesn't shift the offsets of the remaining ones.
        for region in reversed(dirty_regions):
            regions.append((len(trees), region))
            passages.append(_splice_edits(text, region.start, region.end, region.edits))
        trees.append(tree)

    leaf_widths = [
        _choose_leaf_width(passage, region)
        for passage, (_, region) in zip(passages, regions)
    ]
    new_leaves = _build_leaves(encoder, pa.array(passages, pa.string()), leaf_widths)
    reencoded_chars = np.zeros(len(trees), np.int64)
    for (row, region), passage, leaves in zip(regions, passages, new_leaves):
        (first, _), (last, _) = trees[row].find(region.start), trees[row].find(
            region.end - 1
        )
        trees[row] = trees[row].replaced(first, last, leaves)
        reencoded_chars[row] += len(passage)
    return record(
        text=pa.array(edited_texts),
        **_tree_columns(trees),
        reencoded_chars=reencoded_chars,
    )


def _normalize_edits(raw_edits: list[dict], text_length: int) -> list[Edit]:
    """Sort edits by position and clip them so that they stay within the text and don't overlap."""
    valid_edits = [edit for edit in raw_edits if edit["start"] is not None]
    edits, cursor = [], 0
    for edit in sorted(
        valid_edits, key=lambda e: (e["start"], max(e["end"] or 0, e["start"]))
    ):
        start = min(max(edit["start"], cursor), text_length)
        cursor = min(max(edit["end"] or 0, start), text_length)
        edits.append((start, cursor, edit["replacement"] or ""))
    return edits


def _find_dirty_regions(tree: _Tree, edits: list[Edit]) -> list[_DirtyRegion]:
    """Return the runs of leaves that contain an edit or the character on either side of one.

    A guaranteed pre-token boundary depends on the two characters around it. Including one character
    of context ensures that no edit changes the boundaries at either end of a region.
    """
    regions: list[_DirtyRegion] = []
    for edit in edits:
        (first, start), (last, last_start) = tree.find(edit[0] - 1), tree.find(edit[1])
        if not regions or regions[-1].last < first:
            regions.append(_DirtyRegion(first, start))
        regions[-1].last, regions[-1].end = last, last_start + tree.chars[last]
        regions[-1].edits.append(edit)
    return regions


def _splice_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += text[start:edit_start], replacement
        start = edit_end
    return "".join([*parts, text[start:end]])


def _choose_leaf_width(passage: str, region: _DirtyRegion) -> int:
    """Return a width that fits the passage into the region's leaves, or ``LEAF_CHARS`` if too wide."""
    required_width = -(-len(passage) // (region.last + 1 - region.first))
    return (
        required_width if LEAF_CHARS < required_width <= _MAX_LEAF_CHARS else LEAF_CHARS
    )


def _build_leaves(
    encoder: Encoder, texts: pa.Array, leaf_widths: list[int]
) -> Iterator[list[Leaf]]:
    """Build each text's leaves by bucketing its segments by start offset, using its leaf width."""
    segments, bounds = split_segments(texts)
    char_offsets = np.r_[0, np.cumsum(pc.utf8_length(segments).to_numpy())]
    id_byte_offsets = np.r_[
        0, np.cumsum(pc.binary_length(encoder.encode_segments(segments)).to_numpy())
    ]
    text_idx = np.repeat(np.arange(len(texts)), np.diff(bounds))
    leaf_idx = (char_offsets[:-1] - char_offsets[bounds][text_idx]) // np.array(
        leaf_widths, np.int64
    )[text_idx]
    splits = np.union1d(np.flatnonzero(np.diff(leaf_idx)) + 1, bounds)
    leaves = list(
        zip(
            np.diff(char_offsets[splits]).tolist(),
            (np.diff(id_byte_offsets[splits]) // 4).tolist(),
        )
    )
    return (
        leaves[start:end]
        for start, end in pairwise(np.searchsorted(splits, bounds).tolist())
    )


def _tree_columns(trees: list[_Tree]) -> dict[str, pa.Array]:
    chars = pa.array([tree.chars for tree in trees], pa.list_(pa.int32()))
    tokens = pa.array([tree.tokens for tree in trees], pa.list_(pa.int32()))
    totals = pa.array([tree.tokens[1] for tree in trees], pa.int64())
    return {"n_tokens": totals, "token_tree": record(chars=chars, tokens=tokens)}
