"""Set similarity join using a token-group matrix: groups of similar shingle sets and their unions.

No member of a group shares more shingles with a query than the group's union does. A single
comparison with the union therefore gives an upper bound on the query's similarity to every member,
and the group is pruned unless that bound reaches the threshold (Li, Yu and Koudas, 2021). Queries
are also shuffled in groups, so a task holds two groups at a time and each joined row represents up
to 65,536 pairs of sets.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.lineage import materialize

MAX_SETS_PER_GROUP = 256

# A new group is also started once the current group's sets total this many shingles.
_MAX_SHINGLES_PER_GROUP = 1 << 17

# ``bits`` is a packed bit matrix with one row per member and one bit per shingle in the union.
_GROUP_SCHEMA = """group_id bigint, label bigint, probes array<bigint>,
    set_ids array<bigint>, sizes array<bigint>, shingles array<bigint>, bits binary"""


class _ShingleSet(NamedTuple):
    label: int | None
    family: int
    set_id: int
    n_shingles: int
    n_probes: int
    shingles: np.ndarray


class _SetGroup(NamedTuple):
    set_ids: np.ndarray
    sizes: np.ndarray
    shingles: np.ndarray
    bits: np.ndarray

    def holding(self, columns: np.ndarray) -> np.ndarray:
        """Return the members' packed bitmaps, restricted to the given shingle indices of the union."""
        bit_matrix = np.unpackbits(self.bits.reshape(len(self.set_ids), -1), axis=1)
        return np.packbits(bit_matrix[:, columns], axis=1)


def build_groups(sets: DataFrame, group_sets: int = MAX_SETS_PER_GROUP) -> DataFrame:
    """Pack sets into groups by label and family. A large family is spread across partitions.

    ``shingles`` starts with ``n_probes`` probe shingles and may omit those unique to its set.
    """
    sort_keys = "label", "family", "n_shingles", "set_id"
    schema = StructType.fromDDL(_GROUP_SCHEMA)
    sorted_df = (
        sets.select(*_ShingleSet._fields)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    build_batches = partial(_build_group_batches, to_arrow_schema(schema), group_sets)
    return materialize(sorted_df.mapInArrow(build_batches, schema))


def find_all_edges(
    groups: DataFrame, meetings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return set_id, other_id and jaccard once for each similar pair of sets in the given group pairs."""
    schema = "set_id bigint, other_id bigint, jaccard double"
    return _join_group_pairs(groups, meetings).mapInArrow(
        partial(_all_edge_batches, threshold), schema
    )


def spanning_links(
    groups: DataFrame, meetings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return edges that form the same connected components as ``find_all_edges``.

    Each group pair produces at most one edge per set.
    """
    schema = "set_id bigint, other_id bigint"
    return _join_group_pairs(groups, meetings).mapInArrow(
        partial(_spanning_edge_batches, threshold), schema
    )


def _build_group_batches(
    schema: pa.Schema, group_sets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    families = groupby(
        _iter_sets(batches), lambda member: (member.label, member.family)
    )
    groups = (
        _stored(members)
        for _, family in families
        for members in _split_into_groups(family, group_sets)
    )
    for chunk in batched(groups, 64):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _iter_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[_ShingleSet]:
    for batch in batches:
        *scalar_cols, shingles_col = batch.columns
        for *fields, shingles in zip(
            *(column.to_pylist() for column in scalar_cols), shingles_col
        ):
            yield _ShingleSet(*fields, shingles.values.to_numpy())


def _split_into_groups(
    family: Iterable[_ShingleSet], group_sets: int
) -> Iterator[list[_ShingleSet]]:
    members, total_shingles = [], 0
    for member in family:
        if len(members) == group_sets or total_shingles >= _MAX_SHINGLES_PER_GROUP:
            yield members
            members, total_shingles = [], 0
        members.append(member)
        total_shingles += len(member.shingles)
    yield members


def _stored(members: list[_ShingleSet]) -> dict:
    shingles = [member.shingles for member in members]
    union, columns = np.unique(np.concatenate(shingles), return_inverse=True)
    bits = np.zeros((len(members), len(union)), bool)
    bits[np.repeat(np.arange(len(members)), list(map(len, shingles))), columns] = True
    return {
        "group_id": members[0].set_id,
        "label": members[0].label,
        "probes": np.unique(
            np.concatenate([member.shingles[: member.n_probes] for member in members])
        ),
        "set_ids": [member.set_id for member in members],
        "sizes": [member.n_shingles for member in members],
        "shingles": union,
        "bits": np.packbits(bits, axis=1).tobytes(),
    }


def _join_group_pairs(groups: DataFrame, meetings: DataFrame) -> DataFrame:
    """Join each pair of group ids to its groups, returned as ``queries`` and ``target`` structs."""
    lookup_df = groups.select("group_id", F.struct(*_SetGroup._fields))
    pairs_df = meetings.toDF("queries_id", "target_id")
    for side in ("queries", "target"):
        pairs_df = skew_join(pairs_df, lookup_df.toDF(f"{side}_id", side), f"{side}_id")
    return pairs_df.select("queries", "target")


def _iter_group_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_SetGroup, _SetGroup]]:
    def decode_group(group: pa.StructScalar) -> _SetGroup:
        *list_fields, bits = group.values()
        arrays = (list_field.values.to_numpy() for list_field in list_fields)
        return _SetGroup(*arrays, np.frombuffer(bits.as_buffer(), np.uint8))

    for batch in batches:
        yield from zip(
            map(decode_group, batch["queries"]), map(decode_group, batch["target"])
        )


def _find_matches(
    queries: _SetGroup, target: _SetGroup, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the set id, matching target indices and Jaccard similarities of each unpruned query."""

    def find_similar(overlaps: np.ndarray, union_sizes: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )

    _, query_columns, target_columns = np.intersect1d(
        queries.shingles, target.shingles, assume_unique=True, return_indices=True
    )
    query_bits = queries.holding(query_columns)
    max_overlaps = np.bitwise_count(query_bits).sum(axis=1, dtype=np.int64)
    min_union_sizes = queries.sizes + np.maximum(target.sizes.min() - max_overlaps, 0)
    candidate_indices = find_similar(max_overlaps, min_union_sizes)
    if not len(candidate_indices):
        return
    target_bits = target.holding(target_columns)
    for query_idx in candidate_indices:
        overlaps = np.bitwise_count(target_bits & query_bits[query_idx]).sum(
            axis=1, dtype=np.int64
        )
        union_sizes = queries.sizes[query_idx] + target.sizes - overlaps
        matches = find_similar(overlaps, union_sizes)
        yield int(queries.set_ids[query_idx]), matches, overlaps[matches] / union_sizes[
            matches
        ]


def _all_edge_batches(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int, float]]:
        for queries, target in _iter_group_pairs(batches):
            is_cross_group = queries.set_ids[0] != target.set_ids[0]
            for query_id, matches, scores in _find_matches(queries, target, threshold):
                for other_id, score in zip(
                    target.set_ids[matches].tolist(), scores.tolist()
                ):
                    if is_cross_group or query_id < other_id:
                        yield min(query_id, other_id), max(query_id, other_id), score

    return _to_record_batches(iter_edges(), "set_id", "other_id", "jaccard")


def _spanning_edge_batches(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[tuple[int, int]]:
        for queries, target in _iter_group_pairs(batches):
            # Union-find: members connected by an earlier query share a root that represents them all.
            roots = target.set_ids.copy()
            for query_id, matches, _ in _find_matches(queries, target, threshold):
                matched_roots = sorted(set(roots[matches].tolist()))
                yield from (
                    (query_id, root) for root in matched_roots if root != query_id
                )
                if len(matched_roots) > 1:
                    roots[np.isin(roots, matched_roots)] = matched_roots[0]

    return _to_record_batches(iter_edges(), "set_id", "other_id")


def _to_record_batches(rows: Iterable[tuple], *names: str) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, 1 << 16):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], names=list(names)
        )
