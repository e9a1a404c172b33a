import math
import random
import struct
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    generate_prose,
    collect_records,
    encode_text,
    with_clashing_columns,
)
from tests.support import assert_rows, create_df, rows_of


def split_into_chunks(doc_id, text, capacity):
    ids = [*encode_text(text), 1]
    for piece, start in enumerate(range(0, len(ids), capacity)):
        chunk = ids[start : start + capacity]
        yield doc_id, piece, start, len(chunk), struct.pack(f"<{len(chunk)}I", *chunk)


def get_validated_sequence_lengths(packed_rows: list[dict]) -> list[int]:
    """Assert that each sequence's pieces are contiguous and return the sequence lengths."""
    lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda row: row["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_corpus_packs_into_near_minimum_sequence_count(spark, corpus):
    packed_rows = collect_records(jobs.packed_sequences(spark, corpus.path))
    expected = [
        (*metadata, zlib.crc32(ids))
        for row in corpus.rows("documents")
        for *metadata, ids in split_into_chunks(row["doc_id"], row["text"], 4096)
    ]
    assert sorted(tuple(row.values())[:5] for row in packed_rows) == expected
    lengths = get_validated_sequence_lengths(packed_rows)
    assert max(lengths) <= 4096
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_open_bins_use_best_fit_and_evict_fullest_bin(limit):
    rng = random.Random(limit)
    bins = OpenBins(100, limit)
    free_space = {}
    num_opened = 0
    for length in rng.choices(range(1, 101), k=2000):
        sequence, offset = bins.place(length)
        if candidates := [space for space in free_space.values() if space >= length]:
            assert free_space[sequence] == min(candidates) == 100 - offset
        else:
            assert (sequence, offset) == (num_opened, 0)
            num_opened += 1
            if len(free_space) == limit and length < 100:
                del free_space[min(reversed(free_space), key=free_space.get)]
        free_space.pop(sequence, None)
        if offset + length < 100:
            free_space[sequence] = 100 - offset - length


def test_edge_case_and_duplicate_rows_round_trip_through_packing(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_prose(1, 3000)]
    docs = with_clashing_columns(documents(spark, texts))
    docs = docs.union(docs).withColumn("doc_id", F.nullif("doc_id", F.lit(3)))
    actual = []
    for row in collect_records(
        assemble_sequences(pack_pieces(tokenize_and_split(docs, 64), 64, open_bins=4))
    ):
        bounds = [4 * offset for offset in (*row["offsets"], row["length"])]
        actual += [
            (n, row["ids"][a:b]) for n, a, b in zip(row["doc_ids"], bounds, bounds[1:])
        ]
    pieces = (
        chunk
        for n, text in enumerate(texts)
        for chunk in split_into_chunks(n, text, 64)
    )
    expected = 2 * [(None if n == 3 else n, ids) for n, *_, ids in pieces]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_parallel_packing_is_independent_of_input_partitioning(spark):
    rng = random.Random(5)
    rows = [(n, 0, min(100, int(rng.expovariate(0.04)) + 1)) for n in range(3000)]
    pieces = with_clashing_columns(
        create_df(spark, "doc_id bigint, piece int, length bigint", rows)
    )
    packed_df = pack_pieces(
        pieces.withColumn("offset", F.lit("stale")), 100, open_bins=16
    )
    packed_rows = collect_records(packed_df)
    assert len({row["sequence_id"] >> 32 for row in packed_rows}) > 4
    lengths = get_validated_sequence_lengths(packed_rows)
    assert max(lengths) <= 100 and sum(lengths) > 95 * len(lengths)
    assert_clashing_columns_preserved(packed_rows)
    assert_rows(
        pack_pieces(pieces.repartition(7), 100, open_bins=16), rows_of(packed_df)
    )


def test_duplicate_pieces_get_distinct_sequences_with_low_overhead(spark):
    rng = random.Random(7)
    unique_rows = [
        (n, 0, min(1000, int(rng.expovariate(0.006)) + 1)) for n in range(1500)
    ]
    rows = [row for row in unique_rows for _ in range(1 + row[0] % 3)]
    pieces = create_df(spark, "doc_id bigint, piece int, length bigint", rows)
    packed_rows = collect_records(pack_pieces(pieces, 1000, copies_apart=3))
    assert len({(row["doc_id"], row["sequence_id"]) for row in packed_rows}) == len(
        rows
    )
    lengths = get_validated_sequence_lengths(packed_rows)
    assert max(lengths) <= 1000 and len(lengths) <= math.ceil(sum(lengths) / 1000) + 2


@pytest.mark.parametrize("limit", [1, 2, 50])
def test_heavily_duplicated_piece_still_fills_sequences(limit):
    bins = OpenBins(100, limit, copies_apart=4)
    placements = {bins.place(10, is_copy=True) for _ in range(4000)}
    assert placements == {
        (n, offset) for n in range(400) for offset in range(0, 100, 10)
    }


def test_piece_exceeding_capacity_raises(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            create_df(spark, "doc_id bigint, piece int, length bigint", [(1, 0, 11)]),
            capacity=10,
        )


def test_empty_input(spark):
    assert_rows(
        assemble_sequences(pack_pieces(tokenize_and_split(documents(spark, [])))), []
    )
