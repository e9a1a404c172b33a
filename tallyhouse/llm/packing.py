"""Pack documents into training sequences using bounded-space online best-fit bin packing.

A packer processes each piece once and keeps a bounded number of sequences open. Each piece goes
into the open sequence with the tightest fit, or else into a new one, closing the fullest sequence
if the limit is reached. Pieces are hash-partitioned across packers, so no source or length becomes
a hot key, and the result does not depend on input partitioning or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.batches import apply_text_udf, values
from tallyhouse.llm.frames import sanitize_text, workspace
from tallyhouse.llm.tokenizer import Encoder, read_tokenizer

SEQUENCE_TOKENS = 4096

_BYTES_PER_TOKEN_ID = 4

# Each packer ends with one partially filled sequence, so give it enough work to amortize the waste.
_RUNS_PER_PACKER = 8


def tokenize_and_split(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split documents over ``capacity`` tokens.

    Returns doc_id, piece (zero-based), start (token offset in the document), length, and ``ids`` as
    little-endian unsigned 32-bit integers. Null or empty text produces one piece containing only
    ``end_id``. Every row produces its own pieces, even if its doc_id is null or duplicated. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)
    split_batch = partial(
        _tokenize_and_split_batch,
        capacity * _BYTES_PER_TOKEN_ID,
        end_id.to_bytes(_BYTES_PER_TOKEN_ID, "little"),
    )
    pieces = apply_text_udf(
        lambda: partial(split_batch, Encoder(tokenizer_definition)),
        "array<binary>",
        sanitize_text(),
    )
    encoded = docs.select("doc_id", pieces.alias("pieces"))
    return encoded.select(
        "doc_id", F.posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / _BYTES_PER_TOKEN_ID).cast("long").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 1024,
    copies_apart: int = 1,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, leaving no gaps between pieces.

    The input needs doc_id, piece and a length of at most ``capacity``; other columns pass through.
    Duplicate rows are all packed, and pieces of equal length are processed in hash order. A null
    length counts as 0, and empty input returns an empty DataFrame.

    Duplicate text within a sequence only teaches a model to copy. Up to ``copies_apart`` rows with
    the same doc_id and piece go into different sequences, so a packer may end with that many
    partially filled sequences.

    Best-fit wastes the least space when long pieces come first, but only if their sequences are
    still open when the short ones arrive. Each packer's input is therefore split into runs of about
    ``open_bins * capacity`` tokens, each sorted by descending length.
    """
    with workspace(pieces.sparkSession) as persist:
        pieces = persist(pieces.drop("sequence_id", "offset"))
    total_tokens, max_length = pieces.agg(F.sum("length"), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(f"A piece of {max_length} tokens does not fit in {capacity}")
    n_runs = math.ceil((total_tokens or 1) / (capacity * open_bins))
    piece_hash = F.xxhash64("doc_id", "piece", "length")
    run_id = F.pmod(piece_hash, F.lit(n_runs))
    key_columns = {
        "packer": F.floor(run_id / _RUNS_PER_PACKER),
        "run": run_id,
        "draw": piece_hash,
    }
    keyed = pieces.select("length", F.struct("*"), *key_columns.values()).toDF(
        "length", "row", *key_columns
    )
    partitioned = keyed.repartition("packer").sortWithinPartitions(
        "run", F.desc("length"), "draw"
    )
    output_schema = (
        StructType([keyed.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    new_packer = partial(OpenBins, capacity, open_bins, copies_apart)
    packed = partitioned.mapInArrow(partial(_place, new_packer), output_schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and its pieces' doc_ids and offsets."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), pieces
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


class OpenBins:
    """Best-fit packer with at most ``limit`` open sequences.

    A bitset indexes free space: bit n is set if an available sequence has exactly n tokens free.
    """

    def __init__(
        self, capacity: int, limit: int, copies_apart: int = 1, first_id: int = 0
    ):
        self._capacity = capacity
        self._limit = limit
        self._next_id = first_id
        self._most_withheld = min(copies_apart, limit)
        self._rooms = self._count = 0
        self._by_room: dict[int, list[int]] = defaultdict(list)
        self._withheld: list[tuple[int, int]] = []

    def place(self, length: int, is_copy: bool = False) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and the piece's offset.

        The chosen sequence is withheld from duplicates that immediately follow the piece.
        """
        if not is_copy or len(self._withheld) >= self._most_withheld:
            self._offer_withheld()
        if self._rooms >> length:
            sequence_id, free_space = self._take_tightest(length)
        else:
            if self._count == self._limit and length < self._capacity:
                self._take_tightest(0)
            sequence_id = self._next_id
            free_space = self._capacity
            self._next_id += 1
        if free_space > length:
            self._withheld.append((sequence_id, free_space - length))
            self._count += 1
        return sequence_id, self._capacity - free_space

    def _offer_withheld(self) -> None:
        while self._withheld:
            sequence_id, free_space = self._withheld.pop()
            self._by_room[free_space].append(sequence_id)
            self._rooms |= 1 << free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._rooms >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        sequence_id = self._by_room[free_space].pop()
        if not self._by_room[free_space]:
            self._rooms ^= 1 << free_space
        self._count -= 1
        return sequence_id, free_space


def _tokenize_and_split_batch(
    size: int, ending: bytes, encoder: Encoder, texts: pa.Array
) -> pa.Array:
    encoded_docs = (ids + ending for ids in values(encoder.encode(texts)))
    pieces = [
        [ids[start : start + size] for start in range(0, len(ids), size)]
        for ids in encoded_docs
    ]
    return pa.array(pieces, pa.list_(pa.binary()))


def _place(
    new_packer: Callable[[int], OpenBins], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_packer_id = packer = prev_hash = None
    for batch in batches:
        placements, columns = [], batch.select(["packer", "length", "draw"]).to_pydict()
        for packer_id, length, piece_hash in zip(*columns.values()):
            if packer_id != current_packer_id:
                current_packer_id = packer_id
                packer = new_packer(packer_id << 32)
            placements.append(
                packer.place(length or 0, is_copy=piece_hash == prev_hash)
            )
            prev_hash = piece_hash
        sequence_ids, offsets = (
            pa.array(column, pa.int64()) for column in zip(*placements)
        )
        yield pa.record_batch(
            {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
        )
