"""Filter out low-quality documents using word statistics and compression ratios.

Repetitive text compresses far better than prose under zstandard, and random text far worse. The
ratio of prose depends on its length, so each ratio is evaluated *relative* to the expected ratio for
that many bytes. Each length bucket has its own band of accepted relative ratios, which ``fit_bands``
narrows to fit the corpus. Fixed-size chunks are also checked, since a repetitive half and a random
half can average out to a normal ratio.

Punctuation between every word, as in menus or emphatic text, changes the ratio too little for a band
to detect, so the ratio is also compared with that of the same text without punctuation. Real
punctuation is about as hard to predict as words, while *padding* makes the whole text compress
better. Document text is never shuffled.
"""

import string
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import WordBatch, apply_text_udf, record, values
from tallyhouse.llm.frames import sanitize_text, unique_column_name, expand_struct

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

CHUNK_BYTES = 1024
MAX_BAD_CHUNK_SHARE = 0.3

# In shorter texts, a single horizontal rule would be flagged as padding.
MIN_PADDED_BYTES = 256

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_COMPRESSION_LEVEL = 3

# Margins of a fitted band below and above the median, in robust standard deviations, each with a
# minimum as a fraction of the median. The upper margin is wider because names and numbers only make
# clean text harder to compress.
_REACH_BELOW, _LEAST_BELOW = 4.5, 0.07
_REACH_ABOVE, _LEAST_ABOVE = 8.0, 0.18
_MIN_PADDING_MARGIN = 0.05

# When fitting a band, the outer limits act as a prior with the weight of this many documents.
_OUTER_BAND_WEIGHT = 10

_METRICS_SCHEMA = """struct<
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    n_bytes bigint, compression_ratio double, bare_ratio double, chunk_ratios array<double>,
    min_hash bigint>"""
_RULE_INPUT_COLUMNS = (
    "n_words",
    "n_repeat_words",
    "n_bytes",
    "compression_ratio",
    "bare_ratio",
    "chunk_ratios",
)


@dataclass(frozen=True)
class CompressionBands:
    """Lower and upper limits on the relative compression ratio.

    ``by_length`` maps bucket n to the limits for texts of 2**n up to 2**(n + 1) bytes. ``outer``
    applies to all other lengths and to chunks. Its default suits alphabetic scripts, so raise it for
    Chinese or Japanese.

    ``floors`` and ``outer_floor`` likewise set the minimum for a text's compression ratio divided by
    its ratio without punctuation.
    """

    outer: tuple[float, float] = (0.55, 1.3)
    by_length: Mapping[int, tuple[float, float]] = field(default_factory=dict)
    outer_floor: float = 0.85
    floors: Mapping[int, float] = field(default_factory=dict)

    def limits(self, n_bytes: Column) -> Column:
        bands = {bucket: list(band) for bucket, band in self.by_length.items()}
        return _limit_for_length(n_bytes, bands, list(self.outer))

    def floor(self, n_bytes: Column) -> Column:
        return _limit_for_length(n_bytes, self.floors, self.outer_floor)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics for each row's ``text``, regardless of its length or the other columns.

    - n_words, word_chars: the number of words and the number of code points in them.
    - n_symbols: the number of characters in ``#*$%&|<>``.
    - n_dup_lines: the number of non-blank lines that duplicate an earlier line.
    - n_repeat_words: the number of words in five-word windows that occur more than once.
    - n_bytes, compression_ratio: the size and compression ratio of the whole text.
    - chunk_ratios: the compression ratio of each ``CHUNK_BYTES`` chunk. The last chunk is aligned to
      the end of the text and may overlap the previous one. Shorter texts have no chunks.
    - bare_ratio: the compression ratio without ASCII punctuation and symbols, or null if nothing
      remains.
    - min_hash: a MinHash value shared by most near-duplicates of the text.

    Null and empty texts get zero counts and null ratios. Existing columns with these names are
    overwritten. Empty input produces empty output.
    """
    return expand_struct(docs, _metrics_column())


def fit_bands(
    metrics_df: DataFrame,
    outer: tuple[float, float] = CompressionBands.outer,
    outer_floor: float = CompressionBands.outer_floor,
) -> CompressionBands:
    """Fit limits per length bucket from the documents that pass the base rules and the outer band.

    Duplicates and most near-duplicates count once, so a large duplicate cluster cannot bias a band.
    Buckets with few documents stay close to the outer limits. At most 31 rows are collected to the
    driver.
    """
    metrics = F.struct(*_RULE_INPUT_COLUMNS)
    relative_ratio = _relative_compression_ratio(metrics)
    length_bucket = _length_bucket(metrics["n_bytes"])
    eligible_df = metrics_df.filter(
        ~_fails_base_rules(metrics) & relative_ratio.between(*outer)
    )
    clusters = eligible_df.groupBy(length_bucket.alias("length_class"), "min_hash")
    ratio_cols = {"ratio": relative_ratio, "share": _full_to_bare_ratio(metrics)}
    # Round to limit the number of distinct values that the exact percentile holds in memory.
    rounded_df = clusters.agg(
        *(F.round(F.max(col), 3).alias(name) for name, col in ratio_cols.items())
    )
    quartiles = (F.percentile(name, [0.25, 0.5, 0.75]) for name in ratio_cols)
    bucket_stats = (
        rounded_df.groupBy("length_class").agg(F.count("*"), *quartiles).collect()
    )
    bands = {
        bucket: _fit_band(outer, count, *ratios)
        for bucket, count, ratios, _ in bucket_stats
    }
    floors = {
        bucket: _floor(outer_floor, count, *shares)
        for bucket, count, _, shares in bucket_stats
    }
    return CompressionBands(outer, bands, outer_floor, floors)


def apply_quality_rules(
    metrics_df: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add ``base_failed``, ``kept`` and the first rejection ``reason``, if any, from each row's metrics.

    The base rules, too_short and repeated_phrases, are checked first, followed by repetitive,
    incompressible, mixed_chunks and padded. Limits are inclusive. Null and empty texts are rejected
    as too_short, and duplicate rows get the same result.
    """
    metrics = F.struct(*_RULE_INPUT_COLUMNS)
    reason = _rejection_reason(metrics, bands)
    result_cols = {
        "base_failed": _fails_base_rules(metrics),
        "kept": reason.isNull(),
        "reason": reason,
    }
    return metrics_df.withColumns(result_cols)


def filter_by_quality(
    docs: DataFrame, bands: CompressionBands | None = None
) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, unchanged.

    If ``bands`` is omitted, they are fitted in an extra pass over the data.
    """
    bands = bands or fit_bands(compute_metrics(docs.select("text")))
    metrics_col = unique_column_name(docs, "measures")
    metrics_df = docs.withColumn(metrics_col, _metrics_column())
    return metrics_df.filter(
        _rejection_reason(F.col(metrics_col), bands).isNull()
    ).drop(metrics_col)


def _expected_compression_ratio(n_bytes: Column) -> Column:
    """Estimate the compression ratio of prose: 0.7 at 256 bytes, 0.54 at 1 kB and 0.41 at 64 kB."""
    return 0.39 + 4.9 / F.sqrt(F.greatest(n_bytes, F.lit(1)))


def _relative_compression_ratio(metrics: Column) -> Column:
    return metrics["compression_ratio"] / _expected_compression_ratio(
        metrics["n_bytes"]
    )


def _full_to_bare_ratio(metrics: Column) -> Column:
    """Return ``compression_ratio / bare_ratio``, or 1 if the text is too short for a reliable value."""
    ratio = F.try_divide(metrics["compression_ratio"], metrics["bare_ratio"])
    return F.coalesce(F.when(metrics["n_bytes"] >= MIN_PADDED_BYTES, ratio), F.lit(1.0))


def _length_bucket(n_bytes: Column) -> Column:
    return F.length(F.bin(n_bytes)) - 1


def _limit_for_length(
    n_bytes: Column, by_bucket: Mapping[int, object], default: object
) -> Column:
    limit_map = F.create_map(
        *(F.lit(part) for entry in by_bucket.items() for part in entry)
    )
    fitted = F.try_element_at(limit_map, _length_bucket(n_bytes))
    return F.coalesce(fitted, F.lit(default)) if by_bucket else F.lit(default)


def _fails_base_rules(metrics: Column) -> Column:
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _rejection_reason(metrics: Column, bands: CompressionBands) -> Column:
    relative_ratio = _relative_compression_ratio(metrics)
    limits = bands.limits(metrics["n_bytes"])
    chunk_ratios = metrics["chunk_ratios"]
    expected_ratio = _expected_compression_ratio(F.lit(CHUNK_BYTES))
    bad_chunks = F.filter(
        chunk_ratios, lambda ratio: ~(ratio / expected_ratio).between(*bands.outer)
    )
    return (
        F.when(metrics["n_words"] < MIN_WORDS, "too_short")
        .when(_fails_base_rules(metrics), "repeated_phrases")
        .when(relative_ratio < limits[0], "repetitive")
        .when(relative_ratio > limits[1], "incompressible")
        .when(
            F.size(bad_chunks) > MAX_BAD_CHUNK_SHARE * F.size(chunk_ratios),
            "mixed_chunks",
        )
        .when(_full_to_bare_ratio(metrics) < bands.floor(metrics["n_bytes"]), "padded")
    )


def _fit_band(
    outer: tuple[float, float], count: int, q1: float, median: float, q3: float
) -> tuple[float, float]:
    robust_std = (q3 - q1) / 1.349
    lower_margin = max(_REACH_BELOW * robust_std, _LEAST_BELOW * median)
    upper_margin = max(_REACH_ABOVE * robust_std, _LEAST_ABOVE * median)
    fitted = np.clip([median - lower_margin, median + upper_margin], *outer)
    return tuple(
        np.average(
            [fitted, outer], axis=0, weights=[count, _OUTER_BAND_WEIGHT]
        ).tolist()
    )


def _floor(
    outer_floor: float, count: int, q1: float, median: float, q3: float
) -> float:
    # Estimate the spread from the narrower half of the IQR, as many padded texts would widen the lower half.
    robust_std = 2 * min(median - q1, q3 - median) / 1.349
    margin = max(_REACH_BELOW * robust_std, _MIN_PADDING_MARGIN * median)
    fitted = np.clip(median - margin, outer_floor, 1)
    return float(np.average([fitted, outer_floor], weights=[count, _OUTER_BAND_WEIGHT]))


def _metrics_column() -> Column:
    make_compressor = partial(
        zstandard.ZstdCompressor, _COMPRESSION_LEVEL, write_content_size=False
    )
    return apply_text_udf(
        lambda: partial(_compute_metrics_batch, make_compressor()),
        _METRICS_SCHEMA,
        sanitize_text(),
    )


def _compute_metrics_batch(
    compressor: zstandard.ZstdCompressor, texts: pa.Array
) -> pa.Array:
    def compute_ratio(data: bytes) -> float | None:
        return len(compressor.compress(data)) / len(data) if data else None

    words = WordBatch(texts)
    encoded = values(texts.cast(pa.large_binary()))
    hashes, is_full_window = words.windows(REPEAT_WINDOW)
    word_lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    chunk_ratios = [list(map(compute_ratio, _split_chunks(data))) for data in encoded]
    return record(
        n_words=np.diff(words.bounds),
        word_chars=np.diff(np.r_[0, np.cumsum(word_lengths)][words.bounds]),
        n_symbols=np.array(
            [len(data) - len(data.translate(None, _SYMBOLS)) for data in encoded]
        ),
        n_dup_lines=np.array([_count_duplicate_lines(data) for data in encoded]),
        n_repeat_words=_count_repeated_words(words, hashes, is_full_window),
        n_bytes=np.array([len(data) for data in encoded]),
        compression_ratio=pa.array(map(compute_ratio, encoded), pa.float64()),
        bare_ratio=pa.array(
            (compute_ratio(_strip_punctuation(data)) for data in encoded), pa.float64()
        ),
        chunk_ratios=pa.array(chunk_ratios, pa.list_(pa.float64())),
        min_hash=words.least(hashes),
    )


def _strip_punctuation(data: bytes) -> bytes:
    return data.translate(None, _PUNCTUATION).replace(b"  ", b" ")


def _split_chunks(data: bytes) -> list[bytes]:
    last_start = len(data) - CHUNK_BYTES
    starts = [*range(0, last_start, CHUNK_BYTES), last_start] if last_start >= 0 else []
    return [data[start : start + CHUNK_BYTES] for start in starts]


def _count_duplicate_lines(data: bytes) -> int:
    lines = [line for line in data.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(
    words: WordBatch, hashes: np.ndarray, is_full_window: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(is_full_window)
    # Add the text index to each hash so that identical windows in different texts don't match.
    window_ids = (
        pa.array(hashes[starts] + words.owners[starts])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeated_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.bounds) - 1)
