"""Encode texts with a ``tokenizers`` file, caching the token ids of each distinct word per task.

A BPE tokenizer first splits a text into pre-tokens and never merges across them. A text can
therefore be split at guaranteed pre-token boundaries into *segments* that, encoded independently,
produce the same ids as the whole text. These boundaries occur before whitespace that follows
non-whitespace, and before a punctuation mark that follows a letter or digit.
"""

import os
import re
import string
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallyhouse.llm.batches import get_bytes_and_offsets, values

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

_MAX_CACHED_SEGMENTS = 500_000
_MAX_CACHED_CHARS = 32

_WHITESPACE = string.whitespace.encode()
_PUNCTUATION = b"!#$%&*,.:;?"
_ALPHANUMERICS = (string.ascii_letters + string.digits).encode()
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"

_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")

_VALIDATION_TEXT = "It's  2 o'clock, Zoë!\n\nNo:\t12345 naïve\xa0 words... (x.y) 世界 "


def read_tokenizer(path: str | None = None) -> str:
    """Return the contents of a tokenizer file, by default ``$TOKENIZER_DIR/DEFAULT_TOKENIZER_FILE``.

    Only the calling process reads the file. Raises ``ValueError`` if the tokenizer merges across
    segment boundaries.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    tokenizer_json = file.read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    if encoder.encode(pa.array([_VALIDATION_TEXT]))[0].as_py() != encoder.encode_whole(
        _VALIDATION_TEXT
    ):
        raise ValueError(
            f"{file} does not end its pre-tokens at white space and punctuation"
        )
    return tokenizer_json


class Encoder:
    """Encodes texts as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._model = self._tokenizer.model
        self._cache: dict[str, bytes] = {}
        self._spelling = {ord(letter): self._pre_token(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._pre_token(" a").removesuffix("a")

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, without adding special tokens."""
        segments, bounds = split_segments(texts)
        ids, offsets = get_bytes_and_offsets(self.encode_segments(segments))
        return _array_from_offsets(pa.large_binary(), ids, offsets[bounds])

    def encode_segments(self, segments: pa.Array) -> pa.Array:
        if len(self._cache) > _MAX_CACHED_SEGMENTS:
            self._cache.clear()
        dict_array = segments.dictionary_encode()
        get_cached = self._cache.get
        ids = [
            get_cached(segment) or self._learn(segment)
            for segment in values(dict_array.dictionary)
        ]
        return pa.array(ids, pa.large_binary()).take(dict_array.indices)

    def encode_whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _learn(self, segment: str) -> bytes:
        # Fast path: a plain word is a single pre-token, so skip the expensive pre-tokenization step.
        if _PLAIN_WORD_PATTERN.fullmatch(segment):
            tokens = self._model.tokenize(segment.translate(self._spelling))
            ids = _pack_ids([token.id for token in tokens])
        else:
            ids = self.encode_whole(segment)
        if len(segment) <= _MAX_CACHED_CHARS:
            self._cache[segment] = ids
        return ids

    def _pre_token(self, word: str) -> str:
        """Normalize and pre-tokenize a word into the form that the tokenizer's model receives."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        word = normalizer.normalize_str(word) if normalizer else word
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(word))
            if pre_tokenizer
            else word
        )


def split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of segments and return it with per-text offsets.

    The offsets hold the index of each text's first segment, followed by the total segment count.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_space = _byte_mask(_WHITESPACE, data)
    maybe_space = is_space.copy()
    maybe_space[1:] |= (data[1:] >= 0x80) & _byte_mask(_UNICODE_SPACE_BYTES, data[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~maybe_space[:-1]
    before_punctuation = np.flatnonzero(_byte_mask(_PUNCTUATION, data[1:]))
    is_boundary[
        before_punctuation[_byte_mask(_ALPHANUMERICS, data[before_punctuation])] + 1
    ] = True
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    return _array_from_offsets(
        pa.large_string(), data, segment_offsets
    ), np.searchsorted(segment_offsets, text_offsets)


def _byte_mask(byte_set: bytes, data: np.ndarray) -> np.ndarray:
    table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(table), bool)


def _array_from_offsets(
    data_type: pa.DataType, data: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, *map(pa.py_buffer, (offsets, data))]
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
