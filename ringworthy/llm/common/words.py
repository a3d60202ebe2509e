"""Tokenize and hash batches of text without allocating a Python object per token."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ringworthy.llm.common import ragged

SPACE = ord(" ")

_LANE_BYTES = 8
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases ASCII and maps separators to spaces."""
    return bytes(
        SPACE if chr(byte) in separators else byte for byte in range(256)
    ).lower()


_NOT_ALPHANUMERIC = "".join(chr(byte) for byte in range(128) if not chr(byte).isalnum())
_WHITESPACE_TABLE = _build_translation_table(string.whitespace)
_PUNCTUATION_TABLE = _build_translation_table(_NOT_ALPHANUMERIC)
_NON_LETTER_TABLE = _build_translation_table(_NOT_ALPHANUMERIC + string.digits)


class RaggedArray(NamedTuple):
    """One variable-length segment per text, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def encode_utf8(texts: pa.Array, translation_table: bytes | None = None) -> RaggedArray:
    """Encode texts as UTF-8, with a space before each and space padding after the last offset."""
    parts = texts.cast(pa.large_binary()).to_pylist()
    joined = b" ".join([b"", *parts, b" " * _LANE_BYTES]).translate(translation_table)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    return RaggedArray(
        np.frombuffer(joined, np.uint8), ragged.lengths_to_offsets(lengths + 1)
    )


def _normalize_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
    )


def _hash_tokens(text: RaggedArray) -> RaggedArray:
    """Hash each space-delimited token, reading eight bytes at a time."""
    in_token = text.values != SPACE
    boundaries = np.flatnonzero(in_token[1:] != in_token[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    lanes = np.ndarray(
        len(text.values) - _LANE_BYTES + 1, "<u8", text.values, strides=1
    )

    def hash_lanes(pos: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = (end - pos).astype(np.uint64)
        token_bytes = (
            lanes[pos] << (_LANE_BYTES - np.minimum(remaining, _LANE_BYTES)) * 8
        )
        return mix64(token_bytes + remaining * _GOLDEN_GAMMA)

    hashes = hash_lanes(starts, ends)
    long_idx = np.flatnonzero(ends - starts > _LANE_BYTES)
    extra_lanes = (ends[long_idx] - starts[long_idx] - 1) // _LANE_BYTES
    pos = np.repeat(starts[long_idx], extra_lanes) + _LANE_BYTES * ragged.concat_ranges(
        np.ones_like(long_idx), extra_lanes
    )
    tail_hashes = hash_lanes(pos, np.repeat(ends[long_idx], extra_lanes))
    hashes[long_idx] += ragged.segment_sums(
        tail_hashes, ragged.lengths_to_offsets(extra_lanes), np.uint64
    )
    return RaggedArray(hashes, np.searchsorted(starts, text.offsets))


def tokens(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace, lowercase ASCII letters and return a 64-bit hash per token."""
    return _hash_tokens(encode_utf8(texts, _WHITESPACE_TABLE))


def terms(texts: pa.Array) -> RaggedArray:
    """Return a 64-bit hash for each lowercased alphanumeric term, in any script.

    Chinese and Japanese are written without spaces, so each of their characters is a term.
    """
    spaced = pc.replace_substring_regex(
        _normalize_texts(texts), _UNSPACED_SCRIPT_PATTERN, r" \0 "
    )
    return _hash_tokens(encode_utf8(spaced, _PUNCTUATION_TABLE))


def encode_letters(texts: pa.Array) -> RaggedArray:
    """Encode lowercased texts with ``encode_utf8``, replacing non-letters with spaces."""
    return encode_utf8(_normalize_texts(texts), _NON_LETTER_TABLE)
