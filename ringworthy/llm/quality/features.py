"""Extract hashed binary features from text: word presence and binned text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ringworthy.llm.common import ragged, words

BITS = 22
DIMENSIONS = 1 << BITS

_SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,'\"-")))
_BYTE_CLASS_MASKS = [
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (string.ascii_uppercase, string.digits, _SYMBOLS, ".", "\n")
]
# Thermometer encoding: a ratio produces one feature for each threshold it meets or exceeds.
_BIN_THRESHOLDS = 2.0 ** (-np.arange(1, 17) / 2)


def _compute_text_ratios(
    texts: pa.Array, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute ratio statistics for each text.

    The columns are the fraction of bytes in each class, words per byte, type-token ratio,
    repetition rate of the most frequent word, and inverse word count.
    """
    text_bytes = words.encode_utf8(texts)
    class_counts = [
        ragged.segment_sums(mask.take(text_bytes.values), text_bytes.offsets, np.int32)
        for mask in _BYTE_CLASS_MASKS
    ]
    num_words = np.maximum(ragged.segment_sums(counts, offsets), 1)
    num_distinct = np.diff(offsets)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, ragged.segment_ids(num_distinct), counts - 1)
    per_byte = [count / text_bytes.lengths for count in (*class_counts, num_words)]
    return np.column_stack(
        [*per_byte, num_distinct / num_words, max_repeats / num_words, 1 / num_words]
    )


def extract_hashed_features(texts: pa.Array) -> words.RaggedArray:
    """Return each text's sorted, distinct feature indices, all below ``DIMENSIONS``.

    Word features are binary and not length-normalized, since a single slur lowers the quality of
    even a long text.
    """
    terms = words.terms(texts)
    term_buckets = (terms.values >> 64 - BITS).astype(np.int64)
    row_starts = np.arange(len(texts) + 1) << BITS
    flat_indices, counts = ragged.distinct(
        np.repeat(row_starts[:-1], terms.lengths) | term_buckets
    )

    ratios = _compute_text_ratios(
        texts, counts, np.searchsorted(flat_indices, row_starts)
    )
    rows, bins = np.nonzero(
        (ratios[:, :, None] >= _BIN_THRESHOLDS).reshape(len(texts), -1)
    )
    ratio_buckets = (words.mix64(bins.astype(np.uint64)) >> 64 - BITS).astype(np.int64)

    flat_indices, _ = ragged.distinct(
        np.concatenate([flat_indices, row_starts[rows] | ratio_buckets])
    )
    return words.RaggedArray(
        (flat_indices % DIMENSIONS).astype(np.int32),
        np.searchsorted(flat_indices, row_starts),
    )
