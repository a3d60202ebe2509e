"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.draws import uniform
from ringworthy.functions.literals import map_lookup
from ringworthy.llm.common import ragged, words
from ringworthy.llm.common.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_text_batches,
    chunk_batches,
    sanitize_text,
)
from ringworthy.llm.language.markup import parse_language_code

# The ISO 639 code for an undetermined language, modelled as a uniform trigram distribution.
UNKNOWN = "und"
ROWS_PER_LANGUAGE = 10_000

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# The prime nearest 2 ** 32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(2654435761)
# The fraction of any text assumed to be names, code or quotations from other languages.
_FOREIGN_SHARE = 0.05
# Each byte appears in three trigrams but should only be counted once.
_OVERLAP = 3
_GAIN_DTYPE = np.dtype([("bucket", np.uint16), ("gain", np.float32)])


@dataclass(frozen=True)
class LanguageProfiles:
    """Trigram log-likelihood ratios (``gains``) against ``UNKNOWN`` for each of the ``languages``.

    Each language's gains are a sparse array of ``bucket`` and ``gain`` that omits unseen trigrams.
    """

    languages: tuple[str, ...]
    gains: np.ndarray


def _hash_trigrams(texts: pa.Array) -> words.RaggedArray:
    """Return the hash bucket of each byte trigram whose middle byte is part of a letter."""
    raw_bytes, offsets = words.encode_letters(texts)
    byte_values = raw_bytes.astype(np.uint32)
    is_letter = raw_bytes[1:-1] != words.SPACE
    trigrams = (byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:])[
        is_letter
    ]
    buckets = (trigrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS).astype(np.intp)
    return words.RaggedArray(
        buckets,
        ragged.lengths_to_offsets(ragged.segment_sums(is_letter, offsets, np.int64)),
    )


def _count_trigrams(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches):
        trigrams = _hash_trigrams(chunk["text"])
        language_offsets = chunk["language"].to_numpy() * _BUCKETS
        cells, counts = ragged.distinct(
            np.repeat(language_offsets, trigrams.lengths) + trigrams.values
        )
        yield pa.record_batch({"cell": cells, "count": counts})


def _compute_sparse_gains(buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    gains = np.empty(len(buckets), _GAIN_DTYPE)
    frequencies = counts / counts.sum()
    gains["bucket"] = buckets
    gains["gain"] = np.log(
        (1 - _FOREIGN_SHARE) * frequencies * _BUCKETS + _FOREIGN_SHARE
    )
    return gains


def _to_dense_gains(gains: np.ndarray) -> np.ndarray:
    dense_gains = np.full(_BUCKETS, np.log(_FOREIGN_SHARE), np.float32)
    dense_gains[gains["bucket"]] = gains["gain"]
    return dense_gains


def fit_profiles(
    labelled_df: DataFrame,
    languages: Sequence[str] | None = None,
    rows_per_language: int = ROWS_PER_LANGUAGE,
    seed: int = 0,
) -> LanguageProfiles:
    """Fit each profile on about ``rows_per_language`` rows of ``doc_id``, ``text`` and ``lang``.

    If ``languages`` is None, every two- or three-letter code in the labels is fitted, except
    ``UNKNOWN``. Only the trigrams observed in a language are collected and broadcast. Rows with no
    text or no matching label are skipped.
    """
    code = parse_language_code("lang")
    docs_df = labelled_df.select("doc_id", "text", code.alias("code"))
    is_selected = (
        F.col("code") != UNKNOWN
        if languages is None
        else F.col("code").isin(*languages)
    )
    row_counts = dict(
        sorted(docs_df.filter(is_selected).groupBy("code").count().collect())
    )
    sample_fractions = {
        lang: rows_per_language / count for lang, count in row_counts.items()
    }
    language_to_id = {lang: index for index, lang in enumerate(row_counts)}
    sample_df = docs_df.filter(
        uniform(seed, "language", "doc_id", "text")
        < map_lookup(F.col("code"), sample_fractions, "double")
    ).select(
        map_lookup(F.col("code"), language_to_id, "long").alias("language"),
        sanitize_text(),
    )

    partial_counts_df = map_batches(sample_df, _count_trigrams, "cell long, count long")
    totals = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
        .sort_by("cell")
    )
    language_ids, buckets = np.divmod(totals["cell"].to_numpy(), _BUCKETS)
    counts = totals["count"].to_numpy()
    offsets = ragged.run_offsets(language_ids)
    codes = list(row_counts)
    gains = np.empty(len(offsets) - 1, object)
    for index, (start, end) in enumerate(pairwise(offsets)):
        gains[index] = _compute_sparse_gains(buckets[start:end], counts[start:end])
    return LanguageProfiles(
        tuple(codes[language_id] for language_id in language_ids[offsets[:-1]]), gains
    )


def compute_log_likelihoods(df: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Replace ``text`` with ``has_letters`` and ``log_likelihoods`` (``UNKNOWN`` last, always 0)."""
    broadcast_gains = df.sparkSession.sparkContext.broadcast(profiles.gains)

    def score_texts(texts: pa.Array) -> list:
        trigrams = _hash_trigrams(texts)
        gain_tables = map(_to_dense_gains, broadcast_gains.value)
        language_scores = [
            ragged.segment_sums(gains[trigrams.values], trigrams.offsets)
            for gains in gain_tables
        ]
        log_likelihoods = (
            np.column_stack([*language_scores, np.zeros(len(texts))]) / _OVERLAP
        )
        offsets = np.arange(len(texts) + 1) * log_likelihoods.shape[1]
        return [trigrams.lengths > 0, to_list_array(log_likelihoods.ravel(), offsets)]

    return map_text_batches(
        df, score_texts, "has_letters boolean, log_likelihoods array<double>"
    )
