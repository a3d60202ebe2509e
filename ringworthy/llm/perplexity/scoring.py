"""Compute text probability and perplexity under a stored model, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringworthy.llm.common import ragged
from ringworthy.llm.common.batches import map_text_batches
from ringworthy.llm.perplexity.hash_arrays import HashTableReader
from ringworthy.llm.perplexity.tallies import extended, compute_ngram_keys
from ringworthy.llm.perplexity.training import (
    START_TOKEN_ID,
    NgramModel,
    Vocabulary,
    EncodedTokens,
    pad_with_start_tokens,
)

# Additive smoothing for the unigram baseline, applied to every word including the unknown token.
_PSEUDO_COUNT = 0.5


def _compute_context_weights(
    discounts: Sequence[float], total: np.ndarray, *successor_counts: np.ndarray
) -> list:
    """Return each context's normalization factor and backoff weight.

    An unseen context has a backoff weight of 1.
    """
    scale = 1 / np.maximum(total, 1)
    return [
        scale,
        np.where(total, sum(map(np.multiply, discounts, successor_counts)) * scale, 1),
    ]


def _compute_ngram_weights(
    model: NgramModel, level: int, count: np.ndarray, *context: np.ndarray
) -> list:
    """Return each n-gram's discounted count and, below the highest order, its context weights."""
    discounts = np.array([0, *model.discounts[level]])
    discounted = count - discounts.take(count, mode="clip")
    return (
        [discounted, *_compute_context_weights(model.discounts[level + 1], *context)]
        if context
        else [discounted]
    )


class _Scorer:
    def __init__(self, model: NgramModel) -> None:
        self._model = model
        self._vocabulary = Vocabulary(model.vocabulary)
        self._unigrams, *self._longer = (
            HashTableReader(table, partial(_compute_ngram_weights, model, level))
            for level, table in enumerate(model.grams)
        )

    def _probabilities(self, encoded: EncodedTokens) -> np.ndarray:
        """Compute token probabilities by interpolating each order, from a uniform base upward."""
        model, token_ids = self._model, np.append(
            encoded.numbers, START_TOKEN_ID
        ).astype(np.uint64)
        padded, positions = pad_with_start_tokens(
            encoded.distinct, -1, encoded.offsets, len(model.grams)
        )
        keys = compute_ngram_keys([token_ids])
        discounted, *context = self._unigrams[keys]
        scale, backoff = _compute_context_weights(model.discounts[0], *model.root)
        probs = (discounted * scale + backoff / (model.distinct_tokens + 1))[padded]
        keys, token_ids, *context = (
            column[padded] for column in (keys, token_ids, *context)
        )
        for table in self._longer:
            keys = extended(np.roll(keys, 1), token_ids)
            scale, backoff = (np.roll(column, 1) for column in context)
            discounted, *context = table[keys]
            probs = discounted * scale + backoff * probs
        return probs[positions]

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        encoded = self._vocabulary(texts)
        smoothed_total = self._model.tokens + _PSEUDO_COUNT * (
            self._model.distinct_tokens + 1
        )
        unigram_log_probs = np.log10((encoded.counts + _PSEUDO_COUNT) / smoothed_total)
        return [
            np.diff(encoded.offsets),
            ragged.segment_sums(
                (encoded.counts > 0)[encoded.distinct], encoded.offsets, np.int64
            ),
            ragged.segment_sums(unigram_log_probs[encoded.distinct], encoded.offsets),
            ragged.segment_sums(
                np.log10(self._probabilities(encoded)), encoded.offsets
            ),
        ]


def score_texts(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, two scores and ``perplexity`` for each row.

    ``score`` is the log10 probability of the text including its end token, and ``base_score`` is
    the same under a smoothed unigram baseline. All out-of-vocabulary words map to one unseen token.
    A null or empty text is scored as just the end token. IDs are passed through, duplicate rows
    are preserved, texts are never truncated, and empty input gives empty output.
    """
    schema = "n_tokens long, n_known long, base_score double, score double"
    scored_df = map_text_batches(
        docs.select("doc_id", "text"), _Scorer(model), schema, model.piece_bytes
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10, -F.col("score") / F.col("n_tokens"))
    )
