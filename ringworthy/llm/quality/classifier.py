"""Fit an ordinal regression model to rated documents and use it to grade a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.draws import uniform
from ringworthy.llm.common import ragged
from ringworthy.llm.common.batches import to_list_array, map_text_batches
from ringworthy.llm.common.words import RaggedArray
from ringworthy.llm.quality.features import DIMENSIONS, extract_hashed_features
from ringworthy.llm.quality.ordinal import fit_cumulative_link

MAX_RATINGS = 20_000
PENALTY = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Model parameters as plain numbers, so ``dataclasses.asdict`` output is JSON-serializable.

    ``grades`` are the sorted grades seen in training, and ``thresholds`` are the cutpoints between
    them. ``weights`` is aligned with ``features``; all other features have zero weight.
    """

    grades: Sequence[float]
    thresholds: Sequence[float]
    features: Sequence[int]
    weights: Sequence[float]


class _Scorer:
    def __init__(self, model: QualityModel) -> None:
        self._features = np.array(model.features, np.intp)
        self._weights = np.array(model.weights)

    @cached_property
    def _dense(self) -> np.ndarray:
        return np.bincount(self._features, self._weights, DIMENSIONS)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        features, offsets = extract_hashed_features(texts)
        return [ragged.segment_sums(self._dense[features], offsets)]


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = MAX_RATINGS,
    penalty: float = PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``ratings``, which has ``doc_id`` and a numeric ``grade`` (higher is better).

    A seeded sample of at most ``max_ratings`` bounds the data that is broadcast and collected; the
    corpus is scanned once and not shuffled. ``penalty`` is the L1 regularization strength: a
    feature is selected only if it explains more than that many ratings' worth of error.

    Ratings with a null ID, a null grade or no matching document are ignored. Duplicate ratings
    count once, but different grades for the same document all count. If several texts share an ID,
    the one with the lowest hash is used.
    """
    valid_ratings_df = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    sample_df = valid_ratings_df.orderBy(
        uniform(seed, "ratings", "doc_id", "grade")
    ).limit(max_ratings)
    texts_df = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    examples_df = map_text_batches(
        texts_df.join(F.broadcast(sample_df), "doc_id"),
        lambda batch: [to_list_array(*extract_hashed_features(batch))],
        "features array<int>",
    )
    table = (
        examples_df.groupBy("doc_id", "grade")
        .agg(F.min_by("features", "digest").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("grade", "ascending")])
    )
    if not len(table):
        return QualityModel([], [], [], [])
    grades, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
    feature_lists = table["features"].combine_chunks()
    train_features = RaggedArray(
        feature_lists.flatten().to_numpy(),
        ragged.lengths_to_offsets(feature_lists.value_lengths().to_numpy()),
    )
    features, weights, thresholds = fit_cumulative_link(train_features, ranks, penalty)
    return QualityModel(
        grades.tolist(), thresholds.tolist(), features.tolist(), weights.tolist()
    )


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``expected_grade``, ``tail_probability``, ``selected`` per row.

    The tail probability is P(grade >= ``min_grade``). A row is selected if it is at least
    ``min_probability``, so tied rows get the same result. Null text is graded as empty text, and
    neither is ever selected. A model trained on a single grade predicts it for every row; one
    trained on no ratings predicts nulls and selects nothing. IDs are passed through, duplicate
    rows are preserved, texts are never truncated, and empty input gives empty output.
    """

    def probability_above(threshold: float) -> Column:
        return 1 / (1 + F.exp(threshold - F.col("score")))

    expected_grade = tail_prob = F.lit(None).cast("double")
    if model.grades:
        tail_probs = [F.lit(1.0), *map(probability_above, model.thresholds)]
        grade_deltas = [
            model.grades[0],
            *(high - low for low, high in pairwise(model.grades)),
        ]
        expected_grade = sum(
            delta * prob for delta, prob in zip(grade_deltas, tail_probs)
        )
        qualifying_probs = (
            prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade
        )
        tail_prob = next(qualifying_probs, F.lit(0.0))
    texts_df = docs.select(
        "doc_id", "text", (F.octet_length("text") > 0).alias("has_text")
    )
    return map_text_batches(texts_df, _Scorer(model), "score double").select(
        "doc_id",
        "score",
        expected_grade.alias("expected_grade"),
        tail_prob.alias("tail_probability"),
        F.coalesce(
            F.col("has_text") & (tail_prob >= min_probability), F.lit(False)
        ).alias("selected"),
    )
