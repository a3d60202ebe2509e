"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse binary features.

    P(grade <= k) = logistic(threshold[k] - score),  score = the sum of the features' weights

All grades share the same weights and the thresholds are increasing, so the grade probabilities are
always consistent. The likelihood is maximized under an L1 (lasso) penalty by coordinate descent
with Newton steps. The penalty keeps most word weights at exactly zero, so long texts do not
accumulate noise.
"""

from __future__ import annotations

import numpy as np

from ringworthy.llm.common import ragged
from ringworthy.llm.common.words import RaggedArray

_MAX_SWEEPS = 200
_MAX_STEP = 1.0
_TOLERANCE = 1e-3
_SWEEPS_PER_SEARCH = 5
_NEW_FEATURES = 32
_MIN_CURVATURE = 1e-9


def logistic(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class _FitState:
    """Optimizer state. A row of rank k has its latent quality between cutpoints k and k + 1."""

    def __init__(
        self, features: RaggedArray, ranks: np.ndarray, penalty: float
    ) -> None:
        flat_indices = np.sort(
            features.values.astype(np.int64) << 32
            | ragged.segment_ids(features.lengths)
        )
        self._offsets = ragged.run_offsets(flat_indices >> 32)
        self._rows = flat_indices.astype(np.int32)
        self._ranks, self._penalty = ranks, penalty
        self._scores = np.zeros(len(ranks))
        self.features = flat_indices[self._offsets[:-1]] >> 32
        self.weights = np.zeros(len(self.features))
        rank_cdf = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
        self.cuts = np.concatenate(
            [[-np.inf], np.log(rank_cdf / (1 - rank_cdf)), [np.inf]]
        )

    def _cumulative(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return P(grade < observed) and P(grade <= observed) for the given rows."""
        ranks = self._ranks[rows]
        scores = self._scores[rows]
        return logistic(self.cuts[ranks] - scores), logistic(
            self.cuts[ranks + 1] - scores
        )

    def promising(self) -> np.ndarray:
        """Return inactive features that would reduce the penalized loss, best first."""
        lower, upper = self._cumulative(slice(None))
        excess_gradient = (
            np.abs(ragged.segment_sums((1 - lower - upper)[self._rows], self._offsets))
            - self._penalty
        )
        candidates = np.flatnonzero(
            (excess_gradient > _TOLERANCE) & (self.weights == 0)
        )
        return candidates[
            np.argsort(
                -excess_gradient[candidates]
                / np.sqrt(np.diff(self._offsets)[candidates])
            )
        ]

    def step_weight(self, feature: int) -> float:
        rows = self._rows[self._offsets[feature] : self._offsets[feature + 1]]
        lower, upper = self._cumulative(rows)
        gradient = np.sum(1 - lower - upper)
        curvature = np.sum(lower * (1 - lower) + upper * (1 - upper)) + _MIN_CURVATURE
        unpenalized = self.weights[feature] - gradient / curvature
        soft_thresholded = np.sign(unpenalized) * max(
            abs(unpenalized) - self._penalty / curvature, 0
        )
        step = np.clip(soft_thresholded - self.weights[feature], -_MAX_STEP, _MAX_STEP)
        self.weights[feature] += step
        self._scores[rows] += step
        return abs(step)

    def step_cut(self, cut_index: int) -> float:
        """Take a Newton step on one cutpoint, moving at most halfway to either neighbor."""
        _, cdf_below = self._cumulative(self._ranks == cut_index - 1)
        cdf_above, _ = self._cumulative(self._ranks == cut_index)
        gaps = np.diff(self.cuts[cut_index - 1 : cut_index + 2])
        row_counts = np.array([len(cdf_below), len(cdf_above)])
        gap_terms = 1 / np.expm1(gaps)
        gradient = (
            np.sum(cdf_above)
            - np.sum(1 - cdf_below)
            + np.diff(row_counts * gap_terms)[0]
        )
        curvature = (
            cdf_below @ (1 - cdf_below)
            + cdf_above @ (1 - cdf_above)
            + row_counts @ (gap_terms * (1 + gap_terms))
        )
        max_decrease, max_increase = np.minimum(gaps / 2, _MAX_STEP)
        step = np.clip(
            -gradient / (curvature + _MIN_CURVATURE), -max_decrease, max_increase
        )
        self.cuts[cut_index] += step
        return abs(step)


def fit_cumulative_link(
    features: RaggedArray, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit the model and return the selected features, their weights and the rank thresholds.

    ``ranks`` must encode grades as consecutive integers from 0, and there must be at least one row.
    """
    state = _FitState(features, ranks, penalty)
    largest_step = np.inf
    for _ in range(_MAX_SWEEPS // _SWEEPS_PER_SEARCH):
        active = np.flatnonzero(state.weights)
        candidates = state.promising()
        if not len(candidates) and largest_step < _TOLERANCE:
            break
        working_set = [*active, *candidates[: _NEW_FEATURES + len(active) // 2]]
        for _ in range(_SWEEPS_PER_SEARCH):
            steps = [
                *map(state.step_weight, working_set),
                *map(state.step_cut, range(1, ranks.max() + 1)),
            ]
            largest_step = max(steps, default=0)
    active = np.flatnonzero(state.weights)
    return state.features[active], state.weights[active], state.cuts[1:-1]
