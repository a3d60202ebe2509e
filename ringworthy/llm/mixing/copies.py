"""Convert a membership pattern's word allocation into whole document copies.

Documents of the same size are interchangeable, so only the copy count per size is computed. Sizes
are processed in descending order. Each gets its share of the remaining target words, using seeded
stochastic rounding, and shorter documents absorb the rounding error. This preserves the length
distribution and prevents one very long document from pushing a source off its target.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from heapq import nlargest
from typing import NamedTuple

# Relative error allowed in a pattern's word count before falling back to uneven repetition.
TOLERANCE = 0.01


class Stratum(NamedTuple):
    """A group of ``count`` documents of equal ``size``, with a 0-1 random ``draw`` for rounding."""

    size: int
    count: int
    draw: float


def _distance_to_range(value: int, low: int, high: int) -> int:
    return max(low - value, value - high, 0)


def _compute_total_copies(
    strata: Sequence[Stratum], target_words: int, max_epochs: int
) -> Iterator[int]:
    available_words, remaining_target = (
        sum(size * count for size, count, _ in strata),
        target_words,
    )
    floor_epochs = target_words // max(available_words, 1)
    ceil_epochs = -(-target_words // max(available_words, 1))

    def compute_errors(target: int) -> tuple[int, int]:
        """Return the remaining documents' minimum error vs. ``target``: (any, even) repetition."""
        return _distance_to_range(
            target, 0, max_epochs * available_words
        ), _distance_to_range(
            target, floor_epochs * available_words, ceil_epochs * available_words
        )

    for size, count, draw in strata:
        can_repeat_evenly = (
            compute_errors(remaining_target)[1] <= TOLERANCE * target_words
        )
        low, high = (
            (floor_epochs, ceil_epochs) if can_repeat_evenly else (0, max_epochs)
        )
        expected_copies = (
            count * min(max(remaining_target / available_words, low), high)
            if size
            else 0
        )
        available_words -= size * count
        candidates = sorted(
            {math.floor(expected_copies), math.ceil(expected_copies)},
            reverse=draw < expected_copies % 1,
        )
        copies = min(
            candidates,
            key=lambda candidate: compute_errors(remaining_target - candidate * size),
        )
        remaining_target -= copies * size
        yield copies


def _apportion_copies(copies: int, size: int, demands: Sequence[int]) -> list[int]:
    """Split copies in proportion to word demand, giving leftovers first to sources with room."""
    shares = [divmod(copies * demand, max(sum(demands), 1)) for demand in demands]
    allocation = [base_copies for base_copies, _ in shares]
    priorities = (
        (min(demands[source] - base_copies * size, size), remainder, source)
        for source, (base_copies, remainder) in enumerate(shares)
        if remainder
    )
    for *_, source in nlargest(copies - sum(allocation), priorities):
        allocation[source] += 1
    return allocation


def allocate_copies(
    strata: Sequence[Stratum], word_targets: Sequence[int], max_epochs: int
) -> Iterator[list[int]]:
    """Yield per-source copy counts for each of ``strata``, which must be sorted longest first.

    ``word_targets`` holds the word count allocated to each source. No document is repeated until
    all have been used, unless one is longer than all shorter documents combined and repeating them
    is the only way to compensate for it.
    """
    remaining_targets = list(word_targets)
    for stratum, copies in zip(
        strata, _compute_total_copies(strata, sum(word_targets), max_epochs)
    ):
        demands = [max(words, 0) for words in remaining_targets]
        allocation = _apportion_copies(
            copies, stratum.size, demands if any(demands) else word_targets
        )
        remaining_targets = [
            words - count * stratum.size
            for words, count in zip(remaining_targets, allocation)
        ]
        yield allocation
