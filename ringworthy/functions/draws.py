"""Deterministic random sampling based only on a seed, a salt and the row key.

Unlike ``rand``, results are stable across row order, partitioning and task retries. A distribution
is a function that maps a uniform sample to a value.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

Distribution = Callable[[Column], Column]

_MANTISSA_BITS = 53


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a uniform sample from [0, 1). Different salts give independent samples."""
    bits = F.xxhash64(F.lit(f"{seed}/{salt}"), *keys, F.lit(salt))
    return F.shiftrightunsigned(bits, 64 - _MANTISSA_BITS) / float(2**_MANTISSA_BITS)


def uniform_int(low: Column | int, high: Column | int) -> Distribution:
    """Return a uniform distribution over the integers in [``low``, ``high``]."""
    return lambda sample: low + F.floor(sample * (high - low + 1))


def rounded_uniform_int(low: int, high: int) -> Distribution:
    """Return a rounded uniform distribution on [``low``, ``high``]; endpoints get half weight."""
    return lambda sample: low + F.rint(sample * (high - low)).cast("int")


def rounded_uniform_date(start_date: date, days: int) -> Distribution:
    """Return a distribution of ``start_date`` plus ``rounded_uniform_int(0, days)`` days."""
    return lambda sample: F.date_add(
        F.lit(start_date), rounded_uniform_int(0, days)(sample)
    )


def weighted_choice(weights: Mapping[str | None, float]) -> Distribution:
    """Return a categorical distribution with probabilities proportional to ``weights``."""
    total_weight = sum(weights.values())
    if total_weight <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    *cum_weights, (last_value, _) = zip(weights, accumulate(weights.values()))

    def choose(sample: Column) -> Column:
        choice = F.lit(last_value)
        for value, cum_weight in reversed(cum_weights):
            choice = F.when(sample < cum_weight / total_weight, F.lit(value)).otherwise(
                choice
            )
        return choice

    return choose
