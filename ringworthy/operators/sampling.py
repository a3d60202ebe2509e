"""Deterministic random sampling for any keyed table.

``keys`` are the columns that identify a row. Random values depend only on the keys and the seed,
so none of these operators shuffles, and adding or removing rows does not affect the other rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions import draws
from ringworthy.functions.exact import from_cents
from ringworthy.functions.literals import explode_records, map_lookup
from ringworthy.settings import DEFAULTS


def random_attributes(
    rows: DataFrame,
    keys: Sequence[str],
    distributions: Mapping[str, draws.Distribution],
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Set each named column to an independent draw from its distribution."""
    return rows.withColumns(
        {
            name: dist(draws.uniform(seed, name, *keys))
            for name, dist in distributions.items()
        }
    )


def weighted_assignment(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    weights: Mapping[str, float],
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Set column ``name`` to a class sampled according to ``weights``."""
    return random_attributes(rows, keys, {name: draws.weighted_choice(weights)}, seed)


def class_range_values(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    class_col: Column,
    ranges: Mapping[str, tuple[float, float]],
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Set column ``name`` to a random amount in the row's class range, or null if it has none."""
    cent_ranges = {
        key: [round(100 * bound) for bound in bounds] for key, bounds in ranges.items()
    }
    bounds = F.col("_ends")
    amount_cents = draws.uniform_int(bounds[0], bounds[1])(
        draws.uniform(seed, name, *keys)
    )
    return (
        rows.withColumn("_ends", map_lookup(class_col, cent_ranges, "array<bigint>"))
        .withColumn(name, from_cents(amount_cents))
        .drop("_ends")
    )


def stratified_thinning(
    rows: DataFrame,
    keys: Sequence[str],
    chance: Column | float,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Sample each row with probability ``chance``. Raising it never drops a sampled row."""
    return rows.filter(draws.uniform(seed, "thinning", *keys) < chance)


def sampled_fanout(
    rows: DataFrame,
    keys: Sequence[str],
    name: str,
    probabilities: Mapping[str, float],
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Emit a copy of each row per class with that class's probability; ``name`` holds the class."""
    classes = explode_records(
        (
            {"_kind": key, "_chance": probability}
            for key, probability in probabilities.items()
        ),
        "_kind: string, _chance: double",
    )
    return (
        rows.select("*", classes)
        .filter(draws.uniform(seed, name, *keys, "_kind") < F.col("_chance"))
        .select(*rows.columns, F.col("_kind").alias(name))
    )


def date_spine(
    rows: DataFrame, as_of: date, days: int, name: str = "spine_date"
) -> DataFrame:
    """Repeat each row for each of the ``days`` days up to ``as_of``, with its ``day_offset``."""
    offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    return rows.withColumn("day_offset", offsets).withColumn(
        name, F.date_sub(F.lit(as_of), "day_offset")
    )
