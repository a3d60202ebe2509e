"""Filtering on derived columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def where_derived(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter like ``rows.where(condition)``, but prevent predicate pushdown.

    Catalyst pushes a filter below projections by inlining their expressions. For a predicate on
    segments or reasons, this recomputes every ratio several times in a generated method that can
    grow too large for the JVM to compile. Exploding an array of at most one element is never
    pushed down.
    """
    return rows.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(1))))
    ).drop("_kept")
