"""Encode feature columns as the terms of an additive model.

A model has about a hundred terms, computed by array functions over a literal array of spline
parameters. One expression per term would generate a method too large for the JVM to compile.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.literals import typed_literal
from ringworthy.operators.bounded import collect_at_most

FEATURES_COLUMN = "features"

# Histogram bins per unit of the signed log scale; any 64-bit integer maps into [-44, 44].
_BINS_PER_UNIT = 50
_MAX_BINS = 2 * 44 * _BINS_PER_UNIT + 2


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine numeric or boolean columns into one array of doubles."""
    return F.array(*(F.col(name).cast("double") for name in columns)).cast(
        "array<double>"
    )


def signed_log(value: Column) -> Column:
    """Apply a sign-preserving log transform to reduce skew in long-tailed counts and amounts."""
    return F.signum(value) * F.log1p(F.abs(value))


def from_signed_log(value: float) -> float:
    """Invert ``signed_log``, rounding to two significant digits."""
    return float(f"{math.copysign(math.expm1(abs(value)), value):.2g}")


@dataclass(frozen=True)
class Histogram:
    """A histogram of a column's non-null values on the ``signed_log`` scale, plus a null flag."""

    points: np.ndarray
    counts: np.ndarray
    has_nulls: bool

    def quantiles(self, probabilities: Sequence[float]) -> np.ndarray:
        cum_counts = np.cumsum(self.counts)
        return self.points[
            np.searchsorted(cum_counts, np.multiply(probabilities, cum_counts[-1]))
        ]

    def deviation(self) -> float:
        mean = np.average(self.points, weights=self.counts)
        return float(
            np.sqrt(np.average((self.points - mean) ** 2, weights=self.counts))
        )


def compute_histograms(df: DataFrame, columns: Sequence[str]) -> dict[str, Histogram]:
    """Compute a histogram for each non-constant column.

    Counts in fixed bins, unlike quantile sketches, do not depend on how the rows are partitioned.
    """
    values = df.select(F.posexplode(to_double_array(columns)).alias("at", "value"))
    bin_expr = F.rint(signed_log(F.col("value")) * _BINS_PER_UNIT).cast("int")
    counts_df = values.groupBy("at", bin_expr).count()
    counts_by_column: dict[str, dict] = {name: {} for name in columns}
    for col_idx, bin_idx, count in collect_at_most(
        counts_df, len(columns) * _MAX_BINS, "histogram bins"
    ):
        counts_by_column[columns[col_idx]][bin_idx] = count
    histograms = {}
    for name, counts in counts_by_column.items():
        has_nulls = counts.pop(None, 0) > 0
        if len(counts) > 1:
            bin_indices, bin_counts = np.array(sorted(counts.items())).T
            histograms[name] = Histogram(
                bin_indices / _BINS_PER_UNIT, bin_counts, has_nulls
            )
    return histograms


@dataclass(frozen=True)
class LinearSpline:
    """A piecewise linear encoding on the ``signed_log`` scale that changes slope at ``knots``.

    Values are clamped to the training range, from the first knot to ``high``, so scores stay
    bounded. Nulls are imputed with the median, and a null indicator term is added if the training
    data contained nulls.
    """

    knots: list[float]
    high: float
    median: float
    scale: float
    has_nulls: bool

    @classmethod
    def through(
        cls, histogram: Histogram, knot_quantiles: Sequence[float]
    ) -> LinearSpline:
        high, median, *knots = histogram.quantiles(
            [1, 0.5, 0, *knot_quantiles]
        ).tolist()
        return cls(
            sorted(set(knots) - {high}),
            high,
            median,
            histogram.deviation(),
            histogram.has_nulls,
        )


_SPLINES_TYPE = (
    "array<struct<knots: array<double>, high: double, median: double, scale: double, "
    "has_nulls: boolean>>"
)


def _spline_terms(logged: Column, curve: Column) -> Column:
    value = F.least(F.coalesce(logged, curve.median), curve.high)
    hinge_terms = F.transform(
        curve.knots, lambda knot: (F.greatest(value, knot) - curve.median) / curve.scale
    )
    null_indicator = F.when(curve.has_nulls, F.array(logged.isNull().cast("double")))
    return F.concat(hinge_terms, null_indicator.otherwise(F.array()))


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns a model is trained on.

    Numeric features get spline knots at the quantiles ``bends_at``. The optional ``modifier`` is a
    numeric column that has an interaction with every other feature.
    """

    numbers: Sequence[str]
    categories: Sequence[str] = ()
    bends_at: Sequence[float] = (0.25, 0.5, 0.75)
    modifier: str | None = None


@dataclass(frozen=True)
class FeatureEncoding:
    """Fitted splines for the numeric features of a ``FeatureSpec``, skipping constant features."""

    curves: dict[str, LinearSpline]
    modifier: str | None

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec) -> FeatureEncoding:
        histograms = compute_histograms(df, spec.numbers)
        curves = {
            name: LinearSpline.through(histogram, spec.bends_at)
            for name, histogram in histograms.items()
        }
        return cls(curves, spec.modifier)

    def to_dict(self) -> dict:
        return asdict(self)

    @classmethod
    def from_dict(cls, metadata: dict) -> FeatureEncoding:
        curves = {
            name: LinearSpline(**curve) for name, curve in metadata["curves"].items()
        }
        return cls(curves, metadata["modifier"])

    @property
    def names(self) -> list[str]:
        """The names of the encoded features, in the same order as ``terms``."""
        return list(self.curves)

    def widths(self) -> list[int]:
        """Return the number of terms for each encoded feature."""
        return [len(curve.knots) + curve.has_nulls for curve in self.curves.values()]

    def terms(self) -> Column:
        """Return a nested array with one array of terms per feature."""
        curves = typed_literal(
            [asdict(curve) for curve in self.curves.values()], _SPLINES_TYPE
        )
        return F.zip_with(
            F.transform(to_double_array(self.curves), signed_log), curves, _spline_terms
        )

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the MLlib feature vector as ``FEATURES_COLUMN``."""
        terms = F.col(FEATURES_COLUMN)
        if self.modifier:
            modifier = F.col(self.modifier)
            terms = F.concat(
                terms,
                F.array(modifier),
                F.transform(terms, lambda term: term * modifier),
            )
        terms_df = df.withColumn(FEATURES_COLUMN, F.flatten(self.terms()))
        return terms_df.withColumn(FEATURES_COLUMN, array_to_vector(terms))
