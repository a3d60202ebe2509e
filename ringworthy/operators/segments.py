"""Assign each customer to one behavioural segment."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.reuse import built_once
from ringworthy.operators import ledger
from ringworthy.operators.features import with_derived_features
from ringworthy.settings import DEFAULTS, Settings, Thresholds

# Segment names, in rule evaluation order.
SEGMENTS = ("New", "Dormant", "Cooling", "Growing", "Stable")

_RULE_INPUT_MEASURES = ("txn_recent", "txn_prior", "inflow_recent", "inflow_prior")


@built_once
def segment(thresholds: Thresholds | str) -> Column:
    """Return the first segment whose rule matches; comparisons with null do not match.

    Recency is checked before trend, because an inactive customer has no actionable trend.
    For per-row thresholds, ``thresholds`` may name a struct column with the same fields.
    """
    limits = F.col(thresholds) if isinstance(thresholds, str) else thresholds
    activity_ratio = F.col("activity_ratio")
    is_activity_declining = activity_ratio < limits.cooling_activity_ratio
    has_trend = F.col("txn_prior") >= limits.min_prior_txns_for_trend
    is_activity_growing = activity_ratio >= limits.growing_activity_ratio
    is_inflow_growing = F.col("inflow_ratio") >= limits.growing_inflow_ratio
    return (
        F.when(F.col("tenure_months") < limits.new_customer_months, "New")
        .when(F.col("days_since_last_txn") >= limits.dormant_days, "Dormant")
        .when(is_activity_declining & has_trend, "Cooling")
        .when(is_activity_growing | is_inflow_growing, "Growing")
        .otherwise("Stable")
    )


def customer_segments(
    features: DataFrame, thresholds: Thresholds = DEFAULTS.thresholds
) -> DataFrame:
    """Add a ``segment`` column to the features."""
    return features.withColumn("segment", segment(thresholds))


@built_once
def segment_measures(
    settings: Settings, day: str = "txn_date", as_of: str | None = None
) -> Column:
    """Aggregate ledger facts into a struct of only the measures needed for segmentation.

    Use several in one aggregation to compare views of the same ledger in a single pass.
    Takes the same arguments as ``ledger.contributions``.
    """
    contributions = ledger.contributions(settings, day, as_of)
    rule_inputs = {name: contributions[name] for name in _RULE_INPUT_MEASURES}
    return F.struct(F.max(day).alias("last_txn_date"), *ledger.sum_columns(rule_inputs))


def with_segment_from(
    customers: DataFrame,
    measures: str,
    name: str,
    as_of: date | str,
    thresholds: Thresholds,
) -> DataFrame:
    """Add segment column ``name``, derived from the ``segment_measures`` struct in ``measures``."""
    features = with_derived_features(customers.select("*", f"{measures}.*"), as_of)
    return features.select(*customers.columns, segment(thresholds).alias(name))
