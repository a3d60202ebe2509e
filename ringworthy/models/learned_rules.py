"""Learn short, interpretable rules that predict a behaviour profile, using sequential covering.

Rules are built greedily, one condition at a time. Each step runs a single aggregation that counts
the currently covered customers per feature bin, which is enough to score every candidate condition.
Customers covered by a completed rule are removed before the next rule is learned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.models.encoding import from_signed_log, compute_histograms
from ringworthy.models.profiles import with_test_split
from ringworthy.operators.bounded import collect_at_most
from ringworthy.operators.features import LABEL, NUMERIC_FEATURES
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import run_concurrently
from ringworthy.settings import DEFAULTS, Reason, Settings

TARGET_PROFILES = ("attriting", "growing")

_THRESHOLD_QUANTILES = np.linspace(0.05, 0.95, 19)


@dataclass(frozen=True)
class RuleSearchConfig:
    """Limits on the number of rules, their length and their minimum support in the training set.

    A rule's score is its precision gain over the base rate, multiplied by its support raised to
    ``size_weight``. Lower weights favour smaller, more precise rules. Each step tests hundreds of
    conditions, so a condition must reach a z-score of ``min_z`` to guard against false positives.
    The first condition of the first rule is exempt from ``min_z``.
    """

    rules: int = 3
    conditions: int = 3
    min_share: float = 0.02
    min_customers: int = 20
    size_weight: float = 0.3
    min_z: float = 3.5


def compute_candidate_thresholds(train_df: DataFrame) -> dict[str, list[float]]:
    """Return each feature's quantiles, rounded to two significant digits, as split thresholds."""
    return {
        name: sorted(
            set(map(from_signed_log, histogram.quantiles(_THRESHOLD_QUANTILES)))
        )
        for name, histogram in compute_histograms(train_df, NUMERIC_FEATURES).items()
    }


def _with_bins(train_df: DataFrame, bounds: Mapping[str, Sequence[float]]) -> DataFrame:
    """Add a ``bins`` array holding each feature's bin index: the number of thresholds it meets."""
    bin_indices = [
        F.expr(
            " + ".join(
                f"int(double({name}) >= {threshold}D)" for threshold in thresholds
            )
        )
        for name, thresholds in bounds.items()
    ]
    return train_df.withColumn("bins", F.array(*bin_indices).cast("array<int>"))


def _score_refinements(
    covered_df: DataFrame, profile: str, bounds: Mapping[str, Sequence[float]]
) -> Iterator[tuple[str, int, float, float]]:
    """Yield ``(condition, support, precision, z-score)`` for each candidate next condition."""
    bin_counts_df = (
        covered_df.select(LABEL, F.posexplode("bins").alias("at", "bin"))
        .filter(F.isnotnull("bin"))
        .groupBy("at", "bin")
        .agg(F.count("*"), F.count_if(F.col(LABEL) == profile))
    )
    counts = np.zeros((len(bounds), len(_THRESHOLD_QUANTILES) + 1, 2), dtype=np.int64)
    for feature_idx, bin_idx, *bin_counts in collect_at_most(
        bin_counts_df, counts.size, "feature bins"
    ):
        counts[feature_idx, bin_idx] = bin_counts
    for (name, thresholds), cumulative in zip(bounds.items(), counts.cumsum(axis=1)):
        total, total_positives = cumulative[-1]
        for threshold, below in zip(thresholds, cumulative):
            literal = np.format_float_positional(threshold, trim="-")
            for comparison, (support, positives) in (
                ("<", below),
                (">=", cumulative[-1] - below),
            ):
                if 0 < support < total and 0 < total_positives < total:
                    base_rate = total_positives / total
                    std_error = math.sqrt(
                        base_rate * (1 - base_rate) * (1 / support - 1 / total)
                    )
                    precision = positives / support
                    condition = f"{name} {comparison} {literal}"
                    yield condition, support, precision, (
                        precision - base_rate
                    ) / std_error


def _learn_profile_rules(
    profile: str,
    binned: DataFrame,
    bounds: Mapping[str, Sequence[float]],
    search: RuleSearchConfig,
) -> list[str]:
    total, total_positives = binned.agg(
        F.count("*"), F.count_if(F.col(LABEL) == profile)
    ).first()
    min_support = max(search.min_customers, math.ceil(search.min_share * total))
    rules: list[str] = []
    while len(rules) < search.rules:
        conditions, best_score, covered_df = [], 0.0, binned
        while len(conditions) < search.conditions:
            min_z = search.min_z if rules or conditions else 0
            candidates = [
                (
                    support**search.size_weight * (precision - total_positives / total),
                    condition,
                )
                for condition, support, precision, z in _score_refinements(
                    covered_df, profile, bounds
                )
                if support >= min_support and z >= min_z
            ]
            if not candidates or max(candidates)[0] <= best_score:
                break
            best_score, condition = max(candidates)
            conditions.append(condition)
            covered_df = covered_df.filter(condition)
        if not conditions:
            break
        rules.append(" AND ".join(conditions))
        binned = binned.filter(f"({rules[-1]}) IS NOT TRUE")
    return rules


def learn_rules(
    train_df: DataFrame,
    profiles: Sequence[str] = TARGET_PROFILES,
    search: RuleSearchConfig = RuleSearchConfig(),
) -> dict[str, list[str]]:
    """Learn rules for each profile, as Spark SQL predicates usable as ``Reason`` conditions."""
    bounds = compute_candidate_thresholds(train_df)
    binned = materialize(_with_bins(train_df.select(LABEL, *bounds), bounds))
    tasks = (
        partial(_learn_profile_rules, profile, binned, bounds, search)
        for profile in profiles
    )
    return dict(zip(profiles, run_concurrently(train_df.sparkSession, *tasks)))


def evaluate_rules(
    split_df: DataFrame,
    learned_rules: Mapping[str, Sequence[str]],
    manual_reasons: Sequence[Reason],
) -> DataFrame:
    """Evaluate each learned rule on the test set against a baseline.

    The baseline is the manually defined reason with the highest training precision for the profile.
    """
    is_test = F.col("is_test")
    rule_structs = []
    for profile, conditions in learned_rules.items():
        rules = [(i + 1, None, condition) for i, condition in enumerate(conditions)]
        rules += [(None, reason.code, reason.condition) for reason in manual_reasons]
        rule_structs += [
            F.struct(
                F.lit(profile).alias("profile"),
                F.lit(rule_no).cast("long").alias("rule_no"),
                F.lit(code or condition).alias("rule"),
                F.expr(condition).alias("matches"),
            )
            for rule_no, code, condition in rules
        ]
    matches = F.col("matches")
    is_positive = F.col(LABEL) == F.col("profile")

    def rate(event: Column, subset: Column) -> Column:
        return F.try_divide(F.count_if(event & subset), F.count_if(subset))

    baseline = F.when(
        F.isnull("rule_no"), F.struct("train_precision", "rule", "test_precision")
    )
    return (
        split_df.select(LABEL, is_test, F.inline(F.array(*rule_structs)))
        .groupBy("profile", "rule_no", "rule")
        .agg(
            F.count_if(matches & ~is_test).alias("train_customers"),
            rate(is_positive, matches & ~is_test).alias("train_precision"),
            F.count_if(matches & is_test).alias("test_customers"),
            rate(is_positive, matches & is_test).alias("test_precision"),
            rate(matches, is_positive & is_test).alias("test_recall"),
            F.try_divide(
                rate(is_positive, matches & is_test), rate(is_positive, is_test)
            ).alias("test_lift"),
        )
        .withColumn("rival", F.max(baseline).over(Window.partitionBy("profile")))
        .filter(F.isnotnull("rule_no"))
        .withColumn("best_reason", F.col("rival.rule"))
        .withColumn("best_reason_precision", F.col("rival.test_precision"))
        .drop("rival")
        .orderBy("profile", "rule_no")
    )


def learned_reason_rules(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Learn rules for attriting and growing customers and compare them with configured reasons."""
    labelled_df = Bank(spark, data_dir, settings).contactable.filter(F.isnotnull(LABEL))
    split_df = with_test_split(labelled_df, settings.seed)
    learned_rules = learn_rules(split_df.filter(~F.col("is_test")))
    return evaluate_rules(split_df, learned_rules, settings.targeting.reasons)
