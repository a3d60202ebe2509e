"""Evaluation metrics for segments, reasons and scores.

Rules are evaluated against the held-out label, which no rule may read, or against later behaviour.
Windows not partitioned by customer run over counts by label or decile, never over customer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.functions.exact import percent, ratio, total
from ringworthy.functions.literals import explode_values
from ringworthy.operators import targeting
from ringworthy.operators.features import LABEL, holdings
from ringworthy.operators.ranking import (
    first_rows,
    with_row_numbers,
    with_running_totals,
)
from ringworthy.operators.segments import SEGMENTS
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Targeting

# The behaviour profiles used as label values, and the subset that indicates churn risk.
PROFILES = ("attriting", "dormant", "growing", "stable")
AT_RISK_PROFILES = ("attriting", "dormant")

SIGNAL_FEATURES = (
    "tenure_months",
    "product_count",
    "deposit_balance",
    "days_since_last_txn",
    "txn_recent",
    "activity_ratio",
    "inflow_ratio",
    "net_flow_12m",
    "digital_share",
    "salary_credits_recent",
)


def is_at_risk() -> Column:
    return F.col(LABEL).isin(*AT_RISK_PROFILES)


def _widen_count(column: str) -> Column:
    """Cast a count to decimal so that multiplying two counts does not overflow."""
    return F.col(column).cast("decimal(18,0)")


def compute_population_profile(customers: DataFrame) -> DataFrame:
    """Compute the base rate of each label, treating unlabelled customers as a separate group."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    label_counts = customers.groupBy(LABEL).agg(F.count("*").alias("customers"))
    return label_counts.withColumn("pct", percent("customers", total_customers))


def reason_validation(
    targets: DataFrame, profiles: Sequence[str] = PROFILES
) -> DataFrame:
    """Return each reason's label distribution in percent, by customer count descending."""
    customer_count = F.count("*")
    label_pcts = [
        percent(F.count_if(F.col(LABEL) == profile), customer_count).alias(
            f"pct_{profile}"
        )
        for profile in profiles
    ]
    by_reason = targets.groupBy("reason").agg(
        customer_count.alias("customers"), *label_pcts
    )
    return by_reason.coalesce(1).orderBy(F.desc("customers"), "reason")


def _crosstab_by_label(
    customers: DataFrame, column: str, groups: Sequence[str]
) -> DataFrame:
    """Cross-tabulate the observed groups and labels, including zero counts and marginal totals."""
    cells = [
        F.struct(
            F.lit(group).alias(column),
            F.count_if(F.col(column) == group).alias("customers"),
        )
        for group in groups
    ]
    group_window = Window.partitionBy(column)
    return (
        customers.groupBy(LABEL)
        .agg(F.count("*").alias("in_label"), F.array(*cells).alias("cells"))
        .select(LABEL, "in_label", F.inline("cells"))
        .withColumn("in_group", F.sum("customers").over(group_window))
        .withColumn("in_all", F.sum("in_label").over(group_window))
        .where(F.col(LABEL).isNotNull() & (F.col("in_group") > 0))
    )


def _crosstab_reasons_by_label(segments: DataFrame, rules: Targeting) -> DataFrame:
    codes = [reason.code for reason in rules.reasons]
    return _crosstab_by_label(
        targeting.with_targeting_columns(segments, rules), "reason", codes
    )


def evaluate_segments(segments: DataFrame) -> DataFrame:
    """Compute precision and recall of each segment for each label, among labelled customers."""
    labelled = segments.where(F.col(LABEL).isNotNull())
    return _crosstab_by_label(labelled, "segment", SEGMENTS).select(
        "segment",
        LABEL,
        "customers",
        (F.col("customers") / F.col("in_group")).alias("share_of_segment"),
        (F.col("customers") / F.col("in_label")).alias("share_of_label"),
    )


def compute_reason_lift(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Compute lift: each label's rate within a reason divided by its rate among all customers."""
    lift = ratio(
        _widen_count("customers") * _widen_count("in_all"),
        _widen_count("in_group") * _widen_count("in_label"),
        3,
    )
    return _crosstab_reasons_by_label(segments, rules).select(
        "reason",
        LABEL,
        "customers",
        (F.col("customers") / F.col("in_group")).alias("reason_share"),
        (F.col("in_label") / F.col("in_all")).alias("base_rate"),
        lift.alias("lift"),
    )


def reason_lift_intervals(
    segments: DataFrame,
    rules: Targeting = DEFAULTS.targeting,
    seed: int = DEFAULTS.seed,
    num_resamples: int = 4000,
) -> DataFrame:
    """Compute the lift of each reason and label with a 95% bootstrap confidence interval.

    Lift depends only on the 2x2 contingency table of reason and label. Under resampling of all
    customers, those four counts are multinomial, so they are sampled directly and the customers
    are read once, regardless of the number of resamples.
    """

    @F.pandas_udf("array<double>")
    def bootstrap_interval(cells: pd.DataFrame) -> pd.Series:
        bounds = []
        for n_both, n_group, n_label, n_total, cell_seed in cells.itertuples(
            index=False
        ):
            counts = [
                n_both,
                n_group - n_both,
                n_label - n_both,
                n_total - n_group - n_label + n_both,
            ]
            rng = np.random.default_rng(int(cell_seed) % 2**64)
            samples = rng.multinomial(
                n_total, np.divide(counts, n_total), num_resamples
            )
            observed, group_only, label_only, _ = samples.astype(float).T
            expected = (observed + group_only) * (observed + label_only) / n_total
            lifts = observed[expected > 0] / expected[expected > 0]
            bounds.append(np.percentile(lifts, [2.5, 97.5]))
        return pd.Series(bounds, dtype=object)

    cell_seed = F.xxhash64(F.lit(str(seed)), "reason", LABEL).alias("stream")
    cell = F.struct("customers", "in_group", "in_label", "in_all", cell_seed)
    lift = (
        F.col("customers") / F.col("in_group") / (F.col("in_label") / F.col("in_all"))
    )
    return (
        _crosstab_reasons_by_label(segments, rules)
        .withColumn("bounds", bootstrap_interval(cell))
        .select(
            "reason",
            LABEL,
            "customers",
            lift.alias("lift"),
            F.get("bounds", 0).alias("lift_low"),
            F.get("bounds", 1).alias("lift_high"),
        )
    )


def compute_cumulative_gains(targets: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the cumulative share of all at-risk customers captured, by ranked list decile."""
    scores = targets.select("customer_id", "priority_score", "deposit_balance", LABEL)
    ranked = with_row_numbers(scores, targeting.calling_order(), "rank", size="listed")
    deciles = ranked.groupBy(
        F.expr("10 * (rank - 1) div listed + 1").alias("decile")
    ).agg(
        F.count("*").alias("customers"),
        F.min("priority_score").alias("min_score"),
        F.sum("deposit_balance").alias("deposits"),
        F.count_if(is_at_risk()).alias("at_risk"),
    )
    decile_window = Window.orderBy("decile")
    total_at_risk = customers.agg(F.count_if(is_at_risk())).scalar()
    called_share = (
        F.sum("customers").over(decile_window) / customers.agg(F.count("*")).scalar()
    )
    return deciles.withColumn(
        "captured_share",
        F.try_divide(F.sum("at_risk").over(decile_window), total_at_risk),
    ).withColumn("cumulative_lift", F.col("captured_share") / called_share)


def compare_to_balance_baseline(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting, max_calls: int = 500
) -> DataFrame:
    """Compare the top ``max_calls`` customers by priority score with the top by deposit balance."""
    is_targeted = F.col("priority_score").isNotNull()
    customers = materialize(
        targeting.with_targeting_columns(segments, rules).select(
            "customer_id", "deposit_balance", "priority_score", LABEL
        )
    )
    top_by_balance = first_rows(
        customers, targeting.calling_order("deposit_balance"), max_calls
    )
    top_by_score = first_rows(
        customers.where(is_targeted), targeting.calling_order(), max_calls
    )
    selected = (
        top_by_balance.withColumn("ranking", F.lit("balance"))
        .unionByName(top_by_score.withColumn("ranking", F.lit("priority")))
        .withColumn(
            "in_both", F.count("*").over(Window.partitionBy("customer_id")) == 2
        )
    )

    def summarize(ranking: str) -> Column:
        in_ranking = F.col("ranking") == ranking
        return F.struct(
            F.lit(ranking).alias("ranking"),
            F.count_if(in_ranking).alias("customers"),
            total("deposit_balance", in_ranking).alias("deposits"),
            F.count_if(in_ranking & is_at_risk()).alias("at_risk"),
            F.count_if(in_ranking & ~is_targeted).alias("without_reason"),
            F.count_if(in_ranking & F.col("in_both")).alias("in_both"),
        )

    summaries = selected.agg(
        F.array(summarize("balance"), summarize("priority")).alias("rankings")
    )
    return summaries.select(F.inline("rankings"))


def compute_feature_auc(
    features: DataFrame,
    columns: Sequence[str] = SIGNAL_FEATURES,
    profiles: Sequence[str] = PROFILES,
) -> DataFrame:
    """Compute the exact ROC AUC of each feature for each label.

    Uses rank sums (Mann-Whitney U) over each feature's distinct values to avoid comparing pairs.
    """
    value_counts = (
        features.where(F.col(LABEL).isNotNull())
        .select(LABEL, *(F.col(name).cast("double") for name in columns))
        .unpivot(LABEL, list(columns), "feature", "value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(
            F.count("*").alias("tied"),
            F.array(
                *(F.count_if(F.col(LABEL) == profile) for profile in profiles)
            ).alias("hits"),
        )
    )
    feature_spine = features.sparkSession.range(0, 1, numPartitions=1).select(
        explode_values(columns, "string").alias("feature")
    )
    ranked = with_running_totals(
        value_counts, ["value"], ["tied"], by=["feature"]
    ).withColumn("doubled_midrank", 2 * F.col("tied_so_far") - F.col("tied"))
    rank_sums = (
        ranked.unionByName(feature_spine, allowMissingColumns=True)
        .select("*", F.posexplode(F.lit(list(profiles))).alias("profile_no", LABEL))
        .withColumn("hits", F.get("hits", "profile_no"))
        .groupBy("feature", LABEL)
        .agg(
            total("hits").alias("positives"),
            total(F.col("tied") - F.col("hits")).alias("negatives"),
            F.sum(_widen_count("hits") * _widen_count("doubled_midrank")).alias(
                "doubled_rank_sum"
            ),
        )
    )
    doubled_u_stat = F.col("doubled_rank_sum") - _widen_count(
        "positives"
    ) * _widen_count("positives")
    auc = F.try_divide(
        doubled_u_stat.cast("double"), 2.0 * F.col("positives") * F.col("negatives")
    )
    return rank_sums.select(
        "feature", LABEL, "positives", "negatives", auc.alias("auc")
    )


def reason_backtest(
    earlier_segments: DataFrame,
    later_transactions: DataFrame,
    current_accounts: DataFrame,
    rules: Targeting = DEFAULTS.targeting,
) -> DataFrame:
    """Backtest an earlier list by reason; contactable but untargeted customers appear as 'NONE'."""
    cohort = targeting.contactable(earlier_segments, rules).select(
        "customer_id",
        F.coalesce(
            targeting.first_matching_reason(rules.by_urgency), F.lit("NONE")
        ).alias("reason"),
        F.col("deposit_balance").alias("deposits_then"),
    )
    active_customers = later_transactions.select(
        "customer_id", F.lit(True).alias("seen")
    ).distinct()
    current_deposits = F.zeroifnull("deposit_balance")
    return (
        cohort.join(active_customers, "customer_id", "left")
        .join(holdings(current_accounts), "customer_id", "left")
        .groupBy("reason")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("seen").isNull()).alias("went_silent"),
            F.count_if(2 * current_deposits < F.col("deposits_then")).alias("halved"),
            F.sum("deposits_then").alias("deposits_then"),
            F.sum(current_deposits).alias("deposits_now"),
        )
    )
