"""How segments and the list would change under other settings.

Each alternative is tried on the customer's own row and summed before any shuffle, so the ledger is
read once however many alternatives there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, replace
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.functions.exact import total
from ringworthy.functions.literals import explode_records
from ringworthy.operators import ledger, targeting
from ringworthy.operators.features import LABEL
from ringworthy.operators.keys import with_each
from ringworthy.operators.ranking import with_row_numbers
from ringworthy.operators.segments import segment, segment_measures, with_segment_from
from ringworthy.settings import DEFAULTS, Settings, Targeting, Thresholds


def resolve_scenarios(scenarios: DataFrame, defaults: Thresholds) -> DataFrame:
    """Build a ``limits`` struct per ``scenario_id``, using defaults for null or NaN thresholds."""
    limits = (
        F.coalesce(
            F.nanvl(F.col(name).cast("double"), F.lit(None)), F.lit(default)
        ).alias(name)
        for name, default in asdict(defaults).items()
    )
    return scenarios.select("scenario_id", F.struct(*limits).alias("limits"))


def threshold_what_if(
    segments: DataFrame, scenarios: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Aggregate size, customers moved in, targets and deposits at stake by scenario and segment."""
    is_listed = F.col("listed")
    return (
        segments.withColumnRenamed("segment", "default_segment")
        .transform(with_each, scenarios, "customer_id")
        .withColumn("segment", segment("limits"))
        .withColumn("listed", targeting.listed_reason(rules).isNotNull())
        .groupBy("scenario_id", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("segment") != F.col("default_segment")).alias("moved_in"),
            F.count_if(is_listed).alias("targeted"),
            total("deposit_balance", is_listed).alias("deposits_at_stake"),
        )
    )


def score_weight_what_if(
    targets: DataFrame,
    rules: Targeting = DEFAULTS.targeting,
    weights_pct: Sequence[int] = (20, 40, 60, 80),
    caps: Sequence[int] = (25_000, 75_000, 250_000),
) -> DataFrame:
    """Summarize the top decile by reason for each weight and cap, including the current pair."""
    weight = F.col("value_weight_pct")
    cap = F.col("value_cap")
    param_grid = sorted(
        {*product(weights_pct, caps), (rules.value_weight_pct, rules.value_cap)}
    )
    grid_cols = explode_records(
        ({"value_weight_pct": w, "value_cap": c} for w, c in param_grid),
        "value_weight_pct: bigint, value_cap: bigint",
    )
    score = targeting.priority_score(targeting.urgency_of_reason(rules), weight, cap)
    ranked = with_row_numbers(
        targets.select(
            "customer_id", "reason", "deposit_balance", grid_cols
        ).withColumn("score", score),
        targeting.calling_order("score"),
        "rank",
        by=["value_weight_pct", "value_cap"],
        size="listed",
    )
    is_default = (weight == rules.value_weight_pct) & (cap == rules.value_cap)
    return (
        ranked.filter(10 * (F.col("rank") - 1) < F.col("listed"))
        .withColumn(
            "in_default", F.bool_or(is_default).over(Window.partitionBy("customer_id"))
        )
        .groupBy(weight, cap, "reason")
        .agg(
            F.count("*").alias("customers"),
            F.sum("deposit_balance").alias("deposits"),
            F.count_if("in_default").alias("also_in_default"),
        )
    )


def window_length_what_if(
    customers: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
    window_lengths: Sequence[int] = (30, 60, 90, 120, 180),
) -> DataFrame:
    """Compare segments under each window length with those under the current length."""
    as_of = settings.as_of
    measure_exprs = [
        segment_measures(replace(settings, window_days=days)).alias(f"over_{days}")
        for days in sorted({*window_lengths, settings.window_days})
    ]
    window_structs = [
        F.struct(
            F.lit(days).cast("long").alias("window_days"),
            F.col(f"over_{days}").alias("view"),
        )
        for days in window_lengths
    ]
    measures = (
        ledger.build_facts(transactions).groupBy("customer_id").agg(*measure_exprs)
    )
    baseline_col = f"over_{settings.window_days}"
    return (
        customers.join(measures, "customer_id", "left")
        .transform(
            with_segment_from,
            baseline_col,
            "default_segment",
            as_of,
            settings.thresholds,
        )
        .select(
            "joined_date", LABEL, "default_segment", F.inline(F.array(*window_structs))
        )
        .transform(with_segment_from, "view", "segment", as_of, settings.thresholds)
        .groupBy("window_days", "segment")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("segment") != F.col("default_segment")).alias("moved_in"),
            F.count_if(F.col(LABEL) == "attriting").alias("attriting"),
        )
    )


def cooling_grid(
    segments: DataFrame,
    ratios_pct: Sequence[int] = range(30, 101, 5),
    min_prior_txns: Sequence[int] = range(1, 16),
) -> DataFrame:
    """Grid-search the Cooling thresholds, scoring each pair by F1 against the attrition label.

    Customers are pre-aggregated by ``activity_ratio`` and ``txn_prior``, clipped to the grid, so
    only the grouped counts are evaluated against every pair.
    """
    is_eligible = ~F.col("segment").isin("New", "Dormant")
    below_max_ratio = F.col("activity_ratio") < max(ratios_pct) / 100
    counts = (
        segments.filter(F.col(LABEL).isNotNull())
        .groupBy(
            F.when(is_eligible & below_max_ratio, F.col("activity_ratio")).alias(
                "activity_ratio"
            ),
            F.least("txn_prior", F.lit(max(min_prior_txns))).alias("txn_prior"),
        )
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col(LABEL) == "attriting").alias("positives"),
        )
    )
    # A placeholder row ensures the full grid is returned even when no customer is labelled.
    placeholder = segments.sparkSession.range(0, 1, numPartitions=1).select()
    grid_cols = explode_records(
        (
            {"ratio_pct": r, "min_prior_txns": n}
            for r, n in product(ratios_pct, min_prior_txns)
        ),
        "ratio_pct: bigint, min_prior_txns: bigint",
    )
    is_cooling = (F.col("activity_ratio") < F.col("ratio_pct") / 100) & (
        F.col("txn_prior") >= F.col("min_prior_txns")
    )
    flagged = total("size", is_cooling)
    true_positives = total("positives", is_cooling)
    f1 = F.zeroifnull(F.try_divide(2 * true_positives, flagged + total("positives")))
    rank_window = Window.orderBy(F.desc("f1"), "ratio_pct", "min_prior_txns")
    return (
        counts.unionByName(placeholder, allowMissingColumns=True)
        .select("*", grid_cols)
        .groupBy("ratio_pct", "min_prior_txns")
        .agg(flagged.alias("flagged"), true_positives.alias("hits"), f1.alias("f1"))
        .withColumn("is_best", F.row_number().over(rank_window) == 1)
    )
