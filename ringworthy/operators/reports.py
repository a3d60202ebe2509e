"""Summary reports on the features, segments and target list. None of them reads the label.

All window functions here run over small, already aggregated results.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.functions.exact import (
    mean_of_rounded,
    to_millions,
    percent,
    ratio,
    total,
)
from ringworthy.operators import targeting
from ringworthy.settings import DEFAULTS, Targeting


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = [
        df.agg(F.lit(name).alias("tbl"), F.count("*").alias("rows"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def compute_control_totals(
    tables: Mapping[str, DataFrame], actions: Mapping[str, str]
) -> DataFrame:
    """Return each table's run action, row count and total ``deposit_balance``, if present."""
    totals = []
    for name, df in tables.items():
        deposits = (
            total("deposit_balance") if "deposit_balance" in df.columns else F.lit(None)
        )
        totals.append(
            df.agg(
                F.lit(name).alias("tbl"),
                F.lit(actions[name]).alias("action"),
                F.count("*").alias("rows"),
                deposits.alias("deposits"),
            )
        )
    return reduce(DataFrame.unionByName, totals)


def feature_summary(features: DataFrame) -> DataFrame:
    """Return the feature table's row count and three means as a sanity check."""
    customer_count = F.count("*")
    return features.agg(
        customer_count.alias("customers"),
        ratio(F.sum("product_count"), customer_count, 2).alias("avg_products"),
        ratio(F.sum("txn_recent"), customer_count, 1).alias("avg_txn_recent"),
        mean_of_rounded("digital_share", 3).alias("avg_digital_share"),
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Summarize each segment's size, holdings and recency, by total deposits descending."""
    totals = segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("deposit_balance").alias("deposits"),
        F.sum("product_count").alias("products"),
        F.sum("days_since_last_txn").alias("days"),
    )
    return totals.select(
        "segment",
        "customers",
        percent("customers", F.sum("customers").over(Window.partitionBy())).alias(
            "pct"
        ),
        ratio("deposits", "customers", 0).alias("avg_deposits"),
        to_millions("deposits").alias("total_deposits_m"),
        ratio("products", "customers", 2).alias("avg_products"),
        ratio("days", "customers", 0).alias("avg_days_since_txn"),
    ).orderBy(F.desc("total_deposits_m"), "segment")


def reason_summary(targets: DataFrame) -> DataFrame:
    """Return each reason's customer count, deposits and mean score, by deposits descending."""
    return (
        targets.groupBy("reason")
        .agg(
            F.count("*").alias("customers"),
            to_millions(F.sum("deposit_balance")).alias("deposits_at_stake_m"),
            mean_of_rounded("priority_score", 1).alias("avg_score"),
        )
        .coalesce(1)
        .orderBy(F.desc("deposits_at_stake_m"), "reason")
    )


def compute_list_coverage(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Count all customers and targeted customers, and sum the targeted customers' deposits."""
    is_targeted = F.col("reason").isNotNull()
    return targeting.with_targeting_columns(segments, rules).agg(
        F.count("*").alias("customers"),
        F.count_if(is_targeted).alias("targeted"),
        to_millions(total("deposit_balance", is_targeted)).alias("deposits_covered_m"),
    )


def build_branch_scorecard(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Roll up customers, targets and deposits by branch and segment, by branch, and overall."""
    is_targeted = F.col("reason").isNotNull()
    grain = (
        F.when(F.grouping("branch") == 1, "total")
        .when(F.grouping("segment") == 1, "branch")
        .otherwise("branch_segment")
    )
    # A rollup of empty input has no grand total, so add an all-null row that affects no aggregate.
    placeholder_row = segments.sparkSession.range(0, 1, numPartitions=1).select()
    return (
        targeting.with_targeting_columns(segments, rules)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("branch", "segment")
        .agg(
            grain.alias("grain"),
            F.count("customer_id").alias("customers"),
            F.count_if(targeting.is_contactable(rules)).alias("contactable"),
            F.count_if(is_targeted).alias("targeted"),
            total("deposit_balance").alias("deposits"),
            total("deposit_balance", is_targeted).alias("deposits_at_stake"),
            F.avg("priority_score").alias("avg_score"),
        )
        .filter((F.col("customers") > 0) | (F.col("grain") == "total"))
        .transform(lambda df: df.select("grain", *df.drop("grain").columns))
    )


def compute_reason_overlap(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Break down the contactable customers matching each reason by their listed reason."""
    total_matched = F.sum("customers").over(Window.partitionBy("matched_reason"))
    return (
        targeting.contactable(segments, rules)
        .select("deposit_balance", targeting.matched_reasons(rules).alias("reasons"))
        .withColumn("matched_reason", F.explode("reasons"))
        .groupBy("matched_reason", F.get("reasons", 0).alias("listed_reason"))
        .agg(
            F.count("*").alias("customers"), F.sum("deposit_balance").alias("deposits")
        )
        .withColumn("share_of_matched", F.col("customers") / total_matched)
    )
