"""Ledger-wide statistics computed from mergeable sketches to avoid shuffling raw rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.operators import ledger
from ringworthy.operators.keys import join_null_safe
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Settings

QUANTILE_FEATURES = (
    "deposit_balance",
    "checking_balance",
    "days_since_last_txn",
    "activity_ratio",
    "inflow_ratio",
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Hash buckets per potential heavy hitter in each channel.
_COUNTERS_PER_HEAVY_HITTER = 16


def active_customers(
    transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct customers in the rolling window ending on each day of the history.

    Daily HyperLogLog sketches are grouped into window-sized blocks. Any window is a suffix of one
    block plus a prefix of the next, so two cumulative unions cover all windows.
    """
    window_days = settings.window_days
    day_no = F.col("day_no")
    total_days = settings.history_days + window_days - 1
    first_day = settings.as_of - timedelta(days=total_days - 1)
    activity = transactions.filter(
        F.col("txn_date").between(first_day, settings.as_of)
    ).select(
        F.datediff("txn_date", F.lit(first_day)).alias("day_no"),
        F.col("customer_id").alias("all"),
        F.when(ledger.is_digital(), F.col("customer_id")).alias("digital"),
    )
    day_spine = transactions.sparkSession.range(0, total_days, numPartitions=1).toDF(
        "day_no"
    )
    channel_groups = ["all", "digital"]
    daily = (
        activity.unionByName(day_spine, allowMissingColumns=True)
        .groupBy(day_no)
        .agg(
            *(
                F.hll_sketch_agg(group, _HLL_BITS).alias(group)
                for group in channel_groups
            )
        )
        .unpivot("day_no", channel_groups, "channel_group", "sketch")
    )
    block_window = Window.partitionBy("channel_group", F.floor(day_no / window_days))
    channel_window = Window.partitionBy("channel_group").orderBy(day_no)
    return (
        daily.withColumn(
            "block_so_far", F.hll_union_agg("sketch").over(block_window.orderBy(day_no))
        )
        .withColumn(
            "block_to_come",
            F.hll_union_agg("sketch").over(block_window.orderBy(day_no.desc())),
        )
        .withColumn(
            "window_start", F.lag("block_to_come", window_days - 1).over(channel_window)
        )
        .filter(day_no >= window_days - 1)
        .select(
            F.date_add(F.lit(first_day), day_no.cast("int")).alias("as_of_date"),
            "channel_group",
            F.hll_sketch_estimate(F.hll_union("window_start", "block_so_far")).alias(
                "active_customers"
            ),
        )
    )


def _estimate_quantiles(
    df: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's exact ``size`` and an ``estimate`` of ``value`` at each percentile."""
    quantiles = [pct / 100 for pct in percentiles]
    return (
        df.filter(F.col("value").isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("size"),
            F.percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select(*by, "size", F.posexplode("estimates").alias("at", "estimate"))
        .withColumn("pct", F.get(F.lit(list(percentiles)), "at").cast("long"))
        .select(*by, "pct", "size", "estimate")
    )


def estimate_amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of the signed transaction amount by month and category."""
    amounts = transactions.filter(F.col("txn_date").isNotNull()).select(
        F.trunc("txn_date", "month").alias("month_start"),
        "category",
        F.col("amount").cast("double").alias("value"),
    )
    return _estimate_quantiles(
        amounts, ["month_start", "category"], percentiles
    ).withColumnsRenamed({"size": "txn_count", "estimate": "amount_estimate"})


def estimate_feature_quantiles(
    segments: DataFrame,
    columns: Sequence[str] = QUANTILE_FEATURES,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate quantiles of each feature within each segment."""
    values = segments.select(
        "segment", *(F.col(name).cast("double") for name in columns)
    ).unpivot("segment", list(columns), "feature", "value")
    return _estimate_quantiles(
        values, ["segment", "feature"], percentiles
    ).withColumnRenamed("size", "customers")


def heavy_customers(
    transactions: DataFrame, k: int = 500, broadcast_limit: int = 200_000
) -> DataFrame:
    """Return exact counts for heavy hitters: customers with at least ``1/k`` of a channel's rows.

    The first pass counts rows in a few thousand hash buckets per channel. A heavy hitter's bucket
    must also meet the threshold, so the second pass counts by customer only within those buckets,
    at most ``k`` per channel. If there are so many channels that the heavy buckets exceed
    ``broadcast_limit``, all rows are aggregated by customer before the join instead.
    """
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(k * _COUNTERS_PER_HEAVY_HITTER))
    txns = transactions.filter(F.col("customer_id").isNotNull()).select(
        "channel", "customer_id", bucket.alias("bucket")
    )
    is_heavy = F.col("txn_estimate") * k >= F.col("channel_rows")
    heavy_buckets = materialize(
        txns.groupBy("channel", "bucket")
        .agg(F.count("*").alias("txn_estimate"))
        .withColumn(
            "channel_rows", F.sum("txn_estimate").over(Window.partitionBy("channel"))
        )
        .filter(is_heavy)
        .drop("txn_estimate")
    )
    join_keys = ["channel", "bucket"]
    txn_count = F.count("*").alias("txn_estimate")
    if heavy_buckets.count() <= broadcast_limit:
        candidates = join_null_safe(
            txns, F.broadcast(heavy_buckets), join_keys, "inner"
        )
        counts = candidates.groupBy("channel", "customer_id", "channel_rows").agg(
            txn_count
        )
    else:
        counts = join_null_safe(
            txns.groupBy(txns.columns).agg(txn_count), heavy_buckets, join_keys, "inner"
        )
    return counts.filter(is_heavy).select(
        "channel", "customer_id", "channel_rows", "txn_estimate"
    )
