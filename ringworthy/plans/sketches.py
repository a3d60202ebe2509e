"""Jobs that profile the whole ledger or feature table in bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringworthy.bank import Bank
from ringworthy.operators import sketches
from ringworthy.settings import DEFAULTS, Settings


def approx_active_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct active customers in the trailing window for each day."""
    return sketches.active_customers(Bank(spark, data_dir).transactions, settings)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transaction amount quantiles by month and category."""
    return sketches.estimate_amount_quantiles(Bank(spark, data_dir).transactions)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate rule feature quantiles by segment to help tune the thresholds and value cap."""
    return sketches.estimate_feature_quantiles(Bank(spark, data_dir, settings).segments)


def heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: pooled or business customers with >= 0.2% of a channel's transactions."""
    return sketches.heavy_customers(Bank(spark, data_dir).transactions)
