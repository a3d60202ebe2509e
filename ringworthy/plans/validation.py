"""Jobs that evaluate the rules against the held-out label and subsequent customer behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.dates import month_end
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import ledger, validation
from ringworthy.settings import DEFAULTS, Settings


def population_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base rate of each label across all customers."""
    return validation.compute_population_profile(Bank(spark, data_dir).customers)


def reason_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the label distribution of the customers listed under each reason."""
    return validation.reason_validation(Bank(spark, data_dir, settings).targets)


def segment_validation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute precision and recall for each segment and label."""
    return validation.evaluate_segments(Bank(spark, data_dir, settings).activity)


def reason_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lift over the population base rate for each reason and label."""
    return validation.compute_reason_lift(
        Bank(spark, data_dir, settings).segments, settings.targeting
    )


def reason_lift_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute lift with a 95% bootstrap CI; if it contains 1, the lift may be due to chance."""
    segments = Bank(spark, data_dir, settings).segments
    return validation.reason_lift_intervals(segments, settings.targeting, settings.seed)


def score_gains(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute cumulative gains: at-risk customers captured by decile of the ranked list."""
    bank = Bank(spark, data_dir, settings)
    return cast_decimals_to_double(
        validation.compute_cumulative_gains(bank.targets, bank.customers)
    )


def balance_baseline_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the top 500 customers by score with the top 500 by deposit balance."""
    segments = Bank(spark, data_dir, settings).segments
    return cast_decimals_to_double(
        validation.compare_to_balance_baseline(segments, settings.targeting)
    )


def feature_signal(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the univariate one-vs-rest AUC for each feature and label."""
    return validation.compute_feature_auc(Bank(spark, data_dir, settings).features)


def reason_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the list as of three month-ends ago against subsequent inactivity and outflows."""
    bank = Bank(spark, data_dir, settings)
    cutoff_date = month_end(settings.as_of, -3)
    later_txns = ledger.filter_through_date(bank.transactions, settings.as_of).filter(
        F.col("txn_date") > cutoff_date
    )
    segments = bank.as_it_stood(cutoff_date).segments
    outcomes = validation.reason_backtest(
        segments, later_txns, bank.accounts, settings.targeting
    )
    return cast_decimals_to_double(outcomes)
