"""Jobs that track customer cash flow, activity and product holdings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.dates import month_starts
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import behaviour, quality
from ringworthy.settings import DEFAULTS, Settings

SERIES_MONTHS = 18


def monthly_cash_flow(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled monthly activity, inflow, outflow and cumulative net flow per customer."""
    bank = Bank(spark, data_dir)
    months = month_starts(settings.as_of, SERIES_MONTHS)
    return cast_decimals_to_double(
        behaviour.monthly_cash_flow(bank.customers, bank.transactions, months)
    )


def rolling_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling recent and prior activity as of each day a customer was active."""
    return cast_decimals_to_double(
        behaviour.rolling_activity(Bank(spark, data_dir).transactions, settings)
    )


def category_channel_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each customer's recent and prior activity by category and by channel."""
    transactions = Bank(spark, data_dir).transactions
    return cast_decimals_to_double(
        behaviour.category_channel_trends(transactions, settings)
    )


def deposit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's deposit trend and largest decline across month-end snapshots."""
    return cast_decimals_to_double(
        behaviour.deposit_trend(Bank(spark, data_dir).account_snapshots)
    )


def salary_cadence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pay frequency per customer to detect a lost salary sooner than quarterly counts."""
    return behaviour.salary_cadence(Bank(spark, data_dir).transactions, settings.as_of)


def dormancy_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's dormancy periods and reactivation dates."""
    return behaviour.dormancy_spells(Bank(spark, data_dir).transactions, settings)


def reactivation_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the survival curve: the probability of remaining dormant by days elapsed."""
    return behaviour.reactivation_curve(dormancy_spells(spark, data_dir, settings))


def cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active and salaried customers per month for each quarterly acquisition cohort."""
    bank = Bank(spark, data_dir)
    months = month_starts(settings.as_of, SERIES_MONTHS)
    return behaviour.cohort_retention(bank.customers, bank.transactions, months)


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure product co-occurrence to identify cross-sell opportunities."""
    return behaviour.product_affinity(Bank(spark, data_dir).accounts)


def date_spine(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled daily transaction counts for each checking account of a known customer."""
    bank = Bank(spark, data_dir)
    checking_accounts = bank.accounts.filter(F.col("account_type") == "checking")
    flagged_accounts = quality.with_customer_known(
        checking_accounts, bank.customers, "account_id"
    )
    accounts = flagged_accounts.filter("customer_known").select(
        "account_id", "customer_id"
    )
    return behaviour.build_daily_calendar(
        accounts, bank.transactions, settings.as_of, settings.history_days
    )
