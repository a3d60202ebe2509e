"""Customer feature table: product holdings, transaction activity and activity trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.dates import days_between, calendar_months_between
from ringworthy.functions.exact import (
    to_cents,
    to_column,
    from_cents,
    ratio,
    total_cents,
)
from ringworthy.functions.reuse import built_once
from ringworthy.operators import ledger
from ringworthy.settings import DEFAULTS, Settings

# Sentinel value of days_since_last_txn for customers with no dated transaction.
NEVER_ACTIVE_DAYS = 9999

LABEL = "true_profile"
PRODUCT_FLAGS = {
    "has_savings": "savings",
    "has_credit_card": "credit_card",
    "has_loan": "loan",
}
BALANCES = ("checking_balance", "savings_balance", "deposit_balance")
LEDGER_FEATURES = (
    "days_since_last_txn",
    "txn_recent",
    "txn_prior",
    "activity_ratio",
    "inflow_ratio",
    "inflow_recent",
    "inflow_prior",
    "outflow_recent",
    "net_flow_12m",
    "digital_share",
    "salary_credits_recent",
    "salary_credits_prior",
)
NUMERIC_FEATURES = ("tenure_months", "product_count", *BALANCES, *LEDGER_FEATURES)
FEATURE_COLUMNS = (
    "customer_id",
    "branch",
    "joined_date",
    "tenure_months",
    "product_count",
    *PRODUCT_FLAGS,
    *BALANCES,
    "last_txn_date",
    *LEDGER_FEATURES,
    LABEL,
)


def is_open() -> Column:
    return F.col("status") == "open"


@built_once
def _holding_columns() -> tuple[Column, ...]:
    account_type = F.col("account_type")
    balance = to_cents("current_balance")
    return (
        F.count_distinct(account_type).alias("product_count"),
        *(
            (F.count_if(account_type == name) > 0).alias(flag)
            for flag, name in PRODUCT_FLAGS.items()
        ),
        from_cents(total_cents(balance, account_type == "checking")).alias(
            "checking_balance"
        ),
        from_cents(total_cents(balance, account_type == "savings")).alias(
            "savings_balance"
        ),
        from_cents(total_cents(balance, balance > 0)).alias("deposit_balance"),
    )


@built_once
def _holdings_with_defaults() -> dict[str, Column]:
    amounts = {name: F.zeroifnull(name) for name in ("product_count", *BALANCES)}
    return amounts | {flag: F.coalesce(flag, F.lit(False)) for flag in PRODUCT_FLAGS}


def holdings(accounts: DataFrame) -> DataFrame:
    """Aggregate products and balances for each customer with an open account.

    Deposits are the sum of positive balances across all account types, so a card in credit is
    included and an overdraft is not subtracted.
    """
    return accounts.filter(is_open()).groupBy("customer_id").agg(*_holding_columns())


def with_holdings(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add holdings to every customer, defaulting to 0 or false if they have no open account."""
    joined = customers.join(holdings(accounts), "customer_id", "left")
    return joined.withColumns(_holdings_with_defaults())


def tenure_months(as_of: date | str) -> Column:
    return calendar_months_between("joined_date", to_column(as_of))


def days_since_last_txn(as_of: date | str) -> Column:
    return F.coalesce(
        days_between("last_txn_date", to_column(as_of)), F.lit(NEVER_ACTIVE_DAYS)
    )


@built_once
def digital_share() -> Column:
    return F.zeroifnull(ratio("txn_digital", "txn_total", 3))


@built_once
def _derived_columns(as_of: date | str) -> dict[str, Column]:
    return {
        "tenure_months": tenure_months(as_of),
        "days_since_last_txn": days_since_last_txn(as_of),
        "activity_ratio": ratio("txn_recent", "txn_prior", 3),
        "inflow_ratio": ratio("inflow_recent", "inflow_prior", 3),
    }


def with_derived_features(measures: DataFrame, as_of: date | str) -> DataFrame:
    """Derive tenure, recency and trend ratios from the measures, as of a date or a date column."""
    return ledger.finalise_measures(measures).withColumns(_derived_columns(as_of))


def with_activity_features(
    customers: DataFrame, measures: DataFrame, settings: Settings
) -> DataFrame:
    """Left-join customers to their ``ledger.measures`` and derive the activity features."""
    joined = customers.join(measures, "customer_id", "left")
    derived = with_derived_features(joined, settings.as_of).withColumn(
        "digital_share", digital_share()
    )
    return derived.selectExpr(
        *(name for name in FEATURE_COLUMNS if name in derived.columns)
    )


def build_activity_features(
    customers: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the features that need no account data. The segment rules use only these."""
    return with_activity_features(
        customers, ledger.measures(transactions, settings), settings
    )


def customer_features(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the feature table, with one row per customer.

    Accounts and transactions are each aggregated to one row per customer before joining, so the
    ledger is scanned once and high-volume customers do not skew the joins.
    """
    return build_activity_features(
        with_holdings(customers, accounts), transactions, settings
    )
