"""Jobs that evaluate past call campaigns and apply the results to the target list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import campaigns
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the success rate uplift of called customers over the holdout, by reason."""
    return campaigns.compute_campaign_uplift(Bank(spark, data_dir).campaign_members)


def campaign_activity_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare pre- and post-campaign ledger activity for the treatment and holdout groups."""
    bank = Bank(spark, data_dir)
    return cast_decimals_to_double(
        campaigns.campaign_activity_change(
            bank.campaign_members, bank.transactions, settings
        )
    )


def call_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each new account to the last call that reached its owner in the preceding month."""
    bank = Bank(spark, data_dir)
    return campaigns.call_attribution(
        bank.accounts, bank.call_attempts, bank.campaign_members
    )


def campaign_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute point-in-time ledger features at each member's assignment, avoiding data leakage."""
    bank = Bank(spark, data_dir).sized_by("campaign_members", "transactions")
    features = campaigns.with_measures_at_assignment(
        bank.campaign_members, bank.transactions, settings
    )
    return cast_decimals_to_double(
        features.select(
            "member_id", "customer_id", "as_of_date", *campaigns.MEMBER_MEASURES
        )
    )


def uplift_target_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit and store urgencies from past campaign uplift, then rebuild the target list with them."""
    bank = Bank(spark, data_dir, settings)
    urgencies = campaigns.fitted_urgencies(bank.campaign_members, settings.targeting)
    Warehouse(spark, output_dir).remember("fitted_urgencies", urgencies)
    return campaigns.build_uplift_target_list(
        bank.segments, urgencies, settings.targeting
    )
