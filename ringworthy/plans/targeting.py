"""Call targeting jobs, computed from the extracts without persisting intermediate stages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import custom_rules, targeting
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse


def contactable(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customers who meet the minimum tenure and deposit balance for a call."""
    return cast_decimals_to_double(Bank(spark, data_dir, settings).contactable)


def candidate_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all matching reasons for each contactable customer, with urgency and score."""
    return Bank(spark, data_dir, settings).candidates


def priority_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each candidate's priority score with its deposit balance and urgency inputs."""
    scored = targeting.compute_priority_scores(
        Bank(spark, data_dir, settings).segments, settings.targeting
    )
    return cast_decimals_to_double(scored.select(*targeting.TARGET_COLUMNS, "urgency"))


def call_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 20 customers to call, each with a reason."""
    return cast_decimals_to_double(
        targeting.call_list(Bank(spark, data_dir, settings).targets)
    )


def targeting_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report why each customer is included in or excluded from the target list."""
    return targeting.build_targeting_audit(
        Bank(spark, data_dir, settings).segments, settings.targeting
    )


def custom_reason_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a target list from analyst-defined rules, reporting invalid rules without failing."""
    bank = Bank(spark, data_dir, settings)
    invalid_rules = custom_rules.validate_rules(bank.reason_rules).filter(
        F.col("fault").isNotNull()
    )
    Warehouse(spark, output_dir).write("reports/unusable_rules", invalid_rules)
    return custom_rules.custom_reason_targets(
        bank.contactable, bank.reason_rules, settings.targeting
    )


def _select_audience(bank: Bank, reason_code: str) -> DataFrame:
    """Select all candidates matching a reason, even those listed under a more urgent one."""
    rules = bank.settings.targeting
    filtered_rules = replace(
        rules, reasons=tuple(r for r in rules.reasons if r.code == reason_code)
    )
    return targeting.candidate_reasons(bank.segments, filtered_rules)


def reason_attrition_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the retention audience: large depositors in the Cooling segment."""
    return _select_audience(Bank(spark, data_dir, settings), "ATTRITION_RISK")


def reason_salary_lost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the win-back audience: customers whose salary credits have stopped."""
    return _select_audience(Bank(spark, data_dir, settings), "SALARY_LOST")


def reason_reactivate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the reactivation audience: dormant customers with a deposit balance."""
    return _select_audience(Bank(spark, data_dir, settings), "REACTIVATE")


def reason_idle_cash(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the savings audience: active customers with a high checking balance."""
    return _select_audience(Bank(spark, data_dir, settings), "IDLE_CASH")


def reason_cross_sell(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the cross-sell audience: single-product customers in the Growing segment."""
    return _select_audience(Bank(spark, data_dir, settings), "CROSS_SELL")
