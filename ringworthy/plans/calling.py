"""Jobs that prepare call sheets and assignments from the target list."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import calling
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources import call_sheets
from ringworthy.sources.warehouse import Warehouse

# Customers reached within this many days, including the as-of date, are suppressed.
COOLDOWN_DAYS = 30


def branch_call_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export all targets as ranked CSV call sheets partitioned by branch, and read them back."""
    warehouse = Warehouse(spark, output_dir)
    call_sheets.write(
        warehouse, calling.build_branch_sheets(Bank(spark, data_dir, settings).targets)
    )
    return cast_decimals_to_double(call_sheets.read(warehouse))


def holdout_assignment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign a random 10% holdout, stratified by branch and reason, to measure call uplift."""
    assignments = calling.holdout_assignment(
        Bank(spark, data_dir, settings).targets, settings.seed
    )
    with_seed = assignments.withColumn("seed", F.lit(settings.seed))
    return (
        Warehouse(spark, output_dir).write("holdout_assignment", with_seed).drop("seed")
    )


def contact_suppression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ranked callable customers and suppressed customers to separate tables.

    Customers are suppressed if they have opted out, are unreachable or are in the cooldown period.
    """
    bank = Bank(spark, data_dir, settings)
    cooldown_start = settings.as_of - timedelta(days=COOLDOWN_DAYS - 1)
    targets = calling.apply_contact_suppression(
        bank.targets, bank.call_attempts, cooldown_start
    )
    can_call = F.col("contact_status") == "callable"
    callable_list, suppressed = Warehouse(spark, output_dir).write_all(
        {
            "callable_list": targets.filter(can_call),
            "suppressed_customers": targets.filter(~can_call),
        }
    )
    return callable_list.unionByName(suppressed)


def team_capacity_assignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign customers to teams, falling back to their next reason when a team is at capacity."""
    return calling.assign_teams(
        Bank(spark, data_dir, settings).segments, settings.targeting
    )
