"""What-if analysis and tuning jobs for thresholds, score weights and window lengths."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import what_if
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse


def threshold_what_if(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute segments and targets for each set of thresholds in the scenario table."""
    bank = Bank(spark, data_dir, settings)
    scenarios = what_if.resolve_scenarios(bank.threshold_scenarios, settings.thresholds)
    return cast_decimals_to_double(
        what_if.threshold_what_if(bank.segments, scenarios, settings.targeting)
    )


def score_weight_what_if(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the sensitivity of the list's top decile to the score's weight and cap."""
    targets = Bank(spark, data_dir, settings).targets
    return cast_decimals_to_double(
        what_if.score_weight_what_if(targets, settings.targeting)
    )


def window_length_what_if(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recompute segments with shorter and longer comparison windows."""
    bank = Bank(spark, data_dir, settings)
    return what_if.window_length_what_if(bank.customers, bank.transactions, settings)


def fitted_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Grid-search Cooling thresholds against the label and save the best as a settings file."""
    warehouse = Warehouse(spark, output_dir)
    scored = what_if.cooling_grid(Bank(spark, data_dir, settings).activity)
    grid = warehouse.write("reports/cooling_grid", scored)
    best = grid.filter("is_best").first()
    fitted = replace(
        settings.thresholds,
        cooling_activity_ratio=best.ratio_pct / 100,
        min_prior_txns_for_trend=best.min_prior_txns,
    )
    warehouse.remember(
        "fitted_settings", replace(settings, thresholds=fitted).to_dict()
    )
    return grid
