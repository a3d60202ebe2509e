"""Forecast each customer's inflow one window ahead."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.exact import (
    cast_decimals_to_double,
    from_cents,
    total,
    total_cents,
)
from ringworthy.models.additive import Regression
from ringworthy.models.encoding import FeatureSpec
from ringworthy.operators import ledger
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import run_concurrently
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse

# Each feature sums one ledger fact over a lookback range, measured in windows before the cutoff.
_FEATURE_WINDOWS = {
    "inflow_latest": ("inflow", 0, 1 / 3),
    "inflow_recent": ("inflow", 0, 1),
    "inflow_prior": ("inflow", 1, 2),
    "inflow_long": ("inflow", 0, 4),
    "txn_latest": ("txns", 0, 1 / 3),
    "txn_recent": ("txns", 0, 1),
    "txn_prior": ("txns", 1, 2),
    "salary_latest": ("salary", 0, 1 / 3),
    "salary_recent": ("salary", 0, 1),
}
_FEATURE_SPEC = FeatureSpec(numbers=(*_FEATURE_WINDOWS, "days_silent"))
_CUT_OFFS = ("now", "one_back", "two_back")


def _aggregate_features_as_of(cutoff: date, window_days: int) -> Column:
    """Aggregate the facts dated on or before ``cutoff`` into a struct of model features."""
    age_days = F.datediff(F.lit(cutoff), "txn_date")

    def sum_in_window(fact: str, start: float, end: float) -> Column:
        in_window = (age_days >= start * window_days) & (
            age_days < round(end * window_days)
        )
        return (total_cents if fact == "inflow" else total)(fact, in_window)

    sums = (
        sum_in_window(*window).alias(name) for name, window in _FEATURE_WINDOWS.items()
    )
    return F.struct(*sums, F.min(F.when(age_days >= 0, age_days)).alias("days_silent"))


def _with_features_as_of(snapshots: DataFrame, snapshot_col: str) -> DataFrame:
    sums = {name: F.zeroifnull(F.col(snapshot_col)[name]) for name in _FEATURE_WINDOWS}
    return snapshots.withColumns(
        sums | {"days_silent": F.col(snapshot_col)["days_silent"]}
    )


def _recent_inflow_as_of(snapshot_col: str) -> Column:
    return from_cents(F.zeroifnull(F.col(snapshot_col)["inflow_recent"]))


def _rmsle(prediction_col: str) -> Column:
    return F.sqrt(F.avg((F.log1p(prediction_col) - F.log1p("actual_inflow")) ** 2))


def inflow_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast each customer's inflow for the next window, and backtest on the last window.

    The model is trained to predict the last complete window from earlier ledger data, then applied
    one window later. The backtest shifts both steps back one window to avoid target leakage.
    Training is on the log scale, so a forecast is a typical inflow and summing forecasts
    underestimates the total.
    """
    bank = Bank(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    window_days = settings.window_days
    feature_aggs = [
        _aggregate_features_as_of(cutoff, window_days).alias(name)
        for name, cutoff in zip(
            _CUT_OFFS, ledger.get_window_boundaries(settings.as_of, window_days)
        )
    ]
    features_df = (
        ledger.build_facts(bank.transactions).groupBy("customer_id").agg(*feature_aggs)
    )
    snapshots = materialize(
        bank.customers.select("customer_id").join(features_df, "customer_id", "left")
    )

    def fit_and_save(
        name: str, feature_snapshot: str, target_snapshot: str
    ) -> Regression:
        target = F.log1p(_recent_inflow_as_of(target_snapshot))
        fitted = Regression.fit(
            _with_features_as_of(snapshots, feature_snapshot),
            "customer_id",
            target,
            _FEATURE_SPEC,
        )
        fitted.save(warehouse, name)
        return Regression.load(warehouse, name)

    model_snapshots = {
        "backtest_inflow": ("two_back", "one_back"),
        "forecast_inflow": ("one_back", "now"),
    }
    models = run_concurrently(
        spark,
        *(partial(fit_and_save, name, *cols) for name, cols in model_snapshots.items()),
    )
    scored_df = snapshots
    for model, (name, (_, scoring_snapshot)) in zip(models, model_snapshots.items()):
        scored_df = model.score(_with_features_as_of(scored_df, scoring_snapshot), name)
    forecast_df = scored_df.select(
        "customer_id",
        _recent_inflow_as_of("one_back").alias("naive_inflow"),
        _recent_inflow_as_of("now").alias("actual_inflow"),
        *(
            F.expm1(F.greatest(name, F.lit(0.0))).alias(name)
            for name in model_snapshots
        ),
    )
    saved_df = warehouse.write("inflow_forecast", forecast_df)
    metrics = saved_df.agg(
        _rmsle("naive_inflow").alias("naive_log_error"),
        _rmsle("backtest_inflow").alias("model_log_error"),
    )
    warehouse.remember("reports/inflow_forecast", metrics.first().asDict())
    return cast_decimals_to_double(saved_df)
