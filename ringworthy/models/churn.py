"""Train a churn model on observed customer behaviour, without using the held-out label."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.dates import month_end, posting_date
from ringworthy.models.additive import Regression, evaluate_probabilities
from ringworthy.models.profiles import INPUTS
from ringworthy.operators import features, ledger, targeting
from ringworthy.operators.segments import customer_segments
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse

_QUARTER_MONTHS = 3


def _build_point_in_time_segments(bank: Bank, dates: Sequence[date]) -> DataFrame:
    """Build features and segments as of each date, with ``was_active`` since the previous date.

    Features use only transactions both dated and posted by the as-of date. The ledger is scanned
    once and compacted into a few facts per customer, none of which spans a window boundary.
    """
    settings = bank.settings
    boundaries = [
        boundary
        for as_of in dates
        for boundary in ledger.get_window_boundaries(as_of, settings.window_days)
    ]
    boundaries += [as_of - timedelta(settings.net_flow_days) for as_of in dates]
    known_from = ledger.date_bucket_index(
        F.greatest("txn_date", posting_date()), dates
    ).alias("known_from")
    facts = ledger.build_facts(
        ledger.filter_through_date(bank.transactions, dates[-1]), known_from
    )
    compacted_facts = materialize(ledger.compact_facts(facts, boundaries, "known_from"))

    def build_snapshot(period: int, as_of: date) -> DataFrame:
        accounts = (
            bank.accounts
            if as_of == settings.as_of
            else bank.as_it_stood(as_of).accounts
        )
        known_facts = compacted_facts.filter(F.col("known_from") <= period)
        features_df = features.with_activity_features(
            features.with_holdings(bank.customers.drop(features.LABEL), accounts),
            ledger.aggregate_measures(known_facts, settings.on(as_of)),
            settings.on(as_of),
        )
        return features_df.withColumns(
            {"as_of_date": F.lit(as_of), "period": F.lit(period)}
        )

    active_periods = compacted_facts.select(
        "customer_id",
        ledger.date_bucket_index("txn_date", dates).alias("period"),
        F.lit(True).alias("was_active"),
    )
    snapshots = reduce(
        DataFrame.unionByName, map(build_snapshot, range(len(dates)), dates)
    )
    segmented_df = customer_segments(snapshots, settings.thresholds)
    return segmented_df.join(
        active_periods.distinct(), ["customer_id", "period"], "left"
    ).drop("period")


def build_churn_labels(bank: Bank, dates: Sequence[date]) -> DataFrame:
    """Return the contactable, non-dormant customers on each date, with a ``churned`` label.

    Churn means no transactions through the next date, or deposits down by more than half by then.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("as_of_date")
    became_inactive = F.lead("was_active").over(customer_window).isNull()
    balance_dropped = 2 * F.lead("deposit_balance").over(customer_window) < F.col(
        "deposit_balance"
    )
    return (
        _build_point_in_time_segments(bank, dates)
        .withColumn(
            "churned",
            F.when(F.col("as_of_date") < dates[-1], became_inactive | balance_dropped),
        )
        .filter(
            targeting.is_contactable(bank.settings.targeting)
            & (F.col("segment") != "Dormant")
        )
        .drop("was_active")
    )


def observed_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train on churn in the quarter before last, test on the last, and score current customers."""
    bank = Bank(spark, data_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    prior_dates = [
        month_end(settings.as_of, -quarters * _QUARTER_MONTHS) for quarters in (2, 1)
    ]
    is_training, is_test = (F.col("as_of_date") == as_of for as_of in prior_dates)
    labelled_df = warehouse.write(
        "churn_outcomes", build_churn_labels(bank, [*prior_dates, settings.as_of])
    )

    train_df = labelled_df.filter(is_training)
    churned = F.col("churned")
    Regression.fit(train_df, "customer_id", churned, INPUTS).save(warehouse, "churn")
    scored_df = Regression.load(warehouse, "churn").score(labelled_df, "probability")
    output_df = scored_df.select("as_of_date", "customer_id", "churned", "probability")
    saved_df = warehouse.write("churn_scores", output_df)
    metrics = evaluate_probabilities(saved_df.filter(is_test), churned)
    warehouse.remember("reports/observed_churn_model", metrics)
    return saved_df
