"""Model tests covering held-out accuracy, data leakage and brute-force comparisons."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ringworthy import Bank, Reason, Settings, Targeting
from ringworthy.models import churn, inflow, learned_rules, outcomes, profiles
from ringworthy.models.additive import Classifier, Regression
from ringworthy.models.encoding import FeatureSpec
from ringworthy.runtime.session import run_concurrently
from ringworthy.statements import load_statement
from tests.awkward_bank import generate_edge_case_tables
from tests.helpers import (
    make_account,
    customer,
    to_pandas,
    collect_rows,
    query_duckdb_pandas,
    make_transaction,
    write_bank_extracts,
)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    pairwise_diffs = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_attrition_model_auc_and_calibration_on_test_set(spark, warehouse, large_dir):
    scores = to_pandas(
        profiles.attrition_model(spark, large_dir, warehouse.folder.root)
    )
    test_set = scores[scores.is_test]
    is_attriting = test_set.true_profile == "attriting"
    assert len(scores) == 10_000 and scores.probability.between(0, 1).all()
    assert (
        0.18 < len(test_set) / scores.true_profile.count() < 0.22
        and test_set.true_profile.notna().all()
    )
    assert (auc := compute_roc_auc(is_attriting, test_set.probability)) > 0.83
    assert test_set.probability.mean() == pytest.approx(is_attriting.mean(), abs=0.03)
    assert warehouse.recall("reports/attrition_model")["auc"] == pytest.approx(
        auc, abs=1e-12
    )


def test_profile_classifier_accuracy_on_test_set(spark, warehouse, large_dir):
    scores = to_pandas(
        profiles.profile_classifier(spark, large_dir, warehouse.folder.root)
    )
    test_set = scores[scores.is_test]
    assert (
        accuracy := (test_set.predicted_profile == test_set.true_profile).mean()
    ) > 0.57
    assert test_set.predicted_profile.nunique() == 4
    assert test_set.confidence.mean() == pytest.approx(accuracy, abs=0.04)
    assert warehouse.recall("reports/profile_classifier")["accuracy"] == pytest.approx(
        accuracy
    )


def test_observed_uplift_increases_with_predicted_uplift(spark, warehouse, large_dir):
    def compute_observed_uplift(members: pd.DataFrame) -> float:
        success_rates = members.success.astype(float).groupby(members.arm).mean()
        return success_rates["call"] - success_rates["holdout"]

    scores = to_pandas(
        outcomes.call_uplift_model(spark, large_dir, warehouse.folder.root)
    )
    assert (scores.groupby("customer_id").is_test.nunique() == 1).all()
    test_set = scores[scores.is_test & scores.success.notna()]
    above_median = test_set.predicted_uplift > test_set.predicted_uplift.median()
    assert (
        compute_observed_uplift(test_set[above_median])
        - compute_observed_uplift(test_set[~above_median])
        > 0.12
    )
    assert test_set.predicted_uplift.mean() == pytest.approx(
        compute_observed_uplift(test_set), abs=0.05
    )
    candidates = query_duckdb_pandas(large_dir, load_statement("candidate_reasons"))
    assert warehouse.read("candidate_uplift").dropna().count() == len(candidates)


def test_take_up_model_auc_and_calibration_on_test_set(spark, warehouse, large_dir):
    scores = to_pandas(
        outcomes.product_take_up_model(spark, large_dir, warehouse.folder.root)
    )
    test_set = scores[scores.is_test & scores.success.notna()]
    assert compute_roc_auc(test_set.success.astype(bool), test_set.probability) > 0.69
    assert test_set.probability.mean() == pytest.approx(
        test_set.success.mean(), abs=0.04
    )
    contactable = query_duckdb_pandas(large_dir, load_statement("contactable"))
    assert warehouse.read("cross_sell_take_up").dropna().count() == len(contactable)


def test_inflow_backtest_outperforms_naive_baseline(spark, warehouse, sample_dir):
    forecast = to_pandas(
        inflow.inflow_forecast(spark, sample_dir, warehouse.folder.root)
    )
    log_inflows = np.log1p(forecast.set_index("customer_id"))
    rmsle = np.sqrt((log_inflows.sub(log_inflows.actual_inflow, axis=0) ** 2).mean())
    assert np.isfinite(log_inflows).all(axis=None) and (log_inflows >= 0).all(axis=None)
    assert rmsle.backtest_inflow < 0.85 * rmsle.naive_inflow
    assert warehouse.recall("reports/inflow_forecast") == pytest.approx(
        {
            "naive_log_error": rmsle.naive_inflow,
            "model_log_error": rmsle.backtest_inflow,
        }
    )
    expected_inflows = query_duckdb_pandas(
        sample_dir,
        """
        SELECT customer_id,
               sum(if(txn_date BETWEEN '2026-04-04' AND '2026-07-02', amount, 0))::DOUBLE
                   AS naive_inflow,
               sum(if(txn_date BETWEEN '2026-07-03' AND '2026-09-30', amount, 0))::DOUBLE
                   AS actual_inflow
        FROM bank_customers LEFT JOIN (FROM bank_transactions WHERE amount > 0) USING (customer_id)
        GROUP BY ALL
        """,
    )
    assert (
        len(forecast.merge(expected_inflows)) == len(expected_inflows) == len(forecast)
    )


def test_inflow_backtest_does_not_leak_future_data(spark, awkward_dir, tmp_path):
    def run_backtest(data_dir: str) -> list[tuple]:
        forecast_df = inflow.inflow_forecast(spark, data_dir)
        return sorted(
            collect_rows(forecast_df.select("customer_id", "backtest_inflow"))
        )

    tables = generate_edge_case_tables()
    dated_txns = [row for row in tables["bank_transactions"] if row["txn_date"]]
    tables["bank_transactions"] = [
        row for row in dated_txns if row["txn_date"] <= date(2026, 7, 2)
    ]
    data_dirs = (awkward_dir, write_bank_extracts(tmp_path, **tables))
    with_future, without_future = run_concurrently(
        spark, *(partial(run_backtest, path) for path in data_dirs)
    )
    assert with_future == without_future


@pytest.mark.parametrize(
    ("job", "table", "outcome", "other_outcome"),
    [
        (profiles.attrition_model, "bank_customers", "true_profile", "attriting"),
        (profiles.profile_classifier, "bank_customers", "true_profile", "unheard of"),
        (outcomes.call_uplift_model, "campaign_members", "success", True),
        (outcomes.product_take_up_model, "campaign_members", "success", False),
    ],
)
def test_predictions_are_independent_of_test_labels_and_row_order(
    job, table, outcome, other_outcome, spark, awkward_dir, tmp_path
):
    scores_df = job(spark, awkward_dir).drop(outcome)
    test_customer_ids = {
        row.customer_id for row in scores_df.where("is_test").collect()
    }
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    for row in tables[table]:
        if row["customer_id"] in test_customer_ids:
            row[outcome] = other_outcome
    rerun_df = job(spark, write_bank_extracts(tmp_path, **tables)).drop(outcome)
    assert test_customer_ids and sorted(collect_rows(rerun_df)) == sorted(
        collect_rows(scores_df)
    )


def test_models_fall_back_to_base_rate_on_degenerate_training_data(spark, tmp_path):
    tables = generate_edge_case_tables()
    for customer in tables["bank_customers"]:
        customer["true_profile"] = "attriting"
    for member in tables["campaign_members"]:
        member["arm"] = "call"
        if member["reason"] in outcomes.OFFER_REASONS:
            member["success"] = None
    data_dir = write_bank_extracts(tmp_path, **tables)

    def collect_distinct(job, *columns: str) -> set[tuple]:
        return set(collect_rows(job(spark, data_dir).select(*columns)))

    assert collect_distinct(profiles.attrition_model, "probability") == {(1.0,)}
    assert collect_distinct(
        profiles.profile_classifier, "predicted_profile", "confidence"
    ) == {("attriting", 1.0)}
    assert collect_distinct(outcomes.call_uplift_model, "predicted_uplift") == {(0.0,)}
    assert collect_distinct(outcomes.product_take_up_model, "probability") == {(0.0,)}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic extracts in which the checking balance alone determines the label."""
    balances = {customer_id: 100 * (customer_id % 100) for customer_id in range(1200)}
    return write_bank_extracts(
        tmp_path_factory.mktemp("planted"),
        bank_customers=[
            {
                "customer_id": customer_id,
                "joined_date": date(2010 + customer_id % 13, 1, 1),
                "true_profile": "attriting" if balance < 3000 else "stable",
            }
            for customer_id, balance in balances.items()
        ],
        bank_accounts=[
            {
                "account_id": 2 * customer_id + offset,
                "customer_id": customer_id,
                "account_type": account_type,
                "current_balance": Decimal(amount),
                "status": "open",
            }
            for customer_id, balance in balances.items()
            for offset, (account_type, amount) in enumerate(
                [("checking", balance), ("bond", 10_000 - balance)]
            )
        ],
    )


def test_reason_codes_identify_signal_feature_and_sum_to_score(
    spark, warehouse, planted_dir
):
    reason_codes = to_pandas(
        profiles.model_reason_codes(spark, planted_dir, warehouse.folder.root)
    )
    at_risk = reason_codes[
        (reason_codes.probability > 0.5) & (reason_codes.reason_rank == 1)
    ]
    assert reason_codes.customer_id.nunique() == 1200 and len(at_risk) > 250
    assert set(at_risk.feature) == {"checking_balance"}
    assert at_risk.rationale.str.contains("raises").all()

    assert len(Regression.load(warehouse, "attrition").encoding.names) == 2
    scores = reason_codes.groupby("customer_id").agg(
        {"contribution": "sum", "probability": "first"}
    )
    log_odds = np.log(scores.probability / (1 - scores.probability))
    reconstructed_log_odds = (
        scores.contribution + (log_odds - scores.contribution).median()
    )
    assert np.allclose(
        1 / (1 + np.exp(-reconstructed_log_odds)), scores.probability, rtol=1e-9, atol=0
    )
    assert scores.contribution.mean() == pytest.approx(0, abs=1e-9)


def test_known_rule_is_learned_and_usable_as_targeting_reason(spark, planted_dir):
    best_rule = (
        learned_rules.learned_reason_rules(spark, planted_dir)
        .where("rule_no = 1")
        .first()
    )
    assert best_rule.profile == "attriting" and best_rule.rule.startswith(
        "checking_balance < "
    )
    assert best_rule.test_precision > 0.9 and best_rule.test_recall > 0.85
    settings = Settings(
        targeting=Targeting(reasons=(Reason("LEARNED", 1, best_rule.rule, "Low."),))
    )
    target_count = Bank(spark, planted_dir, settings).targets.count()
    assert target_count == best_rule.train_customers + best_rule.test_customers


def test_learned_rules_outperform_manual_rules_on_test_set(spark, large_dir):
    rules = to_pandas(learned_rules.learned_reason_rules(spark, large_dir))
    top_rules = rules[rules.rule_no == 1]
    assert set(top_rules.profile) == {"attriting", "growing"}
    assert (top_rules.test_precision > top_rules.best_reason_precision + 0.1).all()
    assert (rules.test_lift > 1.5).all() and (rules.rule.str.count(" AND ") < 3).all()


def test_regression_learns_effects_of_rare_and_null_categories(spark, warehouse):
    # Branch n has 2n + 1 of every 1600 rows, so branch 10 ranks 30th by frequency.
    branch = F.nullif(F.floor(F.sqrt(F.col("id") % 1600)), F.lit(20)).cast("string")
    train_df = spark.range(16_000).withColumns(
        {"branch": branch, "noise": F.col("id") % 7}
    )
    success_pct = (
        F.when(F.col("branch") == "10", 80).when(F.isnull("branch"), 5).otherwise(30)
    )
    success = F.pmod(F.xxhash64("id"), F.lit(100)) < success_pct
    Regression.fit(train_df, "id", success, FeatureSpec(["noise"], ["branch"])).save(
        warehouse, "planted"
    )
    expected = {"10": 0.8, "11": 0.3, None: 0.05, "new": 0.3}
    scoring_df = spark.createDataFrame(
        [(name, 1) for name in expected], ["branch", "noise"]
    )
    predictions_df = (
        Regression.load(warehouse, "planted")
        .score(scoring_df, "chance")
        .select("branch", "chance")
    )
    assert dict(collect_rows(predictions_df)) == pytest.approx(expected, abs=0.1)


def test_classifier_supports_high_cardinality_labels(spark):
    train_df = spark.range(2002).withColumn("kind", (F.col("id") % 1001).cast("string"))
    model = Classifier.fit(train_df, "id", "kind", FeatureSpec(["id"]))
    assert len(model.shares) == 1001
    assert model.score(train_df, "predicted", "confidence").dropna().count() == 2002


def test_churn_model_generalizes_to_next_quarter(spark, warehouse, large_dir):
    scores = to_pandas(
        churn.observed_churn_model(spark, large_dir, warehouse.folder.root)
    )
    june_scores = scores[scores.as_of_date == date(2026, 6, 30)]
    assert len(june_scores) > 5000 and scores.probability.between(0, 1).all()
    assert (
        auc := compute_roc_auc(
            june_scores.churned.astype(bool), june_scores.probability
        )
    ) > 0.75
    assert june_scores.probability.mean() == pytest.approx(
        june_scores.churned.mean(), abs=0.02
    )
    assert warehouse.recall("reports/observed_churn_model")["auc"] == pytest.approx(auc)


def test_churn_labels_flag_inactivity_or_deposits_falling_below_half(spark, tmp_path):
    march = date(2026, 3, 31)
    june = date(2026, 6, 30)
    september = date(2026, 9, 30)
    june_balances = {1: "500", 2: "499.99", 3: "1000", 4: "1000"}
    # Customer 4's March transaction is posted too late to count as of March 31.
    # In the outcome window, a transaction counts as activity regardless of when it is posted.
    txn_ages = {1: [183, 92, 0], 2: [183, 182], 3: [183], 4: [183, 100, -1]}
    transactions = [
        make_transaction(age, age, customer_id=customer_id)
        for customer_id in txn_ages
        for age in txn_ages[customer_id]
    ]
    transactions[-3]["posted_at"], transactions[2]["posted_at"] = datetime(
        2026, 4, 1
    ), datetime(2026, 10, 1)
    data_dir = write_bank_extracts(
        tmp_path,
        bank_customers=map(customer, txn_ages),
        bank_transactions=transactions,
        account_snapshots=[
            make_account(customer_id, balance) | {"snapshot_date": snapshot_date}
            for customer_id in txn_ages
            for snapshot_date, balance in (
                (march, "1000"),
                (june, june_balances[customer_id]),
            )
        ],
        bank_accounts=[make_account(1, "1000"), make_account(4, "1000")],
    )
    labels_df = churn.build_churn_labels(
        Bank(spark, data_dir), [march, june, september]
    )
    assert sorted(
        collect_rows(labels_df.select("as_of_date", "customer_id", "churned"))
    ) == [
        (march, 1, False),
        (march, 2, True),
        (march, 3, True),
        (june, 1, False),
        (june, 4, True),
    ]
