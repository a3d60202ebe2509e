"""Tests that synthetic data has the expected distributions and depends only on key and seed."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from ringworthy import DEFAULTS, Bank
from ringworthy.operators import ranking
from ringworthy.plans import stand_ins
from ringworthy.runtime.scratch import materialize
from tests.awkward_bank import generate_edge_case_tables
from tests.helpers import (
    to_pandas,
    get_executed_plan,
    collect_rows,
    query_duckdb_pandas,
    write_bank_extracts,
)

AMOUNT_RANGES = {
    "salary": (1800, 6000),
    "transfer_in": (100, 2600),
    "card_purchase": (-390, -10),
    "bill_pay": (-640, -40),
    "atm_withdrawal": (-320, -20),
    "fee": (-35, -3),
}
CATEGORY_PROBABILITIES = dict(zip(AMOUNT_RANGES, (0.18, 0.10, 0.34, 0.18, 0.15, 0.05)))
CHANNEL_PROBABILITIES = {
    "mobile": 0.46,
    "online": 0.22,
    "card": 0.16,
    "atm": 0.10,
    "branch": 0.06,
}


def assert_plausible_count(count: int, probabilities: np.ndarray) -> None:
    """Assert that ``count`` is a plausible success count for Bernoulli trials with these probabilities."""
    assert (
        abs(count - probabilities.sum())
        <= 4.5 * math.sqrt((probabilities * (1 - probabilities)).sum()) + 1
    )


def assert_plausible_proportion(outcomes: pd.Series, probability: float) -> None:
    assert_plausible_count(outcomes.sum(), np.full(len(outcomes), probability))


def test_random_attributes_follow_expected_distributions(spark, large_dir):
    generated = to_pandas(stand_ins.random_attributes(spark, large_dir))
    assert generated.birth_year.between(1955, 2005).all()
    for year in range(1955, 2006):
        assert_plausible_proportion(
            generated.birth_year == year, 0.01 if year in (1955, 2005) else 0.02
        )
    for branch, probability in zip("ABCDE-", (0.1, 0.2, 0.2, 0.2, 0.2, 0.1)):
        assert_plausible_proportion(generated.branch.fillna("-") == branch, probability)
    day_offsets = generated.joined_date.map(
        lambda joined_date: (joined_date - date(2015, 1, 1)).days
    )
    assert day_offsets.between(0, 3800).all()
    assert_plausible_proportion(
        (day_offsets < 1900) & (generated.birth_year < 1980), 0.5 * 0.49
    )


def test_category_and_channel_are_sampled_independently_by_weight(spark, sample_dir):
    generated = to_pandas(stand_ins.weighted_assignment(spark, sample_dir))
    assert generated.txn_id.is_unique and generated.notna().all(axis=None)
    for (category, p), (channel, q) in product(
        CATEGORY_PROBABILITIES.items(), CHANNEL_PROBABILITIES.items()
    ):
        assert_plausible_proportion(
            (generated.drawn_category == category)
            & (generated.drawn_channel == channel),
            p * q,
        )


def test_amounts_are_uniform_within_category_range(spark, sample_dir):
    generated = to_pandas(stand_ins.class_range_values(spark, sample_dir))
    assert (
        generated.drawn_amount.notna() == generated.category.isin(AMOUNT_RANGES)
    ).all()
    for category, (low, high) in AMOUNT_RANGES.items():
        amounts = generated.drawn_amount[generated.category == category]
        assert amounts.between(low, high).all() and (amounts == amounts.round(2)).all()
        for decile in range(10):
            assert_plausible_proportion(
                (amounts - low) // ((high - low) / 10) == decile, 0.1
            )


def test_products_are_sampled_independently_and_opened_on_or_after_joined_date(
    spark, large_dir
):
    generated = to_pandas(stand_ins.sampled_fanout(spark, large_dir))
    holdings = pd.crosstab(generated.customer_id, generated.account_type)
    assert len(holdings) == 10_000 and (holdings.checking == 1).all()
    probabilities = pd.Series({"savings": 0.38, "credit_card": 0.31, "loan": 0.14})
    for combination in product([0, 1], repeat=3):
        joint_probability = np.where(
            combination, probabilities, 1 - probabilities
        ).prod()
        assert_plausible_proportion(
            (holdings[probabilities.index] == combination).all(axis=1),
            joint_probability,
        )

    accounts = generated.merge(to_pandas(Bank(spark, large_dir).customers))
    assert (accounts.opened_date.isna() == accounts.joined_date.isna()).all()
    lag_days = (
        pd.to_datetime(accounts.opened_date) - pd.to_datetime(accounts.joined_date)
    ).dt.days
    for account_type, max_lag in {
        "checking": 0,
        "savings": 500,
        "credit_card": 900,
        "loan": 1200,
    }.items():
        lags = lag_days[accounts.account_type == account_type]
        assert (
            0 <= lags.min() <= 0.02 * max_lag
            and 0.98 * max_lag <= lags.max() <= max_lag
        )


def test_stratified_thinning_samples_by_label_and_age(spark, sample_dir):
    ledger = query_duckdb_pandas(
        sample_dir,
        """
        SELECT DISTINCT txn_id, ifnull(true_profile, '') AS label,
               least(greatest(DATE '2026-09-30' - txn_date, 0), 539) AS age,
               CASE label WHEN 'dormant' THEN if(age < 130, 0.002, 0.22)
                          WHEN 'attriting' THEN 0.08 + 0.32 * age / 540
                          WHEN 'growing' THEN 0.261 - 0.18 * age / 540
                          ELSE 0.26 END AS chance
        FROM bank_transactions LEFT JOIN bank_customers USING (customer_id)
        """,
    )
    sample = to_pandas(stand_ins.stratified_thinning(spark, sample_dir))
    matched = sample.merge(ledger, validate="1:1")
    assert len(matched) == len(sample)
    assert (
        np.allclose(matched.keep_chance, matched.chance)
        and (matched.day_offset == matched.age).all()
    )
    for _, stratum in ledger.groupby(["label", ledger.age // 90]):
        assert_plausible_count(
            stratum.txn_id.isin(matched.txn_id).sum(), stratum.chance.to_numpy()
        )


@pytest.mark.parametrize(
    "job",
    [
        stand_ins.random_attributes,
        stand_ins.weighted_assignment,
        stand_ins.class_range_values,
        stand_ins.sampled_fanout,
        stand_ins.stratified_thinning,
    ],
)
def test_generated_values_depend_on_seed_but_not_other_rows(
    job, spark, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    is_transaction_level = "txn_id" in job(spark, awkward_dir).columns
    source_table = "bank_transactions" if is_transaction_level else "bank_customers"
    tables[source_table] = tables[source_table][::-2]
    baseline_rows = set(collect_rows(job(spark, awkward_dir)))
    assert (
        set(collect_rows(job(spark, write_bank_extracts(tmp_path, **tables))))
        < baseline_rows
    )
    assert (
        set(collect_rows(job(spark, awkward_dir, replace(DEFAULTS, seed=7))))
        != baseline_rows
    )


def test_sequential_ids_shuffles_ledger_once(spark, awkward_dir, monkeypatch):
    plans = []

    def record_plan_and_materialize(df):
        plans.append(get_executed_plan(df))
        return materialize(df)

    monkeypatch.setattr(ranking, "materialize", record_plan_and_materialize)
    stand_ins.sequential_ids(spark, awkward_dir)
    assert [plan.count("Exchange") for plan in plans] == [1]
