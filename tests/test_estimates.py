"""Tests that compare approximate aggregations with exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ringworthy import Bank
from ringworthy.operators import validation
from ringworthy.operators.sketches import heavy_customers
from ringworthy.plans import sketches
from ringworthy.statements import load_statement
from tests.helpers import (
    assert_matches_reference_sql,
    to_pandas,
    collect_rows,
    query_duckdb_pandas,
)


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_tolerance(spark, data_dir):
    activity = query_duckdb_pandas(
        data_dir,
        """
        SELECT DISTINCT DATE '2026-09-30' - txn_date AS age, customer_id,
               ifnull(channel IN ('mobile', 'online'), false) AS digital
        FROM bank_transactions WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL
        """,
    )
    groups = {"all": activity, "digital": activity[activity.digital]}
    customer_ids_by_age = {
        name: rows.set_index("age").customer_id.sort_index()
        for name, rows in groups.items()
    }
    estimates = collect_rows(sketches.approx_active_customers(spark, data_dir))
    last_day = max(estimates)[0]
    assert len({row[:2] for row in estimates}) == len(estimates) == 1080
    for day, group, estimate in estimates:
        age_days = (last_day - day).days
        exact_count = customer_ids_by_age[group].loc[age_days : age_days + 89].nunique()
        assert abs(estimate - exact_count) <= (
            max(0.03 * exact_count, 1) if exact_count else 0
        )


def assert_quantiles(estimates: list[tuple], source_pdf: pd.DataFrame) -> None:
    """Assert that each quantile estimate is a value in its group with rank error at most 0.002.

    ``source_pdf`` has two grouping columns followed by ``value``. Null group keys must be
    encoded as '-'.
    """
    grouped = source_pdf.dropna(subset="value").groupby(list(source_pdf.columns[:2]))
    values_by_group = {key: rows.to_numpy(float) for key, rows in grouped.value}
    actual_rows = [
        tuple("-" if value is None else value for value in row) for row in estimates
    ]
    assert {row[:2] for row in actual_rows} == values_by_group.keys()
    for first_key, second_key, percentile, row_count, estimate in actual_rows:
        values = values_by_group[first_key, second_key]
        assert row_count == len(values) and estimate in values
        assert (
            (values < estimate).mean() - 0.002
            <= percentile / 100
            <= (values <= estimate).mean() + 0.002
        )


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    amounts = query_duckdb_pandas(
        data_dir,
        """
        SELECT date_trunc('month', txn_date)::DATE AS month, ifnull(category, '-') AS category,
               amount::DOUBLE AS value
        FROM bank_transactions WHERE txn_date IS NOT NULL
        """,
    )
    assert_quantiles(
        collect_rows(sketches.approx_amount_quantiles(spark, data_dir)), amounts
    )


def test_feature_quantiles_are_within_rank_tolerance(spark, data_dir):
    feature_cols = ["deposit_balance", "checking_balance", "days_since_last_txn"]
    feature_cols += ["activity_ratio", "inflow_ratio"]
    feature_values = query_duckdb_pandas(
        data_dir, load_statement("customer_segments")
    ).melt("segment", feature_cols)
    assert_quantiles(
        collect_rows(sketches.approx_feature_quantiles(spark, data_dir)), feature_values
    )


def test_heavy_customers_match_reference_without_broadcast(spark, awkward_dir):
    heavy_hitters_df = heavy_customers(
        Bank(spark, awkward_dir).transactions, broadcast_limit=0
    )
    assert_matches_reference_sql(heavy_hitters_df, "heavy_customers", awkward_dir)


def test_lift_intervals_match_customer_bootstrap(spark, large_dir):
    segments_df = Bank(spark, large_dir).segments
    intervals = to_pandas(validation.reason_lift_intervals(segments_df))
    assert len(intervals) == 20
    assert (
        (0 <= intervals.lift_low) & (intervals.lift_low <= intervals.lift_high)
    ).all()

    customers = query_duckdb_pandas(large_dir, load_statement("listing"))
    sample_indices = np.random.default_rng(0).integers(
        len(customers), size=(1000, len(customers))
    )
    for row in intervals[intervals.customers >= 50].itertuples():
        has_reason = (customers.reason == row.reason).to_numpy()[sample_indices]
        has_profile = (customers.true_profile == row.true_profile).to_numpy()[
            sample_indices
        ]
        lifts = (
            (has_reason & has_profile).mean(axis=1)
            / has_reason.mean(axis=1)
            / has_profile.mean(axis=1)
        )
        expected = np.percentile(lifts, [2.5, 50, 97.5])
        actual = [row.lift_low, row.lift, row.lift_high]
        assert actual == pytest.approx(expected, abs=lifts.std() / 2)

    repartitioned_intervals = to_pandas(
        validation.reason_lift_intervals(segments_df.repartition(5))
    )
    assert sorted(repartitioned_intervals.lift_low) == sorted(intervals.lift_low)
