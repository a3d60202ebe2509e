"""Tests for call sheet exports, call assignments and fitted targeting settings."""

from __future__ import annotations

import csv
import math
from dataclasses import replace
from functools import partial
from itertools import product

import pyarrow as pa

from ringworthy import DEFAULTS, Bank, Settings
from ringworthy.operators import calling as calling_operators
from ringworthy.operators.ranking import first_rows
from ringworthy.plans import calling, campaigns, targeting, what_if
from ringworthy.sources import call_sheets
from tests.helpers import assert_matches_reference_sql, to_pandas, collect_rows


def test_call_sheet_export_writes_ranked_csv_and_removes_stale_branches(
    spark, sample_dir, awkward_dir, tmp_path
):
    calling.branch_call_sheets(spark, sample_dir, str(tmp_path))
    sheets_df = calling.branch_call_sheets(spark, awkward_dir, str(tmp_path))
    branch_dirs = [
        path for path in (tmp_path / "call_sheets").iterdir() if path.is_dir()
    ]
    assert len(branch_dirs) == sheets_df.select("branch").distinct().count()
    for branch_dir in branch_dirs:
        rows = []
        for csv_path in sorted(branch_dir.glob("*.csv")):
            with csv_path.open(newline="", encoding="utf-8") as csv_file:
                rows += csv.DictReader(csv_file)
        assert [int(row["branch_rank"]) for row in rows] == list(
            range(1, len(rows) + 1)
        )
        assert len({row["branch"] for row in rows}) == 1
        assert "true_profile" not in rows[0]


def test_branch_names_round_trip_through_export(spark, warehouse):
    branch_names = [
        None,
        "",
        "\\N",
        "x" * 9000,
        *map("".join, product('\r\n" ,\\\0', repeat=2)),
    ]
    branches_df = spark.createDataFrame(
        pa.table({"branch": branch_names, "customer_id": range(len(branch_names))})
    )
    targets_df = branches_df.selectExpr(
        "*",
        "'R' AS reason",
        "1D AS priority_score",
        "1.00 AS deposit_balance",
        "'.' AS rationale",
    )
    call_sheets.write(warehouse, calling_operators.build_branch_sheets(targets_df))
    exported_rows = call_sheets.read(warehouse).orderBy("customer_id").collect()
    assert [row.branch for row in exported_rows] == branch_names


def test_holdout_is_unbiased_ten_percent_of_each_stratum(spark, warehouse, large_dir):
    assignments = to_pandas(
        calling.holdout_assignment(spark, large_dir, warehouse.folder.root)
    )
    assignments["held"] = assignments.arm == "holdout"
    strata = assignments.groupby(["branch", "reason"], dropna=False)
    assert (strata.held.sum() == (strata.size() + 5) // 10).all()
    expected_mean = (
        strata.priority_score.mean() * strata.held.sum()
    ).sum() / assignments.held.sum()
    standard_error = assignments.priority_score.std() / math.sqrt(
        assignments.held.sum()
    )
    assert (
        abs(assignments[assignments.held].priority_score.mean() - expected_mean)
        < 4 * standard_error
    )
    assert collect_rows(
        warehouse.read("holdout_assignment").select("seed").distinct()
    ) == [(42,)]


def test_holdout_depends_on_seed_not_partitioning(spark, sample_dir):
    def collect_holdout_rows(df, seed):
        assignments_df = calling_operators.holdout_assignment(df, seed)
        return set(collect_rows(assignments_df.where("arm = 'holdout'")))

    targets_df = Bank(spark, sample_dir).targets
    assert (
        collect_holdout_rows(targets_df, 1)
        == collect_holdout_rows(targets_df.repartition(7), 1)
        != collect_holdout_rows(targets_df, 2)
    )


def test_team_assignment_matches_reference_above_merge_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        calling_operators, "first_rows", partial(first_rows, merge_limit=0)
    )
    assignments_df = calling.team_capacity_assignment(spark, awkward_dir)
    assert_matches_reference_sql(
        assignments_df, "team_capacity_assignment", awkward_dir
    )


def test_invalid_rules_are_reported_with_failure_reason(spark, warehouse, awkward_dir):
    targeting.custom_reason_targets(spark, awkward_dir, warehouse.folder.root)
    assert dict(
        collect_rows(
            warehouse.read("reports/unusable_rules").select("rule_id", "fault")
        )
    ) == {
        7: "urgency_out_of_range",
        8: "urgency_out_of_range",
        9: "unknown_feature",
        10: "unknown_comparison",
        11: "missing_bound",
        12: "missing_bound",
        13: "unknown_feature",
    }


def test_fitted_thresholds_can_be_applied_as_settings(spark, warehouse, sample_dir):
    best_df = what_if.fitted_thresholds(spark, sample_dir, warehouse.folder.root).where(
        "is_best"
    )
    fitted_settings = Settings.from_dict(warehouse.recall("fitted_settings"))
    assert replace(fitted_settings, thresholds=DEFAULTS.thresholds) == DEFAULTS
    segments_df = Bank(spark, sample_dir, fitted_settings).activity
    cooling_df = segments_df.where("segment = 'Cooling' AND true_profile IS NOT NULL")
    assert cooling_df.count() == best_df.first().flagged


def test_fitted_urgencies_are_stored_for_all_reasons(spark, warehouse, sample_dir):
    campaigns.uplift_target_list(spark, sample_dir, warehouse.folder.root)
    urgencies = warehouse.recall("fitted_urgencies")
    assert list(urgencies) == [reason.code for reason in DEFAULTS.targeting.reasons]
    assert min(urgencies.values()) >= 0 and max(urgencies.values()) == 1
