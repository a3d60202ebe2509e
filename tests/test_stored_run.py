"""Tests for stored runs: job chaining, querying and incremental updates."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from ringworthy import DEFAULTS, Bank, Thresholds, cli
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.plans import outreach, stored_run
from ringworthy.statements import load_statement
from tests.awkward_bank import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    get_parquet_mtimes,
    collect_rows,
    query_duckdb_rows,
    write_bank_extracts,
    write_extract,
)

JUNE = DEFAULTS.on(date(2026, 6, 30))
NEXT_WEEK = DEFAULTS.on(date(2026, 10, 7))
STRICTER_CONFIG = replace(DEFAULTS, thresholds=Thresholds(dormant_days=30))


def test_jobs_reuse_stored_upstream_tables(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = write_bank_extracts(tmp_path / "bank", **tables)
    output_dir = warehouse.folder.root
    outreach.customer_features(spark, data_dir, output_dir, JUNE)
    mtimes_after_features = get_parquet_mtimes(output_dir)
    assert outreach.run_stage(warehouse, "customer_segments") == "built"
    outreach.customer_segments(spark, data_dir, output_dir, STRICTER_CONFIG)
    mtimes_after_segments = get_parquet_mtimes(output_dir)
    targets_df = outreach.target_list(spark, data_dir, output_dir)
    assert (
        mtimes_after_features.items()
        <= mtimes_after_segments.items()
        <= get_parquet_mtimes(output_dir).items()
    )
    expected_df = Bank(spark, data_dir, STRICTER_CONFIG.on(JUNE.as_of)).targets
    assert_same_rows(
        collect_rows(targets_df), collect_rows(cast_decimals_to_double(expected_df))
    )
    assert outreach.run_stage(warehouse, "ranked_list") == "built"

    write_extract(Path(data_dir, "bank_accounts.parquet"), "bank_accounts", [])
    assert outreach.target_list(spark, data_dir, output_dir).isEmpty()
    assert outreach.load_stored_settings(warehouse).as_of == JUNE.as_of


def test_audit_queries_stored_run_without_source_extracts(
    spark, warehouse, awkward_dir, capsys
):
    output_dir = warehouse.folder.root
    settings = STRICTER_CONFIG.on(JUNE.as_of)
    outreach.run(warehouse, awkward_dir, settings)
    original_mtimes = get_parquet_mtimes(output_dir)
    audit_df = stored_run.stored_run_audit(
        spark.newSession(), "no extracts here", output_dir
    )
    assert set(collect_rows(audit_df.select("as_of_date", "dormant_days"))) == {
        (JUNE.as_of, 30)
    }
    reasons_df = Bank(spark, awkward_dir, settings).candidates.select(
        "customer_id", "reason"
    )
    assert_same_rows(
        collect_rows(audit_df.select("customer_id", "reason").dropna()),
        collect_rows(reasons_df),
    )

    def run_sql(query: str) -> int:
        return cli.main(["sql", "--output", output_dir, query])

    assert (
        run_sql(
            "WITH p AS (SELECT * FROM params) SELECT * FROM p ORDER BY 1 -- the date\n;"
        )
        == 0
    )
    assert "2026-06-30" in capsys.readouterr().out
    assert run_sql("INSERT INTO target_list SELECT * FROM target_list") == 1
    assert get_parquet_mtimes(output_dir) == original_mtimes


@pytest.mark.parametrize("starts_from_full_run", [False, True])
def test_incremental_update_matches_full_run_on_merged_tables(
    spark, warehouse, awkward_dir, monkeypatch, starts_from_full_run
):
    output_dir = warehouse.folder.root
    if starts_from_full_run:
        outreach.run(warehouse, awkward_dir)
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(stored_run.AccountStore, "read", lambda store: 1 / 0)
            stored_run.outreach_update_run(spark, awkward_dir, output_dir)
    result_df = stored_run.outreach_update_run(spark, awkward_dir, output_dir)

    for table, merge_statement in (
        ("transactions", "ledger_upsert"),
        ("accounts", "account_changes_merge"),
    ):
        columns, expected = query_duckdb_rows(
            awkward_dir, load_statement(merge_statement)
        )
        stored_df = cast_decimals_to_double(warehouse.read(table)).select(columns[:-1])
        assert_same_rows(collect_rows(stored_df), [row[:-1] for row in expected])
    bank_before = Bank(spark, awkward_dir)
    bank_after = Bank(spark, awkward_dir, NEXT_WEEK)
    bank_before.transactions = bank_before.transactions.distinct()
    bank_after.transactions, bank_after.accounts = map(
        warehouse.read, ("transactions", "accounts")
    )
    old_reasons = {row.customer_id: row.reason for row in bank_before.targets.collect()}
    ranked_rows = sorted(
        bank_after.targets.collect(), key=lambda r: (-r.priority_score, r.customer_id)
    )
    new_targets = {
        r.customer_id: (r.reason, r.priority_score, rank)
        for rank, r in enumerate(ranked_rows, 1)
    }
    expected = [
        (*row, old_reasons.get(row[0]), *new_targets.get(row[0], (None, None, None)))
        for row in collect_rows(
            cast_decimals_to_double(bank_after.segments).select(result_df.columns[:9])
        )
    ]
    assert_same_rows(collect_rows(result_df), expected)
    assert outreach.load_stored_settings(warehouse) == NEXT_WEEK
    assert not warehouse.read(f"feeds/{NEXT_WEEK.as_of}/quarantine").isEmpty()

    mtimes_before_rerun = get_parquet_mtimes(output_dir)
    assert_same_rows(
        collect_rows(stored_run.outreach_update_run(spark, awkward_dir, output_dir)),
        expected,
    )
    assert get_parquet_mtimes(output_dir) == mtimes_before_rerun


def test_full_run_discards_previous_incremental_updates(
    spark, warehouse, awkward_dir, tmp_path
):
    output_dir = warehouse.folder.root
    stored_run.outreach_update_run(spark, awkward_dir, output_dir)
    no_changes_dir = write_bank_extracts(
        tmp_path / "quiet", **generate_edge_case_tables() | {"account_changes": []}
    )
    outreach.run(warehouse, no_changes_dir)
    stored_run.outreach_update_run(spark, no_changes_dir, output_dir)
    assert_same_rows(
        collect_rows(warehouse.read("accounts")),
        collect_rows(Bank(spark, no_changes_dir).accounts),
    )
