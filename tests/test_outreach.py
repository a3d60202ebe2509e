"""Tests for the outreach pipeline: persisted outputs, validation and resume behaviour."""

from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ringworthy import DEFAULTS, Settings, Thresholds, cli
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.plans import outreach
from ringworthy.sources.extracts import SchemaError
from ringworthy.sources.warehouse import MissingTableError
from tests.awkward_bank import generate_edge_case_tables
from tests.helpers import (
    assert_matches_reference_sql,
    get_parquet_mtimes,
    write_bank_extracts,
    write_extract,
)

REPORTS = {
    "row_counts": "table_counts",
    "feature_summary": "feature_summary",
    "segment_summary": "segment_summary",
    "reason_summary": "reason_summary",
    "reason_validation": "reason_validation",
    "call_list": "call_list",
}


def built(actions: dict[str, str]) -> set[str]:
    return {table for table, action in actions.items() if action == "built"}


def assert_table_matches_reference_sql(
    warehouse, table: str, statement: str, data_dir: str
) -> None:
    assert_matches_reference_sql(
        cast_decimals_to_double(warehouse.read(table)), statement, data_dir
    )


def test_run_persists_inputs_reports_and_settings_and_registers_views(
    spark, warehouse, awkward_dir
):
    outreach.run(warehouse, awkward_dir, replace(DEFAULTS, window_days=10))
    assert built(outreach.run(warehouse, awkward_dir)) == {
        *outreach.INPUT_TABLES,
        *outreach.STAGES,
    }
    for report, statement in REPORTS.items():
        assert_table_matches_reference_sql(
            warehouse, f"reports/{report}", statement, awkward_dir
        )
    for view in ("contactable", "candidate_reasons"):
        assert_matches_reference_sql(
            cast_decimals_to_double(spark.table(view)), view, awkward_dir
        )
    extract_df = spark.read.parquet(f"{awkward_dir}/bank_transactions.parquet")
    assert extract_df.exceptAll(warehouse.read("transactions")).isEmpty()
    assert Settings.from_dict(warehouse.recall("settings")) == DEFAULTS
    assert Thresholds(**warehouse.recall("segment_thresholds")) == DEFAULTS.thresholds
    assert dict(warehouse.read("customer_features").dtypes)["inflow_prior"].startswith(
        "decimal"
    )


def test_failed_run_resumes_from_last_completed_stage(
    warehouse, awkward_dir, monkeypatch
):
    def build_failing_segments(features, thresholds):
        return features.withColumn(
            "segment", F.raise_error("executor lost").cast("string")
        )

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(outreach.segments, "customer_segments", build_failing_segments)
        outreach.run(warehouse, awkward_dir)
    mtimes_before_resume = get_parquet_mtimes(warehouse.folder.root)
    with pytest.raises(MissingTableError):
        outreach.run_stage(warehouse, "target_list")

    actions = outreach.run(warehouse, awkward_dir, resume=True)
    assert built(actions) == {"customer_segments", "target_list", "ranked_list"}
    assert (
        mtimes_before_resume.items()
        <= get_parquet_mtimes(warehouse.folder.root).items()
    )
    assert_table_matches_reference_sql(
        warehouse, "ranked_list", "ranked_list", awkward_dir
    )


def test_resume_rebuilds_changed_and_downstream_tables(warehouse, tmp_path):
    tables = generate_edge_case_tables()
    data_dir = write_bank_extracts(tmp_path / "bank", **tables)
    outreach.run(warehouse, data_dir)
    assert built(outreach.run(warehouse, data_dir, resume=True)) == set()

    stricter_settings = replace(DEFAULTS, thresholds=Thresholds(dormant_days=30))
    expected_rebuilt = {"customer_segments", "target_list", "ranked_list"}
    assert (
        built(outreach.run(warehouse, data_dir, stricter_settings, resume=True))
        == expected_rebuilt
    )

    accounts_subset = tables["bank_accounts"][:50]
    write_extract(
        Path(data_dir, "bank_accounts.parquet"), "bank_accounts", accounts_subset
    )
    actions = outreach.run(warehouse, data_dir, stricter_settings, resume=True)
    assert built(actions) == {"accounts", *outreach.STAGES}


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda table: table.drop_columns("amount"), "amount is missing"),
        (
            lambda table: table.set_column(3, "txn_date", table[3].cast("string")),
            "txn_date is str",
        ),
    ],
)
def test_invalid_extract_schema_fails_before_any_write(
    warehouse, tmp_path, damage, complaint
):
    ledger_path = Path(
        write_bank_extracts(tmp_path / "bank"), "bank_transactions.parquet"
    )
    pq.write_table(damage(pq.read_table(ledger_path)), ledger_path)
    with pytest.raises(SchemaError, match=complaint):
        outreach.run(warehouse, str(ledger_path.parent))
    assert not warehouse.folder.exists()


def test_target_list_with_duplicate_customers_is_not_persisted(warehouse, tmp_path):
    tables = generate_edge_case_tables()
    tables["bank_customers"] *= 2
    with pytest.raises(outreach.InvalidTargetListError):
        outreach.run(warehouse, write_bank_extracts(tmp_path / "bank", **tables))
    assert not warehouse.has("target_list")


def test_cli_runs_individual_stages_with_stored_settings(
    warehouse, awkward_dir, tmp_path, capsys
):
    output_args = ["--output", warehouse.folder.root]
    assert cli.main(["stage", "customer_features", *output_args]) == 1
    assert "has not finished" in capsys.readouterr().err

    settings_path = tmp_path / "settings.json"
    settings_path.write_text(json.dumps({"thresholds": {"new_customer_months": 1000}}))
    load_args = ["load_bank_tables", "--data", awkward_dir, "--as-of", "2026-10-31"]
    assert cli.main([*load_args, *output_args]) == 0
    assert cli.main(["stage", "customer_features", *output_args]) == 0
    assert (
        cli.main(
            [
                "stage",
                "customer_segments",
                "--settings",
                str(settings_path),
                *output_args,
            ]
        )
        == 0
    )
    joined_in_march = F.col("joined_date") == date(2026, 3, 31)
    row = warehouse.read("customer_segments").filter(joined_in_march).first()
    assert (row.tenure_months, row.segment) == (7, "New")
    assert cli.main(["outreach_resume", "--data", awkward_dir, *output_args]) == 0
    assert "|customer_segments|reused" in capsys.readouterr().out
    assert warehouse.recall("settings")["as_of"] == "2026-10-31"


def test_cli_prints_and_persists_report(warehouse, awkward_dir, capsys):
    assert (
        cli.main(
            ["table_counts", "--data", awkward_dir, "--output", warehouse.folder.root]
        )
        == 0
    )
    assert "|customers   |120" in capsys.readouterr().out
    assert warehouse.read("results/table_counts").count() == 3
