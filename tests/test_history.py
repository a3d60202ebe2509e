"""Tests for backfills, history merges and incremental refreshes of stored tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ringworthy import DEFAULTS, Bank, Thresholds, cli
from ringworthy.functions.dates import month_ends
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import features
from ringworthy.plans import history
from ringworthy.plans.features import features_incremental_refresh
from ringworthy.sources import extracts, schemas
from ringworthy.stores.features import IncrementalFeatureStore
from ringworthy.stores.history import SegmentSnapshots, TargetListStore
from tests.awkward_bank import generate_edge_case_tables
from tests.helpers import (
    make_account,
    ago,
    assert_matches_reference_sql,
    assert_same_rows,
    customer,
    get_parquet_mtimes,
    collect_rows,
    make_transaction,
    write_bank_extracts,
    write_extract,
)

DATES = month_ends(DEFAULTS.as_of, 12)
LEDGER_TABLE = "bank_transactions"


def test_backfill_skips_completed_dates_and_rerun_overwrites_only_its_partition(
    spark, warehouse, awkward_dir
):
    inputs = Bank(spark, awkward_dir).open("customers", "transactions")
    fingerprints = extracts.fingerprints(
        spark, awkward_dir, schemas.CUSTOMERS, schemas.TRANSACTIONS
    )
    snapshots = SegmentSnapshots(warehouse, DEFAULTS, fingerprints)
    snapshots.build(*inputs, DATES[:5])
    mtimes_before = get_parquet_mtimes(warehouse.folder.root)
    snapshots.build(*inputs, [DATES[3]])
    changed_files = (
        mtimes_before.items() ^ get_parquet_mtimes(warehouse.folder.root).items()
    )
    assert changed_files and all(
        f"as_of_date={DATES[3]}" in file for file, _ in changed_files
    )

    failing_df = inputs[0].withColumn("joined_date", F.raise_error("lost").cast("date"))
    with pytest.raises(PySparkException):
        snapshots.build(failing_df, inputs[1], DATES[4:7])
    assert snapshots.unfinished(DATES) == DATES[4:]
    first_partition_mtimes = get_parquet_mtimes(
        warehouse.path(f"segment_backfill/as_of_date={DATES[0]}")
    )
    backfill_df = history.segment_backfill(spark, awkward_dir, warehouse.folder.root)
    assert_matches_reference_sql(backfill_df, "segment_backfill", awkward_dir)
    assert (
        get_parquet_mtimes(warehouse.path(f"segment_backfill/as_of_date={DATES[0]}"))
        == first_partition_mtimes
    )

    stricter_settings = replace(DEFAULTS, thresholds=Thresholds(dormant_days=9))
    assert snapshots.unfinished(DATES) == []
    assert (
        SegmentSnapshots(warehouse, stricter_settings, fingerprints).unfinished(DATES)
        == DATES
    )


def test_backfill_detects_late_data_and_reprocesses_requested_date(
    spark, warehouse, tmp_path
):
    data_dir = write_bank_extracts(tmp_path, bank_customers=[customer(1)])
    output_dir = warehouse.folder.root

    def get_latest_segment() -> str:
        return max(
            history.segment_backfill(spark, data_dir, output_dir).collect()
        ).segment

    assert get_latest_segment() == "Dormant"
    write_extract(
        tmp_path / f"{LEDGER_TABLE}.parquet", LEDGER_TABLE, [make_transaction(1, 5)]
    )
    assert get_latest_segment() == "Stable"
    mtimes_before = get_parquet_mtimes(output_dir)
    cli_args = ["segment_backfill", "--data", data_dir, "--output", output_dir]
    assert cli.main(cli_args) == 0 and get_parquet_mtimes(output_dir) == mtimes_before
    assert cli.main([*cli_args, "--redo", "2026-05-31"]) == 0
    changed_files = mtimes_before.items() ^ get_parquet_mtimes(output_dir).items()
    assert changed_files and all(
        "as_of_date=2026-05-31" in file for file, _ in changed_files
    )


def test_history_merge_is_idempotent_and_rejects_skipped_months(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    history.segment_history(spark, awkward_dir, output_dir)
    history.segment_history(
        spark, awkward_dir, output_dir, DEFAULTS.on(date(2026, 8, 31))
    )
    with pytest.raises(PySparkException, match="skipped"):
        history.segment_history(
            spark, awkward_dir, output_dir, DEFAULTS.on(date(2026, 11, 30))
        )
    rerun_df = history.segment_history(spark, awkward_dir, output_dir)
    assert_matches_reference_sql(rerun_df, "segment_history", awkward_dir)


def test_target_list_upsert_stores_new_list_and_is_idempotent(
    spark, warehouse, awkward_dir
):
    first_run_df = history.target_list_upsert(spark, awkward_dir, warehouse.folder.root)
    assert first_run_df.select("list_change").distinct().count() == 5
    rerun_df = history.target_list_upsert(spark, awkward_dir, warehouse.folder.root)
    assert collect_rows(rerun_df.select("list_change").distinct()) == [("unchanged",)]
    stored_df = cast_decimals_to_double(TargetListStore(warehouse).read())
    assert_matches_reference_sql(stored_df, "target_list", awkward_dir)


def test_incremental_features_match_full_rebuild_after_each_load(
    spark, warehouse, awkward_dir
):
    bank = Bank(spark, awkward_dir)
    load_id_col = F.col("txn_id") % 3
    for load_id, days_ago in enumerate([400, 399, 100, -300]):
        settings = DEFAULTS.on(ago(days_ago))
        batch_df = bank.transactions.filter(load_id_col == load_id)
        store = IncrementalFeatureStore(warehouse)
        store.apply(
            f"load {load_id}", batch_df, bank.customers, bank.accounts, settings
        )
        cumulative_df = bank.transactions.filter(load_id_col <= load_id)
        rebuilt_df = features.customer_features(
            bank.customers, bank.accounts, cumulative_df, settings
        )
        assert_same_rows(collect_rows(store.read()), collect_rows(rebuilt_df))


def test_incremental_refresh_resumes_from_previous_run(
    spark, warehouse, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    july_end = date(2026, 7, 31)
    initial_txns = [
        row
        for row in tables["bank_transactions"]
        if row["posted_at"].date() <= july_end
    ]
    later_txns = [
        row for row in tables["bank_transactions"] if row["posted_at"].date() > july_end
    ]
    for table_name, rows in (tables | {LEDGER_TABLE: initial_txns}).items():
        write_extract(tmp_path / f"{table_name}.parquet" / "july", table_name, rows)
    features_incremental_refresh(
        spark, str(tmp_path), warehouse.folder.root, DEFAULTS.on(july_end)
    )
    write_extract(
        tmp_path / f"{LEDGER_TABLE}.parquet" / "later", LEDGER_TABLE, later_txns
    )
    for _ in range(2):
        refreshed_df = features_incremental_refresh(
            spark, str(tmp_path), warehouse.folder.root
        )
    assert_matches_reference_sql(refreshed_df, "customer_features", awkward_dir)
    load_dates = [
        load["as_of"][5:] for load in IncrementalFeatureStore(warehouse).loads()
    ]
    assert load_dates == ["06-30", "07-15", "07-31", "08-31", "09-15", "09-30"]


def test_incremental_refresh_matches_full_rebuild_after_source_changes(
    spark, warehouse, tmp_path
):
    data_dir = str(tmp_path)
    output_dir = warehouse.folder.root

    def write_source_file(table_name: str, file_name: str, *rows: dict) -> None:
        write_extract(tmp_path / f"{table_name}.parquet" / file_name, table_name, rows)

    def refresh() -> list[int]:
        """Run a refresh, check it against a full rebuild and return the active load numbers."""
        actual_df = features_incremental_refresh(spark, data_dir, output_dir)
        assert_same_rows(
            collect_rows(actual_df),
            collect_rows(cast_decimals_to_double(Bank(spark, data_dir).features)),
        )
        return [load["number"] for load in IncrementalFeatureStore(warehouse).loads()]

    write_source_file("bank_customers", "a", customer(1))
    write_source_file("bank_accounts", "a", make_account(1, "1000"))
    write_source_file(
        LEDGER_TABLE,
        "a",
        make_transaction(1, 100),
        make_transaction(2, 20),
        make_transaction(3, 0),
    )
    assert refresh() == [0, 1, 2]
    write_source_file(
        LEDGER_TABLE,
        "tied and [earlier]",
        make_transaction(4, 0),
        make_transaction(5, 1),
        make_transaction(6, 95),
    )
    assert refresh() == [0, 1, 2, 3]
    write_source_file("bank_accounts", "a", make_account(1, "9000"))
    assert refresh() == [0, 1, 2, 3, 4]
    mtimes_before = get_parquet_mtimes(output_dir)
    assert (
        refresh() == [0, 1, 2, 3, 4] and get_parquet_mtimes(output_dir) == mtimes_before
    )
    write_source_file(
        LEDGER_TABLE, "a", make_transaction(1, 100, "70"), make_transaction(7, 40)
    )
    assert refresh() == [5, 6, 7]


def test_incremental_load_is_atomic_and_idempotent(spark, warehouse, awkward_dir):
    bank = Bank(spark, awkward_dir)
    store = IncrementalFeatureStore(warehouse)
    early_df, late_df = (
        bank.transactions.filter(predicate)
        for predicate in ("txn_id < 900", "txn_id >= 900")
    )
    store.apply("early", early_df, bank.customers, bank.accounts, DEFAULTS.on(ago(30)))
    rows_before = collect_rows(store.read())

    failing_df = bank.customers.withColumn(
        "branch", F.raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException):
        store.apply("late", late_df, failing_df, bank.accounts, DEFAULTS)
    assert_same_rows(collect_rows(store.read()), rows_before)

    for load_name, batch_df in (
        ("late", late_df),
        ("late", late_df),
        ("early", early_df),
    ):
        store.apply(load_name, batch_df, bank.customers, bank.accounts, DEFAULTS)
    assert_matches_reference_sql(
        cast_decimals_to_double(store.read()), "customer_features", awkward_dir
    )
    with pytest.raises(ValueError, match="back"):
        store.apply(
            "backwards", late_df, bank.customers, bank.accounts, DEFAULTS.on(ago(1))
        )
