"""Tests that jobs avoid redundant scans of large tables and handle edge-case rows correctly."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, time

import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row

from ringworthy import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import keys
from ringworthy.plans import ingest
from ringworthy.runtime import session
from ringworthy.stores.ledger import MonthlyLedger
from ringworthy.streaming import arrivals
from ringworthy.streaming.calls import CallResponses
from tests.helpers import (
    ago,
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    make_transaction,
    write_bank_extracts,
)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a copy of ``df`` that blocks predicate pushdown, and an accumulator of rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row: Row) -> Row:
        rows_read.add(1)
        return row

    return df.sparkSession.createDataFrame(df.rdd.map(count_row), df.schema), rows_read


def count_file_scans(plans: list[str], *substrings: str) -> int:
    """Count the FileScan nodes in the query plans that contain all of ``substrings``."""
    lines = "\n".join(plans).splitlines()
    return sum(
        all(substring in line for substring in ("FileScan", *substrings))
        for line in lines
    )


def call(call_id: int, days_ago: int, **overrides: object) -> dict:
    """Build a call attempt record, defaulting to a 09:00 call that reached customer 1."""
    return {
        "call_id": call_id,
        "customer_id": 1,
        "called_at": datetime.combine(ago(days_ago), time(9)),
        "disposition": "reached",
    } | overrides


def test_micro_batch_joins_each_posting_once_for_existing_and_new_calls(
    spark, warehouse, tmp_path, written, monkeypatch
):
    monkeypatch.setattr(arrivals, "IDS_PER_RANGE", 2)
    batches = [
        (
            [
                call(1, 20),
                call(2, 20, customer_id=None),
                call(3, 90),
                call(4, 20, customer_id=2),
            ],
            [
                make_transaction(1, 18, "1"),
                make_transaction(2, 15, "10"),
                make_transaction(3, 15, amount="-5"),
            ],
        ),
        (
            [
                call(1, 20),
                call(5, 19),
                call(6, 19, disposition=None),
                call(7, 16, customer_id=3),
            ],
            [
                make_transaction(2, 15, "10"),
                make_transaction(4, 19, "100"),
                make_transaction(5, 14) | {"amount": None},
                make_transaction(6, 14, "1000", customer_id=None),
                make_transaction(7, 5, "10000"),
            ],
        ),
        ([], []),
    ]
    job = CallResponses(warehouse)
    all_calls = []
    all_txns = []
    for version, (calls, txns) in enumerate(batches, 1):
        tables = {"call_attempts": calls * 2, "bank_transactions": txns * 2}
        bank = Bank(spark, write_bank_extracts(tmp_path / str(version), **tables))
        changes_df = job.changes(bank.call_attempts, bank.transactions)
        batch_df, rows_read = with_read_counter(changes_df)
        written.clear()
        job.apply(batch_df, version)

        assert count_file_scans(written, f"postings/{version:010d}", "inflow#") == bool(
            txns
        )
        assert rows_read.value <= 3 * changes_df.count()
        all_calls += calls
        all_txns += txns
        cumulative_dir = write_bank_extracts(
            tmp_path, call_attempts=all_calls, bank_transactions=all_txns
        )
        assert_matches_reference_sql(
            cast_decimals_to_double(job.table.read()),
            "stream_call_response",
            cumulative_dir,
        )


EDGE_CASE_LEDGER = [
    *[make_transaction(1, 10)] * 3,
    make_transaction(1, 10, "-51"),
    make_transaction(1, 100),
    *[make_transaction(2, 10, customer_id=None, txn_date=None, category=None)] * 2,
    *[make_transaction(None, 10)] * 2,
    make_transaction(3, 10, txn_date=date.min, customer_id=-(2**63)),
    make_transaction(4, 10, txn_date=date.max, customer_id=2**63 - 1),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_LEDGER, []], ids=["odd", "empty"])
def test_initial_ledger_load_scans_source_twice_and_drops_exact_duplicates(
    spark, warehouse, tmp_path, rows
):
    extract_df = Bank(
        spark, write_bank_extracts(tmp_path, bank_transactions=rows)
    ).transactions
    source_df, rows_read = with_read_counter(extract_df)
    ledger = MonthlyLedger(warehouse)
    ledger.start_from(source_df)
    assert rows_read.value == 2 * len(rows)
    assert set(ledger.read().columns) == {
        *extract_df.columns,
        "message_id",
        "origin",
        "txn_month",
    }
    assert_same_rows(
        collect_rows(ledger.read().select(extract_df.columns)),
        collect_rows(extract_df.distinct()),
    )


def test_skewed_ledger_write_balances_tasks_and_colocates_unskewed_customer_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1000)
    hot_key_txns = [make_transaction(n, 0, customer_id=-1) for n in range(-4000, 0)]
    other_txns = [make_transaction(n, n % 90, customer_id=n % 101) for n in range(6000)]
    bank = Bank(
        spark,
        write_bank_extracts(tmp_path, bank_transactions=hot_key_txns + other_txns),
    )
    ledger = MonthlyLedger(warehouse)
    ledger.start_from(bank.transactions)

    task_id_expr = "regexp_extract(input_file_name(), 'part-([0-9]+)')"
    stored_rows = collect_rows(
        ledger.read().selectExpr(task_id_expr, "txn_month", "customer_id")
    )
    rows_per_task = Counter(row[0] for row in stored_rows)
    assert len(rows_per_task) == 10 and max(rows_per_task.values()) < 1100
    assert len({row[:2] for row in stored_rows}) < len(rows_per_task) + 3
    assert len(set(stored_rows)) < len({row[1:] for row in stored_rows}) + len(
        rows_per_task
    )


def test_upsert_pushes_down_incoming_id_range_to_ledger_scan(spark, tmp_path, written):
    # Synthetic feed messages that update two rows and insert one.
    base_payload = {
        "account_id": 1,
        "customer_id": 1,
        "txn_date": str(ago(10)),
        "amount": "7.50",
    }
    messages = [
        {
            "message_id": n,
            "sent_at": datetime(2026, 10, 1),
            "payload": json.dumps(base_payload | txn_key),
        }
        for n, txn_key in enumerate({"txn_id": txn_id} for txn_id in (70, 90, 90, 500))
    ]
    rows = [make_transaction(n, 100 - n) for n in range(5, 100)] + EDGE_CASE_LEDGER
    data_dir = write_bank_extracts(tmp_path, bank_transactions=rows, txn_feed=messages)
    merged_rows = collect_rows(
        ingest.ledger_upsert(spark, data_dir).select("txn_id", "origin")
    )

    unchanged_rows = [
        (n, "kept") for n in (None, 1, 1, *range(1, 100)) if n not in (70, 90)
    ]
    assert_same_rows(
        merged_rows,
        [*unchanged_rows, (70, "updated"), (90, "updated"), (500, "inserted")],
    )
    for max_txn_id in (500, 90):
        pushed_filters = (
            f"GreaterThanOrEqual(txn_id,70), LessThanOrEqual(txn_id,{max_txn_id})"
        )
        assert count_file_scans(written, "/ledger]", pushed_filters) == 1


@pytest.mark.parametrize("ids", [[], [None], [None, 7], [-(2**63), 2**63 - 1]])
def test_bloom_filter_match_has_no_nulls_or_false_negatives(spark, ids):
    probe_ids = [None, -(2**63), 0, 7, 2**63 - 1]
    probe_df, build_df = (
        spark.createDataFrame([(n,) for n in values], "id long")
        for values in (probe_ids, ids)
    )
    match_by_id = dict(
        collect_rows(keys.with_bloom_filter_match(probe_df, build_df, "id", "maybe"))
    )
    assert match_by_id.keys() == set(probe_ids) and None not in match_by_id.values()
    assert all(match_by_id[n] for n in ids if n is not None)
