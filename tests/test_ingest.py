"""Tests for validating raw messages and upserting feeds into stored tables."""

from __future__ import annotations

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ringworthy import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import feed
from ringworthy.plans import ingest
from ringworthy.sources.warehouse import MissingTableError
from ringworthy.stores.accounts import AccountStore
from ringworthy.stores.ledger import MonthlyLedger
from ringworthy.streaming.feed import stream_feed_upsert
from tests.helpers import (
    ago,
    assert_matches_reference_sql,
    get_parquet_mtimes,
    collect_rows,
    make_transaction,
    write_bank_extracts,
)

VALID_PAYLOAD = {
    "txn_id": 1,
    "account_id": 2,
    "customer_id": 3,
    "txn_date": "2026-10-01",
    "amount": "-1.5",
}


def payload(**overrides: object) -> str:
    return json.dumps(VALID_PAYLOAD | overrides)


def make_payload_with_raw_value(field: str, raw_value: str) -> str:
    return payload(**{field: "HERE"}).replace('"HERE"', raw_value)


def make_message(message_id: int, raw_payload: str | None) -> dict:
    return {
        "message_id": message_id,
        "sent_at": datetime(2026, 10, 1),
        "payload": raw_payload,
    }


# The invalid payloads below are synthetic test data.
PAYLOADS_BY_STATUS = {
    "ok": [
        f" \n{payload()}\t",
        payload(txn_id=2**63 - 1, account_id=-(2**63)),
        payload(txn_date="2024-02-29", amount="9" * 16 + ".99"),
        payload(txn_date="0001-01-01", amount="007"),
        payload(
            category=7,
            channel={"a": 1},
            extra={"txn_id": "inner"},
            TXN_ID="other",
            _seal=1,
        ),
        make_payload_with_raw_value("extra", '{"twice": 1, "twice": 1e999}'),
        payload(memo='\U0001f381 "}] ' * 20_000),
    ],
    "malformed": [
        None,
        "",
        " ",
        "null",
        "7",
        '""',
        json.dumps(payload()),
        f"[{payload()}]",
        payload()[:-1],
        payload() + "}",
        payload() + "]",
        payload() + payload(),
        f"{payload()},{payload()}",
        payload() + ',{"_seal": ""}]',
        payload().replace('"', "'"),
        make_payload_with_raw_value("extra", "NaN"),
        make_payload_with_raw_value("txn_id", "01"),
        make_payload_with_raw_value("category", '"caf\\u0e9"'),
        make_payload_with_raw_value("category", '"a\tb"'),
        make_payload_with_raw_value("channel", '"\\q"'),
    ],
    "bad_id": [
        "{}",
        *(
            payload(txn_id=invalid_id)
            for invalid_id in (None, "1", 1.0, True, [1], 2**63, 10**50)
        ),
        make_payload_with_raw_value("customer_id", "1e2"),
        payload().replace("account_id", "Account_Id"),
        payload(account_id=None, txn_date=None, amount=None),
    ],
    "bad_date": [
        payload(txn_date=invalid_date, amount=None)
        for invalid_date in (
            None,
            20261001,
            "2026-02-29",
            "2026-1-01",
            "2026-10-01\n",
            "2026-10-01T00:00",
        )
    ],
    "bad_amount": [
        payload(amount=invalid_amount)
        for invalid_amount in (
            None,
            1.5,
            "",
            "+1",
            "1.",
            ".5",
            "1.234",
            " 1",
            "1\n",
            "1e3",
            "١",
            "1" * 17,
        )
    ],
}


def test_ingest_assigns_expected_validation_status(spark, tmp_path):
    cases = [
        (status, text) for status, texts in PAYLOADS_BY_STATUS.items() for text in texts
    ]
    messages = [
        make_message(message_id, text) for message_id, (_, text) in enumerate(cases)
    ]
    output_dir = str(tmp_path / "out")
    validated_df = ingest.txn_feed_ingest(
        spark, write_bank_extracts(tmp_path, txn_feed=messages * 2), output_dir
    )
    rows = validated_df.orderBy("message_id").collect()
    assert [(row.verdict, cases[row.message_id][1]) for row in rows] == cases
    assert (rows[1].txn_id, rows[1].account_id) == (2**63 - 1, -(2**63))
    assert (rows[4].txn_id, rows[4].category, rows[4].channel) == (1, None, None)

    transactions_df = spark.read.parquet(f"{output_dir}/feed_transactions")
    assert transactions_df.filter("message_id = 2").first().amount == Decimal(
        "9999999999999999.99"
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/feed_quarantine").orderBy(
        "message_id"
    )
    assert collect_rows(quarantine_df.select("verdict", "payload")) == [
        c for c in cases if c[0] != "ok"
    ]


def test_accepts_large_and_deeply_nested_valid_payloads(spark, tmp_path):
    edge_case_payloads = [
        make_payload_with_raw_value("category", '{"a": 1, "a": 2}'),
        make_payload_with_raw_value("extra", "1" * 12_000),
        make_payload_with_raw_value("extra", "[" * 100_000 + "]" * 100_000),
        payload(**{"k" * 60_000: 1}),
        make_payload_with_raw_value("extra", "[" * 100_000 + "]" * 99_999),
    ]
    data_dir = write_bank_extracts(
        tmp_path,
        txn_feed=[make_message(*args) for args in enumerate(edge_case_payloads)],
    )
    validated_rows = sorted(ingest.txn_feed_ingest(spark, data_dir).collect())
    assert [row.verdict for row in validated_rows] == ["ok"] * 4 + ["malformed"]
    assert ingest.ledger_upsert(spark, data_dir).first().amount == -1.5
    assert stream_feed_upsert(spark, data_dir).first().versions == 4


def test_malformed_status_matches_strict_json_parser(spark):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Delete or substitute a single character at every position of a synthetic payload.
    base_payload = payload(category="caf\u00e9", extra={"a": [1.5, None]})
    replacements = ["", *'{}[]",:\\\t0-e']
    mutations = [
        base_payload[:i] + char + base_payload[i + 1 :]
        for i in range(len(base_payload))
        for char in replacements
    ]
    messages_df = spark.createDataFrame(
        pa.table({"text": mutations, "payload": mutations})
    )
    for text, status in collect_rows(
        feed.validate_messages(messages_df).select("text", "verdict")
    ):
        assert (status != "malformed") == is_json_object(text), text


@pytest.fixture
def small_ledger(spark, warehouse, tmp_path):
    """Return a ledger with January, July and September partitions, and a one-message feed.

    The message moves the only July transaction to September.
    """
    bank = Bank(
        spark,
        write_bank_extracts(
            tmp_path / "bank",
            bank_transactions=[
                make_transaction(1, 70),
                make_transaction(2, 0),
                make_transaction(3, 260),
            ]
            * 2,
            txn_feed=[make_message(1, payload(txn_date=str(ago(1))))],
        ),
    )
    ledger = MonthlyLedger(warehouse)
    ledger.start_from(bank.transactions)
    return ledger, ingest.store_feed(warehouse, bank.feed)[0]


def collect_txn_partitions(ledger: MonthlyLedger) -> list[tuple]:
    return sorted(collect_rows(ledger.read().select("txn_id", "txn_month", "origin")))


EXPECTED_MERGED_ROWS = [
    (1, "2026-09", "updated"),
    (2, "2026-09", "kept"),
    (3, "2026-01", "kept"),
]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    warehouse, small_ledger
):
    ledger, messages_df = small_ledger
    january_mtimes = get_parquet_mtimes(warehouse.path("ledger/txn_month=2026-01"))
    assert ledger.upsert(messages_df) == ["2026-07", "2026-09"]
    assert collect_txn_partitions(ledger) == EXPECTED_MERGED_ROWS
    assert (
        get_parquet_mtimes(warehouse.path("ledger/txn_month=2026-01")) == january_mtimes
    )

    mtimes_after_upsert = get_parquet_mtimes(warehouse.path("ledger"))
    assert ledger.upsert(messages_df) == []
    assert get_parquet_mtimes(warehouse.path("ledger")) == mtimes_after_upsert


def test_upsert_recovers_from_partial_write_on_retry(
    warehouse, small_ledger, monkeypatch
):
    ledger, messages_df = small_ledger
    replace_partitions = warehouse.replace_partitions

    def drop_partition_and_fail(name, rows, column, values):
        replace_partitions(name, rows.limit(0), column, ["2026-09"])
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(warehouse, "replace_partitions", drop_partition_and_fail)
        ledger.upsert(messages_df)
    with pytest.raises(MissingTableError):
        ledger.read()
    MonthlyLedger(warehouse).upsert(messages_df)
    assert collect_txn_partitions(ledger) == EXPECTED_MERGED_ROWS


def test_ledger_upsert_is_independent_of_batching(spark, warehouse, awkward_dir):
    bank = Bank(spark, awkward_dir)
    ledger = MonthlyLedger(warehouse)
    ledger.start_from(bank.transactions)
    messages_df, _ = ingest.store_feed(warehouse, bank.feed)
    for batch_filter in ("message_id > 150", "message_id < 80", "message_id > 60"):
        ledger.upsert(messages_df.filter(batch_filter))
    merged_df = ledger.read().select(*feed.TRANSACTION_FIELDS, "posted_at", "origin")
    assert_matches_reference_sql(
        cast_decimals_to_double(merged_df), "ledger_upsert", awkward_dir
    )


def test_account_merge_handles_out_of_order_and_duplicate_changes(
    spark, warehouse, awkward_dir
):
    bank = Bank(spark, awkward_dir)
    AccountStore(warehouse).start_from(bank.accounts)
    for batch_filter in (
        "hour(changed_at) > 12",
        "hour(changed_at) <= 12",
        "change_id < 200",
    ):
        store = AccountStore(warehouse)
        store.merge(store.next_batch(), bank.account_changes.filter(batch_filter))
    assert_matches_reference_sql(
        cast_decimals_to_double(store.read()), "account_changes_merge", awkward_dir
    )
    unknown_type_df = (
        bank.account_changes.filter("change_type = 'UPDATE'")
        .select("change_id")
        .distinct()
    )
    assert sorted(collect_rows(store.quarantine.read().select("change_id"))) == sorted(
        collect_rows(unknown_type_df)
    )


def test_cleanse_partitions_full_rows_by_month_and_overwrites_on_rerun(
    spark, awkward_dir, empty_dir, tmp_path
):
    validated_df = ingest.ledger_cleanse(spark, awkward_dir, str(tmp_path))
    clean_df = spark.read.parquet(f"{tmp_path}/cleansed_ledger/part=clean")
    source_df = Bank(spark, awkward_dir).transactions
    assert clean_df.count() == validated_df.filter("verdict = 'ok'").count()
    assert clean_df.select(source_df.columns).exceptAll(source_df).isEmpty()
    assert Path(tmp_path, "cleansed_ledger/part=clean/txn_month=2026-09").is_dir()
    ingest.ledger_cleanse(spark, empty_dir, str(tmp_path))
    assert get_parquet_mtimes(tmp_path) == {}


def test_quality_report_lists_every_failing_row(spark, awkward_dir, tmp_path):
    ingest.source_quality_report(spark, awkward_dir, str(tmp_path))
    failures_df = spark.read.parquet(f"{tmp_path}/quality_failures")
    reported_ids_df = failures_df.filter("check_name = 'date_missing'").select("row_id")
    missing_date_df = Bank(spark, awkward_dir).transactions.filter(F.isnull("txn_date"))
    assert sorted(collect_rows(reported_ids_df)) == sorted(
        collect_rows(missing_date_df.select("txn_id").distinct())
    )
