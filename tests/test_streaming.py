"""Tests for streaming job state across micro-batches and recovery from mid-batch failures."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ringworthy import DEFAULTS, Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.statements import load_statement
from ringworthy.stores import keyed_table
from ringworthy.stores.batch_log import IDS_PER_RANGE, BatchLog
from ringworthy.streaming import arrivals, ledger
from ringworthy.streaming.arrivals import DeduplicatedLog
from ringworthy.streaming.calls import CallResponses, stream_call_response
from ringworthy.streaming.feed import FeedUpsert
from ringworthy.streaming.holdings import Holdings
from ringworthy.streaming.job import StreamJob
from ringworthy.streaming.replay import read_parquet_stream
from tests import helpers
from tests.awkward_bank import generate_edge_case_tables
from tests.helpers import (
    ago,
    assert_matches_reference_sql,
    collect_rows,
    make_transaction,
)

LEDGER_TABLE = "bank_transactions"


class StreamInputDirs:
    """Streaming input directories, one per source extract, populated one file at a time."""

    def __init__(self, base_dir: Path, *names: str) -> None:
        self._folders = {name: base_dir / name for name in names}
        self._file_numbers = count()
        for input_dir in self._folders.values():
            input_dir.mkdir()

    def deliver(self, name: str, rows: list[dict]) -> None:
        file = self._folders[name] / f"{next(self._file_numbers)}.parquet"
        helpers.write_extract(file, name, rows)

    def drain(self, job: StreamJob) -> list[tuple]:
        """Run the job on all available input and return the rows of its output table."""
        streams = [
            read_parquet_stream(
                job.warehouse.spark, str(input_dir), helpers.EXTRACTS[name].schema
            )
            for name, input_dir in self._folders.items()
        ]
        job.start(*streams, availableNow=True).awaitTermination()
        return sorted(collect_rows(job.table.read()), key=str)


@pytest.mark.parametrize(
    ("job_type", "name", "sources"),
    [
        (ledger.DailyTotals, "stream_daily_totals", [LEDGER_TABLE]),
        (ledger.CustomerActivity, "stream_customer_activity", [LEDGER_TABLE]),
        (ledger.TargetList, "stream_target_list", [LEDGER_TABLE]),
        (ledger.ActivityEpisodes, "stream_activity_episodes", [LEDGER_TABLE]),
        (ledger.SalaryAlerts, "stream_salary_alerts", [LEDGER_TABLE]),
        (FeedUpsert, "stream_feed_upsert", ["txn_feed"]),
        (Holdings, "stream_holdings", ["account_changes"]),
        (CallResponses, "stream_call_response", ["call_attempts", LEDGER_TABLE]),
    ],
)
def test_recovers_from_crash_after_write_without_data_loss_or_duplicates(
    job_type, name, sources, spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    bank = Bank(spark, awkward_dir)
    tables = generate_edge_case_tables()
    input_dirs = StreamInputDirs(tmp_path, *sources)
    original_append = BatchLog.append
    # Use narrow ID ranges so that state spans several partitions even for this small dataset.
    monkeypatch.setattr(arrivals, "IDS_PER_RANGE", 2000)
    monkeypatch.setattr(keyed_table, "IDS_PER_RANGE", 100)

    def append_then_fail(*args, **kwargs):
        original_append(*args, **kwargs)
        raise ConnectionError

    def process_chunk(chunk_index: int | None) -> StreamJob:
        job = job_type(warehouse)
        if job_type is ledger.TargetList:
            job.start_from(bank.customers, bank.accounts)
        if job_type is Holdings:
            job.start_from(bank.accounts)
        for source in sources if chunk_index is not None else []:
            input_dirs.deliver(source, tables[source][chunk_index::3])
        input_dirs.drain(job)
        return job

    process_chunk(0)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "append", append_then_fail)
        process_chunk(1)
    job = process_chunk(2)
    assert_matches_reference_sql(
        cast_decimals_to_double(job.table.read().drop("sent_at")), name, awkward_dir
    )
    if job_type is FeedUpsert:
        verdicts = helpers.query_duckdb_pandas(
            awkward_dir, load_statement("txn_feed_ingest")
        )
        quarantined = helpers.to_pandas(job.quarantine.read())
        assert sorted(quarantined.message_id) == sorted(
            verdicts.message_id[verdicts.verdict != "ok"]
        )


def test_salary_alert_is_raised_closed_and_retracted(warehouse, tmp_path):
    input_dirs = StreamInputDirs(tmp_path, LEDGER_TABLE)
    job = ledger.SalaryAlerts(warehouse)

    def process_salary_payments(*ages: int) -> list[tuple]:
        input_dirs.deliver(
            LEDGER_TABLE,
            [make_transaction(age, age, category="salary") for age in ages],
        )
        return input_dirs.drain(job)

    assert process_salary_payments(239, 150) == [(1, ago(150), ago(60), 2, None)]
    assert process_salary_payments(59) == [(1, ago(150), ago(60), 2, ago(59))]
    assert process_salary_payments(60) == []


def test_late_arriving_row_merges_two_episodes(warehouse, tmp_path):
    input_dirs = StreamInputDirs(tmp_path, LEDGER_TABLE)
    job = ledger.ActivityEpisodes(warehouse)
    input_dirs.deliver(
        LEDGER_TABLE, [make_transaction(1, 190), make_transaction(2, 10)]
    )
    assert input_dirs.drain(job) == [
        (1, ago(190), ago(190), 1, -50, True),
        (1, ago(10), ago(10), 1, -50, False),
    ]
    input_dirs.deliver(LEDGER_TABLE, [make_transaction(3, 100)])
    assert input_dirs.drain(job) == [(1, ago(190), ago(10), 3, -150, False)]


def test_target_list_matches_reference_before_and_after_each_batch(
    spark, warehouse, awkward_dir, tmp_path
):
    bank = Bank(spark, awkward_dir)
    tables = generate_edge_case_tables()
    input_dirs = StreamInputDirs(tmp_path, LEDGER_TABLE)
    job = ledger.TargetList(warehouse)
    job.start_from(bank.customers, bank.accounts)
    for start, end in ((0, 0), (0, 150), (150, 900)):
        input_dirs.deliver(LEDGER_TABLE, tables[LEDGER_TABLE][start:end])
        input_dirs.drain(job)
        reference_dir = helpers.write_bank_extracts(
            tmp_path / str(end), **tables | {LEDGER_TABLE: tables[LEDGER_TABLE][:end]}
        )
        assert_matches_reference_sql(
            cast_decimals_to_double(job.table.read()),
            "stream_target_list",
            reference_dir,
        )


def test_target_list_prunes_unaffected_customer_partitions(spark, warehouse, tmp_path):
    customers = [{"customer_id": customer_id} for customer_id in (1, 3 * IDS_PER_RANGE)]
    bank = Bank(
        spark, helpers.write_bank_extracts(tmp_path / "bank", bank_customers=customers)
    )
    input_dirs = StreamInputDirs(tmp_path, LEDGER_TABLE)
    job = ledger.TargetList(warehouse)
    job.start_from(bank.customers, bank.accounts)
    (pruned_file,) = Path(job.warehouse.path("customers")).glob(
        "*/customer_id_range=3/*.parquet"
    )
    # Corrupt the file so that any read of this partition fails.
    pruned_file.write_bytes(b"not Parquet")
    input_dirs.deliver(LEDGER_TABLE, [make_transaction(1, 10)])
    assert input_dirs.drain(job) == [] and job.table.has(1)


@pytest.mark.parametrize(
    "order", [("call_attempts", LEDGER_TABLE), (LEDGER_TABLE, "call_attempts")]
)
def test_call_response_window_has_microsecond_precision_in_either_arrival_order(
    warehouse, tmp_path, order
):
    called_at = datetime(2026, 3, 20, 2, 30)
    microsecond = timedelta(microseconds=1)
    window_end = called_at + timedelta(days=14)
    rows_by_source = {
        "call_attempts": [
            {
                "call_id": 1,
                "customer_id": 1,
                "called_at": called_at,
                "disposition": "reached",
            }
        ],
        LEDGER_TABLE: [
            make_transaction(txn_id, 0, str(10**txn_id), posted_at=posted_at)
            for txn_id, posted_at in enumerate(
                [
                    called_at,
                    called_at + microsecond,
                    window_end,
                    window_end + microsecond,
                ]
            )
        ],
    }
    input_dirs = StreamInputDirs(tmp_path, *rows_by_source)
    for source in order:
        input_dirs.deliver(source, rows_by_source[source] * 2)
        stored_rows = input_dirs.drain(CallResponses(warehouse))
    assert stored_rows == [(1, 1, called_at, 2, Decimal(110), called_at + microsecond)]


def test_restart_with_different_settings_raises(warehouse, tmp_path):
    input_dirs = StreamInputDirs(tmp_path, LEDGER_TABLE)
    input_dirs.drain(ledger.CustomerActivity(warehouse))
    with pytest.raises(ValueError, match="other settings"):
        input_dirs.drain(ledger.CustomerActivity(warehouse, DEFAULTS.on(ago(1))))


def test_replay_into_existing_output_raises(spark, awkward_dir, tmp_path):
    ledger.stream_customer_activity(spark, awkward_dir, str(tmp_path))
    with pytest.raises(FileExistsError):
        ledger.stream_customer_activity(spark, awkward_dir, str(tmp_path))


def test_directory_source_streams_in_place_and_resumes(
    spark, warehouse, awkward_dir, tmp_path
):
    tables = generate_edge_case_tables()
    output_dir = warehouse.folder.root
    calls_table = "call_attempts"
    helpers.write_extract(
        tmp_path / f"{calls_table}.parquet", calls_table, tables[calls_table]
    )
    for chunk_index in (0, 1):
        file = tmp_path / f"{LEDGER_TABLE}.parquet" / f"{chunk_index}.parquet"
        helpers.write_extract(file, LEDGER_TABLE, tables[LEDGER_TABLE][chunk_index::2])
        if chunk_index:
            os.utime(file, (0, 86_400))
        result_df = stream_call_response(spark, str(tmp_path), output_dir)
    assert_matches_reference_sql(result_df, "stream_call_response", awkward_dir)
    assert not any(
        "inbox" in file or "waiting" in file
        for file in helpers.get_parquet_mtimes(output_dir)
    )


def test_deduplication_reads_only_matching_id_partitions(spark, warehouse):
    log = DeduplicatedLog(warehouse, "log", "id bigint", "id")
    for batch_id in range(6):
        log.admit(
            batch_id,
            spark.range(batch_id * IDS_PER_RANGE, batch_id * IDS_PER_RANGE + 10),
        )
    batch_df = spark.range(IDS_PER_RANGE, 7 * IDS_PER_RANGE, 5 * IDS_PER_RANGE)
    scanned_partitions = {
        Path(file).parent.name for file in log.earlier(6, batch_df).inputFiles()
    }
    assert scanned_partitions == {"id_range=1"}
    assert collect_rows(log.admit(6, batch_df)) == [(6 * IDS_PER_RANGE,)]
