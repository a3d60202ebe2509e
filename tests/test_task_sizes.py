"""Tests that task count, not task size, grows with the ledger and that jobs avoid extra shuffles."""

from __future__ import annotations

import json
import re
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from ringworthy import catalog
from ringworthy.runtime import session
from tests.helpers import (
    make_account,
    ago,
    assert_matches_reference_sql,
    customer,
    get_executed_plan,
    make_transaction,
    write_bank_extracts,
)

JOBS = catalog.discover_jobs()
CUSTOMERS = 60
LEDGER_ROWS = 1200
ROWS_PER_TASK = 100
EXPECTED_TASKS = LEDGER_ROWS // ROWS_PER_TASK


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    """Simulate a large dataset by lowering rows per task and disabling auto broadcast joins."""
    monkeypatch.setattr(session, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory) -> str:
    """Write synthetic bank extracts and return their directory."""
    member_fields = {
        "campaign": "spring",
        "assigned_date": ago(120),
        "reason": "IDLE_CASH",
        "arm": "call",
    }
    payload_fields = {
        "account_id": 1,
        "customer_id": 1,
        "txn_date": str(ago(40)),
        "amount": "7.50",
    }
    return write_bank_extracts(
        tmp_path_factory.mktemp("sized"),
        bank_customers=[customer(n) for n in range(CUSTOMERS)],
        bank_accounts=[make_account(n, "5000") for n in range(CUSTOMERS)],
        bank_transactions=[
            make_transaction(
                n, 31 + n % 293, str(n % 90 - 40), customer_id=n % CUSTOMERS
            )
            for n in [*range(LEDGER_ROWS - 10), *range(10)]
        ],
        txn_feed=[
            {
                "message_id": n,
                "sent_at": datetime(2026, 10, 1),
                "payload": json.dumps(payload_fields | {"txn_id": n}),
            }
            for n in range(0, LEDGER_ROWS + 100, 25)
        ],
        campaign_members=[
            member_fields | {"member_id": n, "customer_id": n} for n in range(CUSTOMERS)
        ],
    )


def checked(spark, job_name: str, bank_dir: str) -> DataFrame:
    result_df = JOBS[job_name](spark, bank_dir)
    assert_matches_reference_sql(result_df, job_name, bank_dir)
    return result_df


def get_max_shuffle_partitions(plan: str, *key_columns: str) -> int:
    """Return the highest partition count among shuffles on exactly these columns, or 0 if none."""
    key_pattern = "".join(rf"{name}#\d+L?(?: ASC NULLS \w+)?, " for name in key_columns)
    return max(
        map(int, re.findall(rf"partitioning\({key_pattern}(\d+)\)", plan)), default=0
    )


def fewest_tasks(plan: str) -> int:
    """Return the lowest partition count among the plan's hash-partitioned shuffles."""
    return min(
        map(int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\), [A-Z]", plan))
    )


def count_full_ledger_shuffles(plans: list[str]) -> int:
    """Count shuffles downstream of a scan of all ledger columns, with no filter in between."""
    shuffle_count = 0
    for plan in plans:
        path_by_depth: dict[int, str] = {}
        for line in plan.splitlines():
            operator = line.lstrip(" :+-")
            depth = len(line) - len(operator)
            path_by_depth = {
                level: node for level, node in path_by_depth.items() if level < depth
            } | {depth: operator}
            if "FileScan" in operator and "memo#" in operator:
                operator_names = " ".join(
                    node.split()[0] for node in path_by_depth.values()
                )
                shuffle_count += operator_names.rpartition("Filter")[2].count(
                    "Exchange"
                )
    return shuffle_count


def test_campaign_activity_change_partitions_scale_with_ledger_size(spark, bank_dir):
    plan = get_executed_plan(checked(spark, "campaign_activity_change", bank_dir))
    assert get_max_shuffle_partitions(plan, "customer_id", "txn_date") >= EXPECTED_TASKS
    assert get_max_shuffle_partitions(plan, "customer_id") >= EXPECTED_TASKS


def test_campaign_features_partitions_scale_with_ledger_size(spark, bank_dir):
    plan = get_executed_plan(checked(spark, "campaign_features", bank_dir))
    assert (
        get_max_shuffle_partitions(plan, "customer_id", "txn_date", "day")
        >= EXPECTED_TASKS
    )
    assert get_max_shuffle_partitions(plan, "customer_id") >= EXPECTED_TASKS


def test_feature_refresh_sorts_daily_rows_in_small_partitions(
    spark, bank_dir, tmp_path
):
    refreshed_df = JOBS["features_incremental_refresh"](spark, bank_dir, str(tmp_path))
    assert_matches_reference_sql(refreshed_df, "customer_features", bank_dir)
    file_row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.rglob("days/part-*.parquet")
    ]
    assert max(file_row_counts) < 2 * ROWS_PER_TASK


def test_ledger_upsert_shuffles_full_ledger_only_on_initial_load(
    spark, bank_dir, written
):
    checked(spark, "ledger_upsert", bank_dir)
    assert count_full_ledger_shuffles(written) == 1


def test_sequential_ids_partitions_scale_with_ledger_size(spark, bank_dir, written):
    checked(spark, "sequential_ids", bank_dir)
    assert (
        get_max_shuffle_partitions(
            "\n".join(written), "txn_date", "account_id", "txn_id"
        )
        >= EXPECTED_TASKS
    )


def test_starting_and_updating_outreach_run_shuffles_ledger_once(
    spark, bank_dir, written
):
    assert JOBS["outreach_update_run"](spark, bank_dir).count() == CUSTOMERS
    assert count_full_ledger_shuffles(written) == 1


def test_uplift_model_partitions_scale_with_ledger_size(spark, bank_dir, written):
    assert JOBS["call_uplift_model"](spark, bank_dir).count() == CUSTOMERS
    plans = "\n".join(written)
    assert (
        get_max_shuffle_partitions(plans, "customer_id", "txn_date", "day")
        >= EXPECTED_TASKS
    )
    assert get_max_shuffle_partitions(plans, "customer_id") >= EXPECTED_TASKS


@pytest.mark.parametrize("name", ["call_uplift_model", "product_take_up_model"])
def test_outcome_model_join_and_aggregation_partitions_scale_with_input_size(
    name, spark, bank_dir, written
):
    assert JOBS[name](spark, bank_dir).count() == CUSTOMERS
    input_plans = [plan for plan in written if "bank_transactions" in plan]
    assert len(input_plans) == 2
    assert min(map(fewest_tasks, input_plans)) >= EXPECTED_TASKS


def test_campaign_features_uses_small_partitions_and_avoids_inner_sort_merge_join(
    spark, bank_dir
):
    plan = get_executed_plan(checked(spark, "campaign_features", bank_dir))
    assert fewest_tasks(plan) >= EXPECTED_TASKS
    assert not re.search(r"SortMergeJoin .* Inner", plan)


@pytest.mark.parametrize(
    ("setting", "own", "expected"),
    [
        ("spark.sql.files.maxPartitionBytes", "1GB", "16m"),
        ("spark.sql.files.maxPartitionBytes", "1048576", "1048576"),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", None, "4m"),
        ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "512k", "512k"),
        ("spark.sql.autoBroadcastJoinThreshold", "10485760b", "1m"),
        ("spark.sql.autoBroadcastJoinThreshold", "-1", "-1"),
        (
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
            None,
            str(EXPECTED_TASKS),
        ),
        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "500", "500"),
    ],
)
def test_with_small_tasks_keeps_stricter_settings_and_does_not_modify_caller_session(
    setting, own, expected, spark
):
    caller_session = spark.newSession()
    if own:
        caller_session.conf.set(setting, own)
    assert (
        session.with_small_tasks(caller_session, LEDGER_ROWS).conf.get(setting)
        == expected
    )
    assert caller_session.conf.get(setting, None) == own


def test_monthly_cash_flow_partitions_scale_with_input_size(spark, bank_dir):
    plan = get_executed_plan(checked(spark, "monthly_cash_flow", bank_dir))
    assert get_max_shuffle_partitions(plan, "customer_id") >= EXPECTED_TASKS


def test_rolling_activity_partitions_scale_with_ledger_size(spark, bank_dir):
    plan = get_executed_plan(checked(spark, "rolling_activity", bank_dir))
    assert get_max_shuffle_partitions(plan, "customer_id", "txn_date") >= EXPECTED_TASKS
    assert get_max_shuffle_partitions(plan, "customer_id") >= EXPECTED_TASKS
