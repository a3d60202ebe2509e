"""Boundary-case tests on small datasets with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, time
from decimal import Decimal

import pytest

from ringworthy import catalog
from tests.helpers import (
    make_account,
    ago,
    customer,
    collect_rows,
    make_transaction,
    write_bank_extracts,
)

JOBS = catalog.discover_jobs()


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns the output rows as a set. Omitted tables are empty."""

    def run_job(job_name: str, **tables: list[dict]) -> set[tuple]:
        rows = collect_rows(
            JOBS[job_name](spark, write_bank_extracts(tmp_path / job_name, **tables))
        )
        assert len(rows) == len(set(rows))
        return set(rows)

    return run_job


def make_power_of_two_transactions(*ages: int, **overrides: object) -> list[dict]:
    """Build transactions with amounts 1, 2, 4, ... so that a sum identifies the rows included."""
    return [
        make_transaction(n, age, str(2**n), **overrides) for n, age in enumerate(ages)
    ]


def make_snapshot(age: int, account_id: int, balance: str, **overrides: object) -> dict:
    return make_account(account_id, balance, **overrides) | {"snapshot_date": ago(age)}


def test_monthly_cash_flow(run):
    ledger = [
        make_transaction(1, 600, "1000"),
        *[make_transaction(2, 0, "-50")] * 2,
        make_transaction(3, 30, "20"),
        make_transaction(4, 29) | {"amount": None},
        make_transaction(5, 0, "7", txn_date=None),
        make_transaction(6, -1, "5"),
    ]
    actual = run(
        "monthly_cash_flow", bank_customers=[customer(1)], bank_transactions=ledger
    )
    assert len(actual) == 18 and actual > {
        (1, date(2025, 4, 1), 0, 0, 0, 1000),
        (1, date(2026, 8, 1), 1, 20, 0, 1020),
        (1, date(2026, 9, 1), 3, 0, 100, 920),
    }


def test_rolling_activity(run):
    assert run(
        "rolling_activity",
        bank_transactions=make_power_of_two_transactions(180, 179, 90, 89, 0),
    ) == {
        (1, ago(180), 1, 0, 1, 0, None),
        (1, ago(179), 2, 0, 3, 0, None),
        (1, ago(90), 2, 1, 6, 1, 2),
        (1, ago(89), 2, 2, 12, 3, 1),
        (1, ago(0), 2, 2, 24, 6, 1),
    }


def test_category_channel_trends(run):
    rows = zip(
        make_power_of_two_transactions(89, 90, 179, -5, 180), ["a", "b", None, "a", "c"]
    )
    ledger = [row | {"category": category} for row, category in rows]
    assert run("category_channel_trends", bank_transactions=ledger) == {
        (1, "category", "b", 0, 1, 0, 2, 1),
        (1, "category", None, 0, 1, 0, 4, 2),
        (1, "category", "a", 2, 0, 9, 0, 3),
        (1, "channel", "mobile", 2, 2, 9, 6, 1),
    }


def test_deposit_trend(run):
    snapshots = [
        make_snapshot(20, 1, "100"),
        *(
            make_snapshot(10, n, amount, customer_id=1)
            for n, amount in enumerate(["-50", "200", "100"])
        ),
        make_snapshot(0, 1, "900", status="closed"),
        make_snapshot(0, 5, "7"),
    ]
    actual = run("deposit_trend", account_snapshots=snapshots)
    assert actual == {(1, 3, 100, 0, -5, 300), (5, 1, 7, 7, None, 0)}


def test_salary_cadence(run):
    ages = {1: (71, 61, 41, 41, 31), 2: (60, 50, 30, -1), 3: (20, 10)}
    ledger = [
        row
        for n in ages
        for row in make_power_of_two_transactions(
            *ages[n], customer_id=n, category="salary"
        )
    ]
    actual = run("salary_cadence", bank_transactions=ledger)
    assert actual == {(1, 4, ago(31), 10, 31, True), (2, 3, ago(30), 15, 30, False)}


def test_dormancy_spells_and_reactivation_curve(run):
    ledger = make_power_of_two_transactions(400, 310, 219, 90, -1)
    assert run("dormancy_spells", bank_transactions=ledger) == {
        (1, ago(310), ago(220), ago(219), 1),
        (1, ago(219), ago(129), ago(90), 39),
        (1, ago(90), ago(0), None, 0),
    }
    curve = run("reactivation_curve", bank_transactions=ledger)
    assert curve == {(0, 3, 0, 1, 1), (1, 2, 1, 0, 0.5), (39, 1, 1, 0, 0)}


def test_cohort_retention(run):
    joined_dates = {1: date(2026, 7, 31), 2: date(2026, 9, 30), 3: None}
    customers = [customer(n, joined_date=day) for n, day in joined_dates.items()]
    ledger = [
        *make_power_of_two_transactions(30, 31, category="salary"),
        *make_power_of_two_transactions(30, 0, customer_id=2),
    ]
    july, august, september = (date(2026, month, 1) for month in (7, 8, 9))
    assert run(
        "cohort_retention", bank_customers=customers, bank_transactions=ledger
    ) == {
        (july, july, 1, 0, 0, 0),
        (july, august, 1, 1, 1, 1),
        (july, september, 2, 1, 0, 0.5),
    }


def test_product_affinity(run):
    holdings = [
        (1, "checking"),
        (1, "checking"),
        (1, "savings"),
        (2, "checking"),
        (4, "loan"),
    ]
    accounts = [
        make_account(n, "1", customer_id=c, account_type=t)
        for n, (c, t) in enumerate(holdings)
    ]
    actual = run(
        "product_affinity",
        bank_accounts=[*accounts, make_account(9, "1", status="closed")],
    )
    assert len(actual) == 6 and actual > {
        ("checking", "savings", 2, 1, 1, 0.5, 1.5),
        ("savings", "checking", 1, 1, 0, 1, 1.5),
        ("checking", "loan", 2, 0, 2, 0, 0),
    }


def test_date_spine(run):
    accounts = [
        make_account(1, "0", status="closed"),
        make_account(2, "0", customer_id=1, account_type="savings"),
        make_account(3, "0"),
    ]
    ledger = [
        *make_power_of_two_transactions(0, 0, 540, -1),
        *make_power_of_two_transactions(539, customer_id=None),
    ]
    actual = run(
        "date_spine",
        bank_customers=[customer(1)],
        bank_accounts=accounts,
        bank_transactions=ledger,
    )
    assert actual == {
        (1, 1, age, ago(age), {0: 2, 539: 1}.get(age, 0)) for age in range(540)
    }


def test_threshold_what_if_handles_many_scenarios(run):
    scenarios = [
        {
            "scenario_id": days,
            "dormant_days": days,
            "growing_inflow_ratio": float("nan"),
        }
        for days in range(10_001)
    ]
    actual = run(
        "threshold_what_if",
        bank_customers=[customer(1)],
        bank_accounts=[make_account(1, "600")],
        bank_transactions=make_power_of_two_transactions(60),
        threshold_scenarios=[*scenarios, {"scenario_id": -1}],
    )
    dormant_rows = {(days, "Dormant", 1, 1, 1, 600) for days in range(61)}
    assert actual == dormant_rows | {
        (days, "Stable", 1, 0, 0, 0) for days in (-1, *range(61, 10_001))
    }


def test_custom_reason_targets_handles_many_rules(run):
    def make_rule(bound: int) -> dict:
        condition = {"feature": "deposit_balance", "comparison": ">=", "bound": bound}
        urgency = min(bound // 2 / 4000, 1)
        return {
            "rule_id": bound,
            "reason": "R",
            "urgency": urgency,
            "conditions": [condition],
        }

    actual = run(
        "custom_reason_targets",
        bank_customers=[customer(1)],
        bank_accounts=[make_account(1, "7500")],
        reason_rules=[make_rule(bound) for bound in range(10_001)],
    )
    assert actual == {(1, 7500, "R", None, 7501, 6 + 37.5)}


def test_score_weight_what_if(run):
    actual = run(
        "score_weight_what_if",
        bank_customers=[customer(1), customer(2)],
        bank_accounts=[make_account(1, "500"), make_account(2, "15000")],
        bank_transactions=make_power_of_two_transactions(0, customer_id=2),
    )
    assert len(actual) == 12 and actual > {
        (20, 25_000, "REACTIVATE", 1, 500, 0),
        (40, 25_000, "IDLE_CASH", 1, 15_000, 1),
        (40, 75_000, "REACTIVATE", 1, 500, 0),
        (60, 75_000, "IDLE_CASH", 1, 15_000, 1),
    }


def test_window_length_what_if(run):
    customers = [customer(1, true_profile="attriting")]
    ledger = make_power_of_two_transactions(29, 30, 30, 30, 30, 59)
    actual = run(
        "window_length_what_if", bank_customers=customers, bank_transactions=ledger
    )
    longer_window_rows = {(days, "Stable", 1, 0, 1) for days in (60, 90, 120, 180)}
    assert actual == {(30, "Cooling", 1, 1, 1), *longer_window_rows}


def test_call_attribution(run):
    def make_call(
        call_id: int, customer_id: int, age: int, **overrides: object
    ) -> dict:
        defaults = {
            "called_at": datetime.combine(ago(age), time(23)),
            "disposition": "reached",
        }
        return {
            "call_id": call_id,
            "customer_id": customer_id,
            "member_id": 7,
            **defaults,
            **overrides,
        }

    actual = run(
        "call_attribution",
        bank_accounts=[make_account(n, "0", opened_date=ago(0)) for n in (1, 2, 3)],
        call_attempts=[
            make_call(1, 1, 30),
            make_call(2, 1, 30, member_id=None),
            make_call(3, 1, 1, disposition="Reached"),
            make_call(4, 2, 31),
            make_call(5, 3, 0),
            make_call(6, 3, -1),
        ],
        campaign_members=[{"member_id": 7, "campaign": "c", "reason": "r"}],
    )
    assert actual == {
        (1, 1, "checking", 2, 30, None, None),
        (3, 3, "checking", 5, 0, "c", "r"),
    }


def test_campaign_activity_change(run):
    members = [
        {
            "member_id": n,
            "customer_id": n,
            "campaign": "c",
            "arm": "call",
            "assigned_date": day,
        }
        for n, day in ((1, ago(90)), (2, ago(90)), (3, ago(89)))
    ]
    ledger = make_power_of_two_transactions(181, 180, 91, 90, 89, 0, -1)
    actual = run(
        "campaign_activity_change", campaign_members=members, bank_transactions=ledger
    )
    assert actual == {("c", None, "call", 2, 2, 2, 6, 48, 1)}


def test_reason_backtest(run):
    actual = run(
        "reason_backtest",
        bank_customers=[customer(1), customer(2)],
        account_snapshots=[make_snapshot(92, 1, "1000"), make_snapshot(92, 2, "1000")],
        bank_accounts=[make_account(1, "499.99"), make_account(2, "500")],
        bank_transactions=[
            *make_power_of_two_transactions(92, 91, customer_id=2),
            *make_power_of_two_transactions(-1),
        ],
    )
    assert actual == {
        ("REACTIVATE", 1, 1, 1, 1000, 499.99),
        ("NONE", 1, 0, 0, 1000, 500),
    }


def test_late_row_restatement(run):
    late_txn = make_transaction(1, 30, posted_at=datetime(2026, 9, 1))
    on_time_txn = make_transaction(
        2, 30, customer_id=2, posted_at=datetime.combine(ago(30), time.max)
    )
    customers = [customer(1), customer(2)]
    ledger = [late_txn, late_txn, on_time_txn]
    actual = run(
        "late_row_restatement", bank_customers=customers, bank_transactions=ledger
    )
    assert actual == {(ago(30), 1, "Dormant", "Stable", 2)}


def test_feature_drift(run):
    customers = [customer(1), customer(2)]
    actual = run(
        "feature_drift",
        bank_customers=customers,
        bank_transactions=make_power_of_two_transactions(0),
    )
    assert len(actual) == 48 and actual > {
        (ago(30), "txn_recent", 2, 0, 0, 0),
        (ago(0), "txn_recent", 2, 0, 0.5, 0.5),
        (ago(0), "days_since_last_txn", 2, 0, 4999.5, 0.5),
        (ago(0), "activity_ratio", 0, 2, None, None),
    }


@pytest.mark.parametrize(
    "job", ["monthly_cash_flow", "rolling_activity", "category_channel_trends"]
)
def test_sum_of_max_amounts_does_not_overflow(run, job):
    ledger = [make_transaction(n, 0, "9" * 16 + ".99") for n in range(10)]
    actual = run(job, bank_customers=[customer(1)], bank_transactions=ledger)
    assert any(1e17 in row for row in actual)


def test_sum_of_max_amounts_is_stored_without_precision_loss(
    spark, warehouse, tmp_path
):
    max_amount = "9" * 16 + ".99"
    data_dir = write_bank_extracts(
        tmp_path,
        bank_customers=[customer(1)],
        bank_accounts=[make_account(n, max_amount, customer_id=1) for n in range(10)],
        bank_transactions=[
            make_transaction(n, 0, "-"[: n % 2] + max_amount) for n in range(21)
        ],
    )
    JOBS["customer_features"](spark, data_dir, warehouse.folder.root)
    row = warehouse.read("customer_features").first()
    max_decimal = Decimal(max_amount)
    assert (row.deposit_balance, row.inflow_recent) == (
        10 * max_decimal,
        11 * max_decimal,
    )
    assert (row.outflow_recent, row.net_flow_12m) == (10 * max_decimal, max_decimal)
