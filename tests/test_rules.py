"""Tests of features, segments, reasons and scores against hand-computed values for 15 customers."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ringworthy import DEFAULTS, Bank, Reason, Settings, Targeting, Thresholds
from ringworthy.models.profiles import model_reason_codes
from ringworthy.operators import reports, targeting, validation
from ringworthy.plans.history import late_row_restatement
from ringworthy.plans.targeting import call_list
from tests.helpers import collect_rows, make_transaction, write_bank_extracts


def make_card_purchases(days_ago: int, count: int = 1) -> list[tuple]:
    return [(days_ago, "-50", "card_purchase")] * count


def make_salary_payments(days_ago: int, count: int) -> list[tuple]:
    return [(days_ago, "2000", "salary")] * count


def moved(days_ago: int, amount: str, count: int = 1) -> list[tuple]:
    return [(days_ago, amount, "transfer_in")] * count


# customer_id -> (checking balance, transactions, segment, reasons by descending urgency, score).
CASES = {
    1: (
        "20000",
        make_card_purchases(10) + make_card_purchases(100),
        "Stable",
        "IDLE_CASH",
        38.0,
    ),
    2: (
        "20000",
        make_card_purchases(10) + make_card_purchases(100, 5),
        "Cooling",
        "ATTRITION_RISK",
        100.0,
    ),
    3: ("500", make_card_purchases(90), "Dormant", "REACTIVATE", 28.4),
    4: (
        "1000",
        make_salary_payments(120, 2),
        "Dormant",
        "SALARY_LOST,REACTIVATE",
        38.8,
    ),
    5: (
        "2562.50",
        make_card_purchases(5, 2) + make_card_purchases(179),
        "Growing",
        "CROSS_SELL",
        20.1,
    ),
    6: ("50000", make_card_purchases(1), "New", "IDLE_CASH", None),
    7: ("15000", make_card_purchases(59), "Stable", "IDLE_CASH", 34.0),
    8: (None, [], "Dormant", "REACTIVATE", None),
    9: (
        "25000",
        make_card_purchases(10)
        + make_salary_payments(100, 2)
        + make_card_purchases(100, 3),
        "Cooling",
        "ATTRITION_RISK,SALARY_LOST,IDLE_CASH",
        60.0,
    ),
    10: (
        "15000",
        make_card_purchases(60, 6)
        + make_card_purchases(100, 8)
        + make_card_purchases(180),
        "Stable",
        "",
        None,
    ),
    11: ("16000", moved(0, "125") + moved(100, "100"), "Growing", "IDLE_CASH", 35.0),
    12: (
        "499.99",
        moved(364, "-10") + moved(365, "-20"),
        "Dormant",
        "REACTIVATE",
        None,
    ),
    13: ("600", make_card_purchases(-3), "Stable", "", None),
    14: ("4999.99", moved(89, "500") + moved(90, "10", 5), "Cooling", "", None),
    15: (
        "1250",
        moved(1, "1249.60") + moved(100, "1000"),
        "Growing",
        "CROSS_SELL",
        19.0,
    ),
}
JOINED_DATES = {6: date(2026, 4, 1), 7: date(2026, 3, 31)}
LABELS = {2: "attriting", 14: "attriting", 5: "growing", 11: "growing"}
LABELS |= dict.fromkeys((3, 4, 8, 12), "dormant")
ADDITIONAL_ACCOUNTS = [
    (2, "savings", "80000", "open"),
    (11, "checking", "-500", "open"),
    (11, "credit_card", "250", "open"),
    (11, "savings", "9000", "closed"),
]


@pytest.fixture(scope="module")
def bank(spark, tmp_path_factory) -> Bank:
    accounts = [
        (customer_id, "checking", case[0], "open")
        for customer_id, case in CASES.items()
        if case[0]
    ]
    transactions = [
        (customer_id, *row) for customer_id, case in CASES.items() for row in case[1]
    ]
    data_dir = write_bank_extracts(
        tmp_path_factory.mktemp("cases"),
        bank_customers=[
            {
                "customer_id": customer_id,
                "joined_date": JOINED_DATES.get(customer_id, date(2020, 1, 15)),
                "true_profile": LABELS.get(customer_id, "stable"),
            }
            for customer_id in CASES
        ],
        bank_accounts=[
            {
                "account_id": account_id,
                "customer_id": customer_id,
                "account_type": account_type,
                "current_balance": Decimal(balance),
                "status": status,
            }
            for account_id, (customer_id, account_type, balance, status) in enumerate(
                accounts + ADDITIONAL_ACCOUNTS
            )
        ],
        bank_transactions=[
            make_transaction(
                txn_id, days_ago, amount, customer_id=customer_id, category=category
            )
            for txn_id, (customer_id, days_ago, amount, category) in enumerate(
                transactions
            )
        ],
    )
    return Bank(spark, data_dir)


def test_segment_reasons_and_score_per_customer(bank):
    audit_rows = targeting.build_targeting_audit(bank.segments).collect()
    actual = {
        r.customer_id: (r.segment, r.matched_reasons, r.priority_score)
        for r in audit_rows
    }
    assert actual == {customer_id: case[2:] for customer_id, case in CASES.items()}
    outcomes = {r.customer_id: r.outcome for r in audit_rows if r.outcome != "listed"}
    assert outcomes == {
        6: "too_new",
        8: "low_deposits",
        12: "low_deposits",
    } | dict.fromkeys((10, 13, 14), "no_reason")


def test_feature_edge_cases(bank):
    features = {row.customer_id: row for row in bank.features.collect()}
    assert (features[6].tenure_months, features[7].tenure_months) == (5, 6)
    assert (features[7].activity_ratio, features[7].inflow_ratio) == (None, None)
    assert (
        features[8].days_since_last_txn,
        features[8].product_count,
        features[8].has_loan,
    ) == (9999, 0, False)
    assert (features[10].txn_prior, features[10].activity_ratio) == (8, 0.75)
    assert (features[11].checking_balance, features[11].deposit_balance) == (
        15500,
        16250,
    )
    assert (features[11].product_count, features[11].has_savings) == (2, False)
    assert features[12].net_flow_12m == -10
    assert (
        features[13].days_since_last_txn,
        features[13].txn_recent,
        features[13].outflow_recent,
    ) == (-3, 1, 50)
    assert features[15].inflow_ratio == 1.25


def test_call_list_sort_order(bank):
    calls = targeting.call_list(bank.targets).collect()
    assert [call.customer_id for call in calls] == [2, 9, 4, 1, 11, 7, 3, 5, 15]


def test_report_values_and_sort_order(bank):
    assert collect_rows(reports.reason_summary(bank.targets)) == [
        ("ATTRITION_RISK", 2, 0.13, 80.0),
        ("IDLE_CASH", 3, 0.05, 35.7),
        ("CROSS_SELL", 2, 0.0, 19.6),
        ("REACTIVATE", 1, 0.0, 28.4),
        ("SALARY_LOST", 1, 0.0, 38.8),
    ]
    assert collect_rows(validation.reason_validation(bank.targets)) == [
        ("IDLE_CASH", 3, 0.0, 0.0, 33.3, 66.7),
        ("ATTRITION_RISK", 2, 50.0, 0.0, 0.0, 50.0),
        ("CROSS_SELL", 2, 0.0, 0.0, 50.0, 50.0),
        ("REACTIVATE", 1, 0.0, 100.0, 0.0, 0.0),
        ("SALARY_LOST", 1, 0.0, 100.0, 0.0, 0.0),
    ]
    segment_counts = [
        row[:2] for row in collect_rows(reports.segment_summary(bank.segments))
    ]
    assert segment_counts == [
        ("Cooling", 3),
        ("New", 1),
        ("Stable", 4),
        ("Growing", 3),
        ("Dormant", 4),
    ]


def test_label_column_is_optional_and_does_not_affect_call_list(spark, bank):
    expected = collect_rows(targeting.call_list(bank.targets))
    for customers_df in (
        bank.customers.drop("true_profile"),
        bank.customers.withColumn("true_profile", F.lit("dormant")),
    ):
        modified_bank = Bank(spark, bank.data_dir)
        modified_bank.customers = customers_df
        assert collect_rows(targeting.call_list(modified_bank.targets)) == expected


def test_settings_override_thresholds_reasons_and_scoring(spark, bank):
    settings = Settings(
        thresholds=Thresholds(dormant_days=60),
        targeting=Targeting(
            min_deposits=1000,
            value_weight_pct=50,
            value_cap=10_000,
            reasons=(
                Reason("ANY", 0.25, "segment = 'Dormant'", "Quiet."),
                Reason(
                    "RICH",
                    0.8125,
                    "segment = 'Dormant' AND deposit_balance > 9999",
                    "Rich.",
                ),
            ),
        ),
    )
    targets_df = Bank(spark, bank.data_dir, settings).targets
    assert sorted(
        collect_rows(targets_df.select("customer_id", "reason", "priority_score"))
    ) == [
        (4, "ANY", 17.5),
        (10, "RICH", 90.6),
        (14, "ANY", 37.5),
    ]


def test_as_of_date_shifts_all_lookback_windows(spark, bank):
    next_day_df = Bank(spark, bank.data_dir, DEFAULTS.on(date(2026, 10, 1))).segments
    segments = dict(collect_rows(next_day_df.select("customer_id", "segment")))
    assert (segments[5], segments[6], segments[14]) == ("Stable", "Stable", "Dormant")


def test_target_list_scans_ledger_once_with_column_pruning(bank):
    plan = bank.targets._jdf.queryExecution().sparkPlan().toString()
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "txn_date" in line
    ]
    assert "memo" not in scan and "channel" not in scan and "posted_at" not in scan
    assert "Window" not in plan and "Python" not in plan


def test_codegen_method_size_is_below_jit_limit(spark, bank, capsys):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", False)
    for job in (call_list, late_row_restatement, model_reason_codes):
        job(no_aqe_session, bank.data_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_settings_round_trip_and_reject_invalid_input():
    settings = replace(DEFAULTS, window_days=30, thresholds=Thresholds(dormant_days=45))
    assert Settings.from_dict(settings.to_dict()) == settings
    assert (
        Settings.from_dict({"window_days": 30, "thresholds": {"dormant_days": 45}})
        == settings
    )
    with pytest.raises(TypeError):
        Settings.from_dict({"thresholds": {"dormant_weeks": 6}})
    with pytest.raises(ValueError):
        Reason("LOUD", 1.5, "true", "Too urgent.")
    with pytest.raises(ValueError):
        Targeting(value_cap=0)
