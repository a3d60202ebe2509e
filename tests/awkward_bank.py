"""Generate a small bank dataset with frequent edge cases and data quality problems.

All data, including the malformed messages, is synthetic. It has values clustered at window and
threshold boundaries, tied timestamps, orphaned foreign keys and duplicate rows. Each table is
skewed, with one hot key holding about a third of the rows.
"""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, time
from decimal import Decimal

from ringworthy import DEFAULTS
from ringworthy.functions.dates import month_ends
from tests.helpers import ago

CUSTOMERS = range(1, 121)
POOLED, STRANGER = 7, 999

BRANCHES = [
    None,
    "",
    " ",
    "Quay",
    "Quay ",
    "QUAY",
    "a,b/c",
    'say "hi"',
    "two\nlines",
    "back\\",
]
BRANCHES += ["Café", "Café", "cr\r\nlf", "none", "#1", "支店", *["Main"] * 8]
BALANCES = [
    None,
    "-700",
    "0",
    "499.99",
    "500",
    "1000",
    "2562.50",
    "5000",
    "15000",
    "75000",
    "9e9",
]
AMOUNTS = [
    None,
    "0",
    "0.01",
    "-0.01",
    "100",
    "125",
    "1249.60",
    "-50",
    "-3.33",
    "2000",
    "-8e7",
]
BOUNDARY_AGE_DAYS = [
    -3,
    0,
    1,
    29,
    30,
    59,
    60,
    89,
    90,
    91,
    92,
    179,
    180,
    181,
    270,
    364,
    365,
    539,
    540,
    800,
]
TYPES = ["checking"] * 6 + [
    "savings",
    "credit_card",
    "loan",
    "term_deposit",
    "Savings",
    None,
]
STATUSES = ["open"] * 12 + ["closed", "frozen", "OPEN", None]
CATEGORIES = ["salary"] * 4 + [
    "transfer_in",
    "card_purchase",
    "fee",
    "refund",
    "Salary",
    "",
    None,
]
CHANNELS = ["mobile", "online", "card", "atm", " online", "Ａ", "\U0001f3e7", None]
LABELS = ["attriting", "dormant", "growing", "stable"] * 3 + ["Stable", None]
REASONS = [*(reason.code for reason in DEFAULTS.targeting.reasons), "idle_cash", None]
DISPOSITIONS = ["reached"] * 8 + ["no_answer"] * 4
DISPOSITIONS += ["wrong_number", "do_not_call", "Reached", None]


def _parse_money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text).quantize(Decimal("0.01"))


def _random_customer_id(rng: random.Random) -> int:
    return POOLED if rng.random() < 1 / 3 else rng.choice([*CUSTOMERS[:-5], STRANGER])


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    return datetime.combine(
        day, rng.choice([time.min, time(12), time(12, 0, 0, 1), time.max])
    )


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    with_duplicates = (
        rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 5)
    )
    return rng.sample(with_duplicates, len(with_duplicates))


def _random_account_state(rng: random.Random, owner_id: int | None) -> dict:
    return {
        "customer_id": owner_id,
        "account_type": rng.choice(TYPES),
        "opened_date": rng.choice(
            [None, *map(ago, (-2, 0, 1, 15, 29, 30, 31, 60, 900))]
        ),
        "current_balance": _parse_money(rng.choice(BALANCES)),
        "status": rng.choice(STATUSES),
    }


def _generate_customers(rng: random.Random) -> list[dict]:
    joined_dates = [
        None,
        date(2026, 3, 31),
        date(2026, 4, 1),
        date(2026, 10, 2),
        date(2026, 9, 30),
    ]
    joined_dates += [date(2025, 11, 1), *[date(2019, 5, 31), date(2024, 2, 29)] * 6]
    return [
        {
            "customer_id": customer_id,
            "joined_date": rng.choice(joined_dates),
            "birth_year": rng.choice([None, 1900, 1950, 1980, 2004]),
            "branch": rng.choice(BRANCHES),
            "true_profile": rng.choice(LABELS),
        }
        for customer_id in CUSTOMERS
    ]


def _generate_transactions(rng: random.Random, accounts: list[dict]) -> list[dict]:
    rows = []
    for txn_id in range(1, 2200):
        account = rng.choice([*accounts, {"account_id": 9999, "customer_id": 3}])
        owner_id = account["customer_id"]
        age_days = rng.choice(
            [rng.choice(BOUNDARY_AGE_DAYS), rng.randrange(200), rng.randrange(560)]
        )
        age_days += 93 * (owner_id % 5 == 0)
        posted_date = ago(age_days - rng.choice([0] * 6 + [-1, 3, 4, 40, 200]))
        rows.append(
            {
                "txn_id": txn_id,
                "account_id": account["account_id"],
                "customer_id": rng.choice([owner_id] * 30 + [None, STRANGER, POOLED]),
                "txn_date": rng.choice([ago(age_days)] * 30 + [None]),
                "category": rng.choice(CATEGORIES),
                "amount": _parse_money(rng.choice(AMOUNTS)),
                "channel": rng.choice(CHANNELS),
                "posted_at": _random_timestamp(rng, posted_date),
                "memo": rng.choice([None, "", 'a "note",\nin two lines']),
            }
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_txn_feed(rng: random.Random) -> list[dict]:
    corruptions = [{}] * 20 + [
        {"txn_id": "7"},
        {"account_id": None},
        {"customer_id": 1.5},
    ]
    corruptions += [
        {"txn_date": "2026-02-30"},
        {"amount": 5},
        {"amount": "1.234"},
        {"channel": 3},
    ]
    rows = []
    for message_id in range(1, 240):
        fields = {
            "txn_id": rng.choice([5, rng.randrange(1, 60), rng.randrange(5000, 5040)]),
            "account_id": rng.randrange(1, 50),
            "customer_id": _random_customer_id(rng),
            "txn_date": ago(rng.choice(BOUNDARY_AGE_DAYS)).isoformat(),
            "category": rng.choice(CATEGORIES),
            "amount": rng.choice(["-12.30", "7", "0.5"]),
            "channel": rng.choice(CHANNELS),
        }
        json_text = json.dumps(fields | rng.choice(corruptions))
        payload = rng.choice(
            [json_text] * 25
            + [None, "", json_text[:-4], f"[{json_text}]", json_text + " x"]
        )
        sent_at = _random_timestamp(rng, ago(-rng.randrange(1, 3)))
        rows.append({"message_id": message_id, "sent_at": sent_at, "payload": payload})
    return _shuffle_with_duplicates(rng, rows)


def _generate_account_changes(rng: random.Random) -> list[dict]:
    rows = []
    for change_id in range(1, 300):
        change_type = rng.choice(
            ["update"] * 4 + ["insert", "delete", "delete", "UPDATE"]
        )
        owner_id = rng.choice([_random_customer_id(rng)] * 9 + [None])
        rows.append(
            {
                "change_id": change_id,
                "changed_at": _random_timestamp(rng, ago(-1)),
                "change_type": change_type,
                "account_id": rng.choice(
                    [4, rng.randrange(1, 40), rng.randrange(1, 380)]
                ),
                **(
                    {}
                    if change_type == "delete"
                    else _random_account_state(rng, owner_id)
                ),
            }
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_snapshots(rng: random.Random, accounts: list[dict]) -> list[dict]:
    return [
        account
        | {"snapshot_date": day}
        | rng.choice([{}, {}, _random_account_state(rng, account["customer_id"])])
        for account in accounts
        for day in month_ends(date(2026, 8, 31), 4)
        if rng.random() < 0.8
    ]


def _generate_campaign_members(rng: random.Random) -> list[dict]:
    return [
        {
            "member_id": member_id,
            "campaign": rng.choice(["spring", "summer"]),
            "customer_id": _random_customer_id(rng),
            "assigned_date": ago(
                rng.choice([-1, 0, 88, 89, 90, 91, 179, 180, 270, 364])
            ),
            "reason": rng.choice(REASONS),
            "arm": rng.choice(["call"] * 5 + ["holdout"] * 4 + ["mail"]),
            "success": rng.choice([True, True, False, False, None]),
        }
        for member_id in range(1, 300)
    ]


def _calls(rng: random.Random) -> list[dict]:
    rows = [
        {
            "call_id": call_id,
            "member_id": rng.choice([None, 9999, 1, 1, *rng.sample(range(1, 300), 3)]),
            "customer_id": rng.choice([_random_customer_id(rng)] * 20 + [None]),
            "called_at": _random_timestamp(
                rng, ago(rng.choice([0, 14, 15, 29, 30, 31, 44, 60, 104]))
            ),
            "disposition": rng.choice(DISPOSITIONS),
        }
        for call_id in range(1, 320)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _make_rule(
    rule_id: int, urgency: float, segment: str | None, conditions: list | None
) -> dict:
    return {
        "rule_id": rule_id,
        "reason": f"RULE_{rule_id // 2}",
        "urgency": urgency,
        "rationale": None if rule_id % 3 else 'it\'s "quoted" \\ \U0001f3e7',
        "segment": segment,
        "conditions": conditions,
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    accounts = [
        {"account_id": n, **_random_account_state(rng, _random_customer_id(rng))}
        for n in range(1, 360)
    ]
    return {
        "bank_customers": _generate_customers(rng),
        "bank_accounts": accounts,
        "bank_transactions": _generate_transactions(rng, accounts),
        "txn_feed": _generate_txn_feed(rng),
        "account_changes": _generate_account_changes(rng),
        "account_snapshots": _generate_snapshots(rng, accounts),
        "campaign_members": _generate_campaign_members(rng),
        "call_attempts": _calls(rng),
        "threshold_scenarios": [
            {"scenario_id": 1},
            {"scenario_id": 2, "dormant_days": 30, "cooling_activity_ratio": math.nan},
            {
                "scenario_id": 3,
                "new_customer_months": 0,
                "growing_inflow_ratio": math.inf,
            },
            {
                "scenario_id": 4,
                "min_prior_txns_for_trend": 1,
                "cooling_activity_ratio": 0.667,
            },
            {
                "scenario_id": 5,
                "new_customer_months": 40,
                "growing_activity_ratio": -math.inf,
            },
        ],
        "reason_rules": [
            _make_rule(1, 0.1, "Cooling", []),
            _make_rule(2, 0.0, "Dormant", None),
            _make_rule(3, 0.8, None, [("checking_balance", "<", 0.0)]),
            _make_rule(
                4, 0.8, None, [("inflow_ratio", "<=", 0.5), ("txn_prior", ">=", 2.0)]
            ),
            _make_rule(
                5,
                1.0,
                "Growing",
                [("product_count", "=", 2.0), ("txn_recent", "<", math.inf)],
            ),
            _make_rule(6, 0.123456, None, [("deposit_balance", ">", 5000.0)]),
            _make_rule(7, 1.5, None, []),
            _make_rule(8, math.nan, None, []),
            _make_rule(9, 0.9, None, [("has_loan", "=", 1.0)]),
            _make_rule(10, 0.9, None, [("txn_recent", "=>", 0.0)]),
            _make_rule(11, 0.9, None, [("txn_recent", "<", math.nan)]),
            _make_rule(12, 0.9, None, [("txn_recent", ">=", None)]),
            _make_rule(13, 0.9, None, [("txn_recent", ">=", 0.0), None]),
            _make_rule(14, 0.9, "cooling", []),
            _make_rule(15, 0.95, None, [("customer_id", "<=", 9.0)]),
        ],
    }
