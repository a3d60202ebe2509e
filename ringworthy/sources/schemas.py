"""Schema definitions for the bank's input extracts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ringworthy.functions.exact import MONEY

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Extract:
    """An input table stored as ``<name>.parquet``. Missing ``optional`` columns read as null."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()


def _fields(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ACCOUNT_STATE = {
    "customer_id": ID,
    "account_type": TEXT,
    "opened_date": DATE,
    "current_balance": MONEY,
    "status": TEXT,
}

CUSTOMERS = Extract(
    "bank_customers",
    _fields(
        customer_id=ID,
        joined_date=DATE,
        birth_year=IntegerType(),
        branch=TEXT,
        true_profile=TEXT,
    ),
    optional=("true_profile",),
)

ACCOUNTS = Extract("bank_accounts", _fields(account_id=ID, **_ACCOUNT_STATE))

TRANSACTIONS = Extract(
    "bank_transactions",
    _fields(
        txn_id=ID,
        account_id=ID,
        customer_id=ID,
        txn_date=DATE,
        category=TEXT,
        amount=MONEY,
        channel=TEXT,
        posted_at=TIMESTAMP,
        memo=TEXT,
    ),
    optional=("memo",),
)

FEED = Extract("txn_feed", _fields(message_id=ID, sent_at=TIMESTAMP, payload=TEXT))

ACCOUNT_CHANGES = Extract(
    "account_changes",
    _fields(
        change_id=ID,
        changed_at=TIMESTAMP,
        change_type=TEXT,
        account_id=ID,
        **_ACCOUNT_STATE,
    ),
)

ACCOUNT_SNAPSHOTS = Extract(
    "account_snapshots", _fields(account_id=ID, snapshot_date=DATE, **_ACCOUNT_STATE)
)

CAMPAIGN_MEMBERS = Extract(
    "campaign_members",
    _fields(
        member_id=ID,
        campaign=TEXT,
        customer_id=ID,
        assigned_date=DATE,
        reason=TEXT,
        arm=TEXT,
        success=BooleanType(),
    ),
)

CALL_ATTEMPTS = Extract(
    "call_attempts",
    _fields(
        call_id=ID,
        member_id=ID,
        customer_id=ID,
        called_at=TIMESTAMP,
        disposition=TEXT,
        duration_seconds=IntegerType(),
        note=TEXT,
    ),
    optional=("duration_seconds", "note"),
)

THRESHOLD_SCENARIOS = Extract(
    "threshold_scenarios",
    _fields(
        scenario_id=ID,
        new_customer_months=IntegerType(),
        dormant_days=IntegerType(),
        cooling_activity_ratio=DoubleType(),
        min_prior_txns_for_trend=IntegerType(),
        growing_activity_ratio=DoubleType(),
        growing_inflow_ratio=DoubleType(),
    ),
)

REASON_RULES = Extract(
    "reason_rules",
    _fields(
        rule_id=ID,
        reason=TEXT,
        urgency=DoubleType(),
        rationale=TEXT,
        segment=TEXT,
        conditions=ArrayType(
            _fields(feature=TEXT, comparison=TEXT, bound=DoubleType())
        ),
    ),
)
