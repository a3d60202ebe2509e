"""Apply a change data capture (CDC) log of inserts, updates and deletes to accounts.

Changes may arrive out of order. An account's *state* is its row plus metadata about its latest
change. Deleted accounts are kept as tombstones so a late-arriving older change cannot restore them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.operators.keys import latest

CHANGE_TYPES = ("insert", "update", "delete")
ACCOUNT_COLUMNS = (
    "account_id",
    "customer_id",
    "account_type",
    "opened_date",
    "current_balance",
    "status",
)
STATE_SCHEMA = (
    "account_id bigint, customer_id bigint, account_type string, opened_date date, "
    "current_balance decimal(18,2), status string, "
    "changed_at timestamp_ntz, last_change_id bigint, is_deleted boolean"
)


def _has_known_type() -> Column:
    return F.col("change_type").isin(*CHANGE_TYPES).eqNullSafe(True)


def get_unknown_changes(changes_df: DataFrame) -> DataFrame:
    """Return the distinct changes whose type is null or unrecognised."""
    return changes_df.filter(~_has_known_type()).distinct()


def build_initial_states(accounts_df: DataFrame) -> DataFrame:
    """Convert accounts to initial state rows with null change metadata."""
    return accounts_df.select(
        *ACCOUNT_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("changed_at"),
        F.lit(None).cast("long").alias("last_change_id"),
        F.lit(False).alias("is_deleted"),
    )


def changes_to_states(changes_df: DataFrame) -> DataFrame:
    """Convert each change of a known type to the account state it produces."""
    return changes_df.filter(_has_known_type()).select(
        *ACCOUNT_COLUMNS,
        "changed_at",
        F.col("change_id").alias("last_change_id"),
        (F.col("change_type") == "delete").alias("is_deleted"),
    )


def deciding_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each account. Any change supersedes the initial state."""
    return latest(states, ["account_id"], ["changed_at", "last_change_id"])


def get_current_accounts(states: DataFrame) -> DataFrame:
    """Return non-deleted accounts, each with the ID of its last applied change."""
    return states.filter(~F.col("is_deleted")).select(
        *ACCOUNT_COLUMNS, "last_change_id"
    )
