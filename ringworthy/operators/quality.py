"""Data quality and referential integrity checks for the source extracts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.dates import posted_late
from ringworthy.functions.literals import explode_values
from ringworthy.operators.keys import (
    estimate_hot_keys,
    find_hot_keys_by_size,
    join_with_salted_nulls,
    salted_left_join,
    deduplicate_with_counts,
)
from ringworthy.runtime.scratch import materialize

# Valid account statuses, and the inflow-only and outflow-only transaction categories.
STATUSES = ("open", "closed", "frozen")
INFLOW_CATEGORIES = ("salary", "transfer_in")
OUTFLOW_CATEGORIES = ("card_purchase", "bill_pay", "atm_withdrawal", "fee")


def with_customer_known(
    rows: DataFrame, customers: DataFrame, row_id: str
) -> DataFrame:
    """Add ``customer_known``, which is true if the row's ``customer_id`` is in ``customers``."""
    key_cols = ["customer_id"]
    lookup = customers.select(*key_cols, F.lit(True).alias("customer_known"))
    return salted_left_join(
        rows, lookup, key_cols, row_id, estimate_hot_keys(rows, key_cols)
    ).fillna({"customer_known": False})


def deduplicate_with_integrity_flags(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Deduplicate transactions, adding a ``copies`` count and three referential integrity flags.

    Foreign keys are checked once per distinct (account, customer) pair and only violations are
    joined back, so the ledger joins one small table instead of two large ones. That table is
    materialized first so Spark knows its size when choosing between a broadcast and a shuffle.
    """
    key_cols = ["account_id", "customer_id"]
    flags = {
        "customer_unknown": F.col("is_customer").isNull(),
        "account_unknown": F.col("owner_id").isNull(),
        "owner_mismatch": F.col("customer_id") != F.col("owner_id"),
    }
    owners = accounts.select("account_id", F.col("customer_id").alias("owner_id"))
    known_customers = customers.select("customer_id", F.lit(True).alias("is_customer"))
    pair_counts = materialize(transactions.groupBy(key_cols).count())
    pairs_with_owner = pair_counts.join(owners, "account_id", "left")
    violations = materialize(
        join_with_salted_nulls(
            pairs_with_owner, known_customers, "customer_id", "account_id"
        )
        .withColumns(flags)
        .filter(F.greatest(*flags))
        .select(*key_cols, *flags)
    )
    hot_keys = find_hot_keys_by_size(pair_counts, key_cols, F.col("count"))
    flagged_txns = salted_left_join(
        deduplicate_with_counts(transactions), violations, key_cols, "txn_id", hot_keys
    )
    return flagged_txns.fillna(False, list(flags))


def validate_transactions(
    transactions: DataFrame, customers: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Deduplicate transactions, adding ``copies`` and a ``verdict`` that is 'ok' for valid rows."""
    is_incomplete = (
        F.col("customer_id").isNull() | F.col("txn_date").isNull() | F.isnull("amount")
    )
    validation_status = (
        F.when(is_incomplete, "missing_field")
        .when(F.col("customer_unknown"), "unknown_customer")
        .when(F.col("account_unknown"), "unknown_account")
        .when(F.col("owner_mismatch"), "owner_mismatch")
        .otherwise("ok")
    )
    flagged_txns = deduplicate_with_integrity_flags(transactions, customers, accounts)
    return flagged_txns.select(
        *transactions.columns, "copies", validation_status.alias("verdict")
    )


def _build_checks(as_of: date) -> dict[str, dict[str, Column]]:
    """Return the failure condition of each check, keyed by table and check name."""
    joined_date = F.col("joined_date")
    status = F.col("status")
    category = F.col("category")
    amount = F.col("amount")
    return {
        "customers": {"joined_invalid": joined_date.isNull() | (joined_date > as_of)},
        "accounts": {
            "owner_unknown": ~F.col("customer_known"),
            "balance_missing": F.col("current_balance").isNull(),
            "status_unknown": status.isNull() | ~status.isin(*STATUSES),
        },
        "transactions": {
            "txn_repeated": F.col("copies") > 1,
            "customer_unknown": F.col("customer_unknown"),
            "account_unknown": F.col("account_unknown"),
            "owner_mismatch": F.col("owner_mismatch"),
            "date_missing": F.col("txn_date").isNull(),
            "date_future": F.col("txn_date") > as_of,
            "amount_missing": amount.isNull(),
            "sign_wrong": (category.isin(*INFLOW_CATEGORIES) & (amount < 0))
            | (category.isin(*OUTFLOW_CATEGORIES) & (amount > 0)),
            "posted_late": posted_late(),
        },
    }


def _apply_checks(
    rows: DataFrame, row_id: str, checks: Mapping[str, Column]
) -> DataFrame:
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    exempt_copies = (F.col("check_name") == "txn_repeated").cast("long")
    return (
        rows.select(row_id, "copies", F.explode(failed_checks).alias("check_name"))
        .filter(F.col("check_name").isNotNull())
        .select(
            "check_name",
            F.col(row_id).alias("row_id"),
            (F.col("copies") - exempt_copies).alias("failed"),
        )
    )


def find_failing_rows(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, as_of: date
) -> DataFrame:
    """Return the check name, row id and number of failing copies for every check failure."""
    checks = _build_checks(as_of)
    single_copy = {"copies": F.lit(1)}
    flagged_accounts = with_customer_known(accounts, customers, "account_id")
    flagged_txns = deduplicate_with_integrity_flags(
        transactions.drop("channel", "memo"), customers, accounts
    )
    return (
        _apply_checks(
            customers.withColumns(single_copy), "customer_id", checks["customers"]
        )
        .unionByName(
            _apply_checks(
                flagged_accounts.withColumns(single_copy),
                "account_id",
                checks["accounts"],
            )
        )
        .unionByName(_apply_checks(flagged_txns, "txn_id", checks["transactions"]))
    )


def build_quality_report(
    failures: DataFrame, row_counts: DataFrame, as_of: date
) -> DataFrame:
    """Count checked and failed rows per check from ``find_failing_rows`` and ``table_counts``."""
    checks_per_table = [
        row_counts.filter(F.col("tbl") == table).select(
            explode_values(checks, "string").alias("check_name"),
            F.col("rows").alias("checked"),
        )
        for table, checks in _build_checks(as_of).items()
    ]
    failure_counts = failures.groupBy("check_name").agg(F.sum("failed").alias("failed"))
    all_checks = reduce(DataFrame.unionByName, checks_per_table)
    return all_checks.join(failure_counts, "check_name", "left").fillna({"failed": 0})
