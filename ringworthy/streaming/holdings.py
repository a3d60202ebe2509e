"""Streaming job that consumes the account change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import features
from ringworthy.operators.account_changes import get_current_accounts
from ringworthy.runtime.scratch import cached
from ringworthy.runtime.session import run_concurrently
from ringworthy.sources import schemas
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.accounts import AccountStore
from ringworthy.stores.keyed_table import KeyedTable
from ringworthy.streaming.job import StreamJob
from ringworthy.streaming.replay import run_incremental


class Holdings(StreamJob):
    """Maintains the products and deposits of every customer with an open account.

    Each batch is merged into two account tables, one keyed by account and one by owner. Holdings
    are then recomputed for the previous and current owners of the changed accounts, reading only
    the relevant range partitions of each table.
    """

    name = "holdings"
    key = ("customer_id",)
    schema = (
        "customer_id bigint, product_count bigint, has_savings boolean, "
        "checking_balance decimal(26,2), deposit_balance decimal(26,2)"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.accounts = AccountStore(self.warehouse)
        owner_key = ["customer_id", "account_id"]
        self._owned = KeyedTable(
            self.warehouse, "by_owner", schemas.ACCOUNTS.schema, owner_key
        )

    def start_from(self, accounts: DataFrame) -> None:
        """Initialize the state from the accounts extract, before any changes are applied."""
        run_concurrently(
            self.warehouse.spark,
            lambda: self.accounts.start_from(accounts),
            lambda: self._owned.upsert(0, _filter_open_customer_accounts(accounts)),
            lambda: self.table.upsert(
                0, features.holdings(_filter_open_customer_accounts(accounts))
            ),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        self.accounts.merge(version, batch_df)
        before, after = (
            _filter_open_customer_accounts(
                get_current_accounts(
                    self.accounts.states.matching(
                        batch_df.select("account_id"), end_version
                    )
                )
            )
            for end_version in (version, version + 1)
        )
        self._owned.replace(version, before, after)
        with cached(before.unionByName(after).select(*self.key).distinct()) as owners:
            owned_accounts = self._owned.matching(owners, before=version + 1)
            holdings = owners.join(
                features.holdings(owned_accounts), "customer_id", "left"
            )
            self.table.upsert(version, holdings, keep=F.isnotnull("product_count"))


def _filter_open_customer_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(features.is_open() & F.isnotnull("customer_id"))


def stream_holdings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream account changes to update each customer's products and deposits."""
    job = Holdings(Warehouse(spark, output_dir))
    changes = schemas.ACCOUNT_CHANGES
    job.start_from(Bank(spark, data_dir).accounts)
    return cast_decimals_to_double(
        run_incremental(job, data_dir, {changes: changes.schema.names})
    )
