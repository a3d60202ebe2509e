"""Lazy DataFrames for a directory of extracts and the core tables derived from them."""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.operators import ledger
from ringworthy.operators.features import build_activity_features, customer_features
from ringworthy.operators.segments import customer_segments
from ringworthy.operators.targeting import candidate_reasons, contactable, target_list
from ringworthy.runtime.session import run_concurrently, with_small_tasks
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources import extracts, schemas


def _extract_property(extract: schemas.Extract) -> cached_property[DataFrame]:
    return cached_property(
        lambda bank: extracts.read(bank.spark, bank.data_dir, extract)
    )


class Bank:
    """Source extracts and derived tables. Extracts load on first access; nothing is persisted."""

    customers = _extract_property(schemas.CUSTOMERS)
    accounts = _extract_property(schemas.ACCOUNTS)
    transactions = _extract_property(schemas.TRANSACTIONS)
    feed = _extract_property(schemas.FEED)
    account_changes = _extract_property(schemas.ACCOUNT_CHANGES)
    account_snapshots = _extract_property(schemas.ACCOUNT_SNAPSHOTS)
    campaign_members = _extract_property(schemas.CAMPAIGN_MEMBERS)
    call_attempts = _extract_property(schemas.CALL_ATTEMPTS)
    threshold_scenarios = _extract_property(schemas.THRESHOLD_SCENARIOS)
    reason_rules = _extract_property(schemas.REASON_RULES)

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings

    def open(self, *names: str) -> list[DataFrame]:
        """Load the named extracts, listing files and validating schemas concurrently."""
        return run_concurrently(
            self.spark, *(partial(getattr, self, name) for name in names)
        )

    def sized_by(self, *names: str) -> Bank:
        """Return a new ``Bank`` whose parallelism scales with the row count of these extracts."""
        count = sum(
            run_concurrently(self.spark, *(df.count for df in self.open(*names)))
        )
        return Bank(with_small_tasks(self.spark, count), self.data_dir, self.settings)

    @cached_property
    def main_extracts(self) -> dict[str, DataFrame]:
        names = ("customers", "accounts", "transactions")
        return dict(zip(names, self.open(*names)))

    @cached_property
    def features(self) -> DataFrame:
        return customer_features(**self.main_extracts, settings=self.settings)

    @cached_property
    def segments(self) -> DataFrame:
        return customer_segments(self.features, self.settings.thresholds)

    @cached_property
    def activity(self) -> DataFrame:
        """Ledger features and segments, for jobs that do not need account data."""
        features = build_activity_features(
            *self.open("customers", "transactions"), self.settings
        )
        return customer_segments(features, self.settings.thresholds)

    @cached_property
    def contactable(self) -> DataFrame:
        return contactable(self.segments, self.settings.targeting)

    @cached_property
    def candidates(self) -> DataFrame:
        return candidate_reasons(self.segments, self.settings.targeting)

    @cached_property
    def targets(self) -> DataFrame:
        return target_list(self.segments, self.settings.targeting)

    def as_it_stood(self, day: date) -> Bank:
        """Return a point-in-time view with accounts and ledger as of the month-end ``day``."""
        snapshot = Bank(self.spark, self.data_dir, self.settings.on(day))
        snapshot.customers = self.customers
        snapshot.accounts = self.account_snapshots.filter(F.col("snapshot_date") == day)
        snapshot.transactions = ledger.filter_through_date(self.transactions, day)
        return snapshot
