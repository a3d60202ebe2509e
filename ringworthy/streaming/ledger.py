"""Streaming ledger jobs: daily totals, customer metrics, episodes, alerts and the target list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.dates import posted_late
from ringworthy.functions.exact import (
    cast_decimals_to_double,
    to_cents,
    from_cents,
    total_cents,
)
from ringworthy.operators import behaviour, features, ledger, targeting
from ringworthy.operators.segments import customer_segments
from ringworthy.runtime.scratch import cached
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources import schemas
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.batch_log import IDS_PER_RANGE, BatchLog
from ringworthy.stores.keyed_table import KeyedTable
from ringworthy.streaming.arrivals import DeduplicatedLog
from ringworthy.streaming.job import StreamJob
from ringworthy.streaming.replay import run_incremental


class DailyTotals(StreamJob):
    """Aggregate transactions by day and channel, dropping duplicates however late they arrive."""

    name = "daily_totals"
    key = ("txn_date", "channel")
    schema = (
        "txn_date date, channel string, txn_count bigint, "
        "inflow decimal(26,2), outflow decimal(26,2), posted_late bigint"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._arrivals = DeduplicatedLog(
            self.warehouse,
            "arrivals",
            "txn_id bigint, txn_date date, channel string, amount decimal(18,2), is_late boolean",
            "txn_id",
        )

    def changes(self, transactions: DataFrame) -> DataFrame:
        return transactions.select(
            "txn_id", *self.key, "amount", posted_late().alias("is_late")
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        amount_cents = F.col("moved")
        batch_totals = (
            self._arrivals.admit(version, batch)
            .withColumn("moved", to_cents("amount"))
            .groupBy(*self.key)
            .agg(
                F.count("*").alias("txn_count"),
                from_cents(total_cents(amount_cents, amount_cents > 0)).alias("inflow"),
                from_cents(total_cents(-amount_cents, amount_cents < 0)).alias(
                    "outflow"
                ),
                F.count_if("is_late").alias("posted_late"),
            )
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_totals.drop(*self.key).columns
        ]
        self.table.merge(
            version, batch_totals, lambda df: df.groupBy(*self.key).agg(*sum_exprs)
        )


class CustomerActivity(StreamJob):
    """Maintain transaction metrics per customer. Each batch writes only the affected customers."""

    name = "customer_activity"
    key = ("customer_id",)
    schema = (
        "customer_id bigint, txn_total bigint, txn_digital bigint, last_txn_date date, "
        "txn_recent bigint, txn_prior bigint, "
        "inflow_recent decimal(26,2), inflow_prior decimal(26,2), "
        "salary_credits_recent bigint, salary_credits_prior bigint, net_flow_12m decimal(26,2)"
    )

    def changes(self, transactions: DataFrame) -> DataFrame:
        return ledger.finalise_measures(ledger.measures(transactions, self.settings))


class TargetList(StreamJob):
    """Maintain the target list from transactions received so far, for static customers and accounts.

    Customers and their holdings are partitioned by id range, so a batch reads only the ranges it needs.
    """

    name = "target_list"
    key = ("customer_id",)
    schema = (
        "customer_id bigint, branch string, segment string, deposit_balance decimal(26,2), "
        "days_since_last_txn bigint, activity_ratio double, reason string, priority_score double"
    )

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
        super().__init__(warehouse, settings)
        extracts = schemas.CUSTOMERS, schemas.ACCOUNTS
        empty_dfs = (
            warehouse.spark.createDataFrame([], extract.schema) for extract in extracts
        )
        schema = features.with_holdings(*empty_dfs).schema.toNullable()
        range_sizes = {"customer_id": IDS_PER_RANGE}
        self._holders = BatchLog(self.warehouse, "customers", schema, range_sizes)

    def start_from(self, customers: DataFrame, accounts: DataFrame) -> None:
        """Snapshot customer holdings and seed the list with those who qualify with no transactions."""
        if not self.table.has(0):
            self._holders.append(0, features.with_holdings(customers, accounts))
            self._relist(ledger.with_default_measures(self._holders.read([0])), 0)

    def changes(self, transactions: DataFrame) -> DataFrame:
        return ledger.measures(transactions, self.settings)

    def apply(self, batch: DataFrame, version: int) -> None:
        with cached(batch) as measures:
            holdings = self._holders.near(measures.select("customer_id"), [0])
            self._relist(measures.join(holdings, "customer_id", "left"), version)

    def _relist(self, measures: DataFrame, version: int) -> None:
        customer_features = features.with_derived_features(
            measures, self.settings.as_of
        )
        segments = customer_segments(customer_features, self.settings.thresholds)
        candidates = targeting.with_targeting_columns(segments, self.settings.targeting)
        self.table.upsert(version, candidates, keep=F.isnotnull("reason"))


class ActivityEpisodes(StreamJob):
    """Sessionise each customer's activity into episodes. The stored episodes are the only state.

    Spark's session windows need a watermark, which would drop late rows that merge two episodes.
    """

    name = "activity_episodes"
    key = ("customer_id", "first_date")
    schema = (
        "customer_id bigint, first_date date, last_date date, "
        "txn_count bigint, net_flow decimal(26,2), has_ended boolean"
    )

    def apply(self, batch: DataFrame, version: int) -> None:
        gap_days = self.settings.thresholds.dormant_days
        has_ended = F.datediff(F.lit(self.settings.as_of), "last_date") >= gap_days
        with cached(behaviour.compute_activity_spans(batch, gap_days)) as spans:
            existing = self.table.matching(spans.select("customer_id"), before=version)
            merged = behaviour.activity_episodes(
                existing.drop("has_ended").unionByName(spans), gap_days
            )
            self.table.replace(
                version, existing, merged.withColumn("has_ended", has_ended)
            )


class SalaryAlerts(StreamJob):
    """Raise alerts for stopped salaries, and close or retract them as further credits arrive.

    Alerts are recomputed from the stored pay days of the customers affected by each batch.
    """

    name = "salary_alerts"
    key = ("customer_id", "last_salary_date")
    schema = (
        "customer_id bigint, last_salary_date date, alert_date date, "
        "prior_credits bigint, resumed_on date"
    )

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
        super().__init__(warehouse, settings)
        schema = "customer_id bigint, txn_date date, credits bigint"
        self._pay_days = KeyedTable(
            self.warehouse, "pay_days", schema, ["customer_id", "txn_date"]
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        def sum_credits(df: DataFrame) -> DataFrame:
            return df.groupBy(self._pay_days.key).agg(F.sum("credits").alias("credits"))

        with cached(behaviour.pay_days(batch, self.settings.as_of)) as batch_pay_days:
            self._pay_days.merge(version, batch_pay_days, sum_credits)
            affected_ids = batch_pay_days.select("customer_id")
            pay_days = self._pay_days.matching(affected_ids, before=version + 1)
            alerts = behaviour.salary_alerts(pay_days, self.settings)
            self.table.replace(
                version, self.table.matching(affected_ids, before=version), alerts
            )


def _stream_ledger_facts(job: StreamJob, data_dir: str) -> DataFrame:
    return cast_decimals_to_double(
        run_incremental(
            job, data_dir, {schemas.TRANSACTIONS: ledger.FACT_SOURCE_COLUMNS}
        )
    )


def stream_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the ledger into totals by day and channel, counting each transaction once."""
    sources = {
        schemas.TRANSACTIONS: ("txn_id", "txn_date", "channel", "amount", "posted_at")
    }
    return cast_decimals_to_double(
        run_incremental(DailyTotals(Warehouse(spark, output_dir)), data_dir, sources)
    )


def stream_customer_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the ledger into per-customer transaction metrics."""
    job = CustomerActivity(Warehouse(spark, output_dir), settings)
    return _stream_ledger_facts(job, data_dir)


def stream_target_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the ledger into a target list that is up to date after every micro-batch."""
    bank = Bank(spark, data_dir)
    job = TargetList(Warehouse(spark, output_dir), settings)
    job.start_from(bank.customers, bank.accounts)
    return _stream_ledger_facts(job, data_dir)


def stream_activity_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the ledger into per-customer episodes of continuous activity."""
    job = ActivityEpisodes(Warehouse(spark, output_dir), settings)
    return _stream_ledger_facts(job, data_dir)


def stream_salary_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stream the ledger into alerts for stopped salary payments."""
    job = SalaryAlerts(Warehouse(spark, output_dir), settings)
    return _stream_ledger_facts(job, data_dir)
