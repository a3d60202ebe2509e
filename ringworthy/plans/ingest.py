"""Jobs that validate the extracts, clean the ledger, and merge feeds into stored tables."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.dates import month_partition_value
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import feed, quality, reports
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import run_concurrently, with_small_splits
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.accounts import AccountStore
from ringworthy.stores.ledger import MonthlyLedger


def store_feed(
    warehouse: Warehouse, messages: DataFrame, prefix: str = "feed_"
) -> list[DataFrame]:
    """Parse each distinct message once; write and return the typed table and quarantine table."""
    validated = materialize(feed.validate_messages(messages.distinct()))
    accepted = feed.accepted(validated)
    rejected = feed.get_rejected_messages(validated)
    return warehouse.write_all(
        {f"{prefix}transactions": accepted, f"{prefix}quarantine": rejected}
    )


def source_quality_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run thirteen data quality checks on the extracts; write the counts and failing row IDs."""
    bank = Bank(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    tables = bank.main_extracts
    failing_rows = quality.find_failing_rows(**tables, as_of=settings.as_of)
    failures = warehouse.write("quality_failures", failing_rows)
    report = quality.build_quality_report(
        failures, reports.table_counts(tables), settings.as_of
    )
    return warehouse.write("reports/source_quality", report)


def ledger_cleanse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate transactions, write valid rows partitioned by month and quarantine the rest.

    The outputs are the ``part=clean`` and ``part=quarantine`` partitions of ``cleansed_ledger``,
    so both are written in a single pass and overwritten together.
    """
    bank = Bank(spark, data_dir)
    is_valid = F.col("verdict") == "ok"
    validated = quality.validate_transactions(**bank.main_extracts).withColumns(
        {
            "part": F.when(is_valid, "clean").otherwise("quarantine"),
            "txn_month": F.when(is_valid, month_partition_value("txn_date")).otherwise(
                "any"
            ),
        }
    )
    stored = Warehouse(spark, output_dir).write(
        "cleansed_ledger", validated, ["part", "txn_month"]
    )
    return cast_decimals_to_double(
        stored.select(*feed.TRANSACTION_FIELDS, "copies", "verdict")
    )


def txn_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the raw JSON feed into typed and quarantine tables; return all validation results."""
    accepted, rejected = store_feed(
        Warehouse(spark, output_dir), Bank(spark, data_dir).feed
    )
    results = accepted.withColumn("verdict", F.lit("ok")).unionByName(
        rejected, allowMissingColumns=True
    )
    return cast_decimals_to_double(
        results.select("message_id", "sent_at", "verdict", *feed.TRANSACTION_FIELDS)
    )


def ledger_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected transactions from the feed into the stored ledger."""
    bank = Bank(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    ledger = MonthlyLedger(warehouse)
    _, (messages, _) = run_concurrently(
        spark,
        lambda: ledger.start_from(
            Bank(with_small_splits(spark), data_dir).transactions
        ),
        lambda: store_feed(warehouse, bank.feed),
    )
    ledger.upsert(messages)
    return cast_decimals_to_double(
        ledger.read().select(*feed.TRANSACTION_FIELDS, "posted_at", "origin")
    )


def account_changes_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Apply CDC inserts, updates and deletes to the stored accounts in capture order."""
    bank = Bank(spark, data_dir)
    store = AccountStore(Warehouse(spark, output_dir))
    accounts, changes = bank.open("accounts", "account_changes")
    store.start_from(accounts)
    min_id, max_id = (
        changes.agg(F.min("change_id"), F.max("change_id")).fillna(0).first()
    )
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(sorted(set(bounds))):
        store.merge(
            store.next_batch(),
            changes.filter(F.col("change_id").between(start, end - 1)),
        )
    return cast_decimals_to_double(store.read())
