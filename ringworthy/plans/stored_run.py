"""Query a completed run, or update it incrementally with a week of changes."""

from __future__ import annotations

from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators.account_changes import ACCOUNT_COLUMNS
from ringworthy.plans import outreach
from ringworthy.plans.ingest import store_feed
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import run_concurrently, with_small_splits
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.accounts import AccountStore
from ringworthy.stores.ledger import MonthlyLedger

LISTING_AUDIT_SQL = """
    SELECT
        customer_id,
        contactable.segment,
        reason,
        urgency,
        target_list.priority_score IS NOT NULL AS is_listed_reason,
        target_list.priority_score,
        (SELECT as_of_date FROM params) AS as_of_date,
        inline((SELECT array(struct(*)) FROM segment_thresholds))
    FROM contactable
    LEFT JOIN candidate_reasons USING (customer_id)
    LEFT JOIN target_list USING (customer_id, reason)
"""

# The pointer to the update state is stored in the ledger directory, so a new full run resets it.
_STATE_FOLDER = "transactions/_updates"
_UPDATED_FEATURES = (
    "segment",
    "product_count",
    "deposit_balance",
    "days_since_last_txn",
    "txn_recent",
    "txn_prior",
    "net_flow_12m",
    "digital_share",
)


def run_query(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a Spark SQL query against ``outreach.load_stored_views`` without rebuilding any table.

    The views are CTEs scoped to this query, so multiple runs can be queried concurrently. The SQL
    is wrapped in parentheses, where only a query is valid, so DDL and DML cannot modify the run.
    """
    views = outreach.load_stored_views(warehouse)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in views)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return warehouse.spark.sql(f"WITH {ctes} (\n{escaped_query}\n)", **views)


def _get_monthly_ledger(warehouse: Warehouse) -> MonthlyLedger:
    return MonthlyLedger(warehouse, "transactions")


def _init_monthly_ledger(warehouse: Warehouse, transactions: DataFrame) -> None:
    """Write the run's ledger, deduplicated and partitioned by month."""
    _get_monthly_ledger(warehouse).start_from(transactions)
    outreach.mark_built(warehouse, "transactions", {})
    warehouse.remember(_STATE_FOLDER, f"updates/{uuid4().hex}")


def _run_stages(warehouse: Warehouse, settings: Settings | None = None) -> None:
    for table in outreach.STAGES:
        outreach.run_stage(warehouse, table, settings, resume=True)


def _compute_id_checksum(df: DataFrame, id_col: str) -> list[int | None]:
    ids = df.select(id_col).distinct()
    return list(ids.agg(F.count("*"), F.bit_xor(F.xxhash64(id_col))).first())


def update_run(
    warehouse: Warehouse, feed: DataFrame, changes: DataFrame, as_of: date
) -> DataFrame:
    """Merge ledger messages and account changes into a stored run and advance it to ``as_of``.

    Returns each customer's updated features and ranking, with their reason from before the run
    advanced to that date. Invalid messages and changes are quarantined, and only affected monthly
    ledger partitions are rewritten. Idempotent: an interrupted update can be retried, and
    repeating a completed one writes nothing.
    """
    spark = warehouse.spark
    snapshot_table = f"reasons_before/{as_of}"
    if not warehouse.recall(_STATE_FOLDER):
        _init_monthly_ledger(warehouse, materialize(warehouse.read("transactions")))
    state = Warehouse(spark, warehouse.path(warehouse.recall(_STATE_FOLDER)))
    if not state.has(snapshot_table):
        _run_stages(warehouse)
        state.write(
            snapshot_table,
            warehouse.read("target_list").select("customer_id", "reason"),
        )

    fingerprint = [
        str(as_of),
        _compute_id_checksum(feed, "message_id"),
        _compute_id_checksum(changes, "change_id"),
    ]
    if warehouse.recall("ranked_list/_update") != fingerprint:

        def merge_feed() -> None:
            valid_txns, _ = store_feed(warehouse, feed, f"feeds/{as_of}/")
            _get_monthly_ledger(warehouse).upsert(valid_txns)

        def merge_changes() -> None:
            account_store = AccountStore(state)
            if not account_store.states.has(0):
                account_store.start_from(warehouse.read("accounts"))
            account_store.merge(account_store.next_batch(), changes)
            warehouse.write("accounts", account_store.read().select(*ACCOUNT_COLUMNS))

        run_concurrently(spark, merge_feed, merge_changes)
        for table in ("transactions", "accounts"):
            outreach.mark_built(warehouse, table, {"update": fingerprint})
        _run_stages(warehouse, outreach.load_stored_settings(warehouse).on(as_of))
        warehouse.remember("ranked_list/_update", fingerprint)

    ranks = warehouse.read("ranked_list")[
        "customer_id", "reason", "priority_score", "call_rank"
    ]
    return (
        warehouse.read("customer_segments")
        .select("customer_id", *_UPDATED_FEATURES)
        .join(
            state.read(snapshot_table).toDF("customer_id", "old_reason"),
            "customer_id",
            "left",
        )
        .join(ranks, "customer_id", "left")
    )


def outreach_update_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update a run with the feed and account changes for the week after the as-of date.

    If the output directory has no run, one is initialized from the extracts first.
    """
    bank = Bank(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    feed, changes = bank.open("feed", "account_changes")
    if not outreach.is_finished(warehouse, "transactions"):
        outreach.load(warehouse, data_dir, settings, tables=("customers", "accounts"))
        _init_monthly_ledger(
            warehouse, Bank(with_small_splits(spark), data_dir).transactions
        )
    return cast_decimals_to_double(
        update_run(warehouse, feed, changes, settings.as_of + timedelta(weeks=1))
    )


def stored_run_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report why each customer is listed in a stored run, with its as-of date and thresholds.

    If the output directory has no completed run, one is built from the extracts first.
    """
    warehouse = Warehouse(spark, output_dir)
    if outreach.is_finished(warehouse):
        outreach.register_views(warehouse)
    else:
        outreach.run(warehouse, data_dir, settings)
    return cast_decimals_to_double(run_query(warehouse, LISTING_AUDIT_SQL))
