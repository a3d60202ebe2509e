"""Jobs that compute individual feature groups or refresh the feature table incrementally.

Each group is a projection of the same query plan. Catalyst prunes unused aggregates and the ledger
columns only they need. Groups with a fixed lookback period skip older rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.dates import moment, month_end
from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import features, ledger
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources import extracts, schemas
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.features import LoadSource, IncrementalFeatureStore


def _select_ledger_features(bank: Bank, *columns: str) -> DataFrame:
    return cast_decimals_to_double(bank.activity.select("customer_id", *columns))


def _load_bank_with_lookback(
    spark: SparkSession, data_dir: str, settings: Settings, min_days: int = 0
) -> Bank:
    """Load the bank with a ledger lookback of two windows or ``min_days``, whichever is longer."""
    bank = Bank(spark, data_dir, settings)
    lookback = max(2 * settings.window_days, min_days)
    _, transactions = bank.open("customers", "transactions")
    bank.transactions = transactions.filter(
        F.col("txn_date") > settings.as_of - timedelta(lookback)
    )
    return bank


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products and balances for each customer with an open account."""
    return cast_decimals_to_double(features.holdings(Bank(spark, data_dir).accounts))


def tenure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's tenure, counted as calendar month boundaries crossed since joining."""
    months = features.tenure_months(settings.as_of).alias("tenure_months")
    return Bank(spark, data_dir).customers.select("customer_id", "joined_date", months)


def recency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's last transaction date and the days elapsed since then."""
    return _select_ledger_features(
        Bank(spark, data_dir, settings), "last_txn_date", "days_since_last_txn"
    )


def activity_windows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each customer's transactions in the recent and prior windows."""
    return _select_ledger_features(
        _load_bank_with_lookback(spark, data_dir, settings), "txn_recent", "txn_prior"
    )


def cash_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's recent and prior inflow, recent outflow and 12-month net flow."""
    flow_cols = ("inflow_recent", "inflow_prior", "outflow_recent", "net_flow_12m")
    return _select_ledger_features(
        _load_bank_with_lookback(spark, data_dir, settings, settings.net_flow_days),
        *flow_cols,
    )


def digital_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each customer's all-time transactions made by mobile or online."""
    return _select_ledger_features(Bank(spark, data_dir), "digital_share")


def salary_credits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each customer's salary credits in the recent and prior windows."""
    bank = _load_bank_with_lookback(spark, data_dir, settings)
    bank.transactions = bank.transactions.filter(ledger.is_salary())
    return _select_ledger_features(
        bank, "salary_credits_recent", "salary_credits_prior"
    )


def trend_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's recent-to-prior ratios for transaction count and inflow."""
    return _select_ledger_features(
        _load_bank_with_lookback(spark, data_dir, settings),
        "activity_ratio",
        "inflow_ratio",
    )


def _is_posted_by(day: date | None) -> Column:
    """Return a predicate for rows posted by the end of ``day``; ``None`` matches all rows."""
    if day is None:
        return F.lit(True)
    posted_at = F.col("posted_at")
    return posted_at.isNotNull() & (
        posted_at <= moment(datetime.combine(day, time.max))
    )


def _read_unprocessed_rows(
    bank: Bank, watermarks: Mapping[str, date | None]
) -> DataFrame:
    """Read the rows not covered by each file's watermark, or all rows if it has none."""
    dfs = []
    for watermark in {None, *watermarks.values()}:
        paths = [
            path
            for path, file_watermark in watermarks.items()
            if file_watermark == watermark
        ]
        df = extracts.read_files(bank.spark, bank.data_dir, schemas.TRANSACTIONS, paths)
        dfs.append(df.filter(~_is_posted_by(watermark)) if watermark else df)
    return reduce(DataFrame.unionByName, dfs).select(
        *ledger.FACT_SOURCE_COLUMNS, "posted_at"
    )


def features_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally refresh the stored features to the as-of date from unprocessed ledger files.

    New files are ingested in full, regardless of when their rows were posted. If an ingested file
    was modified or deleted, the state is fully rebuilt. Intermediate batches load the rows posted
    by the previous month-end and by the midpoint between it and the as-of date, skipping any
    cutoff the table has already reached.
    """
    bank = Bank(spark, data_dir)
    store = IncrementalFeatureStore(Warehouse(spark, output_dir))
    customers, accounts, _ = bank.main_extracts.values()
    sources = (schemas.CUSTOMERS, schemas.ACCOUNTS, schemas.TRANSACTIONS)
    fingerprints = " ".join(extracts.fingerprints(spark, data_dir, *sources))
    files, ingested = (
        extracts.get_file_versions(spark, data_dir, sources[-1]),
        store.files_taken(),
    )
    full_refresh = any(
        files.get(path) != version for path, (version, _) in ingested.items()
    )
    ingested = {} if full_refresh else ingested
    watermarks = dict.fromkeys(files.keys() - ingested.keys())
    watermarks |= {
        path: posted_by for path, (_, posted_by) in ingested.items() if posted_by
    }

    start = month_end(settings.as_of, -1)
    last_as_of = date.min if full_refresh else store.as_of()
    cutoffs = [
        day
        for day in (start, start + (settings.as_of - start) // 2)
        if day > last_as_of
    ]
    pending = _read_unprocessed_rows(bank, watermarks)
    versions = {path: files[path] for path in watermarks}
    for batch_index, cutoff in enumerate([*sorted(set(cutoffs)), None]):
        as_of = cutoff or settings.as_of
        store.apply(
            f"{as_of} from {fingerprints}",
            pending.filter(_is_posted_by(cutoff)),
            customers,
            accounts,
            settings.on(as_of),
            LoadSource(
                versions, cutoff, starts_afresh=full_refresh and not batch_index
            ),
        )
        pending = pending.filter(~_is_posted_by(cutoff))
        if cutoff and not batch_index:
            # Materialize the remaining rows once so later batches do not rescan the extract.
            pending = materialize(pending)
    return cast_decimals_to_double(store.read())
