"""Jobs that backfill, store and analyse historical month-end segments and target lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.dates import month_end, month_ends
from ringworthy.operators import history
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import run_concurrently
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources import extracts, schemas
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.history import SegmentSnapshots, SegmentHistory, TargetListStore

HISTORY_MONTHS = 12


def _get_history_dates(settings: Settings) -> list[date]:
    return month_ends(settings.as_of, HISTORY_MONTHS)


def _build_monthly_segments(
    bank: Bank, dates: Sequence[date] | None = None
) -> DataFrame:
    dates = dates or _get_history_dates(bank.settings)
    return history.segment_backfill(
        *bank.open("customers", "transactions"), dates, bank.settings
    )


def segment_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    rebuild_dates: Sequence[date] = (),
) -> DataFrame:
    """Backfill missing or stale customer segment snapshots for the last twelve month-ends.

    Changing the extracts or rules invalidates the snapshots. ``rebuild_dates`` are always rebuilt.
    """
    tables = Bank(spark, data_dir).open("customers", "transactions")
    dates = _get_history_dates(settings)
    fingerprints = extracts.fingerprints(
        spark, data_dir, schemas.CUSTOMERS, schemas.TRANSACTIONS
    )
    snapshots = SegmentSnapshots(Warehouse(spark, output_dir), settings, fingerprints)
    snapshots.build(*tables, sorted({*snapshots.unfinished(dates), *rebuild_dates}))
    return snapshots.read().filter(F.col("as_of_date").isin(dates))


def segment_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge the latest month-end into the stored segment history, initializing it if needed."""
    store = SegmentHistory(Warehouse(spark, output_dir))
    bank = Bank(spark, data_dir, settings)
    dates = _get_history_dates(settings)
    is_latest = F.col("as_of_date") == dates[-1]
    if store.is_started():
        monthly_segments = _build_monthly_segments(bank, dates[-1:])
    else:
        segments = _build_monthly_segments(bank).select(
            "as_of_date", "customer_id", "segment"
        )
        monthly_segments = materialize(segments)
        store.start_from(monthly_segments.filter(~is_latest))
    store.merge(monthly_segments.filter(is_latest))
    return store.read()


def target_list_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert current targets into last month's list; report added, dropped and changed rows."""
    bank = Bank(spark, data_dir, settings)
    store = TargetListStore(Warehouse(spark, output_dir))
    targets = bank.targets

    def initialize_store() -> None:
        if not store.is_started():
            store.start_from(bank.as_it_stood(month_end(settings.as_of, -1)).targets)

    _, new_targets = run_concurrently(
        spark, initialize_store, lambda: materialize(targets)
    )
    return store.merge(new_targets)


def late_row_restatement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find published month-end segments that need restating due to late-arriving transactions."""
    bank = Bank(spark, data_dir, settings)
    return history.late_row_restatement(
        bank.customers, bank.transactions, _get_history_dates(settings), settings
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count customer segment transitions between consecutive month-ends."""
    return history.count_segment_transitions(
        _build_monthly_segments(Bank(spark, data_dir, settings))
    )


def segment_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast twelve months of segment sizes per branch from the observed transition rates."""
    bank = Bank(spark, data_dir, settings)
    return history.forecast_segments(
        bank.customers, _build_monthly_segments(bank), _get_history_dates(settings)[-1]
    )


def feature_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in the segmentation features, using the first month-end as the baseline."""
    monthly_segments = _build_monthly_segments(Bank(spark, data_dir, settings))
    return history.feature_drift(monthly_segments, _get_history_dates(settings))
