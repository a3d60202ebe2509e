"""Tables that persist across month-end runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame

from ringworthy.operators import history
from ringworthy.settings import Settings
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.keyed_table import KeyedTable


class SegmentSnapshots:
    """Historical snapshots of every customer's segment, partitioned by date.

    ``inputs`` are the fingerprints of the extracts. A snapshot built from different inputs is
    stale, because a late-arriving row can change the segments for any date from its own onward.
    """

    TABLE = "segment_backfill"

    def __init__(
        self, warehouse: Warehouse, settings: Settings, inputs: Sequence[str]
    ) -> None:
        self._warehouse = warehouse
        self._settings = settings
        rules = {"window_days": settings.window_days, **asdict(settings.thresholds)}
        self._basis = rules | {"inputs": list(inputs)}

    def _mark(self, day: date) -> str:
        return f"{self.TABLE}/_finished/{day}"

    def unfinished(self, dates: Sequence[date]) -> list[date]:
        """Return the ``dates`` with no completed snapshot for the current rules and inputs."""
        return [
            day
            for day in dates
            if self._warehouse.recall(self._mark(day)) != self._basis
        ]

    def build(
        self, customers: DataFrame, transactions: DataFrame, dates: Sequence[date]
    ) -> None:
        """Overwrite only the partitions for ``dates``, using a single scan of the ledger."""
        if not dates:
            return
        markers = [self._mark(day) for day in dates]
        for existing_marker in filter(self._warehouse.recall, markers):
            self._warehouse.remember(existing_marker, None)
        segments = history.segment_backfill(
            customers, transactions, dates, self._settings
        )
        by_date = segments.hint("rebalance", "as_of_date")
        self._warehouse.replace_partitions(self.TABLE, by_date, "as_of_date", dates)
        for marker in markers:
            self._warehouse.remember(marker, self._basis)

    def read(self) -> DataFrame:
        snapshots = self._warehouse.read(self.TABLE)
        return snapshots.select("as_of_date", *snapshots.drop("as_of_date").columns)


class SegmentHistory:
    """SCD Type 2 history of customer segments, with one row per validity period."""

    _SCHEMA = (
        "customer_id bigint, valid_from date, valid_to date, segment string, "
        "previous_segment string, months bigint"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        key = ["customer_id", "valid_from"]
        self._periods = KeyedTable(warehouse, "segment_history", self._SCHEMA, key)

    def is_started(self) -> bool:
        return self._periods.has(0)

    def start_from(self, snapshots: DataFrame) -> None:
        """Initialize from consecutive month-end snapshots. No-op if already initialized."""
        self._periods.upsert(0, history.build_segment_periods(snapshots))

    def merge(self, snapshot: DataFrame) -> None:
        """Merge a month-end ``snapshot`` into the history. Repeating a merge changes no rows."""
        changes = history.compute_period_changes(self.read(), snapshot)
        self._periods.upsert(self._periods.next_version(), changes)

    def read(self) -> DataFrame:
        return self._periods.read()


class TargetListStore:
    """The target list used by call agents, with a change table for each update."""

    _SCHEMA = (
        "customer_id bigint, branch string, segment string, deposit_balance decimal(26,2), "
        "product_count bigint, days_since_last_txn bigint, activity_ratio double, reason string, "
        "rationale string, priority_score double, true_profile string"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self._table = KeyedTable(
            warehouse, "standing_list", self._SCHEMA, ["customer_id"]
        )

    def is_started(self) -> bool:
        return self._table.has(0)

    def start_from(self, targets: DataFrame) -> None:
        """Write the initial target list. No-op if already initialized."""
        self._table.upsert(0, targets)

    def merge(self, new_list: DataFrame) -> DataFrame:
        """Replace the stored list with ``new_list``, and write and return the changes."""
        version = self._table.next_version()
        old_list = self.read()
        changes = history.list_changes(old_list, new_list)
        stored_changes = self._warehouse.write(f"list_changes/{version}", changes)
        self._table.replace(version, old_list, new_list)
        return stored_changes

    def read(self) -> DataFrame:
        return self._table.read()
