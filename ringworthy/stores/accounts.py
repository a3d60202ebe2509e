"""Account table maintained from a change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringworthy.operators import account_changes
from ringworthy.runtime.session import run_concurrently
from ringworthy.sources import schemas
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.batch_log import BatchLog
from ringworthy.stores.keyed_table import KeyedTable


class AccountStore:
    """Account state updated by numbered change batches. Batch 0 is the initial extract."""

    def __init__(self, warehouse: Warehouse) -> None:
        schema = account_changes.STATE_SCHEMA
        self.states = KeyedTable(warehouse, "account_states", schema, ["account_id"])
        self.quarantine = BatchLog(
            warehouse, "change_quarantine", schemas.ACCOUNT_CHANGES.schema
        )

    def start_from(self, accounts: DataFrame) -> None:
        """Initialize the store from the accounts extract. No-op if already initialized."""
        self.states.upsert(0, account_changes.build_initial_states(accounts))

    def merge(self, batch_id: int, changes: DataFrame) -> None:
        """Apply changes newer than the stored state and quarantine unknown change types."""
        quarantined = self.quarantine.read(self.quarantine.batches(before=batch_id))
        invalid = account_changes.get_unknown_changes(changes).join(
            quarantined, "change_id", "left_anti"
        )
        candidate_states = account_changes.changes_to_states(changes)
        run_concurrently(
            changes.sparkSession,
            lambda: self.quarantine.append(batch_id, invalid),
            lambda: self.states.merge(
                batch_id, candidate_states, account_changes.deciding_states
            ),
        )

    def next_batch(self) -> int:
        return max([self.states.next_version() - 1, *self.quarantine.batches()]) + 1

    def read(self) -> DataFrame:
        return account_changes.get_current_accounts(self.states.read())
