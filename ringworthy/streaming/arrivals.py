"""Stream deduplication that drops redelivered rows no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.batch_log import IDS_PER_RANGE, BatchLog


class DeduplicatedLog:
    """A log that stores one row per ID, in the batch where the ID first appeared.

    A streaming ``dropDuplicates`` without a watermark would keep a state entry for every ledger
    row and send all duplicates of a row to one task. Here, duplicates within a batch are combined
    before the shuffle, and the remaining rows are checked only against the logged ID ranges they
    fall in. An old ID therefore requires reading only its own range. ``ranges`` defines additional
    range partition columns for lookups with ``earlier``.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, schema: str, row_id: str, **ranges: int
    ) -> None:
        self._log = BatchLog(warehouse, name, schema, {row_id: IDS_PER_RANGE, **ranges})
        self._id = row_id

    def earlier(self, batch_id: int, values: DataFrame) -> DataFrame:
        """Return rows before ``batch_id`` that may match ``values``. See ``BatchLog.near``."""
        return self._log.near(values, self._log.batches(before=batch_id))

    def admit(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, then append and return those with previously unseen IDs."""
        if not self._log.has(batch_id):
            seen_ids = self.earlier(batch_id, rows.select(self._id)).select(self._id)
            new_rows = rows.dropDuplicates([self._id]).join(
                seen_ids, self._id, "left_anti"
            )
            self._log.append(batch_id, new_rows)
        return self._log.read([batch_id])
