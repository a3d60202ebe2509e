"""Insert, update and delete by key on plain Parquet, for jobs that update a table incrementally."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringworthy.operators.keys import join_null_safe, latest
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.batch_log import IDS_PER_RANGE, BatchLog

_VERSION = "_version"
_PRESENT = "_present"


class KeyedTable:
    """A merge-on-read table with one row per key, updated in atomic, numbered versions.

    A version stores only the changed rows, so writes scale with batch size rather than table
    size. Every ``compact_every``-th version stores a full snapshot instead, which bounds the
    number of deltas a reader must merge. Writing an existing version is a no-op.

    If the first key column is an ID, which must not be null, rows are partitioned by ID range
    and a merge reads only the affected ranges.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        log_schema = (
            StructType(list(schema)).add(_VERSION, "long").add(_PRESENT, "boolean")
        )
        self.columns = schema.fieldNames()
        self.key = list(key)
        ranges = {key[0]: IDS_PER_RANGE} if key[0].endswith("_id") else None
        self._log = BatchLog(warehouse, name, log_schema, ranges)
        self._compact_every = compact_every

    def has(self, version: int) -> bool:
        return self._log.has(version)

    def next_version(self) -> int:
        return max(self._log.batches(), default=-1) + 1

    def _layers(self, before: int | None) -> list[int]:
        """Return the versions of the latest full snapshot and all subsequent deltas."""
        versions: list[int] = []
        for version in reversed(self._log.batches(before)):
            versions.insert(0, version)
            if self._log.receipt(version)["whole"]:
                break
        return versions

    def _survivors(self, changes: DataFrame) -> DataFrame:
        return latest(changes, self.key, [_VERSION, _PRESENT]).filter(_PRESENT)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state just before version ``before``."""
        versions = self._layers(before)
        rows = self._log.read(versions[:1])
        if versions[1:]:
            changes = self._log.read(versions[1:])
            unchanged = join_null_safe(
                rows, changes.select(self.key), self.key, "left_anti"
            )
            rows = unchanged.unionByName(self._survivors(changes))
        return rows.selectExpr(*self.columns)

    def matching(self, scope: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match a row in ``scope``, whose columns must be a key prefix."""
        versions = self._layers(before)
        candidates = self._log.near(scope.select(self.key[0]), versions)
        rows = join_null_safe(candidates, scope.distinct(), scope.columns, "left_semi")
        return (self._survivors(rows) if versions[1:] else rows).selectExpr(
            *self.columns
        )

    def upsert(self, version: int, rows: DataFrame, keep: Column | None = None) -> None:
        """Upsert ``rows`` by key, deleting the keys for which ``keep`` is false."""
        if self.has(version):
            return
        changes = rows.select(
            *self.columns,
            F.lit(version).alias(_VERSION),
            F.lit(True if keep is None else keep).alias(_PRESENT),
        )
        versions = self._layers(version)
        if not versions:
            self._log.append(version, changes.filter(_PRESENT), whole=True)
        elif len(versions) < self._compact_every:
            self._log.append(version, changes, whole=False)
        else:
            compacted = self._survivors(self._log.read(versions).unionByName(changes))
            self._log.append(version, compacted, whole=True)

    def merge(
        self, version: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Union ``rows`` with the stored rows for their keys, apply ``combine`` and upsert."""
        existing = self.matching(rows.select(self.key), before=version)
        self.upsert(version, combine(existing.unionByName(rows)))

    def replace(self, version: int, old: DataFrame, new: DataFrame) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        signed = old.select(*self.columns, F.lit(-1).alias("_sign")).unionByName(
            new.select(*self.columns, F.lit(1).alias("_sign"))
        )
        diff = signed.groupBy(self.columns).agg(F.sum("_sign").alias("_sign"))
        self.upsert(version, diff.filter(F.col("_sign") != 0), keep=F.col("_sign") > 0)
