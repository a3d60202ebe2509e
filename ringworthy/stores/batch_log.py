"""Append-only table with exactly-once writes per batch ID."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ringworthy.sources.warehouse import Warehouse

IDS_PER_RANGE = 1 << 20

# Ranges are assigned to folders round-robin, which caps the partition count for sparse values.
_FOLDERS = 128


class BatchLog:
    """A log with one Parquet folder per batch, each with a commit marker that is written last.

    A batch without a marker (``_receipt``) is invisible to readers and is overwritten on retry. A
    committed batch is never rewritten. This makes appends idempotent on replay after a failure.

    ``ranges`` maps non-null ID or date columns to range widths. Batches are partitioned by ranges
    of that width, which lets ``near`` prune partitions.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        ranges: Mapping[str, int] | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._ranges = ranges or {}
        self._receipts: dict[int, dict] = {}
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def _folder(self, batch_id: int) -> str:
        return f"{self._name}/{batch_id:010d}"

    def _range_of(self, column: str) -> Column:
        is_date = isinstance(self.schema[column].dataType, DateType)
        numeric_expr = f"unix_date({column})" if is_date else column
        return F.expr(f"pmod({numeric_expr} div {self._ranges[column]}, {_FOLDERS})")

    def receipt(self, batch_id: int) -> dict | None:
        """Return the batch's commit metadata, or None if it is not committed."""
        if batch_id not in self._receipts:
            metadata = self._warehouse.recall(f"{self._folder(batch_id)}/_receipt")
            if metadata is None:
                return None
            self._receipts[batch_id] = metadata
        return self._receipts[batch_id]

    def has(self, batch_id: int) -> bool:
        return self.receipt(batch_id) is not None

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in order, optionally only those below ``before``."""
        started = [int(name) for name in self._warehouse.folder.children(self._name)]
        return [
            batch_id
            for batch_id in started
            if (before is None or batch_id < before) and self.has(batch_id)
        ]

    def append(self, batch_id: int, rows: DataFrame, **metadata: Any) -> None:
        """Write ``rows`` as batch ``batch_id``. No-op if that batch is already committed."""
        if self.has(batch_id):
            return
        folder = self._folder(batch_id)
        list_dir = self._warehouse.folder.children
        typed_df = rows.selectExpr(*self.schema.fieldNames()).to(self.schema)
        range_cols = {
            f"{column}_range": self._range_of(column) for column in self._ranges
        }
        typed_df = typed_df.withColumns(range_cols)
        if any(len(commit["parts"]) > 1 for commit in self._receipts.values()):
            # Rebalance to avoid every task writing a small file to every range partition.
            typed_df = typed_df.hint("rebalance", *range_cols)
        typed_df.write.partitionBy(*range_cols).mode("overwrite").parquet(
            self._warehouse.path(folder)
        )
        paths = [folder]
        for _ in range_cols:
            paths = [
                f"{path}/{name}"
                for path in paths
                for name in list_dir(path)
                if "=" in name
            ]
        self._warehouse.remember(f"{folder}/_receipt", metadata | {"parts": paths})

    def _parts(self, batch_ids: Sequence[int]) -> list[str]:
        return [
            path for batch_id in batch_ids for path in self.receipt(batch_id)["parts"]
        ]

    def _read_parts(self, paths: Sequence[str]) -> DataFrame:
        spark = self._warehouse.spark
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(*map(self._warehouse.path, paths))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given committed batches, or all committed batches by default."""
        return self._read_parts(
            self._parts(self.batches() if batch_ids is None else batch_ids)
        )

    def near(self, values: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Return a superset of the rows in ``batch_ids`` that match the single-column ``values``.

        Only range partitions containing the values are read, and the min and max value for each
        are pushed down to the scan. If all rows are in one range, ``values`` is not evaluated.
        """
        (column,), paths = values.columns, self._parts(batch_ids)
        distinct_ranges = {path.partition("=")[2] for path in paths}
        if column not in self._ranges or len(distinct_ranges) < 2:
            return self._read_parts(paths)
        min_max_exprs = (agg_func(column).cast("string") for agg_func in (F.min, F.max))
        bounds = (
            values.dropna()
            .groupBy(self._range_of(column))
            .agg(*min_max_exprs)
            .collect()
        )
        partitions = {f"{column}_range={range_id}" for range_id, _, _ in bounds}
        dtype = self.schema[column].dataType.simpleString()
        predicates = [
            f"{column} BETWEEN {dtype}('{low}') AND {dtype}('{high}')"
            for _, low, high in bounds
        ]
        rows = self._read_parts(
            [path for path in paths if partitions.intersection(path.split("/"))]
        )
        return rows.filter(" OR ".join(predicates) or "false")
