"""Ledger table that supports upserts of new and corrected transactions."""

from __future__ import annotations

import math
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.dates import month_partition_value
from ringworthy.operators import feed
from ringworthy.operators.bounded import collect_at_most
from ringworthy.operators.keys import with_bloom_filter_match
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import estimate_task_count, with_small_splits
from ringworthy.sources.warehouse import MissingTableError, Warehouse

# Every month of every four-digit year, plus one partition for rows with a null date.
_MAX_MONTHS = 12 * 9999 + 1
_FILE_SORT_COLUMNS = ("txn_month", "customer_id", "txn_id")
# Keeps a customer bucket smaller than one task for up to 500 million rows per month.
_BUCKETS_PER_MONTH = 1024


def _repartition_by_month(transactions: DataFrame) -> DataFrame:
    """Repartition evenly with few months per partition, adding the partition ID as ``_task``.

    Rows are counted per month and customer bucket, and the cumulative counts are split into equal
    ranges. A row's offset in its bucket is a hash of its ID, which co-locates duplicates and
    spreads out skewed customers. Counting reads only two columns, whereas range partitioning
    would read full rows for its sample.
    """
    spark = transactions.sparkSession
    month = F.zeroifnull(12 * F.year("txn_date") + F.month("txn_date")).cast("long")
    bucket = month * _BUCKETS_PER_MONTH + F.pmod(
        F.hash("customer_id"), F.lit(_BUCKETS_PER_MONTH)
    )
    bucketed = transactions.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy("_bucket").agg(F.count("*").alias("_size")).toArrow()
    sizes = sizes.sort_by("_bucket")
    bounds = spark.createDataFrame(
        sizes.append_column("_end", pc.cumulative_sum(sizes["_size"]))
    )

    num_rows = pc.sum(sizes["_size"]).as_py() or 1
    num_tasks = estimate_task_count(spark, num_rows)
    offset = F.col("_end") - 1 - F.pmod(F.xxhash64("txn_id"), "_size")
    task_id = F.floor(offset / math.ceil(num_rows / num_tasks)).cast("int")
    joined = bucketed.join(F.broadcast(bounds), "_bucket", "left")
    return joined.select(*transactions.columns, task_id.alias("_task")).repartitionById(
        num_tasks, "_task"
    )


class MonthlyLedger:
    """The ledger with one row per transaction, partitioned by transaction month.

    An upsert rewrites only the affected months. Replacing partitions is not atomic, so they are
    written to a staging table first. After a failure, the next upsert finishes publishing from it.
    Only rows that may have been updated are shuffled; the rest are copied from file to file.
    """

    def __init__(self, warehouse: Warehouse, table: str = "ledger") -> None:
        self._warehouse = warehouse
        self._table = table
        self._staged = f"{table}_staged"
        self._pending = f"{table}_pending_months"

    @cached_property
    def _in_pieces(self) -> Warehouse:
        return Warehouse(
            with_small_splits(self._warehouse.spark), self._warehouse.folder.root
        )

    def is_started(self) -> bool:
        table_exists = self._warehouse.has(self._table)
        return table_exists and "txn_month" in self._warehouse.read(self._table).columns

    def start_from(self, transactions: DataFrame) -> None:
        """Initialize the ledger from the extract. No-op if already initialized.

        A single shuffle co-locates duplicates and clusters each month's rows by customer.
        """
        if not self.is_started():
            provenance = {
                "message_id": F.lit(None).cast("long"),
                "origin": F.lit("kept"),
            }
            by_month = (
                _repartition_by_month(transactions)
                .distinct()
                .drop("_task")
                .withColumn("txn_month", month_partition_value("txn_date"))
                .sortWithinPartitions(*_FILE_SORT_COLUMNS)
                .withColumns(provenance)
            )
            self._warehouse.write(self._table, by_month, ["txn_month"], rebalance=False)

    def read(self) -> DataFrame:
        if self._warehouse.recall(self._pending):
            raise MissingTableError("an upsert of the ledger was cut off; run it again")
        return self._warehouse.read(self._table)

    def upsert(self, messages: DataFrame) -> list[str]:
        """Apply ``feed.accepted`` messages and return the months that were rewritten."""
        self._publish()
        upserts = materialize(feed.get_ledger_upserts(self.read(), messages))
        old_month = F.when(
            F.isnotnull("stored"), month_partition_value("stored.txn_date")
        )
        affected_months = upserts.select(
            F.explode(F.array(month_partition_value("txn_date"), old_month))
        )
        month_rows = collect_at_most(
            affected_months.dropna().distinct(), _MAX_MONTHS, "months"
        )
        months = sorted(month for (month,) in month_rows)
        if months:
            existing = self._in_pieces.read(self._table).filter(
                F.col("txn_month").isin(months)
            )
            updates = upserts.filter(F.isnotnull("stored"))
            flagged = with_bloom_filter_match(existing, updates, "txn_id", "in_doubt")
            false_positives = flagged.filter("in_doubt").join(
                updates, "txn_id", "left_anti"
            )
            new_rows = upserts.drop("stored").withColumn(
                "txn_month", month_partition_value("txn_date")
            )
            to_shuffle = false_positives.unionByName(new_rows, allowMissingColumns=True)
            merged = flagged.filter("NOT in_doubt").unionByName(
                to_shuffle.hint("rebalance", "txn_month")
            )
            self._warehouse.write(self._staged, merged.drop("in_doubt"))
            self._warehouse.remember(self._pending, months)
            self._publish()
        return months

    def _publish(self) -> None:
        if months := self._warehouse.recall(self._pending):
            staged = self._in_pieces.read(self._staged)
            self._warehouse.replace_partitions(self._table, staged, "txn_month", months)
            self._warehouse.remember(self._pending, [])
