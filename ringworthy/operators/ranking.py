"""Row numbers and running totals over groups of any size.

A window function processes each group in a single task. Here rows are range-partitioned by both
group and sort keys, so a large group spans many partitions. Each partition is processed separately,
then offset by the totals of the preceding ones, using one summary row per partition and group.
The partitions are materialized so that later stages and retries see the same boundaries.

``order`` must uniquely order the rows within each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.operators.keys import join_null_safe
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import estimate_task_count

# Largest k for which top-k is computed by merging the top rows of each partition.
TOP_K_MERGE_LIMIT = 10_000

_PARTITION_ID = "_slice"
_POSITION = "_position"


def _sum_preceding_partitions(subtotal_col: str, by: Sequence[str]) -> Column:
    return F.sum(subtotal_col).over(
        Window.partitionBy(*by).orderBy(_PARTITION_ID)
    ) - F.col(subtotal_col)


def _sum_all_partitions(subtotal_col: str, by: Sequence[str]) -> Column:
    return F.sum(subtotal_col).over(Window.partitionBy(*by))


def _join_partition_summaries(
    partitioned: DataFrame, summaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join each partition's summaries to its rows, avoiding a shuffle of the rows where possible.

    Without group keys there is one summary per shuffle partition, so they are broadcast. Otherwise
    they are materialized so that Spark can choose a broadcast or a shuffle based on their size.
    """
    lookup = materialize(summaries) if by else F.broadcast(summaries)
    return join_null_safe(partitioned, lookup, [_PARTITION_ID, *by], "left")


def with_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    by: Sequence[str] = (),
    size: str | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add a 1-based row number per group as ``name``, and optionally the group size as ``size``.

    Exact duplicates share a partition, so ``drop_copies`` deduplicates without an extra shuffle. It
    does hold each partition in a hash table, so the rows are counted first to keep partitions small.
    """
    if drop_copies:
        num_partitions = estimate_task_count(rows.sparkSession, rows.count())
        range_partitioned = rows.repartitionByRange(
            num_partitions, *by, *order
        ).distinct()
    else:
        range_partitioned = rows.repartitionByRange(*by, *order)
    sorted_rows = range_partitioned.sortWithinPartitions(*by, *order)
    partitioned = materialize(
        sorted_rows.withColumns(
            {
                _PARTITION_ID: F.spark_partition_id(),
                _POSITION: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(_PARTITION_ID, *by).agg(
        F.count("*").alias("_rows"), F.min(_POSITION).alias("_first")
    )
    offsets = partition_stats.select(
        _PARTITION_ID,
        *by,
        (_sum_preceding_partitions("_rows", by) - F.col("_first") + 1).alias("_shift"),
        _sum_all_partitions("_rows", by).alias("_size"),
    )
    return _join_partition_summaries(partitioned, offsets, by).select(
        *rows.columns,
        (F.col(_POSITION) + F.col("_shift")).alias(name),
        *([F.col("_size").alias(size)] if size else []),
    )


def with_running_totals(
    rows: DataFrame,
    order: Sequence[Column | str],
    value_cols: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total ``<col>_so_far`` and group total ``<col>_in_all`` per column.

    ``value_cols`` must not contain nulls.
    """
    partitioned = materialize(
        rows.repartitionByRange(*by, *order).withColumn(
            _PARTITION_ID, F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(_PARTITION_ID, *by).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = subtotals.select(
        _PARTITION_ID,
        *by,
        *(
            _sum_preceding_partitions(name, by).alias(f"{name}_carried")
            for name in value_cols
        ),
        *(_sum_all_partitions(name, by).alias(f"{name}_in_all") for name in value_cols),
    )
    running_window = (
        Window.partitionBy(_PARTITION_ID, *by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Hashing the partition ids would assign several partitions to some tasks and none to others.
    num_partitions = max(len(partitioned.inputFiles()), 1)
    rows_with_offsets = _join_partition_summaries(
        partitioned, offsets, by
    ).repartitionById(num_partitions, _PARTITION_ID)
    return rows_with_offsets.select(
        *rows.columns,
        *(
            (F.sum(name).over(running_window) + F.col(f"{name}_carried")).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ),
        *(f"{name}_in_all" for name in value_cols),
    )


def first_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    count: int,
    merge_limit: int = TOP_K_MERGE_LIMIT,
) -> DataFrame:
    """Return the first ``count`` rows by ``order``, even if they do not fit in a single task."""
    if count <= merge_limit:
        return rows.orderBy(*order).limit(count)
    return (
        with_row_numbers(rows, order, "_number")
        .filter(F.col("_number") <= count)
        .drop("_number")
    )
