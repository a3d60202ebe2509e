"""Spark session setup, task sizing and concurrent execution of independent actions."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These options only improve performance and reduce console output; they do not affect results.
_SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile methods above this size, which a large custom rule set can reach.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
# Keep per-customer state on disk, and checkpoint only each micro-batch's changelog.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Grouping and sorting this many ledger rows takes a few hundred MB.
ROWS_PER_TASK = 500_000
# A split of this size holds about a million ledger rows at most.
_SMALL_SPLIT_OPTIONS = {"spark.sql.files.maxPartitionBytes": "16m"}
# These limits apply to compressed sizes; narrow rows are tens of times larger in memory.
_SMALL_TASK_OPTIONS = _SMALL_SPLIT_OPTIONS | {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.autoBroadcastJoinThreshold": "1m",
}
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def start(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` master, or locally on ``local_cores``."""
    builder = SparkSession.builder.appName("ringworthy").config(map=_SESSION_OPTIONS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(options or {})).getOrCreate()


def _clone_session(
    spark: SparkSession, defaults: dict[str, str], fixed: dict[str, Any]
) -> SparkSession:
    conf = spark.conf
    inherited = {
        key: value for key, value in conf.getAll.items() if conf.isModifiable(key)
    }
    session = spark.newSession()
    for key, value in (defaults | inherited | fixed).items():
        session.conf.set(key, value)
    return session


def clone_for_streaming(
    spark: SparkSession, partitions: int | None = None
) -> SparkSession:
    """Clone the session so that streaming options do not affect other jobs."""
    overrides = {
        "spark.sql.shuffle.partitions": partitions or get_shuffle_partitions(spark)
    }
    return _clone_session(spark, _STATE_STORE_OPTIONS, overrides)


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Clone the session with input splits small enough for a task to sort in memory."""
    return _clone_session(spark, {}, _SMALL_SPLIT_OPTIONS)


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def with_small_tasks(spark: SparkSession, rows: int) -> SparkSession:
    """Clone the session to scan, join and aggregate the given number of rows in bounded tasks.

    Existing partition sizes and broadcast thresholds are kept if they are already smaller.
    """
    conf = spark.conf
    size_limits = {
        key: min(conf.get(key, limit), limit, key=_parse_byte_size)
        for key, limit in _SMALL_TASK_OPTIONS.items()
    }
    current_partitions = int(
        conf.get(_INITIAL_PARTITION_NUM_KEY, None) or get_shuffle_partitions(spark)
    )
    return _clone_session(
        spark,
        {},
        size_limits
        | {
            _INITIAL_PARTITION_NUM_KEY: max(
                current_partitions, estimate_task_count(spark, rows)
            )
        },
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate a task count that keeps cores busy with at most about ``ROWS_PER_TASK`` rows each.

    Spark sizes tasks by compressed bytes, which would put millions of narrow rows in each task.
    """
    min_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(math.ceil(rows / ROWS_PER_TASK), min_tasks)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Returns results in input order. Waits for all actions to finish before raising any failure.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
