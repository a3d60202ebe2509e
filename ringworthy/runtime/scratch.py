"""Scratch storage in a shared cluster directory that survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ringworthy.runtime.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_temp_folder(spark: SparkSession) -> Folder:
    folder = Folder(
        spark, f"{_get_scratch_root(spark).rstrip('/')}/ringworthy-{uuid4().hex}"
    )
    folder.create_temporary()
    return folder


def create_folder(spark: SparkSession) -> str:
    """Create an empty scratch directory that is deleted on application exit."""
    return _get_temp_folder(spark).root


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame backed by the stored copy.

    This truncates lineage like a checkpoint. Using Parquet also enables column pruning downstream
    and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = _get_temp_folder(spark)
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(folder.remove_temporary)
    path = f"{folder.root}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete data written by ``materialize`` inside the block when the block exits.

    This limits a long-running session's scratch usage to one job's data at a time. DataFrames
    derived from that data must be written or collected inside the block.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` across actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
