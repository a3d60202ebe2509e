"""An output directory of named Parquet tables and the settings used to build them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringworthy.runtime import scratch
from ringworthy.runtime.files import Folder
from ringworthy.runtime.session import run_concurrently

_SCHEMA_FILE = "_schema.json"


class MissingTableError(LookupError):
    """A table was never written, or its last write did not finish."""


class Warehouse:
    """Stores each table as a plain Parquet directory that any engine can read.

    The schema file doubles as a commit marker. It is written after all data files and removed
    first when the table is overwritten, so its presence indicates a complete table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or scratch.create_folder(spark))

    def path(self, name: str) -> str:
        return f"{self.folder.root}/{name}"

    def has(self, name: str) -> bool:
        return self.folder.read_json(f"{name}/{_SCHEMA_FILE}") is not None

    def read(self, name: str) -> DataFrame:
        schema = self.folder.read_json(f"{name}/{_SCHEMA_FILE}")
        if schema is None:
            raise MissingTableError(f"no finished table at {self.path(name)}")
        return self.spark.read.schema(StructType.fromJson(schema)).parquet(
            self.path(name)
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the written files.

        Disable ``rebalance`` to avoid a shuffle when rows are already clustered by partition.
        """
        if partition_by and rebalance:
            # Rebalancing splits large partitions across tasks and writes small ones as single files.
            rows = rows.hint("rebalance", *partition_by)
        self._save(name, rows, partition_by, "static")
        return self.read(name)

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Write multiple independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.write, *table) for table in tables.items())
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, leaving the others unchanged.

        The rows are not shuffled, so each task writes one file per partition value it contains.
        """
        partition_dirs = [f"{name}/{partition_by}={value}" for value in values]
        old_files = {
            partition_dir: self.folder.any_child(partition_dir)
            for partition_dir in partition_dirs
        }
        self._save(name, rows, [partition_by], "dynamic")
        for partition_dir, old_file in old_files.items():
            # Dynamic overwrite skips partitions with no new rows, so clear their stale data here.
            if old_file and self.folder.exists(old_file):
                rows.drop(partition_by).limit(0).write.mode("overwrite").parquet(
                    self.path(partition_dir)
                )

    def _save(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str],
        overwrite_mode: str,
    ) -> None:
        writer = rows.write.partitionBy(*partition_by) if partition_by else rows.write
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(
            self.path(name), mode="overwrite"
        )
        self.folder.write_json(f"{name}/{_SCHEMA_FILE}", rows.schema.jsonValue())

    def remember(self, name: str, value: Any) -> None:
        """Save small metadata, such as settings or metrics, as ``<name>.json``."""
        self.folder.write_json(f"{name}.json", value)

    def recall(self, name: str) -> Any:
        """Load metadata saved by ``remember``, or return None if it is missing or invalid."""
        return self.folder.read_json(f"{name}.json")
