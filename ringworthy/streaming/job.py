"""Base class for streaming jobs: state, checkpoints and exactly-once writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.keyed_table import KeyedTable


class StreamJob:
    """Keeps the stored table ``name`` up to date from one or more streams.

    Micro-batch *n* writes version *n + 1* of each of the job's tables and never reads a later one.
    After a restart, Spark replays the same batch. Committed versions are skipped and the rest are
    written, so no data is lost or duplicated. Version 0 is reserved for the initial state.

    No job uses a watermark, because late-arriving rows must not be dropped.
    """

    name: str
    schema: str
    key: tuple[str, ...]

    def __init__(self, warehouse: Warehouse, settings: Settings = DEFAULTS) -> None:
        self.warehouse = Warehouse(
            warehouse.spark, warehouse.path(f"streams/{self.name}")
        )
        self.settings = settings
        self.table = KeyedTable(self.warehouse, self.name, self.schema, self.key)

    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return the stream whose updated rows go to ``apply``. Defaults to the single input."""
        (stream,) = streams
        return stream

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch of ``changes`` to the stored tables."""
        self.table.upsert(version, batch_df)

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume from the checkpoint, passing ``trigger`` to ``DataStreamWriter``."""
        if self.warehouse.recall("settings") not in (None, self.settings.to_dict()):
            raise ValueError(f"the state of {self.name} was built under other settings")
        self.warehouse.remember("settings", self.settings.to_dict())
        writer = (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.warehouse.path("checkpoint"))
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if self.table.has(version):
            # Writes are skipped on replay, but Spark commits its state only if the batch is read.
            batch_df.write.format("noop").mode("append").save()
        self.apply(batch_df, version)
