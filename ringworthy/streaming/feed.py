"""Streaming job that ingests the raw message feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import feed
from ringworthy.runtime.session import run_concurrently
from ringworthy.sources import schemas
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.batch_log import BatchLog
from ringworthy.streaming.arrivals import DeduplicatedLog
from ringworthy.streaming.job import StreamJob
from ringworthy.streaming.replay import run_incremental

_MESSAGE_SCHEMA = "message_id bigint, sent_at timestamp_ntz"
_REJECTION_SCHEMA = f"{_MESSAGE_SCHEMA}, verdict string, payload string"
_TRANSACTION_SCHEMA = (
    "txn_id bigint, account_id bigint, customer_id bigint, txn_date date, category string, "
    "amount decimal(18,2), channel string"
)


class FeedUpsert(StreamJob):
    """Upserts each transaction's latest valid version and quarantines each invalid message once."""

    name = "feed_transactions"
    key = ("txn_id",)
    schema = f"{_TRANSACTION_SCHEMA}, {_MESSAGE_SCHEMA}, versions bigint"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.quarantine = BatchLog(self.warehouse, "quarantine", _REJECTION_SCHEMA)
        self._arrivals = DeduplicatedLog(
            self.warehouse,
            "arrivals",
            f"{_REJECTION_SCHEMA}, {_TRANSACTION_SCHEMA}",
            "message_id",
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        validated = self._arrivals.admit(version, feed.validate_messages(batch_df))
        accepted = feed.accepted(validated).withColumn("versions", F.lit(1))
        run_concurrently(
            self.warehouse.spark,
            lambda: self.quarantine.append(
                version, feed.get_rejected_messages(validated)
            ),
            lambda: self.table.merge(version, accepted, _get_latest_versions),
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    record = F.struct(*versions.drop("txn_id", "versions").columns)
    return (
        versions.groupBy("txn_id")
        .agg(
            F.max_by(record, F.struct(*feed.MESSAGE_ORDER)).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        .select("txn_id", "latest.*", "versions")
    )


def stream_feed_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the raw feed into a table of the latest valid version of each transaction."""
    job = FeedUpsert(Warehouse(spark, output_dir))
    sources = {schemas.FEED: schemas.FEED.schema.names}
    return cast_decimals_to_double(
        run_incremental(job, data_dir, sources).drop("sent_at")
    )
