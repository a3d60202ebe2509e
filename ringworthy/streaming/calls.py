"""Streaming job that matches the call log against the ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.functions.exact import cast_decimals_to_double
from ringworthy.operators import responses
from ringworthy.runtime.scratch import materialize, released_afterwards
from ringworthy.runtime.session import run_concurrently
from ringworthy.sources import schemas
from ringworthy.sources.warehouse import Warehouse
from ringworthy.stores.batch_log import BatchLog
from ringworthy.streaming.arrivals import DeduplicatedLog
from ringworthy.streaming.job import StreamJob
from ringworthy.streaming.replay import run_incremental

_DAYS_PER_RANGE = 64


class CallResponses(StreamJob):
    """Aggregates a customer's transactions in the two weeks after each call that reached them.

    A stream-stream join would keep all rows of a high-volume customer in one task and emit every
    pair. Instead, both streams are logged and each batch adds two deltas to the stored results:
    new postings matched to earlier calls, and all postings matched to new calls. The logs are
    partitioned by date range, so a late row on either side reads only the surrounding weeks.
    """

    name = "call_responses"
    key = ("call_id",)
    schema = (
        "call_id bigint, customer_id bigint, called_at timestamp_ntz, "
        "responses bigint, inflow decimal(26,2), first_response_at timestamp_ntz"
    )

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        create_log = partial(DeduplicatedLog, self.warehouse, day=_DAYS_PER_RANGE)
        self._calls = create_log("calls", responses.CALL_SCHEMA, "call_id")
        self._booked = create_log("postings", responses.POSTING_SCHEMA, "txn_id")
        self._gains = BatchLog(self.warehouse, "gains", self.schema)

    def changes(self, attempts: DataFrame, transactions: DataFrame) -> DataFrame:
        calls = responses.get_reached_calls(attempts)
        postings = responses.postings(transactions)
        return calls.unionByName(postings, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        with released_afterwards():
            # Filters are not pushed down to micro-batch sources, so selecting calls is a full scan.
            reached_calls = materialize(batch_df.filter(F.isnotnull("call_id")))
            calls, postings = run_concurrently(
                self.warehouse.spark,
                partial(self._calls.admit, version, reached_calls),
                partial(
                    self._booked.admit, version, batch_df.filter(F.isnotnull("txn_id"))
                ),
            )
            self._gains.append(version, self._gains_from(calls, postings, version))
        self.table.merge(version, self._gains.read([version]), _merge_response_totals)

    def _gains_from(
        self, calls: DataFrame, postings: DataFrame, version: int
    ) -> DataFrame:
        window_days = responses.RESPONSE_DAYS
        earlier_calls, earlier_postings = run_concurrently(
            self.warehouse.spark,
            partial(
                self._calls.earlier,
                version,
                _expand_date_range(postings, -window_days, 0),
            ),
            partial(
                self._booked.earlier, version, _expand_date_range(calls, 0, window_days)
            ),
        )
        deltas = responses.call_responses(
            _union_with_new_flag(earlier_calls, calls, "of_new_calls"),
            _union_with_new_flag(earlier_postings, postings, "is_new"),
            timeline=["customer_id", "of_new_calls"],
            counted=F.col("of_new_calls") | F.col("is_new"),
        )
        return deltas.filter(F.col("of_new_calls") | (F.col("responses") > 0))


def _expand_date_range(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Expand each distinct ``day`` to all dates between the given day offsets, inclusive."""
    offset = F.explode(F.sequence(F.lit(start_offset), F.lit(end_offset)))
    exploded = df.select("day").distinct().withColumn("offset", offset)
    return exploded.select(F.date_add("day", "offset").alias("day"))


def _union_with_new_flag(old: DataFrame, new: DataFrame, flag_col: str) -> DataFrame:
    """Union rows from earlier batches with new rows, setting ``flag_col`` true for the new ones."""
    return old.withColumn(flag_col, F.lit(False)).unionByName(
        new.withColumn(flag_col, F.lit(True))
    )


def _merge_response_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("call_id", "customer_id", "called_at").agg(
        F.sum("responses").alias("responses"),
        F.sum("inflow").alias("inflow"),
        F.min("first_response_at").alias("first_response_at"),
    )


def stream_call_response(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the call log and ledger to find customers who transact soon after being reached."""
    sources = {
        schemas.CALL_ATTEMPTS: ("call_id", "customer_id", "called_at", "disposition"),
        schemas.TRANSACTIONS: ("txn_id", "customer_id", "amount", "posted_at"),
    }
    return cast_decimals_to_double(
        run_incremental(CallResponses(Warehouse(spark, output_dir)), data_dir, sources)
    )
