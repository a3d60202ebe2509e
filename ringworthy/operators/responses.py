"""Count the transactions that follow each call, using running totals instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ringworthy.functions.dates import posting_date
from ringworthy.functions.exact import to_cents, from_cents, total_cents
from ringworthy.operators.keys import estimate_hot_keys, salted_left_join
from ringworthy.runtime.scratch import materialize

RESPONSE_DAYS = 14
CALL_SCHEMA = "call_id bigint, customer_id bigint, day date, called_at timestamp_ntz"
POSTING_SCHEMA = "txn_id bigint, customer_id bigint, day date, posted_at timestamp_ntz, inflow bigint"

_TEN_MINUTE_SLOT = "timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', moment) div 10"


def get_reached_calls(attempts: DataFrame) -> DataFrame:
    """Return the reached call attempts with a non-null customer ID, as ``CALL_SCHEMA``."""
    reached = attempts.filter(
        (F.col("disposition") == "reached") & F.isnotnull("customer_id")
    )
    call_date = F.col("called_at").cast("date")
    return reached.select("call_id", "customer_id", call_date.alias("day"), "called_at")


def postings(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null customer ID as ``POSTING_SCHEMA``; inflow is in cents."""
    inflow = F.greatest(to_cents("amount"), F.lit(0))
    return transactions.filter(F.isnotnull("customer_id")).select(
        "txn_id",
        "customer_id",
        posting_date().alias("day"),
        "posted_at",
        inflow.alias("inflow"),
    )


def _filter_candidate_postings(
    posted_txns: DataFrame, calls: DataFrame, timeline: Sequence[str], days: int
) -> DataFrame:
    """Keep postings in a call's ``days``-day bucket or the next; no others can be responses."""
    join_keys = [*(name for name in timeline if name in posted_txns.columns), "block"]
    bucket = F.floor(F.unix_date("day") / days)
    call_buckets = calls.select(
        *timeline, F.explode(F.array(bucket, bucket + 1)).alias("block")
    )
    lookup = call_buckets.distinct().withColumn("is_near", F.lit(True))
    bucketed = posted_txns.withColumn("block", bucket)
    return salted_left_join(
        bucketed, lookup, join_keys, "txn_id", estimate_hot_keys(bucketed, join_keys)
    ).filter("is_near")


def call_responses(
    calls: DataFrame,
    posted_txns: DataFrame,
    timeline: Sequence[str] = ("customer_id",),
    days: int = RESPONSE_DAYS,
    counted: Column | str = "true",
) -> DataFrame:
    """Aggregate the distinct postings made up to ``days`` days after each distinct call.

    Calls and postings are partitioned by the ``timeline`` columns. A call's response is the
    difference between the running totals at the end and start of its response period. To limit
    skew, totals are computed within ten-minute slots and offset by the totals of earlier slots,
    so no task holds all of a high-volume customer's events.

    A ``timeline`` column present only in ``calls`` gives a customer several timelines. A posting
    counts in each one where ``counted`` is true, but is read and shuffled only once for all.
    """
    event_time = F.col("moment")
    sign = F.col("sign")
    is_call = F.isnotnull("call_id")
    slot_keys = [*timeline, "slot"]
    posting_totals = (
        _filter_candidate_postings(posted_txns, calls, timeline, days)
        .filter(counted)
        .groupBy(*timeline, "posted_at")
        .agg(F.count("*").alias("txns"), total_cents("inflow").alias("inflow"))
        .withColumn("moment", F.col("posted_at"))
    )
    period_bounds = calls.withColumn("sign", F.explode(F.lit([-1, 1]))).withColumn(
        "moment",
        F.col("called_at") + F.make_dt_interval(F.when(sign == 1, days).otherwise(0)),
    )
    # Materialize the events so the slot offsets and running totals don't each recompute the join.
    events = materialize(
        posting_totals.unionByName(period_bounds, allowMissingColumns=True)
    ).withColumn("slot", F.expr(_TEN_MINUTE_SLOT))

    def sum_over(column: str, window: WindowSpec) -> Column:
        return F.zeroifnull(F.sum(column).over(window))

    slot_window = Window.partitionBy(*timeline).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slot_offsets = (
        events.groupBy(slot_keys)
        .agg(
            F.sum("txns").alias("txns"),
            F.sum("inflow").alias("inflow"),
            F.min("posted_at").alias("posted_at"),
            F.bool_or(is_call).alias("has_call"),
        )
        .select(
            *slot_keys,
            "has_call",
            sum_over("txns", slot_window.orderBy("slot")).alias("earlier_txns"),
            sum_over("inflow", slot_window.orderBy("slot")).alias("earlier_inflow"),
            F.min("posted_at")
            .over(slot_window.orderBy(F.desc("slot")))
            .alias("later_posting"),
        )
        .filter("has_call")
    )
    # A posting exactly on a boundary counts as before it: the start is exclusive, the end inclusive.
    lookback = Window.partitionBy(slot_keys).orderBy(event_time)
    lookahead = Window.partitionBy(slot_keys).orderBy(event_time.desc(), is_call.desc())
    running_totals = events.join(slot_offsets, slot_keys).withColumns(
        {
            "txns": F.col("earlier_txns") + sum_over("txns", lookback),
            "inflow": F.col("earlier_inflow") + sum_over("inflow", lookback),
            "next_posting": F.least(
                F.min("posted_at").over(lookahead), "later_posting"
            ),
        }
    )
    response_count = F.sum(sign * F.col("txns"))
    return (
        running_totals.filter(is_call)
        .groupBy("call_id", *timeline, "called_at")
        .agg(
            response_count.alias("responses"),
            from_cents(F.sum(sign * F.col("inflow"))).alias("inflow"),
            F.when(response_count > 0, F.min("next_posting")).alias(
                "first_response_at"
            ),
        )
    )
