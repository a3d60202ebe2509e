"""Outcomes of past call campaigns and point-in-time measures for their members.

Members, calls and accounts are never joined to raw ledger rows. They are unioned into the
customer's timeline alongside daily aggregates, and results are read from running totals.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.functions.dates import days_between, posting_date
from ringworthy.functions.exact import from_cents
from ringworthy.functions.literals import map_lookup
from ringworthy.operators import features, ledger, targeting
from ringworthy.operators.bounded import collect_at_most
from ringworthy.operators.keys import (
    estimate_hot_keys,
    join_with_salted_nulls,
    latest,
    salted_left_join,
)
from ringworthy.runtime.session import estimate_task_count
from ringworthy.settings import DEFAULTS, Settings, Targeting

ARMS = ("call", "holdout")
MEMBER_MEASURES = (
    "days_since_last_txn",
    "txn_recent",
    "txn_prior",
    "inflow_recent",
    "inflow_prior",
    "salary_credits_recent",
    "salary_credits_prior",
    "digital_share",
)

# Maps each recent/prior measure prefix to the ledger fact column it sums.
_WINDOWED_FACTS = {"txn": "txns", "inflow": "inflow", "salary_credits": "salary"}


def compute_campaign_uplift(members: DataFrame) -> DataFrame:
    """Compute uplift per reason as the call arm's success rate minus the holdout arm's."""
    is_called, is_holdout = (F.col("arm") == arm for arm in ARMS)
    success = F.col("success").cast("int")
    call_rate = F.col("call_rate")
    holdout_rate = F.col("holdout_rate")
    variance = F.try_divide(call_rate * (1 - call_rate), "called") + F.try_divide(
        holdout_rate * (1 - holdout_rate), "held_out"
    )
    return (
        members.filter(success.isNotNull() & (is_called | is_holdout))
        .groupBy("reason")
        .agg(
            F.count_if(is_called).alias("called"),
            F.count_if(is_holdout).alias("held_out"),
            F.avg(F.when(is_called, success)).alias("call_rate"),
            F.avg(F.when(is_holdout, success)).alias("holdout_rate"),
        )
        .withColumns(
            {"uplift": call_rate - holdout_rate, "std_error": F.sqrt(variance)}
        )
    )


def fitted_urgencies(
    members: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> dict[str, float]:
    """Return each reason's uplift divided by the maximum, or 0 if it has no positive uplift."""
    codes = [reason.code for reason in rules.reasons]
    positive_uplift = compute_campaign_uplift(
        members.filter(F.col("reason").isin(codes))
    ).filter(F.col("uplift") > 0)
    uplift = {
        row.reason: row.uplift
        for row in collect_at_most(positive_uplift, len(codes), "reasons")
    }
    max_uplift = max(uplift.values(), default=1.0)
    return {code: uplift.get(code, 0.0) / max_uplift for code in codes}


def build_uplift_target_list(
    segments: DataFrame,
    urgencies: Mapping[str, float],
    rules: Targeting = DEFAULTS.targeting,
) -> DataFrame:
    """Reassign reasons and scores using fitted ``urgencies``, keeping the originals alongside."""
    ranked_reasons = sorted(
        rules.by_urgency, key=lambda reason: -urgencies[reason.code]
    )
    urgency = F.col("fitted_urgency")
    return (
        targeting.listed(segments, rules)
        .withColumnsRenamed(
            {"reason": "asserted_reason", "priority_score": "asserted_score"}
        )
        .withColumn("reason", targeting.first_matching_reason(ranked_reasons))
        .withColumn("fitted_urgency", map_lookup(F.col("reason"), urgencies, "double"))
        .select(
            "customer_id",
            "reason",
            urgency,
            targeting.unrounded_score(urgency, rules).alias("priority_score"),
            "asserted_reason",
            "asserted_score",
        )
    )


def _get_as_of_date_range(lookups: DataFrame, day: str) -> DataFrame:
    """Return the earliest and latest as-of date requested for each customer."""
    return lookups.groupBy("customer_id").agg(
        F.min(day).alias("first_asked"), F.max(day).alias("last_asked")
    )


def campaign_activity_change(
    members: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate ledger activity before and after assignment for members with complete follow-up."""
    days = settings.window_days
    group_cols = ["campaign", "reason", "arm"]
    assignments = (
        members.filter(F.col("assigned_date") <= settings.as_of - timedelta(days=days))
        .groupBy("customer_id", F.col("assigned_date").alias("txn_date"), *group_cols)
        .agg(F.count("*").alias("members"))
    )
    num_partitions = estimate_task_count(
        transactions.sparkSession, transactions.count() + members.count()
    )
    timeline = (
        ledger.aggregate_daily_facts(transactions, num_partitions)
        .unionByName(assignments, allowMissingColumns=True)
        .repartition(num_partitions, "customer_id")
        .join(
            _get_as_of_date_range(
                assignments.repartition(num_partitions, "customer_id"), "txn_date"
            ),
            "customer_id",
        )
        .filter(
            F.col("txn_date").between(
                F.col("first_asked") - days, F.col("last_asked") + days
            )
        )
    )
    rolling_totals = timeline.withColumns(
        {
            "txn_before": ledger.rolling_sum("txns", -days, -1),
            "txn_after": ledger.rolling_sum("txns", 1, days),
            "inflow_before": from_cents(ledger.rolling_sum("inflow", -days, -1)),
            "inflow_after": from_cents(ledger.rolling_sum("inflow", 1, days)),
        }
    )
    member_count = F.col("members")
    return (
        rolling_totals.filter(member_count.isNotNull())
        .groupBy(group_cols)
        .agg(
            F.sum(member_count).alias("members"),
            *(
                F.sum(member_count * F.col(name)).alias(name)
                for name in ("txn_before", "txn_after", "inflow_before", "inflow_after")
            ),
            F.sum(F.when(F.col("txn_after") == 0, member_count).otherwise(0)).alias(
                "silent_after"
            ),
        )
    )


def call_attribution(
    accounts: DataFrame,
    attempts: DataFrame,
    members: DataFrame,
    lookback_days: int = 30,
) -> DataFrame:
    """Attribute each account opening to the last call that reached the owner in ``lookback_days``."""
    key_cols = ["customer_id", "day"]
    openings = accounts.select(
        "account_id", "customer_id", "account_type", F.col("opened_date").alias("day")
    ).dropna(subset=key_cols)
    reached_calls = attempts.filter(F.col("disposition") == "reached").select(
        "customer_id",
        F.col("called_at").cast("date").alias("day"),
        F.struct("called_at", "call_id", "member_id").alias("call"),
    )
    running_window = Window.partitionBy("customer_id").orderBy("day")
    attributed_days = (
        latest(reached_calls, key_cols, ["call"])
        .unionByName(openings.select(key_cols).distinct(), allowMissingColumns=True)
        .withColumn("last_call", F.max("call").over(running_window))
        .filter(F.col("call").isNull())
        .select(*key_cols, "last_call.*")
        .withColumn(
            "days_to_open", days_between(F.col("called_at").cast("date"), "day")
        )
        .filter(F.col("days_to_open") <= lookback_days)
    )
    member_campaigns = members.select("member_id", "campaign", "reason")
    attributed_days = join_with_salted_nulls(
        attributed_days, member_campaigns, "member_id", "call_id"
    )
    return (
        salted_left_join(
            openings,
            attributed_days,
            key_cols,
            "account_id",
            estimate_hot_keys(openings, key_cols),
        )
        .filter(F.col("call_id").isNotNull())
        .select(
            *openings.drop("day").columns,
            "call_id",
            "days_to_open",
            "campaign",
            "reason",
        )
    )


def compute_point_in_time_measures(
    lookups: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ``MEMBER_MEASURES`` per distinct ``customer_id`` and ``as_of_date`` in ``lookups``.

    Only transactions both dated and posted by the as-of date count. Each produces three deltas:
    when it becomes known, when it moves from the recent to the prior window, and when it leaves
    the prior window. A running total of the deltas gives the measures on any date. Deltas before a
    customer's first as-of date are aggregated into one row, and those after the last are dropped.
    """
    num_partitions = estimate_task_count(
        transactions.sparkSession, transactions.count() + lookups.count()
    )
    facts = ledger.build_facts(
        transactions, F.greatest("txn_date", posting_date()).alias("day")
    )
    daily_facts = ledger.group_by_customer_day(facts, num_partitions, "day").agg(
        *ledger.summed_facts()
    )
    as_of_dates = lookups.select(
        "customer_id", F.col("as_of_date").alias("day")
    ).distinct()
    # A partition has no more date ranges than lookups, and a hash join avoids sorting its timeline.
    date_ranges = _get_as_of_date_range(
        as_of_dates.repartition(num_partitions, "customer_id"), "day"
    ).hint("shuffle_hash")
    step = F.col("step")
    step_day = F.date_add("txn_date", step * settings.window_days)

    def build_delta(fact: str, entry_step: int) -> Column:
        return F.when(step == entry_step, F.col(fact)).when(
            step == entry_step + 1, -F.col(fact)
        )

    deltas = {
        "txn_total": F.when(step == 0, F.col("txns")),
        "txn_digital": F.when(step == 0, F.col("digital")),
        **{
            f"{name}_recent": build_delta(fact, 0)
            for name, fact in _WINDOWED_FACTS.items()
        },
        **{
            f"{name}_prior": build_delta(fact, 1)
            for name, fact in _WINDOWED_FACTS.items()
        },
    }
    timeline = (
        daily_facts.unionByName(as_of_dates, allowMissingColumns=True)
        .repartition(num_partitions, "customer_id")
        .join(date_ranges, "customer_id")
        .withColumn("step", F.explode(F.lit([0, 1, 2])))
        .withColumn("as_of_date", F.greatest("day", step_day, "first_asked"))
        .filter(F.col("as_of_date") <= F.col("last_asked"))
        .groupBy("customer_id", "as_of_date")
        .agg(
            F.bool_or(F.isnull("txn_date")).alias("is_probe"),
            F.max("txn_date").alias("last_txn_date"),
            *ledger.sum_columns(deltas),
        )
    )
    running_window = Window.partitionBy("customer_id").orderBy("as_of_date")
    running_totals = timeline.withColumns(
        {name: F.sum(name).over(running_window) for name in deltas}
        | {"last_txn_date": F.max("last_txn_date").over(running_window)}
    )
    return (
        ledger.finalise_measures(running_totals.filter("is_probe"))
        .withColumn("days_since_last_txn", features.days_since_last_txn("as_of_date"))
        .withColumn("digital_share", features.digital_share())
        .select("customer_id", "as_of_date", *MEMBER_MEASURES)
    )


def with_measures_at_assignment(
    members: DataFrame, transactions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add each member's ``MEMBER_MEASURES`` as known on the day before assignment."""
    key_cols = ["customer_id", "as_of_date"]
    lookups = members.withColumn("as_of_date", F.date_sub("assigned_date", 1))
    measures = compute_point_in_time_measures(lookups, transactions, settings)
    return salted_left_join(
        lookups, measures, key_cols, "member_id", estimate_hot_keys(lookups, key_cols)
    )
