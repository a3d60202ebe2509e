"""Segment history: backfills, SCD Type 2 periods, transitions, forecasts and drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringworthy.functions.dates import calendar_months_between, posting_date
from ringworthy.functions.exact import total
from ringworthy.functions.literals import typed_literal, explode_records
from ringworthy.operators import ledger
from ringworthy.operators.bounded import collect_at_most
from ringworthy.operators.features import with_derived_features
from ringworthy.operators.filters import where_derived
from ringworthy.operators.ranking import with_running_totals
from ringworthy.operators.segments import (
    SEGMENTS,
    segment,
    segment_measures,
    with_segment_from,
)
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Settings

DRIFT_FEATURES = ("days_since_last_txn", "txn_recent", "activity_ratio", "inflow_ratio")


def _expand_facts_by_date(
    customers: DataFrame,
    facts: DataFrame,
    dates: Sequence[date],
    settings: Settings,
    *extra_keys: str,
) -> DataFrame:
    """Replicate each customer's compacted facts for each of ``dates`` by which they had joined.

    Compaction leaves a few facts per date regardless of the customer's transaction count, and the
    replicated rows are re-aggregated in the same task. ``past_date`` is the fact's date, or null if
    that is after ``as_of_date``.
    """
    boundaries = [
        boundary
        for day in dates
        for boundary in ledger.get_window_boundaries(day, settings.window_days)
    ]
    indexed_dates = F.posexplode(typed_literal(sorted(dates), "array<date>"))
    return (
        customers.select("customer_id", "joined_date")
        .join(
            ledger.compact_facts(facts, boundaries, *extra_keys), "customer_id", "left"
        )
        .select("*", indexed_dates.alias("date_no", "as_of_date"))
        .filter("joined_date IS NULL OR joined_date <= as_of_date")
        .withColumn("past_date", F.expr("if(txn_date <= as_of_date, txn_date, NULL)"))
    )


def segment_backfill(
    customers: DataFrame,
    transactions: DataFrame,
    dates: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute every customer's point-in-time segment for each of ``dates`` in a single scan."""
    as_of_col = "as_of_date"
    measures = (
        _expand_facts_by_date(
            customers, ledger.build_facts(transactions), dates, settings
        )
        .groupBy("customer_id", "joined_date", as_of_col)
        .agg(segment_measures(settings, "past_date", as_of_col).alias("measures"))
    )
    return with_derived_features(measures.select("*", "measures.*"), as_of_col).select(
        "as_of_date",
        "customer_id",
        "tenure_months",
        "days_since_last_txn",
        "txn_recent",
        "txn_prior",
        "activity_ratio",
        "inflow_ratio",
        segment(settings.thresholds).alias("segment"),
    )


def late_row_restatement(
    customers: DataFrame,
    transactions: DataFrame,
    dates: Sequence[date],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the segments on ``dates`` that change when rows posted after the date are included."""
    as_of_col = "as_of_date"
    facts = ledger.build_facts(
        transactions,
        ledger.date_bucket_index(posting_date(), dates).alias("known_from"),
    )
    is_posted = F.col("known_from") <= F.col("date_no")
    return (
        _expand_facts_by_date(customers, facts, dates, settings, "known_from")
        .withColumn("known_date", F.when(is_posted, F.col("past_date")))
        .groupBy("customer_id", "joined_date", as_of_col)
        .agg(
            segment_measures(settings, "known_date", as_of_col).alias("known"),
            segment_measures(settings, "past_date", as_of_col).alias("restated"),
            total("txns", F.isnotnull("past_date") & ~is_posted).alias("late_rows"),
        )
        .filter(F.col("late_rows") > 0)
        .transform(
            with_segment_from, "known", "known_segment", as_of_col, settings.thresholds
        )
        .transform(
            with_segment_from,
            "restated",
            "restated_segment",
            as_of_col,
            settings.thresholds,
        )
        .transform(where_derived, F.col("known_segment") != F.col("restated_segment"))
        .select(
            "as_of_date",
            "customer_id",
            "known_segment",
            "restated_segment",
            "late_rows",
        )
    )


def _with_previous_segment(monthly_segments: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("as_of_date")
    return monthly_segments.withColumn(
        "previous_segment", F.lag("segment").over(customer_window)
    )


def build_segment_periods(monthly_segments: DataFrame) -> DataFrame:
    """Collapse each customer's consecutive month-ends in the same segment into one period."""
    customer_window = Window.partitionBy("customer_id")
    months = F.coalesce(
        calendar_months_between("as_of_date", "valid_to"),
        calendar_months_between("as_of_date", "last_date") + 1,
    )
    return (
        _with_previous_segment(monthly_segments)
        .withColumn("last_date", F.max("as_of_date").over(customer_window))
        .filter(~F.col("segment").eqNullSafe(F.col("previous_segment")))
        .withColumn(
            "valid_to", F.lead("as_of_date").over(customer_window.orderBy("as_of_date"))
        )
        .select(
            "customer_id",
            F.col("as_of_date").alias("valid_from"),
            "valid_to",
            "segment",
            "previous_segment",
            months.alias("months"),
        )
    )


def compute_period_changes(periods: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the periods that the next month-end snapshot extends, closes or opens.

    A month already covered by a customer's open period is a no-op. A month that would leave a
    gap fails the job, because the segments in between are unknown.
    """
    incoming = snapshot.select(
        "customer_id", "as_of_date", F.col("segment").alias("new_segment")
    )
    months_skipped = F.zeroifnull(
        calendar_months_between("valid_from", "as_of_date") - F.col("months")
    )
    is_next_month = F.when(
        months_skipped > 0,
        F.raise_error("a month-end was skipped in the segment history"),
    ).otherwise(months_skipped == 0)
    is_unchanged = F.col("segment").eqNullSafe(F.col("new_segment"))
    current_period = F.struct(
        "valid_from", "valid_to", "segment", "previous_segment", "months"
    )
    updated_period = F.when(
        is_unchanged, current_period.withField("months", F.col("months") + 1)
    ).otherwise(current_period.withField("valid_to", F.col("as_of_date")))
    new_period = F.struct(
        F.col("as_of_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.col("new_segment").alias("segment"),
        F.col("segment").alias("previous_segment"),
        F.lit(1).cast("long").alias("months"),
    )
    return (
        incoming.join(periods.filter(F.col("valid_to").isNull()), "customer_id", "left")
        .filter(is_next_month)
        .select(
            "customer_id",
            F.inline(F.array(updated_period, F.when(~is_unchanged, new_period))),
        )
        .filter(F.col("valid_from").isNotNull())
    )


def count_segment_transitions(monthly_segments: DataFrame) -> DataFrame:
    """Count customers per segment transition between consecutive month-ends."""
    from_segment_total = F.sum("customers").over(
        Window.partitionBy("as_of_date", "from_segment")
    )
    return (
        _with_previous_segment(monthly_segments)
        .filter(F.col("previous_segment").isNotNull())
        .groupBy(
            "as_of_date",
            F.col("previous_segment").alias("from_segment"),
            F.col("segment").alias("to_segment"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn("share_of_from", F.col("customers") / from_segment_total)
    )


def _build_transition_matrix(transitions: DataFrame) -> np.ndarray:
    """Estimate transition probabilities for ``SEGMENTS``; unseen source segments are absorbing."""
    observed = (
        transitions.filter(F.col("previous_segment").isNotNull())
        .groupBy("previous_segment", "segment")
        .agg(F.sum("customers"))
    )
    counts = np.zeros((len(SEGMENTS), len(SEGMENTS)))
    for source, target, customer_count in collect_at_most(
        observed, counts.size, "kinds of move"
    ):
        counts[SEGMENTS.index(source), SEGMENTS.index(target)] = customer_count
    counts += np.diag(counts.sum(axis=1) == 0)
    return counts / counts.sum(axis=1, keepdims=True)


def forecast_segments(
    customers: DataFrame,
    monthly_segments: DataFrame,
    start_date: date,
    horizon_months: int = 12,
) -> DataFrame:
    """Forecast segment sizes per branch from ``start_date`` using an empirical Markov chain."""
    is_start = F.col("as_of_date") == start_date
    transitions = materialize(
        customers.join(_with_previous_segment(monthly_segments), "customer_id", "left")
        .groupBy("branch", "previous_segment", "segment", is_start.alias("now"))
        .agg(F.count("*").alias("customers"))
    )
    transition_matrix = _build_transition_matrix(transitions)
    step_probabilities = explode_records(
        (
            {"months_ahead": step, "segment": name, "arriving": inbound_probs.tolist()}
            for step in range(horizon_months + 1)
            for name, inbound_probs in zip(
                SEGMENTS, np.linalg.matrix_power(transition_matrix, step).T
            )
        ),
        "months_ahead: bigint, segment: string, arriving: array<double>",
    )
    initial_sizes = [
        total("customers", F.col("now") & (F.col("segment") == name))
        for name in SEGMENTS
    ]
    expected = sum(
        F.get("sizes", i) * F.get("arriving", i) for i in range(len(SEGMENTS))
    )
    return (
        transitions.groupBy("branch")
        .agg(F.array(*initial_sizes).alias("sizes"))
        .select("*", step_probabilities)
        .select(
            "branch", "months_ahead", "segment", expected.alias("expected_customers")
        )
    )


def feature_drift(
    monthly_segments: DataFrame,
    dates: Sequence[date],
    feature_cols: Sequence[str] = DRIFT_FEATURES,
) -> DataFrame:
    """Compute per-date feature means and exact Kolmogorov-Smirnov distances to the first date."""
    count_cols = {day: f"on_{day:%Y%m%d}" for day in dates}
    value_counts = (
        monthly_segments.select(
            "as_of_date", *(F.col(name).cast("double") for name in feature_cols)
        )
        .unpivot("as_of_date", list(feature_cols), "feature", "value")
        .groupBy("feature", F.col("value").isNotNull().alias("known"), "value")
        .agg(
            *(
                F.count_if(F.col("as_of_date") == day).alias(name)
                for day, name in count_cols.items()
            )
        )
    )
    per_date_stats = F.inline(
        F.array(
            *(
                F.struct(
                    F.lit(day).alias("as_of_date"),
                    F.col(name).alias("size"),
                    F.try_divide(f"{name}_so_far", f"{name}_in_all").alias("share"),
                )
                for day, name in count_cols.items()
            )
        )
    )
    baseline_col = count_cols[min(dates)]
    has_value = F.col("known")
    frequency = F.col("size")
    baseline_cdf = F.try_divide(f"{baseline_col}_so_far", f"{baseline_col}_in_all")
    return (
        with_running_totals(
            value_counts, ["value"], list(count_cols.values()), by=["feature", "known"]
        )
        .select(
            "feature",
            has_value,
            "value",
            baseline_cdf.alias("first_share"),
            per_date_stats,
        )
        .groupBy("as_of_date", "feature")
        .agg(
            total(frequency, has_value).alias("customers"),
            total(frequency, ~has_value).alias("missing"),
            F.try_divide(
                F.sum(frequency * F.col("value")), total(frequency, has_value)
            ).alias("mean_value"),
            F.max(
                F.when(has_value, F.abs(F.col("share") - F.col("first_share")))
            ).alias("max_gap"),
        )
        .filter("customers + missing > 0")
    )


def list_changes(old_list: DataFrame, new_list: DataFrame) -> DataFrame:
    """Diff two target lists, classifying the change for every customer on either list."""

    def select_prefixed(targets: DataFrame, prefix: str) -> DataFrame:
        return targets.select(
            "customer_id",
            F.col("reason").alias(f"{prefix}_reason"),
            F.col("priority_score").alias(f"{prefix}_score"),
        )

    change_type = (
        F.when(F.col("old_reason").isNull(), "added")
        .when(F.col("new_reason").isNull(), "dropped")
        .when(F.col("old_reason") != F.col("new_reason"), "reason_changed")
        .when(F.col("old_score") != F.col("new_score"), "rescored")
        .otherwise("unchanged")
    )
    return (
        select_prefixed(old_list, "old")
        .join(select_prefixed(new_list, "new"), "customer_id", "full")
        .withColumn("list_change", change_type)
        .select(
            "customer_id",
            "list_change",
            "old_reason",
            "new_reason",
            "old_score",
            "new_score",
        )
    )
