"""Build a scored target list from the segments, with a contact reason on every row.

All reason conditions are evaluated on the customer's own row, so building the list takes one pass
over the segments and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.exact import to_cents, ratio
from ringworthy.functions.literals import map_lookup
from ringworthy.functions.reuse import built_once
from ringworthy.operators.features import LABEL
from ringworthy.operators.filters import where_derived
from ringworthy.operators.ranking import with_row_numbers
from ringworthy.settings import DEFAULTS, Reason, Targeting

TARGET_COLUMNS = (
    "customer_id",
    "branch",
    "segment",
    "deposit_balance",
    "product_count",
    "days_since_last_txn",
    "activity_ratio",
    "reason",
    "rationale",
    "priority_score",
)
CALLER_COLUMNS = (
    "customer_id",
    "branch",
    "segment",
    "reason",
    "priority_score",
    "deposit_balance",
    "days_since_last_txn",
    "rationale",
)
CALLS_PER_SHEET = 20

_URGENCY_STEPS = 10_000


def calling_order(score_col: str = "priority_score") -> list[Column]:
    """Return the sort order for calls: score descending, with ties broken by lowest customer ID."""
    return [F.desc(score_col), F.asc("customer_id")]


@built_once
def is_contactable(rules: Targeting) -> Column:
    """Check that the customer is past onboarding and has enough deposits to justify a call."""
    has_min_tenure = F.col("tenure_months") >= rules.min_tenure_months
    return has_min_tenure & (F.col("deposit_balance") >= rules.min_deposits)


def _matching_reason_codes(reasons: Sequence[Reason]) -> list[Column]:
    return [F.when(F.expr(reason.condition), reason.code) for reason in reasons]


def first_matching_reason(reasons: Sequence[Reason]) -> Column:
    """Return the code of the first matching reason, or null if none matches."""
    return F.coalesce(*_matching_reason_codes(reasons))


@built_once
def matched_reasons(rules: Targeting) -> Column:
    """Return an array of all matching reason codes, most urgent first."""
    return F.array_compact(F.array(*_matching_reason_codes(rules.by_urgency)))


@built_once
def listed_reason(rules: Targeting) -> Column:
    """Return the most urgent matching reason, or null if the customer is not targeted."""
    return F.when(is_contactable(rules), first_matching_reason(rules.by_urgency))


@built_once
def urgency_of_reason(rules: Targeting) -> Column:
    return map_lookup(
        F.col("reason"), {r.code: r.urgency for r in rules.reasons}, "double"
    )


def priority_score(
    urgency: Column, weight_pct: Column | int, cap: Column | int
) -> Column:
    """Weight capped deposits and urgency into an exact 0-100 score, rounded half up to 0.1."""
    cap = F.lit(cap).cast("long")
    scaled_value = to_cents(F.least("deposit_balance", cap)) * (_URGENCY_STEPS // 100)
    scaled_urgency = F.rint(urgency * _URGENCY_STEPS).cast("long") * cap
    return ratio(
        weight_pct * scaled_value + (100 - weight_pct) * scaled_urgency,
        cap * _URGENCY_STEPS,
        1,
    )


def unrounded_score(urgency: Column, rules: Targeting) -> Column:
    """Compute ``priority_score`` without rounding, for arbitrary floating-point urgencies."""
    value = F.least(
        F.col("deposit_balance").cast("double") / rules.value_cap, F.lit(1.0)
    )
    return rules.value_weight_pct * value + (100 - rules.value_weight_pct) * urgency


@built_once
def _rationale_and_score(rules: Targeting) -> dict[str, Column]:
    rationales = {reason.code: reason.rationale for reason in rules.reasons}
    return {
        "rationale": map_lookup(F.col("reason"), rationales, "string"),
        "priority_score": priority_score(
            F.col("urgency"), rules.value_weight_pct, rules.value_cap
        ),
    }


def with_reason_score(
    customers: DataFrame, reason: Column, rules: Targeting
) -> DataFrame:
    """Add ``reason`` with its ``urgency``, ``rationale`` and ``priority_score``."""
    return (
        customers.withColumn("reason", reason)
        .withColumn("urgency", urgency_of_reason(rules))
        .withColumns(_rationale_and_score(rules))
    )


def contactable(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Filter to customers eligible for contact, whether or not they match a reason."""
    return segments.filter(is_contactable(rules))


def with_targeting_columns(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Add reason, urgency, rationale and score columns, all null for untargeted customers."""
    return with_reason_score(segments, listed_reason(rules), rules)


def listed(segments: DataFrame, rules: Targeting = DEFAULTS.targeting) -> DataFrame:
    """Return the rows of ``with_targeting_columns`` with a non-null reason."""
    return where_derived(with_targeting_columns(segments, rules), F.isnotnull("reason"))


def compute_priority_scores(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Return one scored row per contactable customer and matching reason."""
    return with_reason_score(
        contactable(segments, rules), F.explode(matched_reasons(rules)), rules
    )


def candidate_reasons(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Return an audit trail of each contactable customer's reasons, before one is selected."""
    return compute_priority_scores(segments, rules).select(
        "customer_id", "reason", "urgency", "rationale", "priority_score"
    )


def target_list(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Return one row per targeted customer, with their most urgent reason."""
    label_cols = [LABEL] if LABEL in segments.columns else []
    return listed(segments, rules).select(*TARGET_COLUMNS, *label_cols)


def call_list(targets: DataFrame, max_calls: int = CALLS_PER_SHEET) -> DataFrame:
    """Return the top ``max_calls`` targets in calling order."""
    return targets.select(*CALLER_COLUMNS).orderBy(*calling_order()).limit(max_calls)


def ranked_list(targets: DataFrame) -> DataFrame:
    """Return the caller-facing columns of all targets, with a 1-based ``call_rank``."""
    ranked = with_row_numbers(
        targets.select(*CALLER_COLUMNS), calling_order(), "call_rank"
    )
    return ranked.select("call_rank", *CALLER_COLUMNS)


def build_targeting_audit(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting
) -> DataFrame:
    """Report each customer's matching reasons and, if they are not targeted, why."""
    tenure = F.col("tenure_months")
    outcome = (
        F.when(tenure.isNull(), "tenure_unknown")
        .when(tenure < rules.min_tenure_months, "too_new")
        .when(F.col("deposit_balance") < rules.min_deposits, "low_deposits")
        .when(F.col("reason").isNull(), "no_reason")
        .otherwise("listed")
    )
    return with_targeting_columns(segments, rules).select(
        "customer_id",
        "segment",
        outcome.alias("outcome"),
        F.concat_ws(",", *_matching_reason_codes(rules.by_urgency)).alias(
            "matched_reasons"
        ),
        "reason",
        "priority_score",
    )


def find_list_violations(
    targets: DataFrame, segments: DataFrame, rules: Targeting
) -> DataFrame:
    """Find customers in the target list who are duplicated or not contactable."""
    target_counts = targets.groupBy("customer_id").agg(F.count("*").alias("listings"))
    eligibility = segments.select(
        "customer_id", is_contactable(rules).alias("contactable")
    )
    return target_counts.join(eligibility, "customer_id", "left").filter(
        (F.col("listings") > 1) | ~F.col("contactable").eqNullSafe(True)
    )
