"""Call list distribution: branch sheets, holdouts, contact suppression and team assignment."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.draws import uniform
from ringworthy.operators import targeting
from ringworthy.operators.ranking import first_rows, with_row_numbers
from ringworthy.operators.targeting import CALLS_PER_SHEET, calling_order
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Targeting


def build_branch_sheets(
    targets: DataFrame, calls_per_sheet: int = CALLS_PER_SHEET
) -> DataFrame:
    """Rank targets within each branch and split them into numbered sheets, omitting the label."""
    output_cols = (
        "customer_id",
        "reason",
        "priority_score",
        "deposit_balance",
        "rationale",
    )
    ranked = with_row_numbers(
        targets.select("branch", *output_cols),
        calling_order(),
        "branch_rank",
        by=["branch"],
    )
    sheet_no = F.ceil(F.col("branch_rank") / calls_per_sheet)
    return ranked.select(
        "branch", sheet_no.alias("sheet_no"), "branch_rank", *output_cols
    )


def holdout_assignment(
    targets: DataFrame, seed: int = DEFAULTS.seed, holdout_pct: int = 10
) -> DataFrame:
    """Hold out a random ``holdout_pct`` of each (branch, reason) stratum, rounding counts half up."""
    randomised = with_row_numbers(
        targets.select("customer_id", "branch", "reason", "priority_score"),
        [uniform(seed, "holdout", "customer_id"), "customer_id"],
        "place",
        by=["branch", "reason"],
        size="stratum",
    )
    is_holdout = 100 * F.col("place") <= holdout_pct * F.col("stratum") + 50
    arm = F.when(is_holdout, "holdout").otherwise("call")
    return randomised.withColumn("arm", arm).drop("place", "stratum")


def apply_contact_suppression(
    targets: DataFrame, attempts: DataFrame, cooldown_start: date
) -> DataFrame:
    """Flag customers who must not be called and rank the callable ones."""
    disposition = F.col("disposition")
    status = F.col("contact_status")
    last_was_wrong_number = F.max_by(
        disposition == "wrong_number", F.struct("called_at", "call_id")
    )
    in_cooldown = F.col("called_at").cast("date") >= cooldown_start
    suppressions = attempts.groupBy("customer_id").agg(
        F.when(F.bool_or(disposition == "do_not_call"), "opted_out")
        .when(last_was_wrong_number, "bad_number")
        .when(F.bool_or(in_cooldown & (disposition == "reached")), "resting")
        .alias("contact_status")
    )
    flagged = (
        targets.select("customer_id", "reason", "priority_score")
        .join(suppressions, "customer_id", "left")
        .fillna({"contact_status": "callable"})
    )
    ranked = with_row_numbers(
        flagged, calling_order(), "call_rank", by=["contact_status"]
    )
    return ranked.withColumn(
        "call_rank", F.when(status == "callable", F.col("call_rank"))
    )


def _is_within_cutoff(candidates: DataFrame, capacity: int) -> Column:
    """Check whether a customer ranks at or above the last of the top ``capacity`` candidates."""
    score = F.col("priority_score")
    top_candidates = first_rows(
        candidates.select("customer_id", score), calling_order(), capacity
    )
    last_id = F.max_by("customer_id", F.struct(-score, "customer_id"))
    cutoff_score, cutoff_id = top_candidates.agg(F.min(score), last_id).first()
    wins_tie = (score == F.lit(cutoff_score)) & (
        F.col("customer_id") <= F.lit(cutoff_id)
    )
    return (score > F.lit(cutoff_score)) | wins_tie


def assign_teams(
    segments: DataFrame, rules: Targeting = DEFAULTS.targeting, capacity_pct: int = 10
) -> DataFrame:
    """Compute a stable matching of customers to teams, with one team per reason.

    Each team takes up to ``capacity_pct`` of the target list. All customers prefer the more urgent
    reason, so teams are filled in urgency order from the unassigned customers. A team's
    lowest-ranked member defines its cutoff, which reduces the assignment to a per-row predicate.
    """
    choices = targeting.matched_reasons(rules).alias("choices")
    targets = materialize(
        targeting.listed(segments, rules).select(
            "customer_id", "deposit_balance", choices
        )
    )
    capacity = math.ceil(targets.count() * capacity_pct / 100)
    customers = targets.withColumn("team", F.lit(None).cast("string"))
    for reason in rules.by_urgency:
        scored = targeting.with_reason_score(customers, F.lit(reason.code), rules)
        is_eligible = F.array_contains("choices", reason.code)
        is_selected = is_eligible & _is_within_cutoff(
            scored.filter(is_eligible & F.isnull("team")), capacity
        )
        team = F.coalesce("team", F.when(is_selected, reason.code))
        customers = scored.select(*targets.columns, team.alias("team"))

    choice_no = F.array_position("choices", F.col("reason")).alias("choice_no")
    assigned = targeting.with_reason_score(
        customers.filter(F.isnotnull("team")), F.col("team"), rules
    )
    assigned = assigned.select("customer_id", "reason", "priority_score", choice_no)
    return with_row_numbers(assigned, calling_order(), "team_rank", by=["reason"])
