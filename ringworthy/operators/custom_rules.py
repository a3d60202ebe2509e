"""Validation and evaluation of analyst-defined reason rules stored in a table."""

from __future__ import annotations

import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.operators.features import NUMERIC_FEATURES
from ringworthy.operators.keys import with_each
from ringworthy.operators.targeting import unrounded_score
from ringworthy.settings import DEFAULTS, Targeting

COMPARABLE_COLUMNS = ("customer_id", *NUMERIC_FEATURES)
COMPARISON_OPERATORS = {
    "<": operator.lt,
    "<=": operator.le,
    "=": operator.eq,
    ">=": operator.ge,
    ">": operator.gt,
}


def validate_rules(rule_table: DataFrame) -> DataFrame:
    """Add a ``fault`` column with each rule's validation error, or null if the rule is valid."""

    def has_invalid_value(field: str, allowed: tuple[str, ...]) -> Column:
        return F.exists(
            "conditions", lambda c: ~c[field].isin(*allowed).eqNullSafe(True)
        )

    has_missing_bound = F.exists(
        "conditions", lambda c: c["bound"].isNull() | F.isnan(c["bound"])
    )
    error_code = (
        F.when(~F.col("urgency").between(0, 1).eqNullSafe(True), "urgency_out_of_range")
        .when(has_invalid_value("feature", COMPARABLE_COLUMNS), "unknown_feature")
        .when(
            has_invalid_value("comparison", tuple(COMPARISON_OPERATORS)),
            "unknown_comparison",
        )
        .when(has_missing_bound, "missing_bound")
    )
    return rule_table.withColumn("fault", error_code)


def _evaluate_condition(condition: Column) -> Column:
    """Evaluate a condition against the customer's ``comparable`` feature map."""
    value = F.try_element_at("comparable", condition["feature"])
    outcomes = (
        F.when(condition["comparison"] == symbol, compare(value, condition["bound"]))
        for symbol, compare in COMPARISON_OPERATORS.items()
    )
    return F.coalesce(*outcomes, F.lit(False))


def custom_reason_targets(
    contactable: DataFrame,
    rule_table: DataFrame,
    scoring: Targeting = DEFAULTS.targeting,
) -> DataFrame:
    """Return the most urgent valid rule that each customer matches, breaking ties by lowest id.

    Any number of rules is supported. Rule text is only matched against known names and is never
    executed as SQL.
    """
    valid_rules = validate_rules(rule_table).filter(F.col("fault").isNull())
    feature_values = F.array(
        *(F.col(name).cast("double") for name in COMPARABLE_COLUMNS)
    )
    customers = contactable.select(
        "customer_id",
        "deposit_balance",
        F.col("segment").alias("own_segment"),
        F.map_from_arrays(F.lit(list(COMPARABLE_COLUMNS)), feature_values).alias(
            "comparable"
        ),
    )
    in_segment = F.isnull("segment") | (F.col("segment") == F.col("own_segment"))
    rule = F.struct(-F.col("urgency"), "rule_id", "reason", "rationale", "urgency")
    return (
        with_each(customers, valid_rules, "customer_id")
        .filter(
            in_segment
            & (F.isnull("conditions") | F.forall("conditions", _evaluate_condition))
        )
        .groupBy("customer_id", "deposit_balance")
        .agg(F.min(rule).alias("rule"), F.count("*").alias("rules_matched"))
        .select(
            "customer_id",
            "rule.rule_id",
            "rule.reason",
            "rule.rationale",
            "rules_matched",
            unrounded_score(F.col("rule.urgency"), scoring).alias("priority_score"),
        )
    )
