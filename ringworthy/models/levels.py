"""Per-level effects of categorical features, such as branch, on a model's score.

Effects are stored in tables and joined to the rows being scored, so a feature can have any
cardinality. Null is treated as a regular level. A ridge penalty shrinks the effects of rare levels
towards zero, and unseen levels have no effect.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.operators.keys import join_null_safe
from ringworthy.runtime.scratch import materialize

LINK = "link"

_INTERCEPT_PENALTY = 10.0
_SLOPE_PENALTY = 5.0
# Clip Newton steps on the log-odds scale, since they overshoot for outlying levels.
_MAX_LOG_ODDS_STEP = 3.0


def expected_value(link: Column, is_binary: bool) -> Column:
    return 1 / (1 + F.exp(-link)) if is_binary else link


def _modifier_column(name: str | None) -> Column:
    return F.col(name) if name else F.lit(0.0)


def with_category_effects(
    df: DataFrame, effects: Mapping[str, DataFrame], modifier: str | None
) -> DataFrame:
    """Add each category's effect, ``shift + slope * modifier``, to the ``LINK`` column."""
    for category, effects_df in effects.items():
        effect = F.zeroifnull(
            F.col("shift") + F.col("slope") * _modifier_column(modifier)
        )
        joined_df = join_null_safe(df, effects_df, [category], "left")
        df = joined_df.withColumn(LINK, F.col(LINK) + effect).drop("shift", "slope")
    return df


def _newton_step(
    df: DataFrame, category: str, modifier: str | None, is_binary: bool
) -> DataFrame:
    mean = expected_value(F.col(LINK), is_binary)
    x = _modifier_column(modifier)
    residual = F.col("label") - mean
    weight = mean * (1 - mean) if is_binary else F.lit(1.0)

    def decimal_sum(term: Column) -> Column:
        """Sum as decimals so the model does not depend on row order or partitioning."""
        return F.sum(term.cast("decimal(28,9)")).cast("double")

    def clip_step(step: Column) -> Column:
        max_step = F.lit(_MAX_LOG_ODDS_STEP)
        return F.greatest(-max_step, F.least(step, max_step)) if is_binary else step

    grad_shift = decimal_sum(residual)
    grad_slope = decimal_sum(residual * x)
    hess_cross = decimal_sum(weight * x)
    hess_shift = decimal_sum(weight) + _INTERCEPT_PENALTY
    hess_slope = decimal_sum(weight * x * x) + _SLOPE_PENALTY
    determinant = hess_shift * hess_slope - hess_cross * hess_cross
    return df.groupBy(category).agg(
        clip_step(
            (grad_shift * hess_slope - grad_slope * hess_cross) / determinant
        ).alias("shift"),
        clip_step(
            (grad_slope * hess_shift - grad_shift * hess_cross) / determinant
        ).alias("slope"),
    )


def fit_category_effects(
    df: DataFrame, categories: Sequence[str], modifier: str | None, is_binary: bool
) -> dict[str, DataFrame]:
    """Fit each category in turn to the residuals left by ``LINK`` and the preceding categories."""
    effects = {}
    for category in categories:
        adjusted_df = with_category_effects(df, effects, modifier)
        effects[category] = materialize(
            _newton_step(adjusted_df, category, modifier, is_binary)
        )
    return effects
