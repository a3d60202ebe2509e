"""Product take-up and call uplift models trained on past campaigns.

Member features are computed as of the day before campaign assignment, so that the campaign's own
effects cannot leak into the inputs.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.exact import to_column
from ringworthy.models.additive import Regression, in_test_set, evaluate_probabilities
from ringworthy.models.encoding import FeatureSpec
from ringworthy.operators import campaigns, features, targeting
from ringworthy.operators.keys import estimate_hot_keys, salted_left_join
from ringworthy.runtime.scratch import materialize
from ringworthy.runtime.session import run_concurrently
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse

OFFER_REASONS = ("IDLE_CASH", "CROSS_SELL")

_EXTRACTS = ("customers", "accounts", "transactions", "campaign_members")
# Sentinel value used in the extracts for an unknown birth year.
_PLACEHOLDER_BIRTH_YEAR = 1900
_NUMERIC_INPUTS = (*campaigns.MEMBER_MEASURES, "age", "tenure_months")
_TAKE_UP_INPUTS = FeatureSpec(
    _NUMERIC_INPUTS, ("reason", "branch", "arm"), bends_at=(0.5,)
)
_UPLIFT_INPUTS = replace(
    _TAKE_UP_INPUTS, categories=("reason", "branch"), modifier="treatment"
)
_TREATMENT_CODING = {"call": 0.5, "holdout": -0.5}


def _with_age_and_tenure(df: DataFrame, as_of: date | str) -> DataFrame:
    birth_year = F.nullif("birth_year", F.lit(_PLACEHOLDER_BIRTH_YEAR))
    age = F.year(to_column(as_of)) - birth_year.cast("long")
    return df.withColumns({"age": age, "tenure_months": features.tenure_months(as_of)})


def _build_member_features(bank: Bank, members_df: DataFrame) -> DataFrame:
    join_keys = ["customer_id"]
    customers_df = bank.customers.select(
        *join_keys, "birth_year", "joined_date", "branch"
    )
    measures_df = campaigns.with_measures_at_assignment(
        members_df, bank.transactions, bank.settings
    )
    joined_df = salted_left_join(
        measures_df,
        customers_df,
        join_keys,
        "member_id",
        estimate_hot_keys(members_df, join_keys),
    )
    split_df = joined_df.withColumn("is_test", in_test_set(bank.settings.seed))
    return _with_age_and_tenure(split_df, "as_of_date")


def _build_candidate_features(bank: Bank, candidates_df: DataFrame) -> DataFrame:
    joined_df = candidates_df.join(
        bank.customers.select("customer_id", "birth_year"), "customer_id"
    )
    features_df = _with_age_and_tenure(joined_df, bank.settings.as_of)
    return features_df.select(
        "customer_id", "reason", "branch", F.lit("call").alias("arm"), *_NUMERIC_INPUTS
    )


def _prepare_model_inputs(
    bank: Bank, members_df: DataFrame, candidates_df: DataFrame
) -> list[DataFrame]:
    """Materialize features for past campaign members and current candidates concurrently."""
    return run_concurrently(
        bank.spark,
        lambda: materialize(_build_member_features(bank, members_df)),
        lambda: materialize(_build_candidate_features(bank, candidates_df)),
    )


def with_uplift(model: Regression, df: DataFrame) -> DataFrame:
    """Add ``predicted_uplift``, defined as P(success | call) - P(success | holdout)."""
    scored_df = df
    for arm, treatment in _TREATMENT_CODING.items():
        scored_df = model.score(
            scored_df.withColumn("treatment", F.lit(treatment)), f"if_{arm}"
        )
    uplift = F.col("if_call") - F.col("if_holdout")
    return scored_df.select(*df.columns, uplift.alias("predicted_uplift"))


def _compute_uplift_metrics(test_df: DataFrame) -> dict[str, float | None]:
    """Compare predicted and observed uplift, overall and split at the median prediction."""
    success = F.col("success").cast("int")
    predicted = F.col("predicted_uplift")
    test_df = test_df.filter(success.isNotNull())
    (median,) = test_df.agg(F.percentile_approx(predicted, 0.5)).first()

    def observed_uplift(subset: Column) -> Column:
        treated, control = (
            F.when(subset & (F.col("arm") == arm), success) for arm in campaigns.ARMS
        )
        return F.avg(treated) - F.avg(control)

    metrics_df = test_df.agg(
        F.count("*").alias("rows"),
        F.avg(predicted).alias("mean_prediction"),
        observed_uplift(F.lit(True)).alias("observed_uplift"),
        observed_uplift(predicted > F.lit(median)).alias("observed_in_upper_half"),
        observed_uplift(predicted <= F.lit(median)).alias("observed_in_lower_half"),
    )
    return metrics_df.first().asDict()


def call_uplift_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the call uplift model and write predictions for past members and current candidates."""
    bank = Bank(spark, data_dir, settings).sized_by(*_EXTRACTS)
    warehouse = Warehouse(spark, output_dir)
    candidates_df = targeting.compute_priority_scores(bank.segments, settings.targeting)
    members_df, inference_df = _prepare_model_inputs(
        bank, bank.campaign_members, candidates_df
    )

    arm = F.col("arm")
    train_df = members_df.filter(
        ~F.col("is_test") & F.isnotnull("success") & arm.isin(*_TREATMENT_CODING)
    )
    if train_df.select(arm).distinct().count() < len(_TREATMENT_CODING):
        train_df = train_df.limit(0)
    treatment = F.when(arm == "call", _TREATMENT_CODING["call"]).otherwise(
        _TREATMENT_CODING["holdout"]
    )
    train_df = train_df.withColumn("treatment", treatment)
    success = F.col("success")
    Regression.fit(train_df, "member_id", success, _UPLIFT_INPUTS).save(
        warehouse, "uplift"
    )

    model = Regression.load(warehouse, "uplift")
    output_cols = ("member_id", "customer_id", "reason", "arm", "success", "is_test")
    saved_df, _ = warehouse.write_all(
        {
            "member_uplift": with_uplift(model, members_df).select(
                *output_cols, "predicted_uplift"
            ),
            "candidate_uplift": with_uplift(model, inference_df).select(
                "customer_id", "reason", "predicted_uplift"
            ),
        }
    )
    warehouse.remember(
        "reports/call_uplift_model", _compute_uplift_metrics(saved_df.filter("is_test"))
    )
    return saved_df


def product_take_up_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the take-up model and write probabilities for members and contactable customers."""
    bank = Bank(spark, data_dir, settings).sized_by(*_EXTRACTS)
    warehouse = Warehouse(spark, output_dir)
    members_df, inference_df = _prepare_model_inputs(
        bank,
        bank.campaign_members.filter(F.col("reason").isin(*OFFER_REASONS)),
        bank.contactable.withColumn("reason", F.lit("CROSS_SELL")),
    )
    train_df = members_df.filter(~F.col("is_test"))
    success = F.col("success")
    Regression.fit(train_df, "member_id", success, _TAKE_UP_INPUTS).save(
        warehouse, "take_up"
    )

    model = Regression.load(warehouse, "take_up")
    member_scores_df = model.score(members_df, "probability")
    candidate_scores_df = model.score(inference_df, "probability")
    output_cols = ("member_id", "customer_id", "success", "is_test", "probability")
    saved_df, _ = warehouse.write_all(
        {
            "member_take_up": member_scores_df.select(*output_cols),
            "cross_sell_take_up": candidate_scores_df.select(
                "customer_id", "probability"
            ),
        }
    )
    metrics = evaluate_probabilities(saved_df.filter("is_test"), success)
    warehouse.remember("reports/product_take_up_model", metrics)
    return saved_df
