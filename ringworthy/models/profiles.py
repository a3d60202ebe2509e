"""Train behaviour profile models on the feature table and explain their predictions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.literals import typed_literal, map_lookup
from ringworthy.models.additive import (
    Classifier,
    Regression,
    array_sum,
    in_test_set,
    evaluate_probabilities,
)
from ringworthy.models.encoding import FeatureSpec, to_double_array, from_signed_log
from ringworthy.operators.features import LABEL, NUMERIC_FEATURES, PRODUCT_FLAGS
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse

INPUTS = FeatureSpec(numbers=(*NUMERIC_FEATURES, *PRODUCT_FLAGS))


def _is_attriting() -> Column:
    return F.col(LABEL) == "attriting"


def with_test_split(customers_df: DataFrame, seed: int) -> DataFrame:
    """Flag about 20% of the labelled rows as ``is_test`` and materialize the result."""
    return materialize(
        customers_df.withColumn("is_test", F.isnotnull(LABEL) & in_test_set(seed))
    )


def fit_attrition(warehouse: Warehouse, split_df: DataFrame) -> Regression:
    """Fit the attrition model on the training set, save it, and return the reloaded model."""
    train_df = split_df.filter(~F.col("is_test"))
    Regression.fit(train_df, "customer_id", _is_attriting(), INPUTS).save(
        warehouse, "attrition"
    )
    return Regression.load(warehouse, "attrition")


def get_top_contributions(
    model: Regression, scored_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """Explode each scored row into its ``top_n`` feature contributions.

    ``contribution`` is the feature's effect on the log-odds minus its mean effect over all rows.
    Above-average scores are explained by their most positive contributions, and below-average
    scores by their most negative.
    """
    names = model.encoding.names
    curves = model.encoding.curves
    effects_df = scored_df.withColumn("effects", model.effects())
    means_df = effects_df.agg(
        F.array(*(F.avg(F.get("effects", i)) for i in range(len(names))))
    )
    mean_effects = typed_literal(means_df.first()[0], "array<double>")
    contributions = F.zip_with(
        "effects", mean_effects, lambda effect, mean: effect - mean
    )
    indexed = F.transform(
        "moves", lambda x, i: F.struct(x.alias("move"), i.alias("at"))
    )
    ranked = F.when(
        array_sum("moves") >= 0, F.sort_array(indexed, asc=False)
    ).otherwise(F.sort_array(indexed))
    top_contributions = F.posexplode_outer(F.slice(ranked, 1, top_n)).alias(
        "place", "input"
    )
    medians = {name: from_signed_log(curve.median) for name, curve in curves.items()}
    return (
        effects_df.withColumns(
            {"moves": contributions, "values": to_double_array(names)}
        )
        .select(*scored_df.columns, "values", top_contributions)
        .select(
            *scored_df.columns,
            (F.col("place") + 1).cast("long").alias("reason_rank"),
            F.get(typed_literal(names, "array<string>"), "input.at").alias("feature"),
            F.get("values", "input.at").alias("feature_value"),
            F.col("input.move").alias("contribution"),
        )
        .withColumn("typical_value", map_lookup(F.col("feature"), medians, "double"))
    )


def attrition_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train the attrition model, score every customer, and evaluate on the test set."""
    warehouse = Warehouse(spark, output_dir)
    split_df = with_test_split(Bank(spark, data_dir, settings).features, settings.seed)
    scored_df = fit_attrition(warehouse, split_df).score(split_df, "probability")
    output_df = scored_df.select("customer_id", LABEL, "is_test", "probability")
    saved_df = warehouse.write("attrition_scores", output_df)
    metrics = evaluate_probabilities(saved_df.filter("is_test"), _is_attriting())
    warehouse.remember("reports/attrition_model", metrics)
    return saved_df


def model_reason_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the top three features behind each attrition score, explained for call agents."""
    warehouse = Warehouse(spark, output_dir)
    split_df = with_test_split(Bank(spark, data_dir, settings).features, settings.seed)
    model = fit_attrition(warehouse, split_df)
    rationale = F.concat(
        "feature",
        F.lit(" of "),
        F.expr("ifnull(format_number(feature_value, '#,##0.###'), 'none')"),
        F.lit(", against a typical "),
        F.expr("format_number(typical_value, '#,##0.###')"),
        F.when(F.col("contribution") >= 0, ", raises").otherwise(", lowers"),
        F.lit(" the risk of attrition"),
    )
    return get_top_contributions(model, model.score(split_df, "probability")).select(
        "customer_id",
        "probability",
        "reason_rank",
        "feature",
        "feature_value",
        "typical_value",
        "contribution",
        rationale.alias("rationale"),
    )


def profile_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a multiclass classifier and return each customer's predicted profile and segment."""
    warehouse = Warehouse(spark, output_dir)
    split_df = with_test_split(Bank(spark, data_dir, settings).segments, settings.seed)
    train_df = split_df.filter(~F.col("is_test"))
    Classifier.fit(train_df, "customer_id", LABEL, INPUTS).save(warehouse, "profile")
    scored_df = Classifier.load(warehouse, "profile").score(
        split_df, "predicted_profile", "confidence"
    )
    output_cols = (
        "customer_id",
        "segment",
        LABEL,
        "is_test",
        "predicted_profile",
        "confidence",
    )
    saved_df = warehouse.write("profile_scores", scored_df.select(*output_cols))
    is_correct = (F.col("predicted_profile") == F.col(LABEL)).cast("int")
    metrics_df = saved_df.filter("is_test").agg(
        F.count("*").alias("rows"), F.avg(is_correct).alias("accuracy")
    )
    warehouse.remember("reports/profile_classifier", metrics_df.first().asDict())
    return saved_df
