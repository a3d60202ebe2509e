"""Explainable additive models, trained with MLlib and saved with their feature encoding.

Each feature contributes its own curve to the score. Training takes a small, fixed number of passes
that each return one summary per partition to the driver, and scoring is a projection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from itertools import islice, repeat

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringworthy.functions.draws import uniform
from ringworthy.functions.exact import total
from ringworthy.functions.literals import typed_literal, map_lookup
from ringworthy.models.encoding import FEATURES_COLUMN, FeatureEncoding, FeatureSpec
from ringworthy.models.levels import (
    LINK,
    expected_value,
    fit_category_effects,
    with_category_effects,
)
from ringworthy.operators.ranking import with_running_totals
from ringworthy.runtime.scratch import cached
from ringworthy.runtime.session import get_shuffle_partitions, run_concurrently
from ringworthy.sources.warehouse import MissingTableError, Warehouse

TEST_FRACTION = 0.2

# Ridge (L2) penalty in equivalent rows, so regularisation weakens as the training set grows.
_PENALTY_ROWS = 30
_CLASSIFIER_PENALTY_ROWS = 5
_ROWS_PER_TRAINING_TASK = 50_000


def in_test_set(seed: int) -> Column:
    """Return whether the row's customer is in the random 20% held out from all training."""
    return uniform(seed, "test set", "customer_id") < TEST_FRACTION


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def repartition_deterministically(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Partition and sort ``count`` rows by ``key``, so training does not depend on input order."""
    num_partitions = max(1, math.ceil(count / _ROWS_PER_TRAINING_TASK))
    max_partitions = get_shuffle_partitions(rows.sparkSession)
    return rows.repartition(
        min(num_partitions, max_partitions), key
    ).sortWithinPartitions(key)


@contextmanager
def _cached_training_set(
    rows: DataFrame, key: str, count: int, encoding: FeatureEncoding
) -> Iterator[DataFrame]:
    features_df = encoding.with_vector(repartition_deterministically(rows, key, count))
    with cached(features_df.select("label", FEATURES_COLUMN)) as train_df:
        yield train_df


def _load_model_metadata(warehouse: Warehouse, name: str) -> dict:
    if (metadata := warehouse.recall(f"models/{name}/description")) is None:
        raise MissingTableError(f"no model {name} is stored in {warehouse.folder.root}")
    return metadata


@dataclass(frozen=True)
class Regression:
    """An additive model for the expected value of a numeric or binary target.

    The ``fitted`` model is trained on the numeric features first, then the categorical effects in
    ``levels`` are fitted to its residuals. If nothing can be fitted, it predicts the training mean.
    """

    encoding: FeatureEncoding
    mean: float
    is_binary: bool
    fitted: GeneralizedLinearRegressionModel | None = None
    levels: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, rows: DataFrame, key: str, target: Column, spec: FeatureSpec
    ) -> Regression:
        """Fit ``target``, on the log-odds scale if it is boolean. ``key`` identifies a row."""
        labelled_df = rows.withColumn("label", target).filter(F.isnotnull("label"))
        is_binary = dict(labelled_df.dtypes)["label"] == "boolean"
        labelled_df = labelled_df.withColumn("label", F.col("label").cast("double"))
        label_stats = labelled_df.agg(
            F.count("*"), F.avg("label"), F.max("label") > F.min("label")
        )
        (count, mean, has_variance), encoding = run_concurrently(
            rows.sparkSession,
            label_stats.first,
            lambda: FeatureEncoding.fit(labelled_df, spec),
        )
        model = cls(encoding, mean or 0.0, is_binary)
        if has_variance and (encoding.names or encoding.modifier):
            family = "binomial" if is_binary else "gaussian"
            penalty = _PENALTY_ROWS / count
            estimator = GeneralizedLinearRegression(
                family=family, regParam=penalty, tol=1e-3, linkPredictionCol=LINK
            )
            with _cached_training_set(labelled_df, key, count, encoding) as train_df:
                model = replace(model, fitted=estimator.fit(train_df))
        if has_variance and spec.categories:
            required_cols = filter(
                None, (*spec.categories, spec.modifier, "label", LINK)
            )
            with cached(
                model._with_link(labelled_df).select(*required_cols)
            ) as train_df:
                levels = fit_category_effects(
                    train_df, spec.categories, spec.modifier, is_binary
                )
            model = replace(model, levels=levels)
        return model

    def save(self, warehouse: Warehouse, name: str) -> None:
        if self.fitted:
            self.fitted.write().overwrite().save(
                warehouse.path(f"models/{name}/fitted")
            )
        for category, effects in self.levels.items():
            warehouse.write(f"models/{name}/levels/{category}", effects)
        metadata = {
            "mean": self.mean,
            "is_binary": self.is_binary,
            "is_fitted": self.fitted is not None,
            "categories": list(self.levels),
        }
        warehouse.remember(
            f"models/{name}/description", metadata | self.encoding.to_dict()
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Regression:
        metadata = _load_model_metadata(warehouse, name)
        path = warehouse.path(f"models/{name}/fitted")
        fitted = (
            GeneralizedLinearRegressionModel.load(path)
            if metadata["is_fitted"]
            else None
        )
        levels = {
            c: warehouse.read(f"models/{name}/levels/{c}")
            for c in metadata["categories"]
        }
        return cls(
            FeatureEncoding.from_dict(metadata),
            metadata["mean"],
            metadata["is_binary"],
            fitted,
            levels,
        )

    def _with_link(self, rows: DataFrame) -> DataFrame:
        """Add the linear predictor from numeric features only (log-odds for a binary target)."""
        if self.fitted:
            features_df = self.encoding.with_vector(rows)
            return self.fitted.transform(features_df).select(*rows.columns, LINK)
        intercept = (
            math.log(self.mean / (1 - self.mean)) if self.is_binary else self.mean
        )
        return rows.withColumn(LINK, F.lit(intercept))

    def score(self, rows: DataFrame, prediction_col: str) -> DataFrame:
        """Add the prediction as ``prediction_col``."""
        if not self.fitted and not self.levels:
            return rows.withColumn(prediction_col, F.lit(self.mean))
        scored_df = with_category_effects(
            self._with_link(rows), self.levels, self.encoding.modifier
        )
        return scored_df.select(
            *rows.columns,
            expected_value(F.col(LINK), self.is_binary).alias(prediction_col),
        )

    def effects(self) -> Column:
        """Return an array of score (or log-odds) contributions, ordered as ``encoding.names``."""
        coefficients = (
            iter(self.fitted.coefficients.tolist()) if self.fitted else repeat(0.0)
        )
        feature_weights = [
            list(islice(coefficients, width)) for width in self.encoding.widths()
        ]
        return F.zip_with(
            self.encoding.terms(),
            typed_literal(feature_weights, "array<array<double>>"),
            lambda terms, weights: array_sum(
                F.zip_with(terms, weights, lambda term, weight: term * weight)
            ),
        )


@dataclass(frozen=True)
class Classifier:
    """A multiclass classifier that predicts the most likely string label and its probability.

    ``shares`` holds the class priors from training, most frequent first. If nothing can be fitted,
    ``fitted`` is None and the most frequent class is predicted.
    """

    encoding: FeatureEncoding
    shares: dict[str, float]
    fitted: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, rows: DataFrame, key: str, target_col: str, spec: FeatureSpec
    ) -> Classifier:
        """Fit a multinomial logistic regression for ``target_col``. ``key`` identifies a row."""
        labelled_df = rows.filter(F.isnotnull(target_col))
        class_counts = labelled_df.groupBy(target_col).count().collect()
        count = sum(size for _, size in class_counts)
        priors = {
            label: size / count
            for label, size in sorted(class_counts, key=lambda row: (-row[1], row[0]))
        }
        encoding = FeatureEncoding.fit(labelled_df, spec)
        fitted = None
        if len(priors) > 1 and encoding.names:
            label_idx = map_lookup(
                F.col(target_col), {c: i for i, c in enumerate(priors)}, "double"
            )
            penalty = _CLASSIFIER_PENALTY_ROWS / count
            estimator = LogisticRegression(
                family="multinomial", regParam=penalty, maxIter=30
            )
            with _cached_training_set(
                labelled_df.withColumn("label", label_idx), key, count, encoding
            ) as train_df:
                fitted = estimator.fit(train_df)
        return cls(encoding, priors, fitted)

    def save(self, warehouse: Warehouse, name: str) -> None:
        if self.fitted:
            self.fitted.write().overwrite().save(
                warehouse.path(f"models/{name}/fitted")
            )
        metadata = {"shares": self.shares, "is_fitted": self.fitted is not None}
        warehouse.remember(
            f"models/{name}/description", metadata | self.encoding.to_dict()
        )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Classifier:
        metadata = _load_model_metadata(warehouse, name)
        path = warehouse.path(f"models/{name}/fitted")
        fitted = LogisticRegressionModel.load(path) if metadata["is_fitted"] else None
        return cls(FeatureEncoding.from_dict(metadata), metadata["shares"], fitted)

    def score(
        self, rows: DataFrame, prediction_col: str, probability_col: str
    ) -> DataFrame:
        """Add the top label as ``prediction_col`` and its probability as ``probability_col``."""
        if self.fitted:
            scored_df = self.fitted.transform(self.encoding.with_vector(rows))
            scored_df = scored_df.withColumn("chances", vector_to_array("probability"))
        else:
            priors = typed_literal(list(self.shares.values()), "array<double>")
            scored_df = rows.withColumn("chances", priors)
        max_probability = F.array_max("chances")
        position = F.array_position("chances", max_probability).cast("int")
        label = F.try_element_at(
            typed_literal(list(self.shares), "array<string>"), position
        )
        return scored_df.select(
            *rows.columns,
            label.alias(prediction_col),
            max_probability.alias(probability_col),
        )


def evaluate_probabilities(
    scored_df: DataFrame, outcome: Column
) -> dict[str, float | None]:
    """Compute AUC and calibration metrics for ``probability`` on rows with a non-null ``outcome``.

    The ROC AUC is exact, and gives half credit to tied positive-negative pairs.
    """
    positives = F.col("hits")
    negatives = F.col("misses")
    counts_by_score = (
        scored_df.filter(outcome.isNotNull())
        .groupBy("probability")
        .agg(F.count_if(outcome).alias("hits"), F.count_if(~outcome).alias("misses"))
    )
    row_count = total(positives + negatives)
    u_statistic = F.sum(positives * (F.col("misses_so_far") - negatives / 2))
    metrics = with_running_totals(counts_by_score, ["probability"], ["misses"]).agg(
        row_count.alias("rows"),
        F.try_divide(
            u_statistic, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("auc"),
        F.try_divide(F.sum(positives), row_count).alias("observed_share"),
        F.try_divide(
            F.sum((positives + negatives) * F.col("probability")), row_count
        ).alias("mean_probability"),
    )
    return metrics.first().asDict()
