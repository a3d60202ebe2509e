"""Customer clustering and nearest-neighbour search on behavioural features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringworthy.bank import Bank
from ringworthy.functions.literals import typed_literal
from ringworthy.models.additive import repartition_deterministically
from ringworthy.models.outcomes import OFFER_REASONS
from ringworthy.operators.bounded import collect_at_most
from ringworthy.operators.neighbours import find_nearest_neighbours
from ringworthy.operators.targeting import is_contactable
from ringworthy.runtime.scratch import materialize
from ringworthy.settings import DEFAULTS, Settings
from ringworthy.sources.warehouse import Warehouse

# Features used to measure similarity. Counts and amounts are log-transformed as ln(1 + x).
_LOG_SCALED_FEATURES = (
    "deposit_balance",
    "txn_recent",
    "txn_prior",
    "inflow_recent",
    "inflow_prior",
)
SIMILARITY_FEATURES = ("digital_share", *_LOG_SCALED_FEATURES)


def standardise_features(
    features_df: DataFrame, *extra_cols: Column | str
) -> tuple[DataFrame, dict]:
    """Return standardised ``SIMILARITY_FEATURES`` and the means and standard deviations used."""
    log_cols = (F.log1p(name).alias(name) for name in _LOG_SCALED_FEATURES)
    unscaled_df = materialize(
        features_df.select("customer_id", *extra_cols, "digital_share", *log_cols)
    )

    def scaling_stats(name: str) -> Column:
        stddev = F.when(F.max(name) > F.min(name), F.stddev_pop(name)).otherwise(0.0)
        return F.struct(F.avg(name).alias("mean"), stddev.alias("deviation")).alias(
            name
        )

    scaling = (
        unscaled_df.agg(*map(scaling_stats, SIMILARITY_FEATURES))
        .first()
        .asDict(recursive=True)
    )
    standardised = {
        name: (
            (F.col(name) - stats["mean"]) / stats["deviation"]
            if stats["deviation"]
            else F.lit(0.0)
        )
        for name, stats in scaling.items()
    }
    return unscaled_df.withColumns(standardised), scaling


def _distance_to(centre: Sequence[float] | Column) -> Column:
    diffs = [F.col(name) - centre[i] for i, name in enumerate(SIMILARITY_FEATURES)]
    return F.sqrt(sum(diff * diff for diff in diffs))


def _with_nearest_centroid(
    points_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    distances = F.col("distances")
    return points_df.withColumn(
        "distances", F.array(*map(_distance_to, centroids))
    ).withColumns(
        {
            "gap": F.array_min(distances),
            "centre": F.array_position(distances, F.array_min(distances)).cast("int")
            - 1,
        }
    )


def _fit_kmeans_centroids(points_df: DataFrame, k: int, seed: int) -> list[list[float]]:
    row_count = points_df.count()
    if row_count == 0:
        return [[0.0] * len(SIMILARITY_FEATURES)]
    vectors_df = repartition_deterministically(
        points_df, "customer_id", row_count
    ).select(array_to_vector(F.array(*SIMILARITY_FEATURES)).alias("features"))
    # The block solver fails when there are fewer distinct points than clusters.
    model = KMeans(k=k, seed=seed, maxIter=100, tol=5e-3, solver="row").fit(vectors_df)
    return [centroid.tolist() for centroid in model.clusterCenters()]


def assign_clusters(
    points_df: DataFrame, k: int, seed: int
) -> tuple[DataFrame, list[list[float]]]:
    """Add ``cluster_no`` (1-based, by descending size) and the ``distance`` to the cluster mean.

    Also returns the cluster means. There are fewer than ``k`` clusters only when there are fewer
    than ``k`` distinct points.
    """
    centroids = _fit_kmeans_centroids(points_df, k, seed)
    while True:
        assigned_df = _with_nearest_centroid(points_df, centroids)
        summary_df = assigned_df.groupBy("centre").agg(
            F.count("*").alias("size"),
            F.min("customer_id").alias("first_member"),
            F.array(*map(F.avg, SIMILARITY_FEATURES)).alias("mean"),
            F.max(F.struct("gap", F.array(*SIMILARITY_FEATURES).alias("point"))).alias(
                "outlier"
            ),
            F.greatest(
                *(F.max(name) > F.min(name) for name in SIMILARITY_FEATURES)
            ).alias("is_mixed"),
        )
        clusters = collect_at_most(summary_df, k, "clusters")
        outliers = [cluster.outlier for cluster in clusters if cluster.is_mixed]
        if len(clusters) == k or not outliers:
            break
        # K-means can leave a cluster empty; reseed it with the point farthest from its centroid.
        centroids = [centroids[cluster.centre] for cluster in sorted(clusters)] + [
            max(outliers).point
        ]

    clusters.sort(key=lambda cluster: (-cluster.size, cluster.first_member))
    means = [cluster.mean for cluster in clusters]
    ids_by_size = typed_literal([cluster.centre for cluster in clusters], "array<int>")
    cluster_mean = F.get(
        typed_literal(means, "array<array<double>>"),
        F.col("cluster_no").cast("int") - 1,
    )
    numbered_df = assigned_df.withColumn(
        "cluster_no", F.array_position(ids_by_size, F.col("centre"))
    )
    distance = _distance_to(cluster_mean).alias("distance")
    return numbered_df.select(*points_df.columns, "cluster_no", distance), means


def behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    clusters: int = 5,
) -> DataFrame:
    """Cluster on behavioural features only and return each customer's cluster and segment."""
    points_df, scaling = standardise_features(
        Bank(spark, data_dir, settings).segments, "segment"
    )
    clustered_df, means = assign_clusters(points_df, clusters, settings.seed)
    model = {
        "scaling": scaling,
        "means": [dict(zip(SIMILARITY_FEATURES, mean)) for mean in means],
    }
    Warehouse(spark, output_dir).remember("models/behaviour_clusters", model)
    return clustered_df.select("customer_id", "segment", "cluster_no", "distance")


def lookalike_customers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, matches: int = 5
) -> DataFrame:
    """Find each contactable customer's nearest neighbours among those who accepted a past offer."""
    bank = Bank(spark, data_dir, settings)
    contactable = is_contactable(settings.targeting).alias("may_call")
    points_df, _ = standardise_features(bank.features, contactable)
    points_df = points_df.withColumnRenamed("customer_id", "id")
    accepted_offer = F.col("success") & F.col("reason").isin(*OFFER_REASONS)
    converted_df = bank.campaign_members.filter(accepted_offer).select(
        F.col("customer_id").alias("id")
    )
    seeds_df = points_df.join(converted_df.distinct(), "id")
    return find_nearest_neighbours(
        points_df.filter("may_call"), seeds_df, SIMILARITY_FEATURES, matches
    ).toDF("customer_id", "match_rank", "seed_customer_id", "distance")
