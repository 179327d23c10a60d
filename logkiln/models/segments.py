"""Cluster clients by behaviour to distinguish shoppers from crawlers, scanners and probes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    countDistinct,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

from logkiln.functions.urls import is_client_error
from logkiln.scratch import materialize, materialize_with_metric

# Client features, before standardization to mean 0 and variance 1.
FEATURE_EXPRESSIONS = ("ln(requests)", "ln(paths)", "client_error_share", "post_share")

MAX_ATTEMPTS = 8


def build_client_profiles(requests: DataFrame) -> DataFrame:
    """Compute each IP address's request count, distinct path count, client error share and POST share."""
    return requests.groupBy("ip").agg(
        count("*").alias("requests"),
        countDistinct("path").alias("paths"),
        avg(is_client_error().cast("int")).alias("client_error_share"),
        avg((col("method") == "POST").cast("int")).alias("post_share"),
    )


def _mean_and_stddev(coordinate: str) -> Column:
    """Aggregate a feature's mean and standard deviation. The latter is null for a constant, to avoid rounding noise."""
    value = expr(coordinate)
    stddev = when(F.min(value) < F.max(value), stddev_pop(value))
    return struct(avg(value).alias("mean"), stddev.alias("deviation"))


def _fit_best_kmeans(points: DataFrame, k: int, target_cost: float) -> KMeansModel:
    """Return the lowest-cost k-means model, restarting to escape poor local optima until ``target_cost`` is met."""
    models = []
    for seed in range(MAX_ATTEMPTS):
        kmeans = KMeans(
            k=k, seed=seed, tol=0.01, weightCol="count", predictionCol="segment"
        )
        models.append(kmeans.fit(points))
        if models[-1].summary.trainingCost <= target_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def client_segments(
    requests: DataFrame, num_segments: int = 5, max_unexplained: float = 0.45
) -> DataFrame:
    """Return each client's profile and ``segment``, a cluster ID below ``num_segments``.

    ``max_unexplained`` is the target upper bound on the within-cluster share of variance. Most clients make few
    requests and so have identical profiles; clustering runs on the distinct profiles, weighted by client count.
    """
    clients, summary = materialize_with_metric(
        build_client_profiles(requests),
        struct(
            count("*").alias("clients"),
            array(*map(_mean_and_stddev, FEATURE_EXPRESSIONS)).alias("spreads"),
        ),
    )
    scaled_features = [
        (expr(feature) - stats.mean) / stats.deviation
        for feature, stats in zip(FEATURE_EXPRESSIONS, summary.spreads)
        if stats.deviation
    ]
    if not scaled_features or num_segments == 1:
        return clients.withColumn("segment", lit(0))

    client_points = clients.withColumn("point", array(*scaled_features))
    points = materialize(client_points.groupBy("point").count())
    features = array_to_vector(col("point"))
    total_variance = summary.clients * len(scaled_features)
    model = _fit_best_kmeans(
        points.withColumn("features", features),
        num_segments,
        max_unexplained * total_variance,
    )
    return model.transform(client_points.withColumn("features", features)).drop(
        "point", "features"
    )
