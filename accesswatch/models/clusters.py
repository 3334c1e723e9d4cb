"""Unsupervised clustering of clients into types such as browsers, probes, scanners and flooders."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log1p, stddev_pop, struct

from accesswatch.functions.statuses import CLIENT_ERROR
from accesswatch.models.profiles import build_client_profiles
from accesswatch.storage.scratch import materialize

_MAX_STARTS = 5

_log = logging.getLogger(__name__)


def cluster_clients(
    events: DataFrame, num_clusters: int = 6, max_unexplained: float = 0.4
) -> DataFrame:
    """Return each client's volume, hosts, peak and 4xx rate, with the k-means ``cluster`` of the standardised values.

    Most clients have low volume and similar profiles, so k-means runs on distinct points weighted by client count. It
    restarts a limited number of times while the fraction of unexplained variance exceeds ``max_unexplained``.
    """
    profiles = build_client_profiles(events, {"errors": CLIENT_ERROR.matches()}).select(
        "client_ip",
        "requests",
        "hosts",
        "peak_minute",
        (F.col("errors") / F.col("requests")).alias("error_share"),
    )
    profiles = materialize(profiles, "profiles")
    features = [
        log1p("requests"),
        log1p("hosts"),
        log1p("peak_minute"),
        F.col("error_share"),
    ]
    num_clients, standardised = _standardise(profiles, features)
    if not standardised:
        return profiles.withColumn("cluster", lit(0))
    point = array(*standardised)
    points = materialize(profiles.groupBy(point.alias("point")).count(), "points")
    target_cost = max_unexplained * num_clients * len(standardised)
    model = _fit_kmeans(
        points.withColumn("features", array_to_vector("point")),
        num_clusters,
        target_cost,
    )
    return model.transform(
        profiles.withColumn("features", array_to_vector(point))
    ).drop("features")


def _standardise(df: DataFrame, features: list[Column]) -> tuple[int, list[Column]]:
    """Return the row count and the non-constant features, scaled to zero mean and unit variance."""
    moments = [
        struct(avg(col), stddev_pop(col), F.min(col) < F.max(col)) for col in features
    ]
    count, *stats = df.agg(F.count("*"), *moments).first()
    return count, [
        (col - mean) / sd
        for col, (mean, sd, has_variance) in zip(features, stats)
        if has_variance
    ]


def _fit_kmeans(
    points: DataFrame, num_clusters: int, target_cost: float
) -> KMeansModel:
    estimator = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="cluster",
        maxIter=100,
        tol=0.01,
    )
    models = []
    for seed in range(_MAX_STARTS):
        models.append(estimator.setSeed(seed).fit(points))
        if models[-1].summary.trainingCost <= target_cost:
            break
    else:
        _log.warning(
            "none of %d starts of k-means explained enough of the variance; the best is used",
            _MAX_STARTS,
        )
    return min(models, key=lambda model: model.summary.trainingCost)
