"""Unsupervised clustering of hosts by request behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import measures
from footfall.functions.statuses import is_error
from footfall.functions.urls import is_direct
from footfall.storage.workspace import cached, materialize, materialize_with_metric


def cluster_hosts_by_behaviour(
    requests: DataFrame, k: int = 5, restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Return each host's request count, shares of error, POST and direct requests, and cluster.

    Runs k-means on the three shares and log10 of the request count. Most hosts make few requests
    and so have identical feature vectors. The model is therefore trained on the distinct vectors,
    weighted by host count.
    """
    conditions = {
        "error_share": is_error(),
        "post_share": F.col("method") == "POST",
        "direct_share": is_direct(),
    }
    shares = (
        measures.share(condition).alias(name) for name, condition in conditions.items()
    )
    hosts = materialize(
        requests.groupBy("ip").agg(measures.requests(), *shares), "host-behaviour"
    )
    points, point_count = materialize_with_metric(
        hosts.groupBy("requests", *conditions).count(), "host-points", F.count("*")
    )
    if min(k, point_count) < 2:
        return hosts.withColumn("cluster", F.lit(0))

    features = array_to_vector(F.array(F.log10("requests"), *conditions)).alias(
        "features"
    )
    model = _fit_best_kmeans(
        points.select(features, "count"), min(k, point_count), restarts, seed
    )
    return model.transform(hosts.select("*", features)).drop("features")


def _fit_best_kmeans(
    points: DataFrame, k: int, restarts: int, seed: int
) -> KMeansModel:
    """Return the lowest-cost model of several runs, as k-means can converge to a local optimum."""
    # Training fails with fewer than k initial centres. Each initialization step adds at least one.
    k_means = KMeans(
        k=k,
        initSteps=k,
        maxIter=50,
        tol=1e-3,
        weightCol="count",
        predictionCol="cluster",
    )
    with cached(points):
        models = [
            k_means.setSeed(seed + attempt).fit(points) for attempt in range(restarts)
        ]
    return min(models, key=lambda model: model.summary.trainingCost)
