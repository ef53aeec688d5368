"""Cluster symbols into peer groups so that rankings can compare similar symbols."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.sources.bars import read_final_bars
from quotemill.storage import cached, materialize

FEATURES = {
    "log_price": "ln(close)",
    "log_volume": "log1p(volume)",
    "relative_range": "double(high - low) / double(close)",
}
# Round means to this many decimals to remove floating-point noise caused by summation order.
ROUNDING_DECIMALS = 12

Point = list[float]


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by price level, trading activity and volatility."""
    return cluster_symbols(read_final_bars(spark, data_dir))


def cluster_symbols(
    bars: DataFrame, num_clusters: int = 4, min_bars: int = 10, num_restarts: int = 4
) -> DataFrame:
    """Run k-means on standardized features, keeping the best of ``num_restarts`` runs.

    No cluster is empty, unless there are fewer distinct points than clusters.
    """
    means = [F.avg(F.expr(expr)).alias(name) for name, expr in FEATURES.items()]
    symbol_stats = bars.groupBy("symbol").agg(*means, F.count("*").alias("bars"))
    symbol_features = materialize(symbol_stats.filter(F.col("bars") >= min_bars))
    points = symbol_features.withColumn("point", _standardize_features(symbol_features))

    centroids = sorted(
        row.point for row in points.select("point").distinct().take(num_clusters + 1)
    )
    if len(centroids) > num_clusters:
        centroids = _get_non_empty_centroids(
            _fit_best_kmeans(points, num_clusters, num_restarts)
        )
        while len(centroids) < num_clusters:
            centroids.append(_find_farthest_point(points, centroids))
    cluster_id = _nearest_centroid(centroids)["cluster_id"] if centroids else F.lit(0)
    return points.select("symbol", *FEATURES, cluster_id.alias("cluster_id"))


def _standardize_features(symbol_features: DataFrame) -> Column:
    """Scale features to zero mean and unit variance; constant features become 0."""
    rounded = [F.round(name, ROUNDING_DECIMALS) for name in FEATURES]
    stats = symbol_features.agg(
        *[
            F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
            for x in rounded
        ]
    ).first()
    scaled = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(rounded, stats)
    ]
    return F.array(*scaled)


def _fit_best_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int
) -> KMeansModel:
    """Return the lowest-cost model. Fits run concurrently, as each is a series of short jobs."""
    with cached(
        points.select(array_to_vector(F.col("point")).alias("features"))
    ) as vectors:

        @inheritable_thread_target(points.sparkSession)
        def fit(seed: int) -> KMeansModel:
            return KMeans(k=num_clusters, seed=seed, maxIter=30, tol=0.01).fit(vectors)

        with ThreadPoolExecutor(num_restarts) as pool:
            return min(
                pool.map(fit, range(num_restarts)),
                key=lambda model: model.summary.trainingCost,
            )


def _get_non_empty_centroids(model: KMeansModel) -> list[Point]:
    centroids_with_sizes = zip(model.clusterCenters(), model.summary.clusterSizes)
    return sorted(centroid.tolist() for centroid, size in centroids_with_sizes if size)


def _find_farthest_point(points: DataFrame, centroids: list[Point]) -> Point:
    return points.agg(
        F.max_by("point", _nearest_centroid(centroids)["distance"])
    ).first()[0]


def _nearest_centroid(centroids: list[Point]) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and ``cluster_id``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance = sum(
            (F.col("point")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(cluster_id).alias("cluster_id"))
        )
    return F.array_min(F.array(*candidates))
