"""Euclidean k-means: Spark ML fitting plus exact assignment and cost as Spark SQL expressions.

The centres are a k x d table, small and bounded by the parameters, so they are inlined as
literals: assigning a point and its squared distance is a narrow projection with no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def point_array(cols: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def squared_distance(point: Column, centre: Sequence[float]) -> Column:
    expr = None
    for i, c in enumerate(centre):
        d = point[i] - F.lit(float(c))
        expr = d * d if expr is None else expr + d * d
    return expr


def assign(df: DataFrame, point: Column, centres: Sequence[Sequence[float]],
           cluster: str = "cluster", distance: str = "sq_distance") -> DataFrame:
    """Add the nearest centre (ties to the lower number) and the squared distance to it."""
    dists = F.array(*[squared_distance(point, c) for c in centres])
    return (df.withColumn("_d", dists)
            .withColumn(distance, F.array_min("_d"))
            .withColumn(cluster, (F.array_position("_d", F.col(distance)) - 1).cast("int"))
            .drop("_d"))


def cluster_summary(assigned: DataFrame, k: int, point: str | None = None,
                    cluster: str = "cluster", distance: str = "sq_distance") -> DataFrame:
    """Per cluster 0..k-1 (empty ones included): size and cost; centre when ``point`` is given."""
    aggs = [F.count("*").alias("size"), F.sum(distance).alias("cost")]
    grouped = assigned.groupBy(cluster).agg(*aggs)
    everyone = assigned.sparkSession.range(k).select(F.col("id").cast("int").alias(cluster))
    return (everyone.join(grouped, cluster, "left")
            .select(cluster, F.coalesce("size", F.lit(0)).alias("size"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost")))


def fit_kmeans(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1,
               max_iter: int = 20) -> KMeansModel:
    """Fit Euclidean k-means (k-means|| start, Lloyd steps) on unscaled columns.

    Rows that hold their ``features`` vector already keep it. The selection is never a persisted table itself, so
    Spark ML keeps its own vectors with their norms for the fit and doesn't decode the table's in every step."""
    features = F.col("features") if "features" in df.columns else array_to_vector(point_array(cols))
    data = df.select(features.alias("features"))
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(data)


def centres_of(model: KMeansModel) -> list[list[float]]:
    return [[float(v) for v in c] for c in model.clusterCenters()]


def kmeans_clusters(df: DataFrame, cols: Sequence[str], k: int, seed: int = 1,
                    max_iter: int = 20) -> tuple[DataFrame, list[list[float]]]:
    """Fit and assign: returns the input with cluster and sq_distance, and the centres."""
    centres = centres_of(fit_kmeans(df, cols, k, seed, max_iter))
    return assign(df, point_array(cols), centres), centres


def k_sweep(df: DataFrame, cols: Sequence[str], ks: Sequence[int], seed: int = 1
            ) -> list[tuple[int, int, int, list[float], float]]:
    """One clustering per k: (k, cluster, size, centre, cost) rows, k x (max k) values at most.

    The points are persisted for the sweep and released after it; each run's summary is k rows."""
    points = df.select(*cols, array_to_vector(point_array(cols)).alias("features")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = []
        for k in ks:
            assigned, centres = kmeans_clusters(points, cols, k, seed)
            for r in cluster_summary(assigned, k).collect():
                rows.append((k, r["cluster"], r["size"], centres[r["cluster"]], r["cost"]))
        return rows
    finally:
        points.unpersist()
