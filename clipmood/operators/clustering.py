"""K-means clustering on an array column."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from clipmood.functions.arrays import squared_distance
from clipmood.sources.scratch import checkpoint


class ClusteringResult(NamedTuple):
    """The input rows with ``cluster_id`` and ``squared_distance``, and one row per cluster."""

    members: DataFrame
    clusters: DataFrame


def make_k_means_estimator(n_clusters: int, seed: int = 777, **options) -> KMeans:
    # The default solver can fail if there are fewer distinct points than clusters.
    return KMeans(k=n_clusters, seed=seed, solver="row", **options)


def k_means(df: DataFrame, features_col: str, n_clusters: int) -> ClusteringResult:
    """Assign rows to at most ``n_clusters`` clusters, summarised as ``cluster_id, n_rows, mean``.

    The last step reassigns some points, so means and distances come from the final assignments.
    """
    points = checkpoint(df.withColumn(features_col, array_to_vector(col(features_col))))
    if points.isEmpty():
        assigned = points.withColumn("cluster_id", lit(0))
    else:
        estimator = make_k_means_estimator(
            n_clusters, featuresCol=features_col, predictionCol="cluster_id"
        )
        assigned = estimator.fit(points).transform(points)
    mean = vector_to_array(Summarizer.mean(col(features_col))).alias("mean")
    clusters = checkpoint(
        assigned.groupBy("cluster_id").agg(count("*").alias("n_rows"), mean)
    )
    members = (
        assigned.withColumn(features_col, vector_to_array(col(features_col)))
        .join(broadcast(clusters.drop("n_rows")), "cluster_id")
        .withColumn("squared_distance", squared_distance(features_col, "mean"))
    )
    return ClusteringResult(members.drop(features_col, "mean"), clusters)
