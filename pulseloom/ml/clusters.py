"""Cluster subject profiles with k-means, as a counterpart to the rule-based segments."""

from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    sqrt,
    struct,
)

from pulseloom.functions.numeric import stable_stddev
from pulseloom.operators.segments import assign_segment
from pulseloom.plans.scratch import materialize

FEATURE_COLUMNS = ("avg_aerobic_hr", "total_meps", "avg_rmssd", "avg_stress_level")

# Maximum centroid shift at convergence. A subject's assigned centroid is then at most twice this much
# farther away than the nearest one.
_CONVERGENCE_TOLERANCE = 0.002
_MAX_ITERATIONS = 500

Centroids = list[list[float]]


def _standardize_features(profiles: DataFrame) -> DataFrame:
    """Add ``point``: the features scaled to zero mean and unit variance, rounded so equal profiles stay equal."""
    moments = profiles.agg(
        *(array(avg(name), stable_stddev(name)) for name in FEATURE_COLUMNS)
    ).first()
    scaled_features = (
        F.round((col(name) - mean) / stddev, 12) if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, moments, strict=True)
    )
    return profiles.withColumn("point", array(*scaled_features))


def _centroid_distances(centroids: Centroids) -> Column:
    squared_distances = (
        " + ".join(f"pow(point[{i}] - ({x!r}D), 2)" for i, x in enumerate(centroid))
        for centroid in centroids
    )
    return array(*(sqrt(expr(expression)) for expression in squared_distances))


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    return points.withColumn("distances", _centroid_distances(centroids)).withColumns(
        {
            "cluster": array_position("distances", array_min("distances")) - 1,
            "distance": array_min("distances"),
        }
    )


def _refine_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> DataFrame:
    """Run Lloyd's algorithm from MLlib's centroids until convergence, reseeding empty clusters where possible."""
    mean_point = array(*(avg(col("point")[i]) for i in range(len(FEATURE_COLUMNS))))
    for _ in range(_MAX_ITERATIONS):
        summary_df = (
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(
                mean_point.alias("mean"),
                (F.min("point") < F.max("point")).alias("divisible"),
                F.max(struct("distance", "point")).alias("farthest"),
            )
        )
        cluster_stats = sorted(summary_df.collect())
        new_centroids = [row.mean for row in cluster_stats]
        reseed_candidates = [row.farthest for row in cluster_stats if row.divisible]
        if len(new_centroids) < num_clusters and reseed_candidates:
            new_centroids.append(max(reseed_candidates).point)
        elif (
            len(new_centroids) == len(centroids)
            and max(map(dist, centroids, new_centroids)) <= _CONVERGENCE_TOLERANCE
        ):
            return _assign_clusters(points, centroids).withColumn(
                "distance", _centroid_distances(new_centroids)[col("cluster")]
            )
        centroids = new_centroids
    raise RuntimeError(f"The clusters did not settle in {_MAX_ITERATIONS} steps.")


def subject_clusters(profiles: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return the k-means cluster, centroid distance and segment of each subject with a complete profile."""
    complete_profiles = materialize(
        profiles.select(
            "subject_id", assign_segment().alias("user_segment"), *FEATURE_COLUMNS
        ).dropna()
    )
    points = _standardize_features(complete_profiles)
    if complete_profiles.isEmpty():
        assignments = _assign_clusters(points, [[0.0] * len(FEATURE_COLUMNS)])
    else:
        # The block solver fails when there are fewer distinct points than clusters.
        kmeans = KMeans(
            k=num_clusters,
            seed=1,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE / 2,
            solver="row",
        )
        model = kmeans.fit(points.select(array_to_vector("point").alias("features")))
        assignments = _refine_centroids(
            points,
            [centroid.tolist() for centroid in model.clusterCenters()],
            num_clusters,
        )
    return assignments.select("subject_id", "user_segment", "cluster", "distance")
