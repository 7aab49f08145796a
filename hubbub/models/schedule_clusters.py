"""Clustering of authors by their hour-of-day posting activity."""

import json

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    count_if,
    expr,
    from_json,
    lit,
    struct,
)

from hubbub.sources.scratch import materialize
from hubbub.sources.versions import write_report

# Clustering has converged once at most this fraction of authors would be reassigned.
_CONVERGENCE_THRESHOLD = 0.01

# Round so that the centroids are reproducible regardless of floating-point summation order across tasks.
_MEAN_PROFILE_SQL = f"transform(array({', '.join(f'avg(profile[{hour}])' for hour in range(24))}), x -> round(x, 12))"
_DISTANCE_TOLERANCE = 1e-20


def cluster_schedules(
    comment_times: DataFrame,
    output_dir: str,
    num_clusters: int = 4,
    min_comments: int = 20,
) -> DataFrame:
    """Cluster active authors by their 24-hour comment distribution and write ``mean_profiles``.

    Returns each author's ``cluster`` and ``distance`` from its centroid. Unlike Spark's randomly initialized
    k-means, this starts by assigning authors to their busiest part of the day, so it needs no seed and
    can only improve on that baseline.
    """
    if not 1 <= num_clusters <= 24:
        raise ValueError(f"a day has room for 1 to 24 clusters, not {num_clusters}")
    profiles = materialize(
        _build_hourly_profiles(comment_times, num_clusters, min_comments)
    )
    assignments, summary = profiles, _summarize_clusters(profiles)
    # Each iteration lowers the sum of squared distances, so no assignment repeats and the loop terminates.
    while summary:
        centers = _update_centroids(summary, num_clusters)
        no_center_added = len(centers) == len(summary)
        summary = _summarize_clusters(_assign_clusters(assignments, centers))
        has_converged = sum(
            row.moved for row in summary
        ) <= _CONVERGENCE_THRESHOLD * sum(row.authors for row in summary)
        if (
            has_converged
            and no_center_added
            and len(_update_centroids(summary, num_clusters)) == len(summary)
        ):
            break
        assignments = _assign_clusters(profiles, centers)

    means = assignments.groupBy("cluster").agg(
        count("*").alias("authors"), expr(_MEAN_PROFILE_SQL).alias("mean")
    )
    with_means = assignments.join(
        broadcast(write_report(means, f"{output_dir}/mean_profiles")), "cluster"
    )
    return with_means.selectExpr(
        "author",
        "comments",
        "cluster",
        f"sqrt({_squared_distance('mean')}) AS distance",
    )


def _build_hourly_profiles(
    comment_times: DataFrame, num_clusters: int, min_comments: int
) -> DataFrame:
    """Build each active author's hourly ``profile``, using their busiest part of the day as the initial ``cluster``."""
    shares_sql = ", ".join(f"count_if(hour = {hour}) / count(*)" for hour in range(24))
    bucket_counts_sql = ", ".join(
        f"count_if(hour * {num_clusters} div 24 = {bucket})"
        for bucket in range(num_clusters)
    )
    return (
        comment_times.withColumn("hour", F.hour("created_utc"))
        .groupBy("author")
        .agg(
            count("*").alias("comments"),
            expr(f"array({shares_sql})").alias("profile"),
            expr(f"array({bucket_counts_sql})").alias("parts"),
        )
        .filter(col("comments") >= min_comments)
        .withColumn("cluster", expr("int(array_position(parts, array_max(parts))) - 1"))
        .withColumns({"error": lit(0.0), "moved": lit(False)})
        .drop("parts")
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Collect one row per cluster with its centroid, author count, reassignment count and farthest profile."""
    summary = assignments.groupBy("cluster").agg(
        expr(_MEAN_PROFILE_SQL).alias("mean"),
        count("*").alias("authors"),
        count_if("moved").alias("moved"),
        F.max(struct("error", "profile")).alias("worst"),
    )
    return sorted(summary.collect())


def _update_centroids(summary: list[Row], num_clusters: int) -> list[list[float]]:
    """Return the cluster means. If a cluster is empty, reinitialize it with the profile farthest from its centroid."""
    centers = [row.mean for row in summary]
    farthest = max(row.worst for row in summary)
    return (
        [*centers, farthest.profile]
        if len(centers) < num_clusters and farthest.error > _DISTANCE_TOLERANCE
        else centers
    )


def _assign_clusters(profiles: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Assign each author to the nearest ``cluster``, recording the squared distance (``error``) and a ``moved`` flag."""
    nearest = expr("int(array_position(errors, array_min(errors))) - 1")
    return (
        profiles.withColumn(
            "centers", from_json(lit(json.dumps(centers)), "array<array<double>>")
        )
        .withColumn(
            "errors",
            expr(f"transform(centers, center -> {_squared_distance('center')})"),
        )
        .withColumns(
            {
                "error": array_min("errors"),
                "moved": nearest != col("cluster"),
                "cluster": nearest,
            }
        )
        .drop("centers", "errors")
    )


def _squared_distance(center: str) -> str:
    return f"aggregate(zip_with(profile, {center}, (a, b) -> (a - b) * (a - b)), 0D, (total, x) -> total + x)"
