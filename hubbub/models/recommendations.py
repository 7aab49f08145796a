"""Subreddit recommendations for authors, using item-based collaborative filtering."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.functions.times import time_literal
from hubbub.models.outputs import report_metrics
from hubbub.operators.overlap import count_shared_members
from hubbub.operators.profiles import filter_known_authors, with_community_share
from hubbub.operators.skew import lookup, rank_all, top_k
from hubbub.operators.trends import union_series
from hubbub.sources.scratch import Workspace, materialize
from hubbub.sources.versions import write_report

_INTERACTION_KEYS = ["author", "subreddit"]

# Popularity only breaks ties between subreddits with equal similarity scores.
_POPULARITY_WEIGHT = 1e-6


def recommend_communities(
    comments: DataFrame,
    cutoff: datetime,
    output_dir: str,
    count: int = 5,
    num_neighbors: int = 25,
) -> DataFrame:
    """Recommend ``count`` new subreddits to each author who commented before ``cutoff``.

    The model stores each subreddit's ``num_neighbors`` nearest neighbors by cosine similarity of their
    author sets. That number is doubled until the recommendations stop changing. Any remaining slots are
    filled with popular subreddits. The result is deterministic.

    Writes ``model``, ``suggestions`` and ``quality``: the number of hits from ``cutoff`` onward,
    compared with a baseline that recommends the most popular subreddits.
    """
    authored_comments = filter_known_authors(comments)
    is_train = col("created_utc") < time_literal(cutoff)
    counts = (
        authored_comments.filter(is_train)
        .groupBy(*_INTERACTION_KEYS)
        .agg(count_distinct("id").alias("post_count"))
    )
    interactions = materialize(with_community_share(counts))
    popularity = write_report(
        _rank_by_popularity(interactions), f"{output_dir}/model/popularity"
    )
    popular = materialize(_most_popular_unvisited(interactions, popularity, count))
    with Workspace(comments.sparkSession) as workspace:
        ranked, max_rank = workspace.save_measured(
            _rank_neighbors(interactions), F.max("rank")
        )
        current_recs = workspace.save(
            _rank_recommendations(
                interactions,
                ranked.filter(col("rank") <= num_neighbors),
                popular,
                count,
            )
        )
        while num_neighbors < (max_rank or 0):
            previous_recs, num_neighbors = current_recs, 2 * num_neighbors
            current_recs = workspace.save(
                _rank_recommendations(
                    interactions,
                    ranked.filter(col("rank") <= num_neighbors),
                    popular,
                    count,
                )
            )
            if current_recs.join(
                previous_recs, _INTERACTION_KEYS, "left_anti"
            ).isEmpty():
                break
            workspace.release(previous_recs)
        neighbors = write_report(
            ranked.filter(col("rank") <= num_neighbors), f"{output_dir}/model/neighbors"
        )
    recommendations = write_report(
        _rank_recommendations(interactions, neighbors, popular, count),
        f"{output_dir}/suggestions",
    )

    recs_by_metric = {
        "hits": recommendations.select(*_INTERACTION_KEYS),
        "baseline_hits": popular.select(*_INTERACTION_KEYS),
    }
    hits = union_series(recs_by_metric, "list").join(
        authored_comments.filter(~is_train).select(*_INTERACTION_KEYS).distinct(),
        _INTERACTION_KEYS,
    )
    report_metrics(
        hits.agg(
            *(
                count_if(col("list") == metric).alias(metric)
                for metric in recs_by_metric
            )
        ),
        output_dir,
    )
    return recommendations


def _rank_recommendations(
    interactions: DataFrame, neighbors: DataFrame, popular: DataFrame, count: int
) -> DataFrame:
    affinities = lookup(interactions, neighbors, ["subreddit"]).selectExpr(
        "author", "neighbor AS subreddit", "share * similarity AS affinity"
    )
    # Union in the visited subreddits with a flag and filter them out after aggregating, to avoid an anti-join.
    candidates = (
        affinities.unionByName(popular, allowMissingColumns=True)
        .unionByName(
            interactions.select(*_INTERACTION_KEYS, lit(True).alias("visited")),
            allowMissingColumns=True,
        )
        .groupBy(*_INTERACTION_KEYS)
        .agg(
            F.sum("affinity").alias("affinity"),
            F.min("place").alias("place"),
            F.max("visited").alias("visited"),
        )
        .filter(col("visited").isNull())
    )
    score = F.round(coalesce_zero("affinity"), 9) + coalesce_zero(
        _POPULARITY_WEIGHT / col("place")
    )
    top_candidates = top_k(
        candidates.withColumn("score", score),
        ["author"],
        [desc("score"), "subreddit"],
        count,
    )
    return top_candidates.select("author", "rank", "subreddit", "score")


def _rank_neighbors(interactions: DataFrame) -> DataFrame:
    pairs = count_shared_members(interactions, "author", "subreddit").selectExpr(
        "stack(2, a, b, b, a) AS (subreddit, neighbor)",
        "shared / sqrt(size_a) / sqrt(size_b) AS similarity",
    )
    similarity_window = Window.partitionBy("subreddit").orderBy(
        desc("similarity"), "neighbor"
    )
    return pairs.withColumn("rank", row_number().over(similarity_window))


def _rank_by_popularity(interactions: DataFrame) -> DataFrame:
    author_counts = (
        interactions.groupBy("subreddit")
        .agg(F.count("*").alias("authors"))
        .withColumn("site", lit(0))
    )
    ranked = rank_all(
        author_counts, ["site"], [desc("authors"), "subreddit"], total_of="authors"
    )
    return ranked.select("subreddit", "authors", col("rank").alias("place"))


def _most_popular_unvisited(
    interactions: DataFrame, popularity: DataFrame, count: int
) -> DataFrame:
    """Return each author's ``count`` most popular unvisited subreddits. With n visited, the top ``n + count`` suffice."""
    rank_limits = interactions.groupBy("author").agg(
        (F.count("*") + count).cast("int").alias("reach")
    )
    candidate_ranks = rank_limits.select(
        "author", explode(sequence(lit(1), "reach")).alias("place")
    )
    unvisited = lookup(candidate_ranks, popularity, ["place"]).join(
        interactions, _INTERACTION_KEYS, "left_anti"
    )
    return top_k(unvisited, ["author"], ["place"], count).select(
        *_INTERACTION_KEYS, "place"
    )
