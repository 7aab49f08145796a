"""Submission filters, rankings and link reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
    explode,
    lower,
    struct,
    when,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.functions.text import author_key, canonical_link
from hubbub.functions.times import TimeRange, from_epoch, period_key
from hubbub.operators.copies import deduplicate_submissions
from hubbub.operators.selection import Names, filter_communities
from hubbub.operators.skew import lookup, mark_median_values, rank_all, top_k
from hubbub.operators.timelines import read_timeline

# Domain prefix for text posts, followed by the community name.
SELF_DOMAIN = "self."


def filter_submissions_in_range(
    raw_df: DataFrame, time_range: TimeRange, communities: Names = None
) -> DataFrame:
    """Filter raw submissions by creation time and community."""
    prefiltered = raw_df.filter(col("created_utc").between(*time_range.around()))
    return filter_communities(prefiltered, communities).filter(
        time_range.contains(from_epoch("created_utc"))
    )


def first_submission(raw_df: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return each community's earliest raw submission and submission count within the time range."""
    earliest = F.min(struct(from_epoch("created_utc").alias("time"), "id"))
    return (
        filter_submissions_in_range(raw_df, time_range)
        .dropna(subset=["id", "subreddit"])
        .groupBy(lower("subreddit").alias("subreddit"))
        .agg(
            earliest["time"].alias("first_created_utc"),
            earliest["id"].alias("first_id"),
            count_distinct("id").alias("submissions"),
        )
    )


def filter_comments_by_submissions(
    comments: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return comments on the given submissions, regardless of comment timestamp."""
    threads = submissions.select(col("name").alias("link_id")).distinct()
    return lookup(comments, threads, ["link_id"], "left_semi").select(*comments.columns)


def top_submissions(submissions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the highest-scoring submissions per community and month, with that month's median score."""
    keys = ["subreddit", "period"]
    scored = (
        deduplicate_submissions(
            submissions, "subreddit", "created_utc", "title", "score", "num_comments"
        )
        .dropna(subset=["subreddit", "created_utc", "score"])
        .withColumn("period", period_key("created_utc", "month"))
    )
    histogram = scored.groupBy(*keys, "score").count()
    medians = (
        mark_median_values(histogram, keys, "score")
        .groupBy(*keys)
        .agg(avg("middle").alias("median_score"))
    )
    ranked = top_k(
        scored, keys, [desc("score"), desc_nulls_last("num_comments"), "id"], top_n
    )
    return ranked.join(medians, keys).select(
        *keys, "rank", "id", "title", "score", "num_comments", "median_score"
    )


def domain_leaderboard(submissions: DataFrame) -> DataFrame:
    """Rank external domains by submission count within each community."""
    normalized = submissions.withColumns(
        {"domain": lower("domain"), "author": author_key()}
    )
    domain_stats = (
        deduplicate_submissions(normalized, "subreddit", "domain", "author", "score")
        .filter(col("subreddit").isNotNull() & ~col("domain").startswith(SELF_DOMAIN))
        .groupBy("subreddit", "domain")
        .agg(
            F.count("*").alias("submissions"),
            count_distinct("author").alias("authors"),
            avg("score").alias("mean_score"),
        )
    )
    ranked = rank_all(
        domain_stats,
        ["subreddit"],
        [desc("submissions"), "domain"],
        total_of="submissions",
    )
    return ranked.select(
        *domain_stats.columns,
        (col("submissions") / col("total")).alias("share"),
        "rank"
    )


def crossposted_links(submissions: DataFrame) -> DataFrame:
    """Return links submitted to multiple communities, with the community where each first appeared."""
    earliest = F.min(struct("created_utc", "subreddit"))
    return (
        deduplicate_submissions(submissions, "subreddit", "created_utc", "url", "score")
        .withColumn("link", canonical_link("url"))
        .dropna(subset=["subreddit", "created_utc", "link"])
        .groupBy("link")
        .agg(
            F.count("*").alias("submissions"),
            count_distinct("subreddit").alias("communities"),
            earliest["created_utc"].alias("first_seen"),
            F.max("created_utc").alias("last_seen"),
            earliest["subreddit"].alias("first_subreddit"),
            coalesce_zero(F.sum("score")).alias("total_score"),
        )
        .filter(col("communities") >= 2)
    )


def cross_platform_links(submissions: DataFrame, pages: DataFrame) -> DataFrame:
    """Return links shared on both the forum and the microblog, with the platform where each first appeared."""
    tweet_urls = read_timeline(pages).select(
        "tweet.id_str", "tweet.created_at", explode("tweet.entities.urls.expanded_url")
    )
    forum = _aggregate_link_posts(
        submissions.select("id", "created_utc", "url"), "submissions", "first_forum"
    )
    microblog = _aggregate_link_posts(tweet_urls, "tweets", "first_microblog")
    first_platform = (
        when(col("first_forum") < col("first_microblog"), "forum")
        .when(col("first_forum") > col("first_microblog"), "microblog")
        .otherwise("tie")
    )
    joined = forum.join(microblog, "link")
    return joined.select(
        "link",
        "submissions",
        "tweets",
        "first_forum",
        "first_microblog",
        first_platform.alias("leader"),
    )


def _aggregate_link_posts(
    posts: DataFrame, count: str, first_seen_col: str
) -> DataFrame:
    """Aggregate ``(id, time, url)`` rows into a distinct post count and earliest timestamp per canonical link."""
    links = (
        posts.toDF("id", "time", "url")
        .select("id", "time", canonical_link("url").alias("link"))
        .dropna()
    )
    return links.groupBy("link").agg(
        count_distinct("id").alias(count), F.min("time").alias(first_seen_col)
    )
