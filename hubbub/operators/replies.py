"""Reply graph analysis and thread response times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
)

from hubbub.functions.text import parent_comment
from hubbub.functions.times import seconds_between
from hubbub.operators.components import connected_components
from hubbub.operators.copies import deduplicate_comments
from hubbub.operators.page_rank import page_rank
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import materialize


def with_parents(comments: DataFrame, *columns: str) -> DataFrame:
    """Join replies to their parents, adding ``columns`` as ``parent_<name>``. Expects deduplicated comments."""
    parents = comments.select(
        col("id").alias("parent"),
        *(col(name).alias(f"parent_{name}") for name in columns),
    )
    replies = comments.withColumn("parent", parent_comment()).filter(
        col("parent") != col("id")
    )
    return lookup(replies, parents, ["parent"])


def thread_summary(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Return each submission's comment and author counts and the time to its first and last comment."""
    threads = (
        submissions.filter(col("name").isNotNull())
        .groupBy(col("name").alias("link_id"))
        .agg(F.min("created_utc").alias("opened"))
    )
    deduplicated = deduplicate_comments(
        comments, "link_id", "parent_id", "author", "created_utc"
    )
    delay = col("delay")
    thread_stats = (
        lookup(deduplicated, threads, ["link_id"])
        .withColumn("delay", seconds_between("opened", "created_utc"))
        .groupBy("link_id")
        .agg(
            count("*").alias("comments"),
            count_distinct("author").alias("authors"),
            count_if(col("parent_id") == col("link_id")).alias("top_level"),
            count_if((delay >= 0) & (delay < 3600)).alias("first_hour"),
            F.min(delay).alias("first_seconds"),
            F.max(delay).alias("last_seconds"),
        )
    )
    summary = threads.join(thread_stats, "link_id", "left").drop("opened")
    return summary.fillna(0, subset=["comments", "authors", "top_level", "first_hour"])


def reply_edges(comments: DataFrame) -> DataFrame:
    """Aggregate replies into directed edges between distinct authors, flagging reciprocal edges as ``mutual``."""
    replies = with_parents(
        deduplicate_comments(comments, "parent_id", "author", "created_utc"), "author"
    )
    edges = (
        replies.filter(col("author") != col("parent_author"))
        .groupBy(
            col("author").alias("from_author"), col("parent_author").alias("to_author")
        )
        .agg(
            count("*").alias("replies"),
            F.min("created_utc").alias("first_reply"),
            F.max("created_utc").alias("last_reply"),
        )
    )
    pair_window = Window.partitionBy(
        least("from_author", "to_author"), greatest("from_author", "to_author")
    )
    return edges.withColumn("mutual", count("*").over(pair_window) == 2)


def reply_graph(comments: DataFrame) -> DataFrame:
    """Return the reply edges as ``(source, target, weight)``."""
    return reply_edges(comments).selectExpr(
        "from_author AS source", "to_author AS target", "replies AS weight"
    )


def author_influence(
    comments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each author's PageRank in the reply graph. Replies from highly ranked authors carry more weight."""
    return page_rank(reply_graph(comments), iterations, damping).toDF(
        "author", "influence", "replies_received"
    )


def mutual_reply_groups(comments: DataFrame, min_replies: int = 2) -> DataFrame:
    """Find connected components of authors linked by at least ``min_replies`` replies in each direction."""
    mutual_edges = materialize(
        reply_graph(comments)
        .filter(col("weight") >= min_replies)
        .groupBy(
            greatest("source", "target").alias("high"),
            least("source", "target").alias("low"),
        )
        .count()
        .filter(col("count") == 2)
        .drop("count")
    )
    endpoints = mutual_edges.select(explode(array("high", "low")).alias("node"))
    degrees = endpoints.groupBy("node").agg(count("*").alias("partners"))
    components = connected_components(mutual_edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    groups = lookup(components, component_sizes, ["component"]).join(degrees, "node")
    return groups.selectExpr(
        "node AS author", "component AS group_id", "group_size", "partners"
    )
