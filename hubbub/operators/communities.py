"""Community audience metrics: size, retention, overlap and migration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    first,
    hour,
    lit,
    lower,
    month,
    posexplode,
    when,
    year,
)

from hubbub.functions.text import DELETED_BODIES, author_key
from hubbub.functions.times import (
    VALID_TIME_RANGE,
    month_label,
    month_start,
    period_key,
)
from hubbub.operators.copies import union_authored_comments, deduplicate_comments
from hubbub.operators.overlap import count_shared_members
from hubbub.operators.profiles import filter_known_authors
from hubbub.operators.skew import leader, lookup, estimate_num_partitions
from hubbub.sources.scratch import materialize


def activity_rollup(comments: DataFrame) -> DataFrame:
    """Compute exact distinct counts per community and month. Null dimensions mark subtotals and the grand total.

    A cube with five distinct counts would shuffle every comment twenty times. Repartitioning by the
    counted value instead lets each task expand its values into all grouping sets without another shuffle.
    This needs four times the task's input size in memory, so the partition count scales with the input.
    """
    metrics = {
        "comments": col("id"),
        "authors": author_key(),
        "threads": col("link_id"),
        "edited": when(col("edited"), col("id")),
        "deleted": when(col("body").isin(*DELETED_BODIES), col("id")),
    }
    metric_values = comments.select(
        lower("subreddit").alias("subreddit"),
        month_label("created_utc").alias("month"),
        array(*metrics.values()),
    ).toDF("subreddit", "month", "values")
    distinct_values = (
        metric_values.select(
            "subreddit", "month", posexplode("values").alias("figure", "value")
        )
        .filter(col("value").isNotNull())
        .distinct()
        .repartition(estimate_num_partitions(comments), "figure", "value")
    )
    for dimension in ("subreddit", "month"):
        distinct_values = distinct_values.withColumn(
            dimension, explode(array(dimension, lit(None)))
        )
    agg_exprs = (
        count_if(col("figure") == index).alias(name)
        for index, name in enumerate(metrics)
    )
    return distinct_values.distinct().groupBy("subreddit", "month").agg(*agg_exprs)


def quiet_hours(
    comments: DataFrame, min_comments: int = 20, window_hours: int = 6
) -> DataFrame:
    """Count each community's regular authors by the UTC start hour of their least active daily window."""
    deduped = deduplicate_comments(
        comments, "author", "subreddit", "created_utc"
    ).dropna(subset=["author", "created_utc"])
    activity = materialize(
        deduped.select("author", "subreddit", hour("created_utc").alias("hour"))
    )
    quiet_start = (array_position("stretches", array_min("stretches")) - 1).cast("int")
    regular_authors = (
        activity.groupBy("author")
        .agg(
            count("*").alias("comments"),
            count_by_hour_window(window_hours).alias("stretches"),
        )
        .filter(col("comments") >= min_comments)
        .select("author", quiet_start.alias("quiet_start"))
    )
    counts = (
        lookup(
            activity.select("author", "subreddit").distinct(),
            regular_authors,
            ["author"],
        )
        .groupBy("subreddit", "quiet_start")
        .agg(count("*").alias("regulars"))
    )
    return counts.withColumn(
        "share",
        col("regulars") / F.sum("regulars").over(Window.partitionBy("subreddit")),
    )


def count_by_hour_window(window_hours: int) -> Column:
    """Build an aggregate of 24 row counts, one per start hour, over ``hour`` windows that wrap at midnight."""
    count_exprs = ", ".join(
        f"count_if(pmod(hour - {start}, 24) < {window_hours:d})" for start in range(24)
    )
    return expr(f"array({count_exprs})")


def author_retention(comments: DataFrame) -> DataFrame:
    """Compute monthly cohort retention per community, with cohorts defined by each author's first active month."""
    activity = (
        _with_activity_month(comments).select("subreddit", "author", "month").distinct()
    )
    with_cohort = activity.withColumn(
        "joined", F.min("month").over(Window.partitionBy("subreddit", "author"))
    )
    active_counts = with_cohort.groupBy(
        "subreddit",
        period_key("joined", "month").alias("cohort"),
        (_month_number("month") - _month_number("joined")).alias("months_later"),
    ).agg(count("*").alias("active"))
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active").over(Window.partitionBy("subreddit", "cohort"))
    )
    return cohorts.withColumn("retention", col("active") / col("cohort_size"))


def community_overlap(comments: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the shared author count and Jaccard similarity for each pair of overlapping communities."""
    memberships = union_authored_comments(comments, history, "subreddit").withColumn(
        "subreddit", lower("subreddit")
    )
    return count_shared_members(memberships, "author", "subreddit").selectExpr(
        "a AS subreddit_a",
        "b AS subreddit_b",
        "size_a AS authors_a",
        "size_b AS authors_b",
        "shared",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def community_migration(comments: DataFrame) -> DataFrame:
    """Count authors whose primary community changed between consecutive months, by origin and destination."""
    primary_communities = (
        _with_activity_month(comments)
        .groupBy("author", "month", "subreddit")
        .agg(count_distinct("id").alias("comments"))
        .groupBy("author", "month")
        .agg(leader("subreddit", col("comments")).alias("to_subreddit"))
    )
    prev_month_window = (
        Window.partitionBy("author")
        .orderBy(_month_number("month"))
        .rangeBetween(-1, -1)
    )
    return (
        primary_communities.withColumn(
            "from_subreddit", first("to_subreddit").over(prev_month_window)
        )
        .filter(col("from_subreddit") != col("to_subreddit"))
        .groupBy(
            period_key("month", "month").alias("period"),
            "from_subreddit",
            "to_subreddit",
        )
        .agg(count("*").alias("authors"))
    )


def _with_activity_month(comments: DataFrame) -> DataFrame:
    valid_comments = comments.filter(VALID_TIME_RANGE.contains("created_utc"))
    return filter_known_authors(valid_comments).withColumn(
        "month", month_start("created_utc")
    )


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)
