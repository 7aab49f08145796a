"""Data quality checks for stored comments: completeness, integrity and backfill candidates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lead,
    lit,
    lower,
    when,
    xxhash64,
)

from hubbub.functions.text import parent_comment
from hubbub.functions.times import VALID_TIME_RANGE, epoch_hour, hour_start, month_label
from hubbub.operators.copies import deduplicate_comments
from hubbub.operators.selection import filter_communities
from hubbub.operators.skew import lookup


def collection_gaps(comments: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find periods with no comments per community and estimate the missing count from its average hourly rate."""
    comment_hours = comments.filter(VALID_TIME_RANGE.contains("created_utc")).select(
        lower("subreddit").alias("subreddit"),
        epoch_hour("created_utc").alias("hour"),
        "id",
    )
    hourly_rate = count_distinct("id") / (F.max("hour") - F.min("hour") + 1)
    rates = comment_hours.groupBy("subreddit").agg(hourly_rate.alias("pace"))
    gaps = (
        comment_hours.select("subreddit", "hour")
        .distinct()
        .withColumn(
            "next", lead("hour").over(Window.partitionBy("subreddit").orderBy("hour"))
        )
        .withColumn("hours", col("next") - col("hour") - 1)
        .filter(col("hours") >= min_hours)
    )
    return gaps.join(rates, "subreddit").select(
        "subreddit",
        hour_start(col("hour") + 1).alias("gap_start"),
        hour_start("next").alias("gap_end"),
        "hours",
        (col("hours") * col("pace")).alias("expected_comments"),
    )


def thread_coverage(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Reconcile each thread's ``stored`` comment count with the count the site ``reported``, adding a ``status``."""
    threads = (
        submissions.filter(col("name").isNotNull())
        .groupBy(col("name").alias("link_id"))
        .agg(
            F.max("num_comments").cast("long").alias("reported"),
            count("*").alias("copies"),
        )
    )
    counts = (
        comments.dropna(subset=["link_id"])
        .groupBy("link_id")
        .agg(count_distinct("id").alias("stored"))
    )
    reported = col("reported")
    stored = col("stored")
    status = (
        when(col("copies").isNull(), "no_submission")
        .when(reported.isNull(), "unknown")
        .when(reported <= stored, "complete")
        .when(stored == 0, "empty")
        .otherwise("partial")
    )
    missing = when(reported <= stored, 0).otherwise(reported - stored)
    joined = threads.join(counts, "link_id", "full").fillna(0, subset=["stored"])
    return joined.select(
        "link_id",
        "reported",
        "stored",
        missing.alias("missing"),
        status.alias("status"),
    )


def integrity_audit(comments: DataFrame) -> DataFrame:
    """Count duplicate ids, conflicting duplicates, orphaned replies and invalid timestamps per community."""
    normalized = comments.withColumn("subreddit", lower("subreddit"))
    # Compare duplicates by hash to avoid shuffling bodies. xxhash64 skips nulls, so hash null flags too.
    hash_cols = ("author", "created_utc", "body")
    content_hash = xxhash64(*hash_cols, *map(isnull, hash_cols))
    per_id = (
        normalized.withColumn("content", content_hash)
        .groupBy("subreddit", "id")
        .agg(
            count("*").alias("copies"),
            (F.min("content") != F.max("content")).alias("conflicting"),
            count_if(col("created_utc").isNull()).alias("null_times"),
            count_if(~VALID_TIME_RANGE.contains("created_utc")).alias("odd_times"),
        )
    )
    totals = per_id.groupBy("subreddit").agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("ids"),
        count_if(col("copies") > 1).alias("repeated_ids"),
        count_if("conflicting").alias("conflicting_ids"),
        F.sum("null_times").alias("null_times"),
        F.sum("odd_times").alias("odd_times"),
    )
    orphans = (
        find_orphaned_replies(normalized)
        .groupBy("subreddit")
        .agg(count_distinct("id").alias("orphan_ids"))
    )
    audit = totals.join(orphans, "subreddit", "left").fillna(0, subset=["orphan_ids"])
    return audit.select(
        "subreddit",
        "row_count",
        "ids",
        "repeated_ids",
        "conflicting_ids",
        "orphan_ids",
        "null_times",
        "odd_times",
    )


def find_missing_parents(comments: DataFrame) -> DataFrame:
    """Return parent comments that are referenced but not stored, with the thread to refetch each from."""
    return (
        find_orphaned_replies(comments)
        .groupBy("parent")
        .agg(
            F.min(lower("subreddit")).alias("subreddit"),
            F.min("link_id").alias("link_id"),
            count_distinct("id").alias("replies"),
            F.min("created_utc").alias("first_reply"),
        )
        .withColumnRenamed("parent", "id")
    )


def collector_recall(
    comments: DataFrame, history: DataFrame, registry: DataFrame
) -> DataFrame:
    """Estimate collector recall per registered community and month.

    Author histories are fetched independently of the communities, so they serve as a reference sample:
    ``recall`` is the fraction of history comments (``listed``) that were also collected (``caught``).
    """
    expected = filter_communities(
        deduplicate_comments(history, "subreddit", "created_utc"), registry
    )
    collected = comments.select("id", lit(True).alias("caught")).distinct()
    return (
        expected.join(collected, "id", "left")
        .groupBy("subreddit", month_label("created_utc").alias("month"))
        .agg(count("*").alias("listed"), count("caught").alias("caught"))
        .withColumn("recall", col("caught") / col("listed"))
    )


def find_orphaned_replies(comments: DataFrame) -> DataFrame:
    """Return replies whose ``parent`` comment is missing from the table."""
    replies = comments.withColumn("parent", parent_comment()).filter(
        col("parent").isNotNull()
    )
    stored_ids = comments.select(col("id").alias("parent")).distinct()
    return lookup(replies, stored_ids, ["parent"], "left_anti")
