"""Comment counts by creation time, updated incrementally from the live feed.

A late comment updates the hour it was created in, no matter how old, so these counts are never final
and are stored in result tables rather than in streaming state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower
from pyspark.sql.streaming import StreamingQuery

from hubbub.functions.text import author_key, strip_nul
from hubbub.functions.times import VALID_TIME_RANGE, from_epoch, period_key
from hubbub.operators.cleaning import normalize_comments
from hubbub.operators.loading import filter_new_rows
from hubbub.operators.profiles import count_by_dow_hour
from hubbub.operators.watchlist import Watchlist
from hubbub.sources import files, schemas
from hubbub.sources.id_index import ID_SCHEMA, IdIndex
from hubbub.sources.tables import read_table, scan_comments
from hubbub.streaming.feed import Feed, claim_output
from hubbub.streaming.first_deliveries import for_first_deliveries
from hubbub.streaming.results import ResultTable

_INITIAL_IDS_PATH = "_counted/ids"


def comment_volume(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of comment counts per community and hour."""
    schema = "subreddit string, period string, count long"
    return ResultTable(spark, path, schema, ["subreddit", "period"], merge=F.sum)


def track_volume(spark: SparkSession, feed: Feed, output: str) -> list[StreamingQuery]:
    """Maintain distinct comment counts per community and hour for a live dashboard.

    Comments are counted by creation hour, even if they arrive late or out of order, and replays are never
    double-counted. Counted ids are tracked in the first-delivery log rather than in streaming state.
    """
    claim_output(spark, feed, "volume", output)

    def upsert_batch(comments: DataFrame, batch_id: int) -> None:
        valid_df = comments.filter(VALID_TIME_RANGE.contains("created_utc"))
        batch_counts = valid_df.groupBy(
            "subreddit", period_key("created_utc", "hour").alias("period")
        ).count()
        comment_volume(comments.sparkSession, output).update(batch_id, batch_counts)

    group_keys = [lower("subreddit"), period_key(from_epoch("created_utc"), "hour")]
    return [
        for_first_deliveries(
            spark, feed, "volume", ["subreddit"], upsert_batch, per=group_keys
        )
    ]


def topic_counts(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of comment counts per mentioned topic, community and hour."""
    schema = "topic string, subreddit string, period string, count long"
    return ResultTable(
        spark, path, schema, ["topic", "subreddit", "period"], merge=F.sum
    )


def track_topics(
    spark: SparkSession, feed: Feed, watch_terms: str, output: str
) -> list[StreamingQuery]:
    """Maintain hourly mention counts for watchlist topics, upserting the changed hours after each batch."""
    claim_output(spark, feed, "topics", output)
    watchlist = Watchlist(read_table(spark, watch_terms, schemas.WATCH_TERMS))

    def upsert_batch(comments: DataFrame, batch_id: int) -> None:
        table = topic_counts(comments.sparkSession, output)
        batch_counts = (
            watchlist.mentions(
                comments.filter(VALID_TIME_RANGE.contains("created_utc"))
            )
            .groupBy(
                "topic", "subreddit", period_key("created_utc", "hour").alias("period")
            )
            .count()
        )
        table.update(batch_id, batch_counts)

    return [
        for_first_deliveries(spark, feed, "topics", ["subreddit", "body"], upsert_batch)
    ]


def author_schedules(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of total (``comments``) and streamed (``from_feed``) counts per author, weekday and hour."""
    schema = "author string, dow int, hour int, comments long, from_feed long"
    return ResultTable(spark, path, schema, ["author", "dow", "hour"], merge=F.sum)


def track_schedules(
    spark: SparkSession, feed: Feed, comments: str, output: str
) -> list[StreamingQuery]:
    """Maintain comment counts per author, weekday and hour, bootstrapped from the comment table.

    The initial ids are saved with the initial counts. Deduplicating against the live table instead would
    miss comments that the ingest job writes before this job sees them.
    """
    claim_output(spark, feed, "schedules", output)
    snapshot_path = author_schedules(spark, output).starting_folder
    if not files.exists(spark, snapshot_path):
        existing_df = scan_comments(spark, comments)
        comment_times = existing_df.groupBy(
            author_key(strip_nul("author")).alias("author"), "id"
        ).agg(F.min("created_utc").alias("created_utc"))
        with files.staged(spark, snapshot_path) as staging_dir:
            _count_schedule_cells(comment_times, from_feed=False).write.parquet(
                staging_dir
            )
            existing_df.select("id").write.parquet(f"{staging_dir}/{_INITIAL_IDS_PATH}")

    index = IdIndex(spark)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        initial_ids = index.near(
            batch_df,
            lambda: session.read.schema(ID_SCHEMA).parquet(
                f"{snapshot_path}/{_INITIAL_IDS_PATH}"
            ),
        )
        new_comments = filter_new_rows(batch_df, initial_ids)
        batch_counts = _count_schedule_cells(
            new_comments.withColumn("author", author_key()), from_feed=True
        )
        author_schedules(session, output).update(batch_id, batch_counts)

    return [for_first_deliveries(spark, feed, "schedules", ["author"], upsert_batch)]


def _count_schedule_cells(comments: DataFrame, from_feed: bool) -> DataFrame:
    valid_df = comments.filter(
        col("author").isNotNull() & VALID_TIME_RANGE.contains("created_utc")
    )
    counts = count_by_dow_hour(valid_df, "author").withColumnRenamed(
        "count", "comments"
    )
    return counts.withColumn("from_feed", col("comments") * int(from_feed))
