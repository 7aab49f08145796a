"""Run the streaming jobs against a replay of the recorded feed.

The feed is landed in ``polls`` batches. The job stops after each batch and resumes from its checkpoint.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from hubbub.plans.data_folder import DataFolder
from hubbub.sources.scratch import make_scratch_folder
from hubbub.streaming import ingest, monitors, tallies
from hubbub.streaming.feed import Feed, replay_deliveries
from hubbub.streaming.intake import close_feed

POLLS = 2


def ingest_comment_stream(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Ingest the feed into a copy of the comment table and return the inserted rows."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "ingest")
    target = data.writable_copy("community_comments", work_dir)
    for feed in _polls(data, work_dir, polls):
        ingest.ingest_stream(spark, feed, target.path, f"{work_dir}/quarantine")
    return target.added_rows()


def stream_load_counts(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Return running counts of feed comments that were inserted, skipped as duplicates or rejected."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "ingest")
    target = data.writable_copy("community_comments", work_dir)
    for feed in _polls(data, work_dir, polls):
        ingest.ingest_stream(
            spark,
            feed,
            target.path,
            f"{work_dir}/quarantine",
            counts=f"{work_dir}/result",
        )
    return ingest.stream_counts(spark, f"{work_dir}/result").read()


def stream_topic_trend(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Count hourly mentions of watchlist topics per community, including late-arriving comments."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "topics")
    for feed in _polls(data, work_dir, polls):
        tallies.track_topics(
            spark, feed, data.path("watch_terms"), f"{work_dir}/result"
        )
    return tallies.topic_counts(spark, f"{work_dir}/result").read()


def stream_author_schedule(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Count comments by author, day of week and hour, initialized from stored comments and updated from the feed."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "schedules")
    for feed in _polls(data, work_dir, polls):
        tallies.track_schedules(
            spark, feed, data.path("community_comments"), f"{work_dir}/result"
        )
    return tallies.author_schedules(spark, f"{work_dir}/result").read()


def stream_comment_volume(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Count distinct comments per community and hour, including late-arriving comments."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "volume")
    for feed in _polls(data, work_dir, polls):
        tallies.track_volume(spark, feed, f"{work_dir}/result")
    return tallies.comment_volume(spark, f"{work_dir}/result").read()


def stream_hot_threads(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Return the one-hour sliding windows in which a thread had high comment volume, with the thread title."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "hot-threads")
    for feed in _polls(data, work_dir, polls):
        monitors.flag_hot_threads(
            spark, feed, data.path("submissions"), f"{work_dir}/result"
        )
    return monitors.hot_threads(spark, f"{work_dir}/result").read()


def stream_posting_bursts(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Detect bursts of rapid posting by each author."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "bursts")
    for feed in _polls(data, work_dir, polls, close=True):
        monitors.detect_bursts(spark, feed, f"{work_dir}/result")
    return monitors.posting_bursts(spark, f"{work_dir}/result").read()


def stream_reply_pairs(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Join each reply in the feed to its parent comment, regardless of arrival order."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "reply-pairs")
    for feed in _polls(data, work_dir, polls):
        monitors.pair_replies(spark, feed, f"{work_dir}/result")
    return spark.read.schema(monitors.REPLY_PAIRS_SCHEMA).parquet(f"{work_dir}/result")


def stream_feed_health(
    spark: SparkSession, data_dir: str, *, polls: int = POLLS
) -> DataFrame:
    """Compute hourly feed health metrics: volume, replays, late-arriving comments and lag."""
    data = DataFolder(spark, data_dir)
    work_dir = make_scratch_folder(spark, "feed-health")
    for feed in _polls(data, work_dir, polls, close=True):
        monitors.monitor_feed(spark, feed, f"{work_dir}/result")
    return spark.read.schema(monitors.FEED_HEALTH_SCHEMA).parquet(f"{work_dir}/result")


def _polls(
    data: DataFolder, work_dir: str, polls: int, close: bool = False
) -> Iterator[Feed]:
    feed = Feed(f"{work_dir}/landing", f"{work_dir}/checkpoint")
    for is_last in replay_deliveries(data.table("comment_feed"), feed.landing, polls):
        if is_last and close:
            close_feed(data.spark, feed)
        yield feed
