"""Stateful jobs that monitor the feed by arrival time, using watermarks to evict state."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    lit,
    make_interval,
    pmod,
    sequence,
    session_window,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from hubbub.functions.text import author_key, parent_comment
from hubbub.functions.times import (
    MICROS_PER_SECOND,
    from_epoch,
    seconds_between,
    to_micros,
)
from hubbub.sources import schemas
from hubbub.sources.scratch import cached
from hubbub.sources.tables import read_table
from hubbub.streaming.batch_log import BatchLog
from hubbub.streaming.crowds import salted_comment_stream
from hubbub.streaming.feed import (
    Feed,
    append_to_table,
    claim_output,
    to_utc_ntz,
    for_each_batch,
    with_arrival_watermark,
)
from hubbub.streaming.first_deliveries import first_delivery_log, first_delivery_stream
from hubbub.streaming.intake import start_intake_stream, with_heartbeats
from hubbub.streaming.results import ResultTable

REPLY_PAIRS_SCHEMA = "id string, parent_comment string, author string, parent_author string, delay_seconds double"
FEED_HEALTH_SCHEMA = "hour_start timestamp_ntz, deliveries long, replays long, late long, max_lag_seconds double"

_LAG_SCHEMA = schemas.struct(
    delivery_id=schemas.LONG,
    arrived_at=schemas.TIME,
    id=schemas.TEXT,
    lag=schemas.EPOCH,
)
_HOUR_SECONDS = 3600
_SLOT_SALTS = 16

# Merge sessions within each partition before the shuffle to avoid skew from very active authors.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# Both sides of the reply join read the same feed, so a gap in replies must not stall the watermark.
_FOLLOW_LEADING_WATERMARK = {"spark.sql.streaming.multipleWatermarkPolicy": "max"}


def hot_threads(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of windows in which a thread reached the comment threshold."""
    schema = "link_id string, window_start timestamp_ntz, comments long, title string"
    return ResultTable(spark, path, schema, ["link_id", "window_start"])


def flag_hot_threads(
    spark: SparkSession,
    feed: Feed,
    submissions: str,
    output: str,
    min_comments: int = 5,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> list[StreamingQuery]:
    """Flag a thread as soon as it reaches ``min_comments`` within a sliding window."""
    claim_output(spark, feed, "windows", output)
    intake_query, comments = first_delivery_stream(spark, feed, ["link_id"])
    hot_windows = (
        with_arrival_watermark(
            comments.filter(col("link_id").isNotNull()), feed.disorder
        )
        .groupBy("link_id", F.window("clock", window, slide))
        .agg(count("*").alias("comments"))
        .filter(col("comments") >= min_comments)
        .select(
            "link_id", to_utc_ntz(col("window.start")).alias("window_start"), "comments"
        )
    )

    def upsert_hot_threads(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        with cached(batch_df) as row_count:
            if row_count:
                enriched = _with_titles(
                    batch_df, read_table(session, submissions, schemas.SUBMISSIONS)
                )
            else:
                enriched = batch_df.withColumn("title", lit(None).cast("string"))
            hot_threads(session, output).update(batch_id, enriched)

    return [
        intake_query,
        for_each_batch(hot_windows, feed, "windows", upsert_hot_threads, mode="update"),
    ]


def posting_bursts(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of completed posting bursts."""
    schema = "author string, started timestamp_ntz, ended timestamp_ntz, comments long, threads long"
    return ResultTable(spark, path, schema, ["author", "started"])


def detect_bursts(
    spark: SparkSession,
    feed: Feed,
    output: str,
    gap_minutes: int = 10,
    min_comments: int = 3,
) -> list[StreamingQuery]:
    """Sessionize each author's comments with a gap of ``gap_minutes`` and write each burst once it ends.

    A bot's burst may never end, so state holds only its bounds and comment count. Distinct threads are
    counted afterwards from the batches it spans. :func:`close_feed` flushes any open bursts.
    """
    claim_output(spark, feed, "bursts", output)
    intake_query, comments = first_delivery_stream(spark, feed, ["author", "link_id"])
    batch_log = first_delivery_log(spark, feed, ["author", "link_id"])
    posts = comments.select(
        author_key().alias("author"), "arrived_at", "batch"
    ).dropna()
    bursts = (
        with_arrival_watermark(with_heartbeats(posts, feed), feed.disorder)
        .groupBy("author", session_window("clock", f"{gap_minutes} minutes"))
        .agg(
            F.min("arrived_at").alias("started"),
            F.max("arrived_at").alias("ended"),
            count("author").alias("comments"),
            F.min("batch").alias("first_batch"),
            F.max("batch").alias("last_batch"),
        )
        .filter(col("comments") >= min_comments)
        .drop("session_window")
    )

    def write_bursts(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        with cached(batch_df) as row_count:
            first, last = (
                batch_df.agg(F.min("first_batch"), F.max("last_batch")).first()
                if row_count
                else (0, -1)
            )
            logged_comments = batch_log.read(session, range(first, last + 1))
            enriched = _with_threads(
                batch_df.drop("first_batch", "last_batch"), logged_comments, gap_minutes
            )
            posting_bursts(session, output).update(batch_id, enriched)

    return [
        intake_query,
        for_each_batch(
            bursts, feed, "bursts", write_bursts, tuning=_MERGE_BEFORE_SHUFFLE
        ),
    ]


def pair_replies(
    spark: SparkSession,
    feed: Feed,
    output: str,
    wait_hours: int = 24,
    replies_per_salt: int = 1000,
) -> list[StreamingQuery]:
    """Append each reply joined to its parent comment, if they arrive within ``wait_hours`` in either order.

    A parent's join state normally lives in one partition. If a batch has more than ``replies_per_salt``
    replies to it, they are salted and the parent is replicated once per salt. This does not affect the result.
    """
    claim_output(spark, feed, "pairs", output)
    intake_query, comments = salted_comment_stream(
        spark, feed, wait_hours, replies_per_salt
    )
    children = comments.withColumn("parent_comment", parent_comment()).filter(
        col("parent_comment") != col("id")
    )
    replies = with_arrival_watermark(children, feed.disorder).select(
        "id",
        "parent_comment",
        "author",
        "created_utc",
        "first_arrived_at",
        "clock",
        "salt",
    )
    parents = with_arrival_watermark(comments, feed.disorder, "parent_clock").select(
        col("id").alias("parent"),
        col("author").alias("parent_author"),
        col("created_utc").alias("parent_created_utc"),
        col("first_arrived_at").alias("parent_arrived_at"),
        "parent_clock",
        "parent_salt",
    )
    max_wait = make_interval(hours=lit(wait_hours))
    # The watermark columns bound state but may be later for a replicated row, so original arrival decides the match.
    join_condition = (
        (col("parent_comment") == col("parent"))
        & (col("salt") == col("parent_salt"))
        & col("clock").between(
            col("parent_clock") - max_wait, col("parent_clock") + max_wait
        )
        & (
            seconds_between("parent_arrived_at", "first_arrived_at")
            <= wait_hours * _HOUR_SECONDS
        )
    )
    delay = seconds_between("parent_created_utc", "created_utc").alias("delay_seconds")
    pairs = replies.join(parents, join_condition).select(
        "id", "parent_comment", "author", "parent_author", delay
    )
    return [
        intake_query,
        append_to_table(pairs, feed, "pairs", output, tuning=_FOLLOW_LEADING_WATERMARK),
    ]


def monitor_feed(spark: SparkSession, feed: Feed, output: str) -> list[StreamingQuery]:
    """Append the delivery, replay and late comment counts and the maximum lag for each completed hour.

    A replay is a delivery whose id was seen at most an hour earlier. Within a clock hour, every delivery
    of an id after the first is a replay; the first depends on the id's last delivery in the previous
    hour. Each id is therefore aggregated over two-hour sliding windows and then evicted from state.
    :func:`close_feed` flushes the last hour.
    """
    claim_output(spark, feed, "health", output)
    batch_log = BatchLog(feed, _LAG_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_log.write(
            batch_df.withColumn(
                "lag", seconds_between(from_epoch("created_utc"), "arrived_at")
            ),
            batch_id,
        )

    intake_query, deliveries = start_intake_stream(spark, feed, batch_log, write_batch)
    windowed = with_arrival_watermark(
        with_heartbeats(deliveries, feed), feed.disorder
    ).select(
        F.window("clock", "2 hours", "1 hour"), "delivery_id", "arrived_at", "id", "lag"
    )
    hour_start = to_utc_ntz(col("window.start")) + expr("INTERVAL 1 HOUR")
    arrived_at = col("arrived_at")
    lag = col("lag")
    in_hour = col("in_hour")
    flagged = windowed.withColumn(
        "in_hour", when(col("delivery_id").isNotNull(), arrived_at >= hour_start)
    )
    per_id = flagged.groupBy("window", "id").agg(
        count_if(in_hour).alias("deliveries"),
        seconds_between(
            F.max(when(~in_hour, arrived_at)), F.min(when(in_hour, arrived_at))
        ).alias("silence"),
        count_if(in_hour & (lag > _HOUR_SECONDS)).alias("late"),
        F.max(when(in_hour, lag)).alias("lag"),
    )
    non_replays = when(col("silence") <= _HOUR_SECONDS, 0).otherwise(1)
    replays = when(col("id").isNotNull(), col("deliveries") - non_replays).otherwise(0)
    hourly_metrics = (
        per_id.filter(col("deliveries") > 0)
        .groupBy("window")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(replays).alias("replays"),
            F.sum("late").alias("late"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .select(
            hour_start.alias("hour_start"),
            "deliveries",
            "replays",
            "late",
            "max_lag_seconds",
        )
    )
    return [intake_query, append_to_table(hourly_metrics, feed, "health", output)]


def _with_titles(windows: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add each thread's ``title``. Hot threads are recent, so a range filter on ``name`` skips most files."""
    min_link_id, max_link_id = windows.agg(F.min("link_id"), F.max("link_id")).first()
    candidates = submissions.filter(
        col("name").between(lit(min_link_id), lit(max_link_id))
    )
    titles = candidates.groupBy(col("name").alias("link_id")).agg(
        F.max("title").alias("title")
    )
    return windows.join(titles, "link_id", "left")


def _with_threads(
    bursts: DataFrame, comments: DataFrame, gap_minutes: int
) -> DataFrame:
    """Add each burst's distinct thread count as ``threads``.

    An author's bursts are more than ``gap_minutes`` apart, so a time slot of that length overlaps at most
    one burst. Comments can therefore be matched to bursts with an equi-join on author and slot. The join
    is salted because the batches of a stateful query run without adaptive query execution.
    """

    def to_slot(time_col: str) -> Column:
        return floor(to_micros(time_col) / (gap_minutes * 60 * MICROS_PER_SECOND))

    slots = bursts.withColumn(
        "slot", explode(sequence(to_slot("started"), to_slot("ended")))
    )
    salted = slots.withColumn("salt", explode(sequence(lit(0), lit(_SLOT_SALTS - 1))))
    posts = comments.select(
        author_key().alias("author"),
        to_slot("arrived_at").alias("slot"),
        "link_id",
        "id",
    )
    joined = posts.withColumn("salt", pmod(F.hash("id"), lit(_SLOT_SALTS))).join(
        salted, ["author", "slot", "salt"]
    )
    return joined.groupBy(*bursts.columns).agg(
        count_distinct("link_id").alias("threads")
    )
