"""Streaming ingestion from the live feed into the comment table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from hubbub.jobs.comment_loader import Append, CommentLoader
from hubbub.operators.cleaning import normalize_comments
from hubbub.sources import files
from hubbub.sources.id_index import IdIndex
from hubbub.sources.landed import UNREADABLE_COLUMN
from hubbub.sources.tables import append_comments
from hubbub.streaming.feed import (
    ARRIVAL_ORDER,
    Feed,
    claim_output,
    read_comment_stream,
    for_each_batch,
    run_with_restarts,
)
from hubbub.streaming.results import ResultTable

_QUERY_NAME = "ingest"
_BATCH_COUNTS_SCHEMA = "subreddit string, inserted long, skipped long, failed long, last_arrival timestamp_ntz"
_COUNTS_SCHEMA = "subreddit string, logged long, skipped long, failed long, last_arrival timestamp_ntz"


def ingest_stream(
    spark: SparkSession,
    feed: Feed,
    target: str,
    quarantine: str,
    counts: str | None = None,
    registry: str | None = None,
) -> list[StreamingQuery]:
    """Normalize the feed's comments and append each id to the comment table once, regardless of age.

    Ids are deduplicated against the table rather than streaming state, so neither a replay nor a
    restart from a new checkpoint creates duplicates. Failed rows and corrupt records are quarantined.
    If ``counts`` is set, running totals per community are written to that path after every batch;
    corrupt records count as failed, with a null community.
    """
    return [
        append_stream(
            read_comment_stream(spark, feed), feed, target, quarantine, counts, registry
        )
    ]


def ingest_unattended(
    spark: SparkSession,
    feed: Feed,
    target: str,
    quarantine: str,
    counts: str | None = None,
    registry: str | None = None,
    wait_seconds: float = 15,
    max_restarts: int | None = None,
    append: Append = append_comments,
) -> DataFrame:
    """Ingest the feed, logging any query failure and restarting after a delay.

    Blocks until the query is stopped or, if the feed has no interval, has caught up. Returns the
    cumulative ``lines`` per community and ``outcome``, and the number of ``restarts`` in this call.
    """

    def start_query() -> StreamingQuery:
        return append_stream(
            read_comment_stream(spark, feed),
            feed,
            target,
            quarantine,
            counts,
            registry,
            append,
        )

    files.make_folder(spark, _load_log_path(feed))
    restarts = run_with_restarts(start_query, wait_seconds, max_restarts)
    batch_counts = spark.read.schema(
        f"{_BATCH_COUNTS_SCHEMA}, unreadable long"
    ).parquet(_load_log_path(feed))
    outcomes = batch_counts.withColumn(
        "failed", col("failed") - col(UNREADABLE_COLUMN)
    ).unpivot(
        "subreddit",
        ["inserted", "skipped", "failed", UNREADABLE_COLUMN],
        "outcome",
        "lines",
    )
    totals = (
        outcomes.filter("lines > 0")
        .groupBy("subreddit", "outcome")
        .agg(F.sum("lines").alias("lines"))
    )
    return totals.withColumn("restarts", lit(restarts))


def append_stream(
    deliveries: DataFrame,
    feed: Feed,
    target: str,
    quarantine: str,
    counts: str | None = None,
    registry: str | None = None,
    append: Append = append_comments,
) -> StreamingQuery:
    """Like :func:`ingest_stream`, for raw deliveries from any replayable source, such as a message queue."""
    if counts:
        claim_output(deliveries.sparkSession, feed, _QUERY_NAME, counts)
    index = IdIndex(deliveries.sparkSession)
    unreadable_count = count(
        UNREADABLE_COLUMN if UNREADABLE_COLUMN in deliveries.columns else lit(None)
    )
    metrics = [
        F.max("arrived_at").alias("last_arrival"),
        unreadable_count.alias(UNREADABLE_COLUMN),
    ]

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        loader = CommentLoader(
            session,
            target,
            quarantine,
            _load_log_path(feed),
            ARRIVAL_ORDER,
            registry,
            index,
            append,
        )
        loader.load(batch_id, lambda: batch_df, metrics)
        if counts:
            batch_counts = session.read.schema(_BATCH_COUNTS_SCHEMA).parquet(
                loader.counts_folder(batch_id)
            )
            _add_counts(stream_counts(session, counts), batch_id, batch_counts)

    return for_each_batch(normalize_comments(deliveries), feed, _QUERY_NAME, load_batch)


def stream_counts(spark: SparkSession, path: str) -> ResultTable:
    """Return the table of running ``logged``, ``skipped`` and ``failed`` delivery counts per community."""
    return ResultTable(spark, path, _COUNTS_SCHEMA, ["subreddit"])


def _load_log_path(feed: Feed) -> str:
    return f"{feed.checkpoint}/load_log"


def _add_counts(table: ResultTable, batch_id: int, batch_counts: DataFrame) -> None:
    sums = (F.sum(name).alias(name) for name in ("logged", "skipped", "failed"))
    combined = table.read().union(batch_counts)
    table.update(
        batch_id,
        combined.groupBy("subreddit").agg(
            *sums, F.max("last_arrival").alias("last_arrival")
        ),
    )
