"""Streaming source, watermark and query management helpers for the live feed."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from hubbub.functions.text import normalize_names
from hubbub.functions.times import from_micros, to_micros
from hubbub.session import SHUFFLE_PARTITIONS, settings, get_shuffle_partitions
from hubbub.sources import files, schemas
from hubbub.sources.landed import (
    UNREADABLE_COLUMN,
    open_landed,
    filter_readable,
    set_aside_unreadable,
)

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("arrived_at", "delivery_id")

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """Per-job configuration for reading the landing directory that the collectors write to.

    Files should land in arrival order, within the ``disorder`` tolerance; watermarked jobs quarantine
    deliveries that are later than that. ``checkpoint`` holds everything the job needs to resume. With an
    ``interval``, such as "30 seconds", the job polls until stopped; without one it processes the available
    files and returns. ``files_per_batch`` splits a backlog into micro-batches, oldest files first.
    """

    landing: str
    checkpoint: str
    communities: Sequence[str] | None = None
    source_format: str = "parquet"
    interval: str | None = None
    files_per_batch: int | None = None
    disorder: str = "10 minutes"

    @property
    def quarantine(self) -> str:
        """Default quarantine path for rejected records."""
        return f"{self.checkpoint}/quarantine"


def read_comment_stream(spark: SparkSession, feed: Feed) -> DataFrame:
    """Read the feed as a stream via :func:`open_feed`. A trigger with no new files starts no batch."""
    options = (
        {"maxFilesPerTrigger": feed.files_per_batch} if feed.files_per_batch else {}
    )
    return open_feed(spark.readStream.options(**options), feed)


def open_feed(reader: DataFrameReader | DataStreamReader, feed: Feed) -> DataFrame:
    """Read raw deliveries for the feed's communities, keeping corrupt records as their community is unknown."""
    records = open_landed(
        reader, feed.landing, schemas.COMMENT_FEED, feed.source_format
    )
    if feed.communities is None:
        return records
    in_scope = F.lower("subreddit").isin(normalize_names(feed.communities))
    return records.filter(
        in_scope | isnotnull(UNREADABLE_COLUMN)
        if UNREADABLE_COLUMN in records.columns
        else in_scope
    )


def with_arrival_watermark(
    stream: DataFrame, delay: str, name: str = "clock"
) -> DataFrame:
    """Add the arrival time as a TIMESTAMP column, as watermarks require, and set a watermark on it.

    State is bounded by arrival time rather than creation time, because a comment can arrive a year
    late and must still be counted.
    """
    return stream.withColumn(
        name, timestamp_micros(to_micros("arrived_at"))
    ).withWatermark(name, delay)


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a TIMESTAMP, such as a window start, to a TIMESTAMP_NTZ in UTC."""
    return from_micros(unix_micros(timestamp))


def dedupe_stream(
    stream: DataFrame, watermark_delay: str, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate deliveries by id within ``watermark_delay``, keeping an arbitrary one.

    ``extra_keys`` adds columns to the deduplication key. This suits consumers that want cheap,
    best-effort deduplication. Jobs that need exactly the first delivery, with no time limit, should
    use :mod:`hubbub.streaming.first_deliveries` instead.
    """
    valid_df = stream.filter(col("id").isNotNull())
    return with_arrival_watermark(
        valid_df, watermark_delay
    ).dropDuplicatesWithinWatermark(["id", *extra_keys])


def for_each_delivery_batch(
    spark: SparkSession,
    feed: Feed,
    name: str,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch of raw deliveries. Corrupt records go to the feed's quarantine."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        set_aside_unreadable(batch_df, feed.quarantine)
        handler(filter_readable(batch_df), batch_id)

    return for_each_batch(read_comment_stream(spark, feed), feed, name, process_batch)


def for_each_batch(
    stream: DataFrame,
    feed: Feed,
    name: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
    tuning: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch. A batch may be reprocessed after a failure.

    ``tuning`` holds Spark config overrides for this query only.
    """
    return _start_query(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(handler),
        feed,
        name,
        tuning,
    )


def append_to_table(
    stream: DataFrame,
    feed: Feed,
    name: str,
    output: str,
    tuning: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Append the stream's rows to a Parquet table exactly once."""
    return _start_query(
        stream.sparkSession,
        stream.writeStream.format("parquet").option("path", output),
        feed,
        name,
        tuning,
    )


def claim_output(spark: SparkSession, feed: Feed, name: str, output: str) -> None:
    """Permanently bind a result table to a checkpoint, since the table depends on its batch ids."""
    marker_path = f"{feed.checkpoint}/{name}.output"
    if not files.exists(spark, marker_path):
        if files.has_content(spark, output) or files.exists(
            spark, f"{feed.checkpoint}/{name}"
        ):
            raise ValueError(
                f"{output} was not written from the checkpoint {feed.checkpoint}; start both afresh"
            )
        files.write_text(spark, marker_path, output)
    elif (claimed_output := files.read_text(spark, marker_path)) != output:
        raise ValueError(
            f"the checkpoint {feed.checkpoint} belongs to {claimed_output}, not to {output}"
        )


def replay_deliveries(
    deliveries: DataFrame, landing: str, num_polls: int
) -> Iterator[bool]:
    """Replay recorded deliveries into ``landing`` in arrival order, as ``num_polls`` chunks of similar size.

    Yields after each chunk so the caller can run a job on it. The yielded value is True for the last chunk.
    """
    chunks = split_by_arrival(deliveries, num_polls)
    for chunk in chunks:
        files.create_append_writer(chunk).parquet(landing)
        yield chunk is chunks[-1]


def split_by_arrival(deliveries: DataFrame, num_polls: int) -> list[DataFrame]:
    """Split deliveries by arrival time into ``num_polls`` consecutive chunks of similar size."""
    if num_polls < 1:
        raise ValueError(f"a replay needs at least one poll, got {num_polls}")
    arrival_micros = to_micros("arrived_at")
    chunks = []
    quantiles = percentile_approx(
        arrival_micros, [poll / num_polls for poll in range(num_polls)]
    )
    boundaries = (deliveries.agg(quantiles).first()[0] or [None])[1:]
    for lower, upper in pairwise([None, *boundaries, None]):
        chunk = (
            deliveries if lower is None else deliveries.filter(arrival_micros > lower)
        )
        chunks.append(chunk if upper is None else chunk.filter(arrival_micros <= upper))
    return chunks


def run_with_restarts(
    start_query: Callable[[], StreamingQuery],
    wait_seconds: float,
    max_restarts: int | None,
) -> int:
    """Run a query until it finishes or is stopped, restarting it on failure. Return the restart count.

    Spark retries tasks but not a failed query. An interrupt stops the query and is propagated.
    """
    restarts = 0
    while True:
        try:
            _await_termination(start_query())
            return restarts
        except StreamingQueryException as error:
            if restarts == max_restarts:
                raise
            restarts += 1
            log.warning(
                "the stream failed; restart %d follows in %g seconds: %s",
                restarts,
                wait_seconds,
                error,
            )
            time.sleep(wait_seconds)


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    feed: Feed,
    name: str,
    tuning: Mapping[str, str] | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": feed.interval} if feed.interval else {"availableNow": True}
    )
    writer = writer.option("checkpointLocation", f"{feed.checkpoint}/{name}").trigger(
        **trigger
    )
    # A query copies the session config at startup, so the overrides are only needed during start().
    with _QUERY_START_LOCK, settings(
        spark,
        {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)), **(tuning or {})},
    ):
        query = writer.start()
    if not feed.interval:
        _await_termination(query)
    return query


def _await_termination(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()
