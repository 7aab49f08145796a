"""Staging step between the feed and a watermarked job that prevents silent data loss.

Spark silently drops rows that fall behind a watermark, so these jobs do not read the feed directly.
An *intake* query quarantines deliveries that landed too far out of order and writes the rest, batch
by batch, to a directory that the job uses as its streaming source.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from hubbub.functions.times import from_micros, to_micros
from hubbub.sources import files, schemas
from hubbub.sources.landed import open_landed, filter_readable
from hubbub.sources.quarantine import set_aside
from hubbub.sources.tables import read_or_empty
from hubbub.streaming.batch_log import BatchLog
from hubbub.streaming.feed import Feed, for_each_delivery_batch, open_feed

log = logging.getLogger(__name__)

BATCHES_PER_CLEANUP = 50


def start_intake_stream(
    spark: SparkSession,
    feed: Feed,
    recorded: BatchLog,
    record: Callable[[DataFrame, int], None],
) -> tuple[StreamingQuery, DataFrame]:
    """Start the intake query and return it along with a stream of its output.

    ``record`` is called with each batch's accepted raw deliveries and writes the data the job needs
    to the ``recorded`` log.
    """
    files.make_folder(spark, recorded.folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        rows_read, max_arrival = _get_progress(session, feed, batch_id - 1)
        out_of_order = col("arrived_at") <= from_micros(
            lit(max_arrival).cast("long")
        ) - expr(f"INTERVAL {feed.disorder}")
        is_closed = files.exists(session, _last_heartbeat_path(feed))
        is_late = coalesce(out_of_order | is_closed, lit(False))
        row_count, late_count, batch_max = batch_df.agg(
            count("*"), count_if(is_late), to_micros(F.max("arrived_at"))
        ).first()
        if late_count:
            log.warning(
                "%d deliveries came too late to count; they are in %s",
                late_count,
                feed.quarantine,
            )
            set_aside(
                batch_df.filter(is_late).withColumn("reason", lit("too_late")),
                feed.quarantine,
                ["delivery_id"],
            )
        record(batch_df.filter(~is_late) if late_count else batch_df, batch_id)
        max_arrival = max(
            (ts for ts in (max_arrival, batch_max) if ts is not None), default=None
        )
        _publish_value(
            session,
            f"{feed.checkpoint}/progress/batch={batch_id}",
            [rows_read + row_count, max_arrival],
        )
        _close_if_drained(session, feed, batch_id)
        if batch_id % BATCHES_PER_CLEANUP == BATCHES_PER_CLEANUP - 1:
            recorded.retire(
                min(_get_last_committed_batch(spark, recorded), batch_id - 1)
            )

    intake_query = for_each_delivery_batch(spark, feed, "intake", process_batch)
    stream = open_landed(spark.readStream, recorded.folder, recorded.schema, "parquet")
    return intake_query, stream.observe(recorded.folder, F.max("batch").alias("batch"))


def late_deliveries(spark: SparkSession, feed: Feed) -> DataFrame:
    """Read the raw deliveries that were quarantined for arriving too late."""
    return read_or_empty(spark, feed.quarantine, schemas.COMMENT_FEED)


def with_heartbeats(stream: DataFrame, feed: Feed) -> DataFrame:
    """Union the stream with the job's heartbeat rows, in which only ``arrived_at`` is set."""
    spark = stream.sparkSession
    folder = f"{feed.checkpoint}/heartbeats"
    files.make_folder(spark, folder)
    heartbeats = open_landed(
        spark.readStream, folder, schemas.struct(arrived_at=schemas.TIME), "parquet"
    )
    return stream.unionByName(heartbeats, allowMissingColumns=True)


def close_feed(spark: SparkSession, feed: Feed) -> None:
    """Signal the end of input so that the job flushes its pending results.

    A watermark only advances when rows arrive, so a heartbeat dated a year after the latest arrival is
    emitted once the job has read everything landed so far. Deliveries after that are treated as late.
    """
    _publish_value(
        spark,
        f"{feed.checkpoint}/closing",
        filter_readable(open_feed(spark.read, feed)).count(),
    )
    completed_batches = files.list_partition_values(
        spark, f"{feed.checkpoint}/progress", "batch"
    )
    _close_if_drained(spark, feed, max(map(int, completed_batches), default=-1))


def _get_last_committed_batch(spark: SparkSession, recorded: BatchLog) -> int:
    """Return the id of the last logged batch that the job is known to have committed, or -1."""
    observations = (
        progress.observedMetrics
        for query in spark.streams.active
        for progress in query.recentProgress
    )
    batch_ids = (
        metrics[recorded.folder]["batch"]
        for metrics in observations
        if recorded.folder in metrics
    )
    return max((batch_id for batch_id in batch_ids if batch_id is not None), default=-1)


def _close_if_drained(spark: SparkSession, feed: Feed, batch_id: int) -> None:
    if not files.exists(spark, f"{feed.checkpoint}/closing"):
        return
    rows_read, max_arrival = _get_progress(spark, feed, batch_id)
    if max_arrival is not None and rows_read >= _read_published_value(
        spark, f"{feed.checkpoint}/closing"
    ):
        heartbeat = from_micros(lit(max_arrival)) + expr("INTERVAL 1 YEAR")
        files.write_once(
            spark.range(1, numPartitions=1).select(heartbeat.alias("arrived_at")),
            _last_heartbeat_path(feed),
        )


def _get_progress(
    spark: SparkSession, feed: Feed, batch_id: int
) -> tuple[int, int | None]:
    """Return the delivery count and latest arrival time in microseconds, up to and including a batch."""
    return (
        _read_published_value(spark, f"{feed.checkpoint}/progress/batch={batch_id}")
        if batch_id >= 0
        else (0, None)
    )


def _publish_value(spark: SparkSession, folder: str, value: object) -> None:
    if not files.exists(spark, folder):
        with files.staged(spark, folder) as staging_dir:
            files.write_text(spark, f"{staging_dir}/value.json", json.dumps(value))


def _read_published_value(spark: SparkSession, folder: str):
    return json.loads(files.read_text(spark, f"{folder}/value.json"))


def _last_heartbeat_path(feed: Feed) -> str:
    return f"{feed.checkpoint}/heartbeats/last"
