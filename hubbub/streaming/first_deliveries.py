"""Exact deduplication that keeps each comment's first delivery, no matter how late duplicates arrive.

Spark's built-in deduplication keeps an arbitrary row within a batch, and either expires ids or holds
all of them in state. This module instead tracks seen ids by writing each batch's new ids to a log
next to the checkpoint. A running job looks them up through an index.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, isnotnull, to_json, when
from pyspark.sql.streaming import StreamingQuery

from hubbub.operators.cleaning import normalize_comments
from hubbub.operators.loading import deduplicate_by_id, filter_new_rows
from hubbub.sources.id_index import ID_SCHEMA, IdIndex
from hubbub.sources.scratch import Workspace
from hubbub.streaming.batch_log import BatchLog
from hubbub.streaming.feed import (
    ARRIVAL_ORDER,
    Feed,
    read_comment_stream,
    for_each_delivery_batch,
)
from hubbub.streaming.intake import start_intake_stream


def for_first_deliveries(
    spark: SparkSession,
    feed: Feed,
    name: str,
    columns: Sequence[str],
    handler: Callable[[DataFrame, int], None],
    per: Sequence[Column] = (),
) -> StreamingQuery:
    """Run ``handler`` on each batch's normalized, previously unseen comments, including late ones.

    Rows contain the id, the timestamps and the given ``columns``. A retried batch gets the same rows.
    Only the ids are retained afterwards.

    ``per`` adds string expressions over the raw deliveries to the deduplication key. Their values are
    encoded into the id as a suffix, so that a batch's ids stay clustered in the log.
    """
    seen_log = BatchLog(feed, ID_SCHEMA, remember=True)
    index = IdIndex(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if per:
            batch_df = batch_df.withColumn(
                "id", when(isnotnull("id"), to_json(array("id", *per)))
            )
        with Workspace(batch_df.sparkSession) as workspace:
            new_comments = workspace.save(
                filter_unseen_comments(batch_df, columns, seen_log, index, batch_id)
            )
            index.add(seen_log.write(new_comments, batch_id))
            handler(new_comments, batch_id)
        seen_log.retire(batch_id)

    return for_each_delivery_batch(spark, feed, name, process_batch)


def first_delivery_stream(
    spark: SparkSession, feed: Feed, columns: Sequence[str]
) -> tuple[StreamingQuery, DataFrame]:
    """Start logging first deliveries for a watermarked job. Return the intake query and the deduplicated stream."""
    seen_log = first_delivery_log(spark, feed, columns)
    index = IdIndex(spark)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        index.add(
            seen_log.write(
                filter_unseen_comments(batch_df, columns, seen_log, index, batch_id),
                batch_id,
            )
        )

    return start_intake_stream(spark, feed, seen_log, write_batch)


def first_delivery_log(
    spark: SparkSession, feed: Feed, columns: Sequence[str]
) -> BatchLog:
    """Return the batch log that backs :func:`first_delivery_stream`."""
    return BatchLog(
        feed,
        _normalize_deliveries(read_comment_stream(spark, feed), columns).schema,
        remember=True,
    )


def filter_unseen_comments(
    batch_df: DataFrame,
    columns: Sequence[str],
    seen_log: BatchLog,
    index: IdIndex,
    batch_id: int,
) -> DataFrame:
    """Return the normalized first delivery of each id that was not logged by an earlier batch."""
    comments = _normalize_deliveries(batch_df, columns)
    seen_ids = index.near(
        comments, lambda: seen_log.read(comments.sparkSession, range(batch_id))
    )
    return deduplicate_by_id(filter_new_rows(comments, seen_ids), ARRIVAL_ORDER)


def _normalize_deliveries(deliveries: DataFrame, columns: Sequence[str]) -> DataFrame:
    return normalize_comments(deliveries).select(
        *ARRIVAL_ORDER, "id", "created_utc", *columns
    )
