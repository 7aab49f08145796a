"""Adaptive key salting for the skewed join between the feed's replies and their parent comments.

Most comments have few replies and join to them on salt 0. A *hot key* is a parent comment with more replies
in one batch than a single task should process. It gets dedicated salts in proportion to its reply count,
and the parent is replicated to each: immediately if it has arrived, and otherwise when it does.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    make_interval,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hubbub.functions.text import parent_comment
from hubbub.operators.skew import lookup
from hubbub.sources import files, schemas
from hubbub.sources.id_index import IdIndex
from hubbub.sources.scratch import Workspace
from hubbub.sources.tables import read_or_empty
from hubbub.streaming.batch_log import BatchLog
from hubbub.streaming.feed import Feed
from hubbub.streaming.first_deliveries import first_delivery_log, filter_unseen_comments
from hubbub.streaming.intake import start_intake_stream

_COLUMNS = ("parent_id", "author")
_SALT_SCHEMA = schemas.struct(
    salt=schemas.LONG, parent_salt=schemas.LONG, first_arrived_at=schemas.TIME
)
_HOT_KEY_SCHEMA = schemas.struct(
    parent=schemas.TEXT,
    first_salt=schemas.LONG,
    salts=schemas.LONG,
    began=schemas.TIME,
    ended=schemas.TIME,
)
_SALTS_PER_BATCH = 1 << 32


def salted_comment_stream(
    spark: SparkSession, feed: Feed, wait_hours: int, replies_per_salt: int
) -> tuple[StreamingQuery, DataFrame]:
    """Start a query that logs deduplicated, salted comments. Return the query and a stream of its output.

    Each comment joins on ``salt`` as a reply and on ``parent_salt`` as a parent. Replicas of a hot parent have
    a null ``parent_id``, so they never join as replies. Their ``arrived_at`` is no earlier than the hot key's
    first reply, so the watermark does not drop them; ``first_arrived_at`` keeps the original arrival time.
    """
    if replies_per_salt < 1:
        raise ValueError(f"a salt must take at least one reply, got {replies_per_salt}")
    delivery_fields = (
        field
        for field in first_delivery_log(spark, feed, _COLUMNS).schema
        if field.name != "batch"
    )
    seen_log = BatchLog(
        feed, StructType([*delivery_fields, *_SALT_SCHEMA]), remember=True
    )
    id_index = IdIndex(spark)
    salter = _HotKeySalter(feed, seen_log, wait_hours, replies_per_salt)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(batch_df.sparkSession) as workspace:
            comments = filter_unseen_comments(
                batch_df, _COLUMNS, seen_log, id_index, batch_id
            )
            id_index.add(
                seen_log.write(salter.salted(workspace, comments, batch_id), batch_id)
            )

    return start_intake_stream(spark, feed, seen_log, process_batch)


class _HotKeySalter:
    """Salts each micro-batch. Hot keys awaiting their parent are saved alongside the checkpoint for the next batch."""

    def __init__(
        self, feed: Feed, seen_log: BatchLog, wait_hours: int, replies_per_salt: int
    ):
        self._folder = f"{feed.checkpoint}/crowds"
        self._seen = seen_log
        self._replies_per_salt = replies_per_salt
        self._given_up = (
            col("ended")
            + make_interval(hours=lit(wait_hours))
            + expr(f"INTERVAL {feed.disorder}")
        )
        self._removers: dict[int, Callable[[], None]] = {}

    def salted(
        self, workspace: Workspace, comments: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return a batch's salted comments plus replicas of available hot parents. Replays give the same result."""
        if cleanup := self._removers.pop(batch_id - 2, None):
            cleanup()
        zero = lit(0).cast("long")
        previous_state_path = f"{self._folder}/{batch_id - 1}"
        unsalted = comments.withColumns(
            {"salt": zero, "parent_salt": zero, "first_arrived_at": col("arrived_at")}
        )
        comments = workspace.save(unsalted)
        hot_keys, hot_key_count = workspace.save_measured(
            self._found_in(comments, batch_id), count("*")
        )
        if not hot_key_count and not files.exists(workspace.spark, previous_state_path):
            return comments

        min_id, max_id = hot_keys.agg(F.min("parent"), F.max("parent")).first()
        seen_comments = (
            self._seen.read(workspace.spark, range(batch_id if hot_key_count else 0))
            .filter("parent_salt = 0")
            .drop("batch")
        )
        candidate_parents = comments.unionByName(
            seen_comments.filter(col("id").between(lit(min_id), lit(max_id)))
        )
        pending_keys = hot_keys.unionByName(
            read_or_empty(workspace.spark, previous_state_path, _HOT_KEY_SCHEMA)
        )
        joined_df = workspace.save(
            pending_keys.join(candidate_parents, col("parent") == col("id"), "left")
        )

        is_expired = coalesce(
            self._given_up < comments.agg(F.max("arrived_at")).scalar(), lit(False)
        )
        unmatched_keys = joined_df.filter(isnull("id") & ~is_expired).select(
            *_HOT_KEY_SCHEMA.names
        )
        if not unmatched_keys.isEmpty():
            self._removers[batch_id] = files.write_once(
                unmatched_keys, f"{self._folder}/{batch_id}"
            )
        return _assign_salts(comments, hot_keys).unionByName(
            _replicate_parents(joined_df).select(*comments.columns)
        )

    def _found_in(self, comments: DataFrame, batch_id: int) -> DataFrame:
        reply_stats = comments.groupBy(parent_comment().alias("parent")).agg(
            ceil(count("*") / self._replies_per_salt).alias("salts"),
            F.min("arrived_at").alias("began"),
            F.max("arrived_at").alias("ended"),
        )
        hot_keys = reply_stats.filter("parent IS NOT NULL AND salts > 1")
        return hot_keys.withColumn(
            "first_salt", lit(batch_id * _SALTS_PER_BATCH + 1).cast("long")
        )


def _assign_salts(comments: DataFrame, hot_keys: DataFrame) -> DataFrame:
    joined_df = lookup(
        comments.withColumn("parent", parent_comment()), hot_keys, ["parent"], "left"
    )
    salt = col("first_salt") + pmod(xxhash64("id"), col("salts"))
    return joined_df.withColumn("salt", coalesce(salt, "salt")).select(
        *comments.columns
    )


def _replicate_parents(joined_df: DataFrame) -> DataFrame:
    exploded_salts = expr("explode(sequence(first_salt, first_salt + salts - 1))")
    replicas = joined_df.filter(isnotnull("id")).withColumn(
        "parent_salt", exploded_salts
    )
    arrival_time = greatest("arrived_at", "began")
    return replicas.withColumns(
        {"parent_id": lit(None).cast("string"), "arrived_at": arrival_time}
    )
