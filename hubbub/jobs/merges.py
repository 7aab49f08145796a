"""Current-state tables, maintained by incrementally merging newly fetched records.

Each merge rewrites only the changed partitions and commits them as one new version. Merges are
atomic and idempotent: a failure keeps the previous version, and rerunning the same input is a no-op.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    lower,
    max_by,
    when,
)
from pyspark.sql.types import DateType

from hubbub.functions.patterns import match_term
from hubbub.functions.text import DELETED_BODIES, strip_nul
from hubbub.functions.times import VALID_TIME_RANGE, TimeRange, day_of, period_key
from hubbub.operators.cleaning import normalize_comments
from hubbub.operators.loading import filter_new_rows
from hubbub.operators.skew import lookup
from hubbub.operators.trends import union_series
from hubbub.sources import schemas
from hubbub.sources.landed import read_landed
from hubbub.sources.ranged import RangePartitionedTable
from hubbub.sources.schemas import FLAG, INT, LONG, TEXT, struct
from hubbub.sources.scratch import Workspace, materialize_with_metric
from hubbub.sources.tables import read_table, scan_comments
from hubbub.sources.versions import PartitionedTable, list_versions

VOTE_COUNTS = ("score", "ups", "downs", "num_comments")

_VOTES_SCHEMA = struct(id=TEXT, **dict.fromkeys(VOTE_COUNTS, INT))
_TEXTS_SCHEMA = struct(id=TEXT, body=TEXT)
_DAILY_COUNTS_SCHEMA = struct(
    subreddit=TEXT,
    day=DateType(),
    comments=LONG,
    mentions=LONG,
    refreshed=FLAG,
    month=TEXT,
)
_COUNTED_COMMENTS_SCHEMA = struct(
    subreddit=TEXT, day=DateType(), id=TEXT, mentions=FLAG, month=TEXT
)


def votes_table(spark: SparkSession, path: str) -> RangePartitionedTable:
    """Return the table of current vote and comment counts per submission."""
    return RangePartitionedTable(spark, path, _VOTES_SCHEMA)


def build_submission_votes(spark: SparkSession, submissions: str, target: str) -> None:
    """Initialize the votes table, keeping the stored record with the most comments for each submission."""
    max_counts = F.max(F.struct("num_comments", "score", "ups", "downs"))
    votes = (
        read_table(spark, submissions, schemas.SUBMISSIONS)
        .groupBy("id")
        .agg(max_counts.alias("counts"))
    )
    votes_table(spark, target).replace(votes.select("id", "counts.*"))


def upsert_submission_votes(
    spark: SparkSession,
    source: str,
    target: str,
    source_format: str = "parquet",
    quarantine: str | None = None,
) -> DataFrame:
    """Upsert each submission's latest counts into the votes table. Nulls do not overwrite existing counts.

    Returns the merged table with the ``action`` taken: inserted, updated or kept.
    """
    table = votes_table(spark, target)
    counts = F.struct(*VOTE_COUNTS)
    latest_votes = (
        read_landed(
            spark, source, schemas.SUBMISSION_RESULTS, source_format, quarantine
        )
        .dropna(subset=["id"])
        .groupBy("id")
        .agg(max_by(counts, "result_id").alias("new"))
    )
    merged = F.struct(
        *(coalesce(f"new.{name}", name).alias(name) for name in VOTE_COUNTS)
    )
    action = (
        when(~col("present"), "inserted")
        .when(merged == counts, "kept")
        .otherwise("updated")
    )
    changes = _join_current_rows(latest_votes, table).withColumns(
        {"action": action, "new": merged}
    )
    actions = _apply_changes(
        changes.select("id", "range", "present", "action", "new.*"), table
    ).select("id", "action")
    return (
        table.read()
        .drop("bucket")
        .join(actions, "id", "left")
        .fillna("kept", subset=["action"])
    )


def texts_table(spark: SparkSession, path: str) -> RangePartitionedTable:
    """Return the table of current text per comment."""
    return RangePartitionedTable(spark, path, _TEXTS_SCHEMA)


def build_comment_texts(spark: SparkSession, comments: str, target: str) -> None:
    """Initialize the text table from stored comments, deduplicating by id and preferring edited records."""
    body = coalesce(F.max(when(col("edited"), col("body"))), F.max("body"))
    texts = scan_comments(spark, comments).groupBy("id").agg(body.alias("body"))
    texts_table(spark, target).replace(texts)


def merge_comment_edits(
    spark: SparkSession,
    source: str,
    target: str,
    source_format: str = "parquet",
    quarantine: str | None = None,
) -> DataFrame:
    """Upsert each comment's latest text from the feed and remove deleted comments.

    Returns each incoming id with the ``action`` taken and its ``body`` in the merged table.
    """
    table = texts_table(spark, target)
    latest_texts = (
        read_landed(spark, source, schemas.COMMENT_FEED, source_format, quarantine)
        .dropna(subset=["id", "body"])
        .groupBy("id")
        .agg(
            strip_nul(max_by("body", F.struct("arrived_at", "delivery_id"))).alias(
                "new"
            )
        )
    )
    action = (
        when(col("new").isin(*DELETED_BODIES), "deleted")
        .when(~col("present"), "inserted")
        .when(col("new") == col("body"), "kept")
        .otherwise("updated")
    )
    changes = _join_current_rows(latest_texts, table).withColumns(
        {"action": action, "body": col("new")}
    )
    actions = _apply_changes(changes.drop("new"), table).select("id", "action")
    return actions.join(
        table.read(actions.agg(collect_set(table.range_number())).first()[0]),
        "id",
        "left",
    )


def daily_counts_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of comment and mention counts per community and day."""
    return PartitionedTable(spark, path, _DAILY_COUNTS_SCHEMA, "month")


def build_daily_counts(
    spark: SparkSession, comments: str, target: str, pattern: str
) -> None:
    """Count the stored comments, and those that match the pattern, per community and day."""
    stored = scan_comments(spark, comments, span=VALID_TIME_RANGE)
    counted_table = _counted_comments_table(spark, target)
    if list_versions(spark, counted_table.path):
        counted_table.rebuild(counted_table.read([]))
    daily_counts_table(spark, target).rebuild(
        _aggregate_daily_counts({"stored": _add_day_and_mention_flag(stored, pattern)})
    )


def refresh_daily_counts(
    spark: SparkSession,
    source: str,
    comments: str,
    target: str,
    pattern: str,
    source_format: str = "parquet",
    quarantine: str | None = None,
) -> DataFrame:
    """Recompute counts for days with feed comments that are not yet stored, with no cutoff for late data.

    Comments from earlier refreshes remain counted, so each run only needs the new feed records.
    Returns the full table, with recomputed days marked as ``refreshed``.
    """
    table = daily_counts_table(spark, target)
    join_keys = ["subreddit", "day"]
    feed = normalize_comments(
        read_landed(spark, source, schemas.COMMENT_FEED, source_format, quarantine)
    )
    valid_comments = feed.filter(
        col("id").isNotNull() & VALID_TIME_RANGE.contains("created_utc")
    )
    new_comments = _add_day_and_mention_flag(
        filter_new_rows(valid_comments, scan_comments(spark, comments)), pattern
    )
    with Workspace(spark) as workspace:
        staged, days = workspace.save_measured(
            new_comments, collect_set(col("day").cast("string"))
        )
        if days := sorted(map(date.fromisoformat, days)):
            sources = {
                "stored": _add_day_and_mention_flag(
                    scan_comments(
                        spark, comments, span=TimeRange.of_days(days[0], days[-1])
                    ),
                    pattern,
                ),
                "feed": _record_counted_comments(
                    staged,
                    _counted_comments_table(spark, target),
                    {f"{day:%Y%m}" for day in days},
                    workspace,
                ),
            }
            affected_keys = staged.select(*join_keys).distinct()
            recomputed = _aggregate_daily_counts(
                {
                    name: lookup(df, affected_keys, join_keys, "left_semi")
                    for name, df in sources.items()
                }
            )
            changed, months = workspace.save_measured(
                recomputed.subtract(table.read()), collect_set("month")
            )
            if months:
                table.replace(
                    table.read(months)
                    .join(changed, join_keys, "left_anti")
                    .unionByName(changed),
                    months,
                )
    return table.read().drop("month")


def _add_day_and_mention_flag(comments: DataFrame, pattern: str) -> DataFrame:
    return comments.select(
        lower("subreddit").alias("subreddit"),
        day_of("created_utc").alias("day"),
        "id",
        match_term(lower("body"), pattern).alias("mentions"),
        period_key("created_utc", "month").alias("month"),
    )


def _aggregate_daily_counts(sources: dict[str, DataFrame]) -> DataFrame:
    comments = (
        union_series(sources, "source")
        .groupBy("subreddit", "day", "id")
        .agg(
            F.max("mentions").alias("mentions"),
            F.max(col("source") == "feed").alias("refreshed"),
        )
    )
    daily_counts = comments.groupBy("subreddit", "day").agg(
        count("*").alias("comments"),
        count_if("mentions").alias("mentions"),
        F.max("refreshed").alias("refreshed"),
    )
    return daily_counts.withColumn("month", period_key("day", "month"))


def _counted_comments_table(spark: SparkSession, target: str) -> PartitionedTable:
    """Return the state table of feed comments already counted, which later refreshes would otherwise drop."""
    return PartitionedTable(
        spark, f"{target}/counted", _COUNTED_COMMENTS_SCHEMA, "month"
    )


def _record_counted_comments(
    incoming: DataFrame, table: PartitionedTable, months: set[str], workspace: Workspace
) -> DataFrame:
    """Add new comments to the state table and return all of its rows for the given months."""
    new_rows, changed_months = workspace.save_measured(
        incoming.subtract(table.read(months)), collect_set("month")
    )
    if changed_months:
        table.replace(table.read(changed_months).union(new_rows), changed_months)
    return table.read(months)


def _join_current_rows(incoming: DataFrame, table: RangePartitionedTable) -> DataFrame:
    """Left join incoming rows to the table on id, adding their ``range`` partition and a ``present`` match flag."""
    with_range = incoming.withColumn("range", table.range_number())
    incoming, ranges = materialize_with_metric(with_range, collect_set("range"))
    current = table.read(ranges).withColumn("present", lit(True))
    return incoming.join(current, "id", "left").fillna(False, subset=["present"])


def _apply_changes(changes: DataFrame, table: RangePartitionedTable) -> DataFrame:
    """Apply each row's ``action`` to the table and return the changes as materialized before the write."""
    action = col("action")
    is_upsert = action.isin("inserted", "updated")
    is_change = is_upsert | ((action == "deleted") & col("present"))
    changes, ranges = materialize_with_metric(
        changes, collect_set(when(is_change, col("range")))
    )
    if ranges:
        unchanged = table.read(ranges).join(
            changes.filter(is_change), "id", "left_anti"
        )
        table.replace(
            unchanged.union(changes.filter(is_upsert).select(*unchanged.columns)),
            ranges,
        )
    return changes
