"""Author profile reports over the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, pmod, xxhash64

from hubbub.functions.text import author_key
from hubbub.jobs.loads import load_author_history
from hubbub.operators.profiles import (
    author_activity,
    profile_summary,
    schedules_by_source,
    user_breakdown,
    user_schedule,
)
from hubbub.operators.selection import Names, build_name_table
from hubbub.session import run_concurrently
from hubbub.sources import schemas
from hubbub.sources.tables import read_table, scan_comments
from hubbub.sources.versions import get_latest_version_path, stage_version, write_report

_ACTIVITY_BUCKETS = 16
_ACTIVITY_SCHEMA = "author string, id string, subreddit string, created_utc timestamp_ntz, source string, bucket long"


def report_user_schedule(
    spark: SparkSession,
    history: str,
    comments: str,
    registry: str,
    output: str,
    authors: Names = None,
    compat: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Write authors' weekly posting schedules, 7 days by 24 hours. ``compat`` uses the legacy counting logic."""
    schedule = user_schedule(
        *_read_profile_tables(spark, history, comments, registry), authors, compat, zone
    )
    return write_report(schedule, output)


def report_schedules_by_source(
    spark: SparkSession,
    history: str,
    comments: str,
    registry: str,
    output: str,
    authors: Names = None,
    communities: Names = None,
    zone: str = "UTC",
) -> DataFrame:
    """Write authors' schedules for their history, for each community (default: all registered), and in total."""
    history_df, comments_df, registry_df = _read_profile_tables(
        spark, history, comments, registry
    )
    sources = (
        registry_df
        if communities is None
        else build_name_table(spark, "subreddit", communities)
    )
    return write_report(
        schedules_by_source(history_df, comments_df, sources, authors, zone), output
    )


def report_user_breakdown(
    spark: SparkSession, history: str, output: str, authors: Names = None
) -> DataFrame:
    """Write the count, share and rank of each community in authors' histories."""
    return write_report(
        user_breakdown(read_table(spark, history, schemas.HISTORY), authors), output
    )


def user_stats(
    spark: SparkSession,
    source: str,
    history: str,
    comments: str,
    registry: str,
    quarantine: str,
    output: str,
    authors: Sequence[str] | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Load authors' recent histories, then write their ``schedule`` and ``breakdown`` reports.

    ``authors`` defaults to all authors in the listings. Returns one summary row per author.
    """
    listings = load_author_history(
        spark, source, history, quarantine, authors, source_format=source_format
    )
    selected_authors = listings.select(author_key()) if authors is None else authors
    schedule, breakdown = run_concurrently(
        spark,
        lambda: report_user_schedule(
            spark, history, comments, registry, f"{output}/schedule", selected_authors
        ),
        lambda: report_user_breakdown(
            spark, history, f"{output}/breakdown", selected_authors
        ),
    )
    return profile_summary(schedule, breakdown)


def build_author_activity(
    spark: SparkSession, history: str, comments: str, registry: str, output: str
) -> DataFrame:
    """Write a table of all authors' comments, optimized for single-author lookups.

    Rows are partitioned by author hash and sorted, so :func:`read_author_activity` scans one
    partition and skips nearly all of its row groups. A high-volume author spans several files.
    """
    activity = author_activity(
        *_read_profile_tables(spark, history, comments, registry)
    )
    sort_keys = ("bucket", "author", "id")
    partitioned = activity.withColumn(
        "bucket", _author_bucket(col("author"))
    ).repartitionByRange(*sort_keys)
    with stage_version(spark, output) as staging_path:
        partitioned.sortWithinPartitions(*sort_keys).write.partitionBy(
            "bucket"
        ).parquet(staging_path)
    return read_author_activity(spark, output)


def read_author_activity(
    spark: SparkSession, path: str, author: str | None = None
) -> DataFrame:
    """Read the activity table, optionally filtered to one author."""
    activity = spark.read.schema(_ACTIVITY_SCHEMA).parquet(
        get_latest_version_path(spark, path)
    )
    if author is not None:
        author_name = lower(lit(author))
        activity = activity.filter(
            (col("bucket") == _author_bucket(author_name))
            & (col("author") == author_name)
        )
    return activity.drop("bucket")


def _author_bucket(author: Column) -> Column:
    return pmod(xxhash64(author), lit(_ACTIVITY_BUCKETS))


def _read_profile_tables(
    spark: SparkSession, history: str, comments: str, registry: str
) -> tuple[DataFrame, ...]:
    return (
        read_table(spark, history, schemas.HISTORY),
        scan_comments(spark, comments),
        read_table(spark, registry, schemas.REGISTRY),
    )
