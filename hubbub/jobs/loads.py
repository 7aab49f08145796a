"""Idempotent load jobs for landed submissions and author histories."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lower

from hubbub.functions.times import TimeRange
from hubbub.operators.cleaning import (
    normalize_history,
    normalize_submissions,
    split_rejects,
    with_raw_validation_errors,
)
from hubbub.operators.loading import (
    HISTORY_LENGTH,
    with_load_status,
    summarize_load,
    filter_new_rows,
    get_recent_history,
    filter_by_status,
)
from hubbub.operators.selection import filter_authors
from hubbub.operators.submissions import filter_submissions_in_range
from hubbub.session import run_concurrently
from hubbub.sources import schemas
from hubbub.sources.landed import (
    open_landed,
    read_landed,
    filter_readable,
    set_aside_unreadable,
)
from hubbub.sources.quarantine import set_aside
from hubbub.sources.scratch import materialize
from hubbub.sources.tables import append_history, append_submissions, read_or_empty
from hubbub.sources.versions import write_report

log = logging.getLogger(__name__)


def load_submissions(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    start: str,
    end: str,
    communities: Sequence[str] | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Clean, validate and append the submissions created in a time range.

    Returns the inserted, skipped (duplicate) and failed counts. Failed rows and malformed lines are
    quarantined. Malformed lines count as failed regardless of the time range.
    """
    time_range = TimeRange.parse(start, end)
    raw_df = open_landed(spark.read, source, schemas.SUBMISSION_RESULTS, source_format)
    malformed_count = set_aside_unreadable(raw_df, quarantine)
    cleaned_df = normalize_submissions(
        filter_submissions_in_range(filter_readable(raw_df), time_range, communities)
    )
    existing_df = read_or_empty(spark, target, schemas.SUBMISSIONS)
    classified_df = materialize(
        with_load_status(
            cleaned_df, existing_df, ["result_id"], schemas.SUBMISSION_LIMITS
        )
    )
    summary_df = summarize_load(classified_df).withColumn(
        "failed", col("failed") + malformed_count
    )
    counts, *_ = run_concurrently(
        spark,
        summary_df.first,
        lambda: set_aside(
            filter_by_status(classified_df, "failed"), quarantine, ["result_id"]
        ),
        lambda: append_submissions(filter_by_status(classified_df, "inserted"), target),
    )
    log.info("loaded submissions into %s: %s", target, counts.asDict())
    return summary_df


def load_author_history(
    spark: SparkSession,
    source: str,
    target: str,
    quarantine: str,
    authors: Sequence[str] | None = None,
    length: int = HISTORY_LENGTH,
    source_format: str = "parquet",
) -> DataFrame:
    """Atomically append each listed author's latest comments to the history table.

    Returns each lowercased ``author`` with the number of comments ``listed``, including those already stored.
    """
    raw_df = read_landed(
        spark, source, schemas.HISTORY_LISTINGS, source_format, quarantine
    )
    valid_df, rejected_df = split_rejects(
        filter_authors(normalize_history(raw_df), authors), schemas.HISTORY_LIMITS
    )
    recent_df, _ = run_concurrently(
        spark,
        lambda: get_recent_history(valid_df, length),
        lambda: set_aside(rejected_df, quarantine, ["listing_id"]),
    )
    append_history(
        filter_new_rows(recent_df, read_or_empty(spark, target, schemas.HISTORY)),
        target,
    )
    return recent_df.groupBy(lower("author").alias("author")).agg(
        count("*").alias("listed")
    )


def screen_comments(
    spark: SparkSession,
    source: str,
    accepted: str,
    quarantine: str,
    source_format: str = "parquet",
) -> DataFrame:
    """Validate raw feed records against the comment table's constraints, and accept or quarantine them unchanged.

    Returns the quarantined rows with their ``reason`` and offending ``column_name``.
    """
    checked_df = with_raw_validation_errors(
        read_landed(spark, source, schemas.COMMENT_FEED, source_format, quarantine)
    )
    is_valid = col("reason").isNull()
    write_report(checked_df.filter(is_valid).drop("reason", "column_name"), accepted)
    set_aside(checked_df.filter(~is_valid), quarantine, ["delivery_id"])
    return spark.read.schema(checked_df.schema).parquet(quarantine)
