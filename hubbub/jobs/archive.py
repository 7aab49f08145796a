"""Backfill missing comments from a third-party archive of the forum."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    sha2,
    unhex,
    when,
)

from hubbub.functions.text import DELETED_AUTHOR
from hubbub.functions.times import TimeRange
from hubbub.jobs.maintenance import add_to_registry
from hubbub.operators.cleaning import with_validation_errors
from hubbub.operators.loading import deduplicate_by_id, find_existing_rows
from hubbub.operators.selection import filter_communities
from hubbub.sources import schemas
from hubbub.sources.landed import read_landed
from hubbub.sources.quarantine import set_aside
from hubbub.sources.scratch import Workspace
from hubbub.sources.tables import append_comments, read_or_empty
from hubbub.sources.versions import write_report


def backfill_from_archive(
    spark: SparkSession,
    archive: str,
    target: str,
    quarantine: str,
    report: str,
    start: str | None = None,
    end: str | None = None,
    communities: Sequence[str] | None = None,
    registry: str | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Append archived comments that the collectors missed. Existing rows are never modified.

    Returns every archived id in the selected range and communities with its ``outcome`` (see
    :func:`reconcile`), and writes the outcome counts per community to ``report``.
    """
    archive_df = read_landed(
        spark, archive, schemas.ARCHIVE_COMMENTS, source_format, quarantine
    )
    if start is not None or end is not None:
        archive_df = archive_df.filter(
            TimeRange.parse(start, end).contains("created_utc")
        )
    result_df = reconcile(
        filter_communities(archive_df, communities),
        read_or_empty(spark, target, schemas.COMMENTS),
    )
    inserted_df = result_df.filter("outcome = 'inserted'")
    set_aside(
        result_df.filter("outcome = 'failed'").drop("outcome"),
        quarantine,
        ["record_id"],
    )
    # Update the registry first: once these comments are appended, a rerun no longer treats them as new.
    if registry:
        add_to_registry(inserted_df, registry)
    append_comments(inserted_df, target)
    write_report(
        result_df.groupBy("subreddit", "outcome").agg(count("*").alias("comments")),
        report,
    )
    return result_df


def reconcile(archive_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the first archive record per id, preferring valid ones, with its validation errors and ``outcome``.

    The outcome is ``same`` if an existing row matches on id and body, ``differs`` if only the id matches, and
    otherwise ``failed`` or ``inserted``. Existing bodies are compared by hash to avoid shuffling them.
    """
    normalized_cols = {
        "subreddit": lower("subreddit"),
        "author": coalesce("author", lit(DELETED_AUTHOR)),
    }
    subreddit_is_null = isnull("subreddit")
    validated_df = with_validation_errors(
        archive_df.withColumns(normalized_cols), schemas.COMMENT_LIMITS
    ).withColumns(
        {
            "reason": coalesce("reason", when(subreddit_is_null, "null_subreddit")),
            "column_name": coalesce(
                "column_name", when(subreddit_is_null, "subreddit")
            ),
        }
    )
    with Workspace(archive_df.sparkSession) as workspace:
        flagged_df = validated_df.withColumn("faulty", isnotnull("reason"))
        deduped_df = workspace.save(
            deduplicate_by_id(flagged_df, ["faulty", "record_id"]).drop("faulty")
        )
        hashes_df = (
            find_existing_rows(deduped_df, existing_df.select("id", "body"))
            .select("id", _digest().alias("stored"))
            .distinct()
        )
        comparison_df = hashes_df.join(
            deduped_df.select("id", _digest().alias("archived")), "id"
        )
        matched_df = comparison_df.groupBy("id").agg(
            expr("max(stored <=> archived) AS same")
        )
        outcome = (
            when(col("same"), "same")
            .when(~col("same"), "differs")
            .when(isnotnull("reason"), "failed")
            .otherwise("inserted")
        )
        return workspace.keep(
            deduped_df.join(matched_df, "id", "left")
            .withColumn("outcome", outcome)
            .drop("same")
        )


def _digest() -> Column:
    return unhex(sha2("body", 256))
