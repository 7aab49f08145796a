"""Table maintenance jobs: registry updates, table consolidation and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, length, lit
from pyspark.sql.types import StructField, StructType

from hubbub.functions.columns import coalesce_zero
from hubbub.functions.times import month_label
from hubbub.operators.copies import best_copies
from hubbub.operators.selection import build_name_table
from hubbub.operators.trends import community_series, union_series
from hubbub.sources import files, schemas
from hubbub.sources.scratch import cached, materialize
from hubbub.sources.tables import (
    read_or_empty,
    read_table,
    scan_comments,
    scan_community_tables,
    write_clustered,
)
from hubbub.sources.versions import stage_version

_COMPACTED = StructType([*schemas.COMMENTS, StructField("copies", schemas.LONG)])


def register_communities(
    spark: SparkSession, comments: str, registry: str
) -> DataFrame:
    """Add the communities in the comment table to the registry.

    Returns the registry's distinct lowercased names, with an ``added`` flag for those added by this run.
    """
    before_df = materialize(_read_registered_subreddits(spark, registry)).withColumn(
        "added", lit(False)
    )
    add_to_registry(scan_comments(spark, comments), registry)
    return (
        _read_registered_subreddits(spark, registry)
        .join(before_df, "subreddit", "left")
        .fillna(True, subset=["added"])
    )


def add_to_registry(comments: DataFrame, registry: str) -> None:
    """Append the lowercased community names from ``comments`` that are not yet in the registry."""
    new_df = community_series(comments).join(
        _read_registered_subreddits(comments.sparkSession, registry),
        "subreddit",
        "left_anti",
    )
    with cached(new_df) as row_count:
        if row_count:
            files.create_append_writer(new_df.hint("rebalance")).parquet(registry)


def consolidate_community_tables(
    spark: SparkSession, store: str, target: str
) -> DataFrame:
    """Consolidate a store's ``table=<community>`` folders into a new version of a single comment table.

    Returns row, distinct id and body character counts per community and month, for reconciliation with the old store.
    """
    with stage_version(spark, target) as staging_dir:
        write_clustered(scan_community_tables(spark, store), staging_dir)
    return (
        scan_comments(spark, target)
        .groupBy("subreddit", month_label("created_utc").alias("month"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("ids"),
            coalesce_zero(F.sum(length("body"))).alias("body_chars"),
        )
    )


def compact_comments(spark: SparkSession, comments: str, target: str) -> DataFrame:
    """Deduplicate the comment table into a new version of ``target``, keeping one whole row per id.

    The version is published only after validating that its files contain every input id exactly once.
    """
    comments_df = scan_comments(spark, comments)
    with stage_version(spark, target) as staging_dir:
        write_clustered(best_copies(comments_df), staging_dir)
        _validate_ids_preserved(comments_df, scan_comments(spark, staging_dir))
    return read_table(spark, target, _COMPACTED)


def _validate_ids_preserved(before: DataFrame, after: DataFrame) -> None:
    ids_df = union_series(
        {"before": before.select("id"), "after": after.select("id")}, "side"
    )
    is_after = col("side") == "after"
    is_valid = (count_if(~is_after) > 0) & (count_if(is_after) == 1)
    mismatch_count = (
        ids_df.groupBy("id").agg(is_valid.alias("sound")).filter(~col("sound")).count()
    )
    if mismatch_count:
        raise RuntimeError(
            f"compaction would lose, add or repeat {mismatch_count} ids; nothing was published"
        )


def _read_registered_subreddits(spark: SparkSession, registry: str) -> DataFrame:
    return build_name_table(
        spark, "subreddit", read_or_empty(spark, registry, schemas.REGISTRY)
    )
