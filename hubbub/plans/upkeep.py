"""Plans for auditing stored tables and refreshing derived tables."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.jobs import maintenance, merges
from hubbub.operators import quality
from hubbub.plans.data_folder import DataFolder
from hubbub.sources.scratch import make_scratch_folder


def register_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add newly collected communities to a copy of the registry and return the result."""
    data = DataFolder(spark, data_dir)
    registry = data.writable_copy(
        "community_registry", make_scratch_folder(spark, "registry")
    )
    return maintenance.register_communities(
        spark, data.path("community_comments"), registry.path
    )


def compact_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the comment table, keeping one entire row per id."""
    comments_path = DataFolder(spark, data_dir).path("community_comments")
    return maintenance.compact_comments(
        spark, comments_path, make_scratch_folder(spark, "compacted")
    )


def upsert_submission_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched results and return the current counts for every submission."""
    data = DataFolder(spark, data_dir)
    target_path = make_scratch_folder(spark, "votes")
    merges.build_submission_votes(spark, data.path("submissions"), target_path)
    return merges.upsert_submission_votes(
        spark, data.path("submission_results"), target_path
    )


def merge_comment_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's edits and deletions into a table of current comment texts and return the merge actions."""
    data = DataFolder(spark, data_dir)
    target_path = make_scratch_folder(spark, "texts")
    merges.build_comment_texts(spark, data.path("community_comments"), target_path)
    return merges.merge_comment_edits(spark, data.path("comment_feed"), target_path)


def refresh_daily_counts(
    spark: SparkSession, data_dir: str, *, pattern: str = "% zorvath %"
) -> DataFrame:
    """Refresh daily comment and mention counts with new and late-arriving comments from the feed."""
    data = DataFolder(spark, data_dir)
    target_path = make_scratch_folder(spark, "daily-counts")
    comments_path = data.path("community_comments")
    merges.build_daily_counts(spark, comments_path, target_path, pattern)
    return merges.refresh_daily_counts(
        spark, data.path("comment_feed"), comments_path, target_path, pattern
    )


def collection_gaps(
    spark: SparkSession, data_dir: str, *, min_hours: int = 6
) -> DataFrame:
    """Find intervals in which a community has no stored comments, which suggest collector outages."""
    return quality.collection_gaps(DataFolder(spark, data_dir).comments, min_hours)


def thread_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and site-reported comment counts per thread to identify backfill candidates."""
    data = DataFolder(spark, data_dir)
    return quality.thread_coverage(data.submissions, data.comments)


def comment_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicting records, missing parents and invalid timestamps per community."""
    return quality.integrity_audit(DataFolder(spark, data_dir).comments)


def missing_parent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent comments that were never collected, so that they can be fetched by id."""
    return quality.find_missing_parents(DataFolder(spark, data_dir).comments)


def collector_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collector recall per community, using author histories as ground truth."""
    data = DataFolder(spark, data_dir)
    return quality.collector_recall(
        data.comments, data.history, data.table("community_registry")
    )
