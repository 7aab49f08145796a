"""Reports on threads, reply trees and the author reply graph."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.times import TimeRange
from hubbub.jobs.backfill import read_thread_comments
from hubbub.operators import estimates, replies, trees
from hubbub.operators.submissions import filter_comments_by_submissions
from hubbub.plans.data_folder import YEAR_END, YEAR_START, DataFolder
from hubbub.sources.scratch import make_scratch_folder


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten thread documents to one row per comment, with its depth and pre-order position."""
    quarantine_path = f"{make_scratch_folder(spark, 'threads')}/unreadable"
    nodes = read_thread_comments(
        DataFolder(spark, data_dir).table("thread_docs"), quarantine_path, ["id"]
    )
    return nodes.select(
        "fetch_id", "position", "depth", "comment.id", "parent_position", "replies"
    )


def comments_of_submissions(
    spark: SparkSession, data_dir: str, *, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Return stored comments on submissions created in a time range, regardless of comment timestamp."""
    data = DataFolder(spark, data_dir)
    submissions_in_range = data.submissions.filter(
        TimeRange.parse(start, end).contains("created_utc")
    )
    return filter_comments_by_submissions(data.comments, submissions_in_range).select(
        "id", "subreddit", "link_id", "author", "created_utc"
    )


def thread_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each submission's thread: comment and author counts, and time to first and last comment."""
    data = DataFolder(spark, data_dir)
    return replies.thread_summary(data.submissions, data.comments)


def comment_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's root (its topmost stored ancestor) and its depth below that root."""
    return trees.comment_depths(DataFolder(spark, data_dir).comments)


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each comment's reply subtree, counting descendants at all depths."""
    return trees.subtree_sizes(DataFolder(spark, data_dir).comments)


def approx_reply_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delay between comments and their replies in each community."""
    return estimates.estimate_reply_delay(DataFolder(spark, data_dir).comments)


def reply_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed edge list of the author reply graph."""
    return replies.reply_edges(DataFolder(spark, data_dir).comments)


def author_influence(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Score author influence using weighted PageRank on the reply graph."""
    return replies.author_influence(DataFolder(spark, data_dir).comments, iterations)


def mutual_reply_groups(
    spark: SparkSession, data_dir: str, *, min_replies: int = 2
) -> DataFrame:
    """Find connected components of authors linked by at least ``min_replies`` replies in each direction."""
    return replies.mutual_reply_groups(
        DataFolder(spark, data_dir).comments, min_replies
    )
