"""Exports, loads and reports for microblog timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hubbub.functions.times import parse_time, time_literal
from hubbub.jobs.exports import export_timeline
from hubbub.jobs.tweets import upsert_tweet_pages
from hubbub.operators import submissions, timelines
from hubbub.plans.data_folder import DataFolder
from hubbub.sources.scratch import make_scratch_folder


def export_timeline_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all timeline pages, export them to CSV and return the rows read back from the files."""
    pages_path = DataFolder(spark, data_dir).path("timeline_pages")
    return export_timeline(
        spark, pages_path, f"{make_scratch_folder(spark, 'timeline')}/csv"
    )


def load_timelines(
    spark: SparkSession, data_dir: str, *, second_load_from: str = "20180202000000"
) -> DataFrame:
    """Upsert pages into a new tweet table in two batches, split by fetch time at ``second_load_from``."""
    pages = DataFolder(spark, data_dir).pages
    target_path = make_scratch_folder(spark, "tweets")
    is_first_batch = col("fetched_at") < time_literal(parse_time(second_load_from))
    upsert_tweet_pages(pages.filter(is_first_batch), target_path)
    return upsert_tweet_pages(pages.filter(~is_first_batch), target_path)


def hashtag_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hashtag usage by week."""
    return timelines.hashtag_trend(DataFolder(spark, data_dir).pages)


def account_schedule(
    spark: SparkSession, data_dir: str, *, zone: str = "UTC"
) -> DataFrame:
    """Return each account's weekly posting schedule as a 7-day by 24-hour grid."""
    return timelines.account_schedule(DataFolder(spark, data_dir).pages, zone)


def account_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's original posts versus retweets, engagement received and the accounts it retweets."""
    return timelines.account_engagement(DataFolder(spark, data_dir).pages)


def cross_platform_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links shared on both the forum and the microblog, and the platform where each appeared first."""
    data = DataFolder(spark, data_dir)
    return submissions.cross_platform_links(data.submissions, data.pages)
