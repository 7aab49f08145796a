"""Plans for author profiles and posting behavior."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.jobs import profiles as jobs
from hubbub.operators import habits, profiles
from hubbub.operators.copies import get_posting_times
from hubbub.plans.data_folder import DataFolder
from hubbub.sources.scratch import make_scratch_folder


def user_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each author's weekly posting schedule from their history and the registered communities."""
    return jobs.report_user_schedule(
        spark, *_profile_paths(spark, data_dir), make_scratch_folder(spark, "schedule")
    )


def user_schedule_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build posting schedules compatible with legacy reports, which count duplicates."""
    output = make_scratch_folder(spark, "schedule")
    return jobs.report_user_schedule(
        spark, *_profile_paths(spark, data_dir), output, compat=True
    )


def user_schedule_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each author's weekly posting schedule per source, plus a total across sources."""
    return jobs.report_schedules_by_source(
        spark, *_profile_paths(spark, data_dir), make_scratch_folder(spark, "schedule")
    )


def user_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment count, share and rank of each community in each author's history."""
    history_path = DataFolder(spark, data_dir).path("user_comments")
    return jobs.report_user_breakdown(
        spark, history_path, make_scratch_folder(spark, "breakdown")
    )


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the history listings into a copy of the history table, then profile their authors."""
    data = DataFolder(spark, data_dir)
    scratch_dir = make_scratch_folder(spark, "user-stats")
    return jobs.user_stats(
        spark,
        source=data.path("history_listings"),
        history=data.writable_copy("user_comments", scratch_dir).path,
        comments=data.path("community_comments"),
        registry=data.path("community_registry"),
        quarantine=f"{scratch_dir}/quarantine",
        output=f"{scratch_dir}/reports",
    )


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each author's history and community comments into one deduplicated table."""
    return jobs.build_author_activity(
        spark, *_profile_paths(spark, data_dir), make_scratch_folder(spark, "activity")
    )


def author_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and earliest comment times and the comment count in each author's history."""
    return profiles.activity_span(DataFolder(spark, data_dir).history)


def author_posting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's comments per active day and their peak hour."""
    return habits.posting_rate(_load_posting_times(spark, data_dir))


def author_longest_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's longest and median gap between consecutive comments."""
    return habits.longest_gap(_load_posting_times(spark, data_dir))


def author_usage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's monthly comment count and running total, including inactive months."""
    return habits.usage_timeline(_load_posting_times(spark, data_dir))


def author_sessions(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Sessionize each author's comments by inactivity gap."""
    return habits.sessions(_load_posting_times(spark, data_dir), gap_minutes)


def author_flair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's flair history per community, with validity intervals."""
    return habits.flair_history(DataFolder(spark, data_dir).comments)


def _profile_paths(spark: SparkSession, data_dir: str) -> list[str]:
    data = DataFolder(spark, data_dir)
    return [
        data.path(name)
        for name in ("user_comments", "community_comments", "community_registry")
    ]


def _load_posting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return get_posting_times(data.comments, data.history)
