"""Community reports on activity, audiences and shared links."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.times import TimeRange
from hubbub.operators import communities, estimates, profiles, references, submissions
from hubbub.operators.trends import community_series
from hubbub.plans.data_folder import YEAR_END, YEAR_START, DataFolder
from hubbub.sources.scratch import make_scratch_folder
from hubbub.sources.versions import write_report


def community_schedule_local_time(
    spark: SparkSession, data_dir: str, *, zone: str = "America/New_York"
) -> DataFrame:
    """Aggregate each community's activity by day of week and hour in the given time zone."""
    return profiles.community_schedule(DataFolder(spark, data_dir).comments, zone)


def community_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments, authors, threads, edits and deletions per community and month, with subtotals and a grand total."""
    return communities.activity_rollup(DataFolder(spark, data_dir).comments)


def community_quiet_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each community's regular authors by their least active six-hour window, a proxy for time zone."""
    return communities.quiet_hours(DataFolder(spark, data_dir).comments)


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each community's monthly cohorts of new authors."""
    return communities.author_retention(DataFolder(spark, data_dir).comments)


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the authors shared by each pair of communities."""
    data = DataFolder(spark, data_dir)
    return communities.community_overlap(data.comments, data.history)


def community_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors whose primary community changes from one month to the next."""
    return communities.community_migration(DataFolder(spark, data_dir).comments)


def approx_rolling_authors(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = YEAR_START,
    end: str = YEAR_END,
    window_days: int = 28
) -> DataFrame:
    """Estimate distinct authors per community over a rolling window, using saved daily sketches."""
    comments = DataFolder(spark, data_dir).comments
    sketches = write_report(
        estimates.build_daily_author_sketches(comments),
        make_scratch_folder(spark, "sketches"),
    )
    return estimates.estimate_rolling_authors(
        sketches, community_series(comments), TimeRange.parse(start, end), window_days
    )


def top_submissions(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Return the highest-scoring submissions per community and month."""
    return submissions.top_submissions(DataFolder(spark, data_dir).submissions, top)


def domain_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the external domains each community links to by submission count, with their mean scores."""
    return submissions.domain_leaderboard(DataFolder(spark, data_dir).submissions)


def crossposted_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links submitted to multiple communities and the community where each appeared first."""
    return submissions.crossposted_links(DataFolder(spark, data_dir).submissions)


def community_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references between communities and flag whether each target is registered for collection."""
    data = DataFolder(spark, data_dir)
    return references.community_references(
        data.comments, data.submissions, data.table("community_registry")
    )
