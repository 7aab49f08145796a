"""Machine learning plans for authors, communities and submissions."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.times import TimeRange, parse_time
from hubbub.models import circles, lookalikes
from hubbub.models.automation import compute_automation_scores, calibrate_scores
from hubbub.models.classifier import classify_comments
from hubbub.models.discussion_topics import discover_topics
from hubbub.models.forecast import forecast_volume
from hubbub.models.recommendations import recommend_communities
from hubbub.models.related_terms import suggest_terms
from hubbub.models.schedule_clusters import cluster_schedules
from hubbub.models.submission_scores import predict_scores
from hubbub.operators.copies import get_posting_times
from hubbub.plans.data_folder import YEAR_START, DataFolder
from hubbub.sources.scratch import make_scratch_folder

# Train/test split: models are trained on data before this timestamp and evaluated on the rest.
CUTOFF = "20171001000000"


def schedule_lookalikes(
    spark: SparkSession, data_dir: str, *, count: int = 5, seed: int = 0
) -> DataFrame:
    """Find each active author's nearest neighbors by weekly posting schedule."""
    data = DataFolder(spark, data_dir)
    return lookalikes.find_similar_schedules(
        get_posting_times(data.comments, data.history), count, seed=seed
    )


def schedule_clusters(
    spark: SparkSession, data_dir: str, *, clusters: int = 4, keep_in: str | None = None
) -> DataFrame:
    """Cluster active authors by the hours of the day in which they post."""
    data = DataFolder(spark, data_dir)
    return cluster_schedules(
        get_posting_times(data.comments, data.history),
        _folder(spark, keep_in),
        clusters,
    )


def author_circles(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Cluster the reply graph into groups of authors who mostly reply to each other."""
    return circles.cluster_authors(DataFolder(spark, data_dir).comments, seed)


def automated_account_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's automation score from their schedule, posting rate, reply speed and repeated text."""
    data = DataFolder(spark, data_dir)
    return compute_automation_scores(data.comments, data.history)


def automated_account_probabilities(
    spark: SparkSession, data_dir: str, *, keep_in: str | None = None
) -> DataFrame:
    """Estimate the probability that each collected or archived author is a bot, calibrated on moderator reviews."""
    data = DataFolder(spark, data_dir)
    all_comments = data.comments.unionByName(
        data.table("archive_comments"), allowMissingColumns=True
    )
    scores = compute_automation_scores(all_comments, data.history)
    return calibrate_scores(
        scores, data.table("account_reviews"), _folder(spark, keep_in)
    )


def community_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Predict the community of each comment from ``cutoff`` onward, using only its text."""
    return classify_comments(
        DataFolder(spark, data_dir).comments,
        parse_time(cutoff),
        _folder(spark, keep_in),
    )


def community_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    count: int = 5,
    keep_in: str | None = None,
) -> DataFrame:
    """Recommend the communities that each author is most likely to join."""
    comments = DataFolder(spark, data_dir).comments
    return recommend_communities(
        comments, parse_time(cutoff), _folder(spark, keep_in), count
    )


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = YEAR_START,
    end: str = "20171203235959",
    horizon_days: int = 28,
    keep_in: str | None = None,
) -> DataFrame:
    """Return forecast and actual daily comment counts per community for ``horizon_days`` after the training range."""
    comments = DataFolder(spark, data_dir).comments
    train_range = TimeRange.parse(start, end)
    return forecast_volume(
        comments,
        train_range.start.date(),
        train_range.end.date(),
        _folder(spark, keep_in),
        horizon_days,
    )


def submission_score_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF,
    keep_in: str | None = None,
) -> DataFrame:
    """Return predicted and actual scores for test submissions, using features available an hour after posting."""
    data = DataFolder(spark, data_dir)
    return predict_scores(
        data.submissions, data.comments, parse_time(cutoff), _folder(spark, keep_in)
    )


def discussion_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 12,
    seed: int = 0,
    keep_in: str | None = None,
) -> DataFrame:
    """Fit a topic model to thread text and aggregate the topics by community and week."""
    data = DataFolder(spark, data_dir)
    return discover_topics(
        data.comments, data.submissions, _folder(spark, keep_in), topics, seed=seed
    )


def related_terms(spark: SparkSession, data_dir: str, *, top: int = 10) -> DataFrame:
    """Suggest new watchlist patterns from words used in similar contexts to each watch term."""
    data = DataFolder(spark, data_dir)
    return suggest_terms(data.comments, data.watchlist, top)


def watched_term_nicknames(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Find synonyms for each watch term in the archived communities, most of which are not collected."""
    data = DataFolder(spark, data_dir)
    return suggest_terms(data.table("archive_comments"), data.watchlist, top)


def _folder(spark: SparkSession, keep_in: str | None) -> str:
    """Return the output directory for a model and its metrics: ``keep_in`` if set, otherwise a scratch directory."""
    return keep_in or make_scratch_folder(spark, "model")
