"""Plans for analysing watchlist topics and community vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.times import TimeRange
from hubbub.operators import estimates, topics, trees, vocabulary
from hubbub.operators.periods import Periods
from hubbub.plans.data_folder import ISO_YEAR_START, YEAR_END, YEAR_START, DataFolder


def watchlist_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: str = "week",
    start: str = ISO_YEAR_START,
    end: str = YEAR_END
) -> DataFrame:
    """Compute each watchlist topic's mention count and share of comments per community and period."""
    data = DataFolder(spark, data_dir)
    return topics.watchlist_trend(
        data.comments, data.watchlist, Periods.parse(start, end, grain)
    )


def cross_platform_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    grain: str = "week",
    start: str = ISO_YEAR_START,
    end: str = YEAR_END
) -> DataFrame:
    """Count each watchlist topic's mentions in comments, submission titles and tweets per period."""
    data = DataFolder(spark, data_dir)
    periods = Periods.parse(start, end, grain)
    return topics.cross_platform_trend(
        data.comments, data.submissions, data.pages, data.watchlist, periods
    )


def topic_spikes(
    spark: SparkSession, data_dir: str, *, start: str = YEAR_START, end: str = YEAR_END
) -> DataFrame:
    """Find days when a watchlist topic's mentions reach three times its daily average over the previous four weeks."""
    data = DataFolder(spark, data_dir)
    return topics.topic_spikes(
        data.comments, data.watchlist, TimeRange.parse(start, end)
    )


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of watchlist topics mentioned in the same comment."""
    data = DataFolder(spark, data_dir)
    return topics.topic_cooccurrence(data.comments, data.watchlist)


def topic_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each watchlist topic's first mention per community and its lag from the first mention overall."""
    data = DataFolder(spark, data_dir)
    return topics.topic_spread(data.comments, data.watchlist)


def topic_top_authors(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Return the top authors by mention count for each watchlist topic."""
    data = DataFolder(spark, data_dir)
    return topics.topic_top_authors(data.comments, data.history, data.watchlist, top)


def topic_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reply cascades in which every comment mentions the same watchlist topic."""
    data = DataFolder(spark, data_dir)
    return trees.topic_cascades(data.comments, data.watchlist)


def approx_topic_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the union and intersection sizes of the author sets for each pair of watchlist topics."""
    data = DataFolder(spark, data_dir)
    return estimates.estimate_topic_audience_overlap(data.comments, data.watchlist)


def rising_words(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = ISO_YEAR_START,
    end: str = YEAR_END,
    top: int = 20
) -> DataFrame:
    """Return each week's top words by week-over-week growth, as candidates for the watchlist."""
    return vocabulary.rising_words(
        DataFolder(spark, data_dir).comments, TimeRange.parse(start, end), top
    )


def community_keywords(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the most distinctive words for each community."""
    return vocabulary.community_keywords(DataFolder(spark, data_dir).comments, top)


def approx_frequent_phrases(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = YEAR_START,
    end: str = YEAR_END,
    support: float = 0.001
) -> DataFrame:
    """Estimate each month's most frequent bigrams without counting every bigram."""
    return estimates.estimate_frequent_phrases(
        DataFolder(spark, data_dir).comments, TimeRange.parse(start, end), support
    )


def coordinated_posting(
    spark: SparkSession, data_dir: str, *, min_authors: int = 3
) -> DataFrame:
    """Detect possible campaigns in which several accounts post the same message on the same day."""
    return vocabulary.coordinated_posting(
        DataFolder(spark, data_dir).comments, min_authors
    )
