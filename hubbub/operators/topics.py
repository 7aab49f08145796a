"""Reports on watchlist topics: trends, spikes, spread and top authors."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    first,
    lit,
    lower,
    row_number,
    struct,
    try_divide,
    unix_date,
)

from hubbub.functions.columns import coalesce_zero, integer_divide
from hubbub.functions.times import (
    MICROS_PER_SECOND,
    VALID_TIME_RANGE,
    TimeRange,
    day_of,
    micros_between,
)
from hubbub.operators.copies import union_authored_comments
from hubbub.operators.overlap import count_shared_members
from hubbub.operators.periods import Periods, zero_fill
from hubbub.operators.skew import lookup, top_k
from hubbub.operators.timelines import read_timeline
from hubbub.operators.trends import (
    community_series,
    count_by_period,
    union_series,
    with_period,
)
from hubbub.operators.watchlist import Watchlist
from hubbub.sources.scratch import materialize
from hubbub.sources.tables import filter_time_range


def watchlist_trend(
    comments: DataFrame, watchlist: Watchlist, periods: Periods
) -> DataFrame:
    """Return ``mentions``, total ``comments`` and the topic's ``share`` per topic, community and period."""
    normalized = comments.withColumn("subreddit", lower("subreddit"))
    volume = count_by_period(normalized, ["subreddit"], periods, "comments")
    mentions = count_by_period(
        watchlist.mentions(normalized), ["topic", "subreddit"], periods, "mentions"
    )
    grid = watchlist.for_each_topic(
        zero_fill(volume, periods, community_series(comments))
    )
    filled = grid.join(mentions, ["topic", "subreddit", "period"], "left").fillna(
        0, subset=["mentions"]
    )
    share = try_divide("mentions", "comments")
    return filled.select(
        "topic", "subreddit", "period", "mentions", "comments", share.alias("share")
    )


def cross_platform_trend(
    comments: DataFrame,
    submissions: DataFrame,
    pages: DataFrame,
    watchlist: Watchlist,
    periods: Periods,
) -> DataFrame:
    """Count the ``comments``, ``submissions`` (by title) and ``tweets`` that mention each topic per period."""
    sources = {
        "comments": filter_time_range(comments, periods.coverage()).select(
            "id", "created_utc", "body"
        ),
        "submissions": submissions.select("id", "created_utc", "title"),
        "tweets": read_timeline(pages).select(
            "tweet.id_str", "tweet.created_at", "tweet.text"
        ),
    }
    texts = union_series(
        {kind: df.toDF("id", "created_utc", "text") for kind, df in sources.items()},
        "kind",
    )
    mentions = with_period(
        watchlist.mentions(texts.filter(col("id").isNotNull()), "text"), periods
    )
    counts = (
        mentions.select("topic", "period", "kind", "id")
        .distinct()
        .groupBy("topic", "period")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in sources))
    )
    return zero_fill(counts, periods, watchlist.topics()).select(
        "topic", "period", *sources
    )


def topic_spikes(
    comments: DataFrame,
    watchlist: Watchlist,
    time_range: TimeRange,
    baseline_days: int = 28,
    min_mentions: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Find the days in the range when a topic's mentions reach ``factor`` times its trailing daily mean."""
    first_day = time_range.start.date()
    scan_range = TimeRange.of_days(
        first_day - timedelta(days=baseline_days), time_range.end.date()
    )
    daily_counts = (
        watchlist.mentions(filter_time_range(comments, scan_range))
        .groupBy("topic", day_of("created_utc").alias("day"))
        .agg(count_distinct("id").alias("mentions"))
    )
    baseline_window = (
        Window.partitionBy("topic")
        .orderBy(unix_date("day"))
        .rangeBetween(-baseline_days, -1)
    )
    mentions = col("mentions")
    baseline_total = col("earlier")
    baseline = baseline_total / baseline_days
    return (
        daily_counts.withColumn(
            "earlier", coalesce_zero(F.sum("mentions").over(baseline_window))
        )
        .filter((col("day") >= first_day) & (mentions >= min_mentions))
        .filter(mentions * baseline_days >= baseline_total * factor)
        .select(
            "topic",
            "day",
            "mentions",
            baseline.alias("baseline"),
            try_divide(mentions, baseline).alias("ratio"),
        )
    )


def topic_cooccurrence(comments: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return the co-occurrence count (``together``) and ``lift`` of topic pairs mentioned in the same comment."""
    total_comments = comments.agg(count_distinct("id")).scalar()
    pairs = count_shared_members(
        watchlist.mentions(comments.select("id", "body")), "id", "topic"
    )
    lift = col("shared") / col("size_a") * total_comments / col("size_b")
    return pairs.withColumn("lift", lift).toDF(
        "topic_a", "topic_b", "together", "count_a", "count_b", "lift"
    )


def topic_spread(comments: DataFrame, watchlist: Watchlist) -> DataFrame:
    """Return each topic's first mention per community and the lag since its first mention overall."""
    earliest = F.min(struct("created_utc", "id"))
    first_mentions = (
        watchlist.mentions(comments.filter(VALID_TIME_RANGE.contains("created_utc")))
        .groupBy("topic", lower("subreddit").alias("subreddit"))
        .agg(
            earliest["created_utc"].alias("first_seen"),
            earliest["id"].alias("first_id"),
            count_distinct("id").alias("mentions"),
        )
    )
    topic_window = Window.partitionBy("topic").orderBy("first_seen", "subreddit")
    lag = micros_between(first("first_seen").over(topic_window), "first_seen")
    return first_mentions.withColumns(
        {
            "lag_seconds": integer_divide(lag, lit(MICROS_PER_SECOND)),
            "position": row_number().over(topic_window),
        }
    )


def topic_top_authors(
    comments: DataFrame, history: DataFrame, watchlist: Watchlist, top: int = 20
) -> DataFrame:
    """Rank each topic's top authors by mentions, with shares of their own comments and of the topic's total."""
    authored = union_authored_comments(comments, history, "id", "body")
    counts = materialize(
        watchlist.mentions(authored)
        .groupBy("topic", "author")
        .agg(count_distinct("id").alias("mentions"))
    )
    topic_totals = counts.groupBy("topic").agg(F.sum("mentions").alias("topic_total"))
    top_authors = materialize(
        top_k(counts, ["topic"], [desc("mentions"), "author"], top).join(
            topic_totals, "topic"
        )
    )
    author_totals = (
        lookup(authored, top_authors.select("author"), ["author"], "left_semi")
        .groupBy("author")
        .agg(count_distinct("id").alias("own_total"))
    )
    return top_authors.join(author_totals, "author").select(
        "topic",
        "rank",
        "author",
        "mentions",
        (col("mentions") / col("own_total")).alias("own_share"),
        (col("mentions") / col("topic_total")).alias("topic_share"),
    )
