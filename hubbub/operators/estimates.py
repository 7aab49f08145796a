"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of input volume."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from hubbub.functions.text import words
from hubbub.functions.times import TimeRange, day_of, period_key, seconds_between
from hubbub.operators.copies import deduplicate_comments
from hubbub.operators.periods import Periods
from hubbub.operators.profiles import filter_known_authors
from hubbub.operators.replies import with_parents
from hubbub.operators.skew import repartition_for_explode
from hubbub.operators.watchlist import Watchlist
from hubbub.session import get_shuffle_partitions

# Both give a standard error of about 0.8%, using at most 16 KB (HLL) and 256 KB (Theta) per sketch.
_HLL_BITS = 14
_THETA_BITS = 14

_QUANTILE_ACCURACY = 2000


def build_daily_author_sketches(comments: DataFrame) -> DataFrame:
    """Return ``(subreddit, day, sketch)`` with a HyperLogLog sketch of authors per community and day."""
    return (
        filter_known_authors(comments.filter(col("created_utc").isNotNull()))
        .groupBy("subreddit", day_of("created_utc").alias("day"))
        .agg(hll_sketch_agg(xxhash64("author"), _HLL_BITS).alias("sketch"))
    )


def estimate_distinct_authors(
    sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct ``authors`` per community over an inclusive date range by merging daily sketches."""
    in_range = sketches.filter(col("day").between(first_day, last_day))
    return in_range.groupBy("subreddit").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("authors")
    )


def estimate_rolling_authors(
    sketches: DataFrame, communities: DataFrame, span: TimeRange, window_days: int = 28
) -> DataFrame:
    """Estimate distinct ``authors`` over a trailing window for each community and day in the range."""
    first_day = lit(span.start.date())
    last_day = lit(span.end.date())
    window_end_days = sequence(
        greatest("day", first_day), least(date_add("day", window_days - 1), last_day)
    )
    estimates = (
        sketches.filter(
            col("day").between(date_sub(first_day, window_days - 1), last_day)
        )
        # Each community has one sketch per day, so partition by community to avoid shuffling the exploded rows.
        .repartition(get_shuffle_partitions(sketches.sparkSession), "subreddit")
        .withColumn("day", explode(window_end_days))
        .groupBy("subreddit", "day")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("authors"))
    )
    spine = repartition_for_explode(communities).withColumn(
        "day", explode(sequence(first_day, last_day))
    )
    return spine.join(estimates, ["subreddit", "day"], "left").fillna(
        0, subset=["authors"]
    )


def estimate_topic_audience_overlap(
    comments: DataFrame, watchlist: Watchlist
) -> DataFrame:
    """Estimate author union and intersection sizes for each pair of topics with non-empty audiences."""
    audiences = (
        watchlist.mentions(filter_known_authors(comments).select("author", "body"))
        .groupBy("topic")
        .agg(theta_sketch_agg(xxhash64("author"), _THETA_BITS).alias("sketch"))
    )
    pairs = (
        watchlist.for_each_topic(
            repartition_for_explode(watchlist.topics()).toDF("topic_a"), "topic_b"
        )
        .filter(col("topic_a") < col("topic_b"))
        .join(audiences.toDF("topic_a", "a"), "topic_a")
        .join(audiences.toDF("topic_b", "b"), "topic_b")
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _THETA_BITS))
    overlap_size = least(
        theta_sketch_estimate(theta_intersection("a", "b")), union_size
    )
    return pairs.select(
        "topic_a",
        "topic_b",
        union_size.alias("either_authors"),
        overlap_size.alias("shared_authors"),
    )


def estimate_reply_delay(comments: DataFrame) -> DataFrame:
    """Compute the reply count and approximate reply delay percentiles, in seconds, per community."""
    replies = with_parents(
        deduplicate_comments(comments, "parent_id", "subreddit", "created_utc"),
        "created_utc",
    )
    percentiles = percentile_approx("delay", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        replies.withColumn(
            "delay", seconds_between("parent_created_utc", "created_utc")
        )
        .filter(col("delay") >= 0)
        .groupBy("subreddit")
        .agg(
            count("*").alias("replies"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def estimate_frequent_phrases(
    comments: DataFrame, span: TimeRange, min_support: float = 0.001
) -> DataFrame:
    """Find the bigrams with an estimated relative frequency of at least ``min_support`` in each month of the range.

    A frequent-items sketch with ``10 / min_support`` counters never undercounts, and overcounts by at
    most 0.35 times the threshold. No frequent bigram is missed, and none far below the threshold is reported.
    """
    tokenized = (
        deduplicate_comments(comments, "body", "created_utc")
        .filter(Periods(span, "month").coverage().contains("created_utc"))
        .select(
            period_key("created_utc", "month").alias("period"),
            words("body").alias("words"),
        )
    )
    bigrams = (
        tokenized.select(
            "period", "words", posexplode_outer("words").alias("index", "word")
        )
        .filter(col("index") > 0)
        .select(
            "period",
            concat_ws(" ", get("words", col("index") - 1), "word").alias("phrase"),
        )
    )
    top_k_expr = expr(
        f"approx_top_k(phrase, {math.ceil(2 / min_support)}, {math.ceil(10 / min_support)})"
    )
    monthly = bigrams.groupBy("period").agg(
        count("*").alias("total"), top_k_expr.alias("frequent")
    )
    bigram_counts = monthly.select(
        "period", "total", inline("frequent").alias("phrase", "occurrences")
    )
    return bigram_counts.filter(col("occurrences") / col("total") >= min_support).drop(
        "total"
    )
