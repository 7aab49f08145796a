"""Discover topics from comment text without a watchlist."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    length,
    lower,
    octet_length,
    unix_date,
    xxhash64,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.functions.text import normalize_body, words
from hubbub.functions.times import TimeRange, day_of, week_key, week_start
from hubbub.operators.periods import Periods
from hubbub.operators.profiles import filter_known_authors
from hubbub.operators.skew import lookup, estimate_num_partitions, top_k
from hubbub.sources.scratch import materialize
from hubbub.sources.tables import filter_time_range


def count_word_uses(df: DataFrame, group_col: str) -> DataFrame:
    """Return ``(group_col, word, uses)``, counting the distinct ids per group with the word in any of their bodies.

    A direct distinct count would shuffle one row per word per comment. Nearly all comments have only
    one version of their body, so after deduplication their words can be partially aggregated within
    partitions of bounded size. Only comments whose duplicates differ need the expensive distinct.
    """
    keys = [group_col, "id"]
    texts = df.select(*keys, "body").filter(
        isnotnull(group_col) & isnotnull("id") & isnotnull("body")
    )
    body_hash = xxhash64("body")
    repartitioned = texts.repartition(estimate_num_partitions(df), *keys)
    deduped = repartitioned.groupBy(*keys).agg(
        F.min("body").alias("body"),
        F.min(body_hash).alias("least"),
        F.max(body_hash).alias("greatest"),
    )
    same_body = (body_hash == col("least")) & (body_hash == col("greatest"))
    word = explode(array_distinct(words("body"))).alias("word")
    variants = lookup(
        texts, deduped.filter(~same_body).select(*keys), keys, "left_semi"
    )
    tokens = (
        deduped.filter(same_body)
        .select(group_col, word)
        .union(variants.select(*keys, word).distinct().drop("id"))
    )
    return tokens.groupBy(group_col, "word").agg(count("*").alias("uses"))


def rising_words(
    comments: DataFrame, time_range: TimeRange, top: int = 20, min_uses: int = 5
) -> DataFrame:
    """Return the words with the highest week-over-week growth for each ISO week in the range."""
    week_range = Periods(time_range, "week").coverage()
    scan_range = TimeRange(week_range.start - timedelta(weeks=1), week_range.end)
    with_week = filter_time_range(comments, scan_range).withColumn(
        "week", week_start("created_utc")
    )
    previous_week_window = (
        Window.partitionBy("word").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    candidates = (
        count_word_uses(with_week, "week")
        .withColumn("previous", coalesce_zero(F.sum("uses").over(previous_week_window)))
        .filter((col("week") >= week_range.start.date()) & (col("uses") >= min_uses))
        .withColumn("growth", (col("uses") + 1) / (col("previous") + 1))
    )
    ranked = top_k(candidates, ["week"], [desc("growth"), desc("uses"), "word"], top)
    return ranked.select(
        week_key("week").alias("period"), "rank", "word", "uses", "previous", "growth"
    )


def community_keywords(
    comments: DataFrame, top: int = 10, min_uses: int = 5
) -> DataFrame:
    """Return each community's top words by share of site-wide usage, with their ``lift`` over the site-wide rate."""
    normalized = comments.withColumn("subreddit", lower("subreddit"))
    sizes = normalized.groupBy("subreddit").agg(count_distinct("id").alias("comments"))
    total_comments = sizes.agg(F.sum("comments")).scalar()
    uses, all_uses = col("uses"), col("all_uses")
    candidates = (
        count_word_uses(normalized, "subreddit")
        .withColumn("all_uses", F.sum("uses").over(Window.partitionBy("word")))
        .filter(uses >= min_uses)
    )
    ranked = top_k(
        candidates, ["subreddit"], [desc(uses / all_uses), desc("uses"), "word"], top
    )
    lift = (uses / col("comments")) / (all_uses / total_comments)
    return ranked.join(sizes, "subreddit").select(
        "subreddit", "rank", "word", "uses", "all_uses", lift.alias("lift")
    )


def coordinated_posting(
    comments: DataFrame, min_authors: int = 3, min_length: int = 30
) -> DataFrame:
    """Find messages posted by multiple accounts on the same day, ignoring case and spacing.

    The first pass shuffles only a hash of each message. The few remaining candidates are then
    grouped by full text, so a hash collision can never merge two messages.
    """
    posts = (
        filter_known_authors(comments)
        .filter(col("created_utc").isNotNull() & (octet_length("body") >= min_length))
        .withColumns({"day": day_of("created_utc"), "message": normalize_body()})
        .withColumn("digest", xxhash64("day", "message"))
    )
    author_count = count_distinct("author").alias("authors")
    has_min_authors = col("authors") >= min_authors
    candidate_hashes = materialize(
        posts.groupBy("digest")
        .agg(author_count)
        .filter(has_min_authors)
        .select("digest")
    )
    return (
        lookup(posts, candidate_hashes, ["digest"])
        .groupBy("day", "message")
        .agg(
            author_count,
            count_distinct("id").alias("comments"),
            count_distinct("subreddit").alias("communities"),
            F.min("created_utc").alias("first_seen"),
            F.max("created_utc").alias("last_seen"),
            F.max(length("message")).alias("length"),
        )
        .filter(has_min_authors & (col("length") >= min_length))
        .drop("length")
    )
