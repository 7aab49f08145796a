"""Microblog timelines: flatten pages of nested tweets and build account reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lower,
    max_by,
    posexplode,
    struct,
    transform,
    when,
)

from hubbub.functions.columns import ColumnOrName, column, coalesce_zero
from hubbub.functions.times import to_epoch, week_key
from hubbub.functions.tweets import join_entities, retweet_author
from hubbub.operators.profiles import count_by_dow_hour, pivot_schedule
from hubbub.operators.selection import Names, filter_names
from hubbub.operators.skew import leader


def read_timeline(pages: DataFrame, accounts: Names = None) -> DataFrame:
    """Explode the accounts' pages into ``(page_id, fetched_at, account, position, tweet)``, keeping duplicates."""
    filtered = filter_names(pages, "account", accounts)
    exploded = filtered.select(
        "page_id",
        "fetched_at",
        "account",
        posexplode("tweets").alias("position", "tweet"),
    )
    return exploded.filter(col("tweet").isNotNull())


def flatten_tweets(timeline: DataFrame) -> DataFrame:
    """Flatten tweets into the nine timeline export columns."""
    tweet = col("tweet")
    return timeline.select(
        "tweet.author.screen_name",
        to_epoch("tweet.created_at").alias("created_at_utc"),
        "tweet.lang",
        "tweet.favorite_count",
        "tweet.retweet_count",
        retweet_author(tweet).alias("retweet_author"),
        join_entities(tweet["entities"]["hashtags"], "text").alias("hashtags"),
        join_entities(tweet["entities"]["urls"], "expanded_url").alias("urls"),
        "tweet.text",
    )


def latest_tweets(pages: DataFrame, **fields: ColumnOrName) -> DataFrame:
    """Return the latest record per ``id_str``, with the lowercased ``account`` and the given fields.

    The fields are projected from ``tweet`` before aggregating to avoid shuffling the full struct.
    """
    record = struct(
        lower("account").alias("account"),
        *(column(v).alias(k) for k, v in fields.items()),
    )
    return (
        read_timeline(pages)
        .filter(col("tweet.id_str").isNotNull())
        .groupBy(col("tweet.id_str").alias("id_str"))
        .agg(max_by(record, struct("page_id", "position")).alias("latest"))
        .select("id_str", "latest.*")
    )


def hashtag_trend(pages: DataFrame) -> DataFrame:
    """Count tweets, distinct accounts and favorites per hashtag and ISO week."""
    tweets = latest_tweets(
        pages,
        created_at="tweet.created_at",
        tags="tweet.entities.hashtags.text",
        favorites="tweet.favorite_count",
    )
    return (
        tweets.filter(col("created_at").isNotNull())
        .withColumn(
            "hashtag",
            explode(array_distinct(transform("tags", lambda tag: lower(tag)))),
        )
        .filter(col("hashtag") != "")
        .groupBy("hashtag", week_key("created_at").alias("period"))
        .agg(
            count("*").alias("tweets"),
            count_distinct("account").alias("accounts"),
            coalesce_zero(F.sum("favorites")).alias("favorites"),
        )
    )


def account_schedule(pages: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return seven ``(account, dow, h1..h24)`` rows per account, including accounts with no tweets."""
    tweets = latest_tweets(pages, created_utc="tweet.created_at")
    accounts = pages.select(lower("account").alias("account"))
    activity = tweets.unionByName(accounts, allowMissingColumns=True)
    return pivot_schedule(count_by_dow_hour(activity, "account", zone), "account")


def account_engagement(pages: DataFrame) -> DataFrame:
    """Summarize each account's original and retweet counts, engagement on originals, and most retweeted author."""
    tweets = latest_tweets(
        pages,
        original=col("tweet.retweeted_status").isNull(),
        source="tweet.retweeted_status.author.name",
        lang="tweet.lang",
        favorites="tweet.favorite_count",
        shares="tweet.retweet_count",
    )
    is_original = col("original")
    favorites = when(is_original, col("favorites").cast("long"))
    stats = tweets.groupBy("account", "source", "lang").agg(
        count("*").alias("tweets"),
        count_if(is_original).alias("originals"),
        F.sum(favorites).alias("favorites"),
        F.sum(when(is_original, col("shares"))).alias("shares"),
        leader("id_str", favorites).alias("best_tweet"),
        F.max(favorites).alias("best_favorites"),
    )
    # Each row is aggregated by source and by language; totals use only the source set to avoid double counting.
    by_source = grouping("source") == 0
    subtotals = stats.groupingSets(
        [["account", "source"], ["account", "lang"]], "account", "source", "lang"
    ).agg(
        F.sum("tweets").alias("frequency"),
        *(
            when(by_source, F.sum(name)).alias(name)
            for name in ("tweets", "originals", "favorites", "shares")
        ),
        leader("best_tweet", col("best_favorites")).alias("best_tweet"),
        F.max("best_favorites").alias("best_favorites"),
    )
    return subtotals.groupBy("account").agg(
        F.sum("originals").alias("originals"),
        (F.sum("tweets") - F.sum("originals")).alias("retweets"),
        coalesce_zero(F.sum("favorites")).alias("favorites"),
        coalesce_zero(F.sum("shares")).alias("shares"),
        leader("best_tweet", col("best_favorites")).alias("best_tweet"),
        leader("source", col("frequency")).alias("top_source"),
        leader("lang", col("frequency")).alias("main_lang"),
    )
