"""Incremental loads of the tweet table from fetched timeline pages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lower,
    max_by,
)
from pyspark.sql.types import ArrayType

from hubbub.operators.timelines import read_timeline
from hubbub.sources.landed import read_landed
from hubbub.sources.ranged import RangePartitionedTable
from hubbub.sources.schemas import INT, LONG, TEXT, TIME, TIMELINE_PAGES, struct
from hubbub.sources.scratch import Workspace

# page_id and position identify the source record, so a later load can tell whether its snapshot is newer.
_TWEET_SNAPSHOT_FIELDS = {
    "account": TEXT,
    "created_at": TIME,
    "lang": TEXT,
    "favorite_count": INT,
    "retweet_count": INT,
    "retweet_of": TEXT,
    "hashtags": ArrayType(TEXT),
    "urls": ArrayType(TEXT),
    "text": TEXT,
    "page_id": LONG,
    "position": INT,
}
_TWEETS_SCHEMA = struct(
    id_str=TEXT, **_TWEET_SNAPSHOT_FIELDS, first_fetched=TIME, last_fetched=TIME
)


def tweet_table(spark: SparkSession, path: str) -> RangePartitionedTable:
    """Return the table holding the latest snapshot of each tweet."""
    return RangePartitionedTable(spark, path, _TWEETS_SCHEMA, "id_str")


def load_timelines(
    spark: SparkSession,
    source: str,
    target: str,
    accounts: Sequence[str] | None = None,
    source_format: str = "parquet",
    quarantine: str | None = None,
) -> DataFrame:
    """Upsert tweets from the accounts' landed timeline pages and return the updated tweet table."""
    return upsert_tweet_pages(
        read_landed(spark, source, TIMELINE_PAGES, source_format, quarantine),
        target,
        accounts,
    )


def upsert_tweet_pages(
    pages: DataFrame, target: str, accounts: Sequence[str] | None = None
) -> DataFrame:
    """Upsert each tweet's latest snapshot by page and position, tracking its first and last fetch times.

    The result does not depend on how pages are batched or ordered. Only the id ranges that change
    are rewritten, so rerunning a load writes nothing.
    """
    table = tweet_table(pages.sparkSession, target)
    range_number = table.range_number()
    with Workspace(pages.sparkSession) as workspace:
        incoming, affected_ranges = workspace.save_measured(
            _latest(_extract_tweet_snapshots(pages, accounts)),
            collect_set(range_number),
        )
        current = table.read(affected_ranges)
        merged = workspace.save(_latest(current.union(incoming)))
        if (
            changed_ranges := merged.subtract(current)
            .agg(collect_set(range_number))
            .first()[0]
        ):
            table.replace(
                merged.filter(range_number.isin(changed_ranges)), changed_ranges
            )
    return table.read().drop("page_id", "position")


def _extract_tweet_snapshots(
    pages: DataFrame, accounts: Sequence[str] | None
) -> DataFrame:
    def get_entity_values(field_path: str) -> Column:
        return coalesce(array_compact(f"tweet.entities.{field_path}"), array())

    tweets = read_timeline(pages, accounts).filter(isnotnull("tweet.id_str"))
    return tweets.select(
        *(
            f"tweet.{name}"
            for name in (
                "id_str",
                "created_at",
                "lang",
                "favorite_count",
                "retweet_count",
                "text",
            )
        ),
        lower("account").alias("account"),
        col("tweet.retweeted_status.author.name").alias("retweet_of"),
        get_entity_values("hashtags.text").alias("hashtags"),
        get_entity_values("urls.expanded_url").alias("urls"),
        *("page_id", "position"),
        *(col("fetched_at").alias(name) for name in ("first_fetched", "last_fetched")),
    )


def _latest(snapshots: DataFrame) -> DataFrame:
    deduplicated = snapshots.groupBy("id_str").agg(
        max_by(
            F.struct(*_TWEET_SNAPSHOT_FIELDS), F.struct("page_id", "position")
        ).alias("copy"),
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
    )
    return deduplicated.select("id_str", "copy.*", "first_fetched", "last_fetched")
