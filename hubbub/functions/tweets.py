"""Column expressions that extract values from nested tweet fields."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, when


def join_entities(entities: Column, field: str) -> Column:
    """Concatenate each entity's ``field`` in order, separated by spaces. Returns an empty string if there are none."""
    return concat_ws(" ", entities[field])


def retweet_author(tweet: Column) -> Column:
    """Return the original author's name if the collector's own account retweeted the tweet, otherwise null."""
    return when(tweet["retweeted"], tweet["retweeted_status"]["author"]["name"])
