"""Cross-references between communities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from hubbub.functions.text import author_key
from hubbub.functions.times import VALID_TIME_RANGE
from hubbub.operators.selection import build_name_table
from hubbub.operators.skew import lookup
from hubbub.operators.trends import union_series

_REFERENCE_PATTERN = "/r/([a-z0-9_]+)"


def community_references(
    comments: DataFrame, submissions: DataFrame, registry: DataFrame
) -> DataFrame:
    """Aggregate ``/r/name`` references per community pair into post counts, author counts and first-seen time.

    Targets that are not ``registered`` are candidates for future collection. Only text containing
    the ``/r/`` prefix is lowercased and searched, and no text is shuffled.
    """
    refs_by_kind = {
        "comments": _extract_references(comments, col("body")),
        "submissions": _extract_references(
            submissions, concat_ws(" ", "title", "selftext")
        ),
    }
    pairs = union_series(refs_by_kind, "kind").groupBy("from_subreddit", "to_subreddit")
    counts = pairs.agg(
        *(
            count_distinct(when(col("kind") == kind, col("id"))).alias(kind)
            for kind in refs_by_kind
        ),
        count_distinct("author").alias("authors"),
        F.min(when(VALID_TIME_RANGE.contains("created_utc"), col("created_utc"))).alias(
            "first_seen"
        ),
    )
    registered = build_name_table(
        comments.sparkSession, "to_subreddit", registry
    ).withColumn("registered", lit(True))
    flagged = lookup(counts, registered, ["to_subreddit"], "left").fillna(
        {"registered": False}
    )
    return flagged.select(*counts.columns, "registered")


def _extract_references(df: DataFrame, text: Column) -> DataFrame:
    references = df.filter(text.contains("/r/") | text.contains("/R/")).select(
        lower("subreddit").alias("from_subreddit"),
        explode(
            array_distinct(regexp_extract_all(lower(text), lit(_REFERENCE_PATTERN)))
        ).alias("to_subreddit"),
        "id",
        author_key().alias("author"),
        "created_utc",
    )
    return references.filter("from_subreddit <> to_subreddit")
