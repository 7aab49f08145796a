"""Record deduplication. Overlapping collectors can store the same id multiple times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, lower, struct

from hubbub.functions.text import DELETED_AUTHOR, author_key
from hubbub.functions.times import VALID_TIME_RANGE


def deduplicate_comments(comments: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate comments by id, taking the minimum non-null value of each requested column.

    Author and community are lowercased first and deleted accounts become null, so a duplicate that
    still has the author name takes precedence over one fetched after the account was deleted.
    """
    normalized = comments.withColumns(
        {"author": author_key(), "subreddit": lower("subreddit")}
    )
    return normalized.groupBy("id").agg(*(F.min(name).alias(name) for name in columns))


def deduplicate_submissions(submissions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate submissions by id, taking each column's maximum non-null value because counts grow over time."""
    normalized = submissions.withColumn("subreddit", lower("subreddit"))
    return normalized.groupBy("id").agg(*(F.max(name).alias(name) for name in columns))


def best_copies(comments: DataFrame) -> DataFrame:
    """Select one complete, unmodified row per id and add the id's row count as ``copies``.

    Rows with a known author are preferred, then edited rows. Ties are broken by taking the maximum
    row, so the result does not depend on input order.
    """
    priority = struct(
        coalesce(col("author") != DELETED_AUTHOR, lit(False)).alias("has_author"),
        coalesce("edited", lit(False)).alias("is_edited"),
        struct(*comments.columns).alias("row"),
    )
    deduped = comments.groupBy("id").agg(
        F.max(priority)["row"].alias("row"), count("*").alias("copies")
    )
    return deduped.select("row.*", "copies")


def union_authored_comments(
    comments: DataFrame, history: DataFrame, *columns: str
) -> DataFrame:
    """Union the rows with known authors from both tables, selecting the lowercased ``author`` and ``columns``."""
    comments_df, history_df = (
        df.select(author_key().alias("author"), *columns) for df in (comments, history)
    )
    return comments_df.unionByName(history_df).filter(col("author").isNotNull())


def get_posting_times(comments: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``(author, id, created_utc)`` deduplicated across both tables, keeping the earliest valid timestamp."""
    valid_rows = union_authored_comments(comments, history, "id", "created_utc").filter(
        VALID_TIME_RANGE.contains("created_utc")
    )
    return valid_rows.groupBy("author", "id").agg(
        F.min("created_utc").alias("created_utc")
    )
