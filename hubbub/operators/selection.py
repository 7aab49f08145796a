"""Case-insensitive row filters on names and text content."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lower

from hubbub.functions.columns import string_array_literal
from hubbub.functions.text import normalize_names
from hubbub.operators.skew import lookup

# Case-insensitive names: an iterable, or a single-column DataFrame for large sets. None disables filtering.
Names = Iterable[str] | DataFrame | None


def filter_names(df: DataFrame, column: str, names: Names) -> DataFrame:
    """Return rows whose ``column`` is in ``names``, ignoring case."""
    if names is None:
        return df
    if isinstance(names, DataFrame):
        name_table = build_name_table(df.sparkSession, "_name", names)
        return lookup(
            df.withColumn("_name", lower(column)), name_table, ["_name"], "left_semi"
        ).drop("_name")
    return df.filter(lower(column).isin(normalize_names(names)))


def filter_authors(df: DataFrame, authors: Names) -> DataFrame:
    """Filter rows to the given authors."""
    return filter_names(df, "author", authors)


def filter_communities(df: DataFrame, communities: Names) -> DataFrame:
    """Filter rows to the given communities."""
    return filter_names(df, "subreddit", communities)


def build_name_table(
    spark: SparkSession, column: str, names: Iterable[str] | DataFrame
) -> DataFrame:
    """Build a single-column DataFrame of distinct, non-null, lowercased names."""
    if isinstance(names, DataFrame):
        return (
            names.toDF(column).select(lower(column).alias(column)).dropna().distinct()
        )
    return spark.range(1).select(
        explode(string_array_literal(normalize_names(names))).alias(column)
    )


def filter_text(
    df: DataFrame, predicate: Callable[[Column], Column], column: str = "body"
) -> DataFrame:
    """Return rows whose lowercased text satisfies ``predicate``.

    With a plain filter, the optimizer would inline ``lower`` into every pattern in the predicate.
    Passing the result through a generator (``explode``) ensures the text is lowercased once per row.
    """
    lowercased = df.withColumn("_text", lower(column))
    evaluated = lowercased.withColumn(
        "_passed", explode(array(predicate(col("_text"))))
    )
    return evaluated.filter("_passed").drop("_text", "_passed")
