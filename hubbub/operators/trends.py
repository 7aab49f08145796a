"""Term mention counts over time, and helpers that reshape them for charts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_distinct,
    explode,
    lit,
    lower,
    posexplode,
    sequence,
)

from hubbub.functions.columns import string_array_literal
from hubbub.functions.patterns import (
    Search,
    match_any_term,
    match_search,
    match_term,
    term_label,
)
from hubbub.functions.text import author_key
from hubbub.operators.periods import Periods, periods_in_range, zero_fill
from hubbub.operators.selection import (
    Names,
    filter_communities,
    filter_text,
    build_name_table,
)
from hubbub.sources.tables import filter_time_range


def community_trend(
    comments: DataFrame, communities: Names, patterns: Sequence[str], periods: Periods
) -> DataFrame:
    """Return zero-filled ``(subreddit, period, count)`` rows counting comments that match any pattern."""
    matches = filter_text(
        _prefilter_communities(comments, communities),
        lambda text: match_any_term(text, patterns),
    )
    counts = count_by_period(matches, ["subreddit"], periods)
    filled = zero_fill(counts, periods, community_series(comments, communities))
    return filled.select("subreddit", "period", "count")


def term_trend(
    comments: DataFrame, communities: Names, patterns: Sequence[str], periods: Periods
) -> DataFrame:
    """Count matching comments per ``subreddit``, ``term`` and ``period``, filling gaps with zero.

    A comment counts toward every term it matches, and all terms share one scan. ``term_position``
    follows the pattern order and ``period_position`` is chronological.
    """
    labels = lit(term_labels(patterns))
    lowercased = _prefilter_communities(comments, communities).withColumn(
        "text", lower("body")
    )
    match_flags = array(*(match_term(col("text"), pattern) for pattern in patterns))
    matches = lowercased.select(
        "*", posexplode(match_flags).alias("index", "hit")
    ).filter("hit")
    counts = count_by_period(matches, ["subreddit", "index"], periods)
    indexes = explode(sequence(lit(0), lit(len(patterns) - 1)))
    series = community_series(comments, communities).withColumn("index", indexes)
    return zero_fill(counts, periods, series).select(
        "subreddit",
        labels[col("index")].alias("term"),
        "period",
        (col("index") + 1).alias("term_position"),
        "period_position",
        "count",
    )


def search_trend(
    comments: DataFrame, communities: Names, search: Search, periods: Periods
) -> DataFrame:
    """Return ``(subreddit, period, count, authors)`` for a search that combines terms with AND, OR and NOT."""
    matches = filter_text(
        _prefilter_communities(comments, communities),
        lambda text: match_search(text, search),
    )
    counts = (
        with_period(matches, periods)
        .groupBy("subreddit", "period")
        .agg(
            count_distinct("id").alias("count"),
            count_distinct(author_key()).alias("authors"),
        )
    )
    filled = zero_fill(counts, periods, community_series(comments, communities))
    return filled.select("subreddit", "period", "count", "authors")


def term_labels(patterns: Sequence[str]) -> list[str]:
    """Return a chart label for each pattern, validating that the labels are unique."""
    if isinstance(patterns, str) or not patterns:
        raise ValueError(f"expected a list of at least one pattern, got {patterns!r}")
    labels = [term_label(pattern) for pattern in patterns]
    duplicates = sorted({label for label in labels if labels.count(label) > 1})
    if duplicates:
        raise ValueError(f"several patterns share the labels {duplicates}")
    return labels


def with_period(df: DataFrame, periods: Periods) -> DataFrame:
    """Filter ``created_utc`` to the range covered by the periods and add a ``period`` column."""
    return filter_time_range(df, periods.coverage()).withColumn(
        "period", periods.key("created_utc")
    )


def count_by_period(
    df: DataFrame,
    series_cols: Sequence[str],
    periods: Periods,
    output_col: str = "count",
) -> DataFrame:
    """Return the exact count of distinct ids per series and period."""
    return (
        with_period(df, periods)
        .groupBy(*series_cols, "period")
        .agg(count_distinct("id").alias(output_col))
    )


def community_series(comments: DataFrame, communities: Names = None) -> DataFrame:
    """Return the communities to report on, defaulting to all that have comments."""
    names = comments.select("subreddit") if communities is None else communities
    return build_name_table(comments.sparkSession, "subreddit", names)


def union_series(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the DataFrames, tagging each row with its source's name in ``label_col``."""
    tagged = (df.withColumn(label_col, lit(name)) for name, df in dfs.items())
    return reduce(DataFrame.unionByName, tagged)


def pivot_series(
    trend: DataFrame, series_cols: Sequence[str], periods: Periods
) -> DataFrame:
    """Pivot a trend to one row per series and one column per period, such as ``w201701``."""
    keys = sorted(
        row.period for row in periods_in_range(trend.sparkSession, periods).collect()
    )
    pivoted = trend.groupBy(*series_cols).pivot("period", keys).sum("count")
    period_exprs = (f"coalesce(`{key}`, 0) AS {periods.grain[0]}{key}" for key in keys)
    return pivoted.selectExpr(*series_cols, *period_exprs)


def trend_axes(
    spark: SparkSession, series: Sequence[str], periods: Periods
) -> DataFrame:
    """Return ``(axis, position, label)`` for a chart, with series in the given order and periods ascending."""
    axes = {"series": array_distinct(lit(list(series))), "period": periods.keys()}
    ticks = {
        name: spark.range(1).select(posexplode(labels)) for name, labels in axes.items()
    }
    return union_series(ticks, "axis").selectExpr(
        "axis", "pos + 1 AS position", "col AS label"
    )


def stack_series(
    trend: DataFrame, bar_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Add the ``bottom`` and ``top`` of each stacked bar segment, ordered by ``order_col``."""
    window = (
        Window.partitionBy(*bar_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stacked = trend.withColumn("bottom", F.sum("count").over(window) - col("count"))
    return stacked.withColumn("top", col("bottom") + col("count"))


def stacked_communities(
    comments: DataFrame,
    communities: Sequence[str] | DataFrame,
    patterns: Sequence[str],
    periods: Periods,
) -> DataFrame:
    """Return a community trend as stacked bars, with axis positions and each segment's ``bottom`` and ``top``.

    Communities are stacked in list order, keeping the first occurrence of a duplicate. For large lists,
    pass a DataFrame of lowercased ``subreddit`` and ``subreddit_position``.
    """
    series = communities
    if not isinstance(series, DataFrame):
        names = string_array_literal(
            dict.fromkeys(name.lower() for name in communities)
        )
        indexed_names = comments.sparkSession.range(1).select(posexplode(names))
        series = indexed_names.selectExpr(
            "col AS subreddit", "pos + 1 AS subreddit_position"
        )
    matches = filter_text(
        _prefilter_communities(comments, communities),
        lambda text: match_any_term(text, patterns),
    )
    counts = count_by_period(matches, ["subreddit"], periods).join(series, "subreddit")
    stacked = stack_series(
        zero_fill(counts, periods, series), ["period"], "subreddit_position"
    )
    return stacked.select(
        "subreddit",
        "period",
        "subreddit_position",
        "period_position",
        "count",
        "bottom",
        "top",
    )


def _prefilter_communities(comments: DataFrame, communities: Names) -> DataFrame:
    """Filter the scan by a list of names and lowercase ``subreddit``. A DataFrame is joined after aggregation."""
    names = None if isinstance(communities, DataFrame) else communities
    return filter_communities(comments, names).withColumn(
        "subreddit", lower("subreddit")
    )
