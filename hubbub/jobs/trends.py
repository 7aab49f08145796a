"""Trend reports over a stored comment table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from hubbub.functions.patterns import Search
from hubbub.operators.periods import Periods
from hubbub.operators.selection import Names
from hubbub.operators.trends import (
    community_trend,
    search_trend,
    stack_series,
    stacked_communities,
    term_labels,
    term_trend,
    trend_axes,
)
from hubbub.sources.tables import scan_comments
from hubbub.sources.versions import write_report


def report_community_trend(
    spark: SparkSession,
    comments: str,
    output: str,
    patterns: Sequence[str],
    grain: str,
    start: str,
    end: str,
    communities: Names = None,
    compat: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Count the comments that match any of the patterns, per community and period.

    ``start`` and ``end`` are yyyyMMddHHmmss, in either order. ``compat`` uses the legacy week key.
    """
    periods = Periods.parse(start, end, grain, compat, zone)
    return write_report(
        community_trend(
            *_load_report_scope(spark, comments, communities, periods),
            patterns,
            periods,
        ),
        output,
    )


def report_term_trend(
    spark: SparkSession,
    comments: str,
    output: str,
    patterns: Sequence[str],
    grain: str,
    start: str,
    end: str,
    communities: Names = None,
    compat: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Count the comments that match each of the patterns, per community and period."""
    periods = Periods.parse(start, end, grain, compat, zone)
    trend = term_trend(
        *_load_report_scope(spark, comments, communities, periods), patterns, periods
    )
    return write_report(trend.drop("term_position", "period_position"), output)


def report_stacked_terms(
    spark: SparkSession,
    comments: str,
    output: str,
    patterns: Sequence[str],
    grain: str,
    start: str,
    end: str,
    communities: Names = None,
    zone: str = "UTC",
) -> DataFrame:
    """Write the ``segments`` and ``axes`` for a stacked bar chart of pattern matches in each community."""
    periods = Periods.parse(start, end, grain, zone=zone)
    trend = term_trend(
        *_load_report_scope(spark, comments, communities, periods), patterns, periods
    )
    write_report(trend_axes(spark, term_labels(patterns), periods), f"{output}/axes")
    return write_report(
        stack_series(trend, ["subreddit", "period"], "term_position"),
        f"{output}/segments",
    )


def report_stacked_communities(
    spark: SparkSession,
    comments: str,
    output: str,
    communities: Sequence[str] | DataFrame,
    patterns: Sequence[str],
    grain: str,
    start: str,
    end: str,
    compat: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Write a bar chart of the comments that match any pattern, with the communities stacked in the given order."""
    periods = Periods.parse(start, end, grain, compat, zone)
    return write_report(
        stacked_communities(
            *_load_report_scope(spark, comments, communities, periods),
            patterns,
            periods,
        ),
        output,
    )


def report_search_trend(
    spark: SparkSession,
    comments: str,
    output: str,
    search: Search,
    grain: str,
    start: str,
    end: str,
    communities: Names = None,
    zone: str = "UTC",
) -> DataFrame:
    """Count the comments and authors that match a boolean search (AND, OR, NOT), per community and period.

    Example search: ``{"and": ["%tax%", {"or": ["%vote%", "%law%"]}, {"not": "%edit:%"}]}``.
    """
    periods = Periods.parse(start, end, grain, zone=zone)
    return write_report(
        search_trend(
            *_load_report_scope(spark, comments, communities, periods), search, periods
        ),
        output,
    )


def _load_report_scope(
    spark: SparkSession, path: str, communities: Names, periods: Periods
) -> tuple[DataFrame, Names]:
    """Return the comments, pruned to the months covering ``periods``, and the communities to report on.

    A report on all communities includes those with no comments in these months, so their names come
    from a separate scan of the ``subreddit`` column.
    """
    community_filter = None if isinstance(communities, DataFrame) else communities
    if communities is None:
        communities = scan_comments(spark, path).select("subreddit")
    return scan_comments(spark, path, community_filter, periods.coverage()), communities
