"""Plans for counting search term mentions over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from hubbub.jobs.trends import (
    report_community_trend,
    report_search_trend,
    report_stacked_communities,
    report_term_trend,
)
from hubbub.operators.periods import Periods
from hubbub.operators.selection import build_name_table
from hubbub.operators.skew import rank_all
from hubbub.operators.trends import (
    community_trend,
    pivot_series,
    stack_series,
    term_trend,
)
from hubbub.plans.data_folder import ISO_YEAR_START, YEAR_END, YEAR_START, DataFolder
from hubbub.sources.scratch import make_scratch_folder


def community_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly mentions of one word per community, from January to November."""
    return report_community_trend(
        spark,
        *_resolve_paths(spark, data_dir),
        ["% zorvath %"],
        "week",
        YEAR_START,
        "20171130235959",
    )


def community_trend_weekly_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly trend with the legacy week key, so that counts match existing charts."""
    return report_community_trend(
        spark,
        *_resolve_paths(spark, data_dir),
        ["% zorvath %"],
        "week",
        YEAR_START,
        "20171130235959",
        compat=True,
    )


def community_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily comments matching any of three terms per registered community."""
    patterns = ["% zorvath %", "%quenlo%", "%plenth accord%"]
    registry_df = DataFolder(spark, data_dir).table("community_registry")
    return report_community_trend(
        spark,
        *_resolve_paths(spark, data_dir),
        patterns,
        "day",
        "20171231120000",
        "20170101093000",
        communities=registry_df,
    )


def community_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly mentions of one term per community during March."""
    return report_community_trend(
        spark,
        *_resolve_paths(spark, data_dir),
        ["%zorvath%"],
        "hour",
        "20170301093000",
        "20170331230000",
    )


def community_trend_local_days(
    spark: SparkSession, data_dir: str, *, zone: str = "America/Chicago"
) -> DataFrame:
    """Count daily mentions of one word per community, using day boundaries in the given time zone."""
    return report_community_trend(
        spark,
        *_resolve_paths(spark, data_dir),
        ["% zorvath %"],
        "day",
        YEAR_START,
        YEAR_END,
        zone=zone,
    )


def term_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions of each of five terms per community."""
    patterns = ["% zorvath %", "%quenlo%", "% o'drevan %", "%glim_9%", "% DASKEL %"]
    return report_term_trend(
        spark, *_resolve_paths(spark, data_dir), patterns, "day", YEAR_START, YEAR_END
    )


def term_trend_hourly(
    spark: SparkSession, data_dir: str, *, community: str = "velmarnews"
) -> DataFrame:
    """Count hourly mentions of each of three terms in one community over a year."""
    patterns = ["% zorvath %", "% brimtax %", "%névrula%"]
    trend_df = report_term_trend(
        spark,
        *_resolve_paths(spark, data_dir),
        patterns,
        "hour",
        YEAR_START,
        YEAR_END,
        [community],
    )
    return trend_df.drop("subreddit")


def boolean_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly comments and authors for a search that combines terms with AND, OR and NOT."""
    search = {
        "and": ["%zorvath%", {"or": ["%quenlo%", "%brimtax%"]}, {"not": "%edit:%"}]
    }
    return report_search_trend(
        spark, *_resolve_paths(spark, data_dir), search, "month", YEAR_START, YEAR_END
    )


def trend_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = ("% zorvath %", "% quenlo %"),
    grain: str = "week",
    start: str = ISO_YEAR_START,
    end: str = YEAR_END,
) -> DataFrame:
    """Pivot a trend into a community-by-period matrix for a chart or spreadsheet."""
    periods = Periods.parse(start, end, grain)
    trend_df = community_trend(
        DataFolder(spark, data_dir).comments, None, patterns, periods
    )
    return pivot_series(trend_df, ["subreddit"], periods)


def stacked_term_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    patterns: Sequence[str] = (
        "% zorvath %",
        "% quenlo %",
        "% brimtax %",
        "% ulvane %",
    ),
    grain: str = "week",
    start: str = ISO_YEAR_START,
    end: str = YEAR_END,
) -> DataFrame:
    """Compute axis positions and segment bounds for a stacked bar chart of term counts per community."""
    trend_df = term_trend(
        DataFolder(spark, data_dir).comments,
        None,
        patterns,
        Periods.parse(start, end, grain),
    )
    return stack_series(trend_df, ["subreddit", "period"], "term_position")


def stacked_community_trend(
    spark: SparkSession, data_dir: str, *, first: str = "velmarnews"
) -> DataFrame:
    """Stack one word's weekly counts with ``first`` at the bottom, then registered communities by descending name."""
    registry_df = DataFolder(spark, data_dir).table("community_registry")
    names_df = build_name_table(
        spark, "subreddit", registry_df.union(spark.range(1).select(lit(first)))
    )
    sort_order = [col("subreddit") != first.lower(), desc("subreddit")]
    ranked_df = rank_all(
        names_df.withColumn("chart", lit(0)), ["chart"], sort_order, total_of="chart"
    )
    communities_df = ranked_df.selectExpr("subreddit", "rank AS subreddit_position")
    return report_stacked_communities(
        spark,
        *_resolve_paths(spark, data_dir),
        communities_df,
        ["% zorvath %"],
        "week",
        YEAR_START,
        "20171130235959",
    )


def _resolve_paths(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return the input path of the comment table and a new scratch folder for the output."""
    return DataFolder(spark, data_dir).path("community_comments"), make_scratch_folder(
        spark, "trend"
    )
