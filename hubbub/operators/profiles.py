"""Author profiles: comment activity by day of week, hour and community.

All results have lowercased author and community names and exclude deleted accounts.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    lit,
    lower,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.functions.text import author_key, percent_label
from hubbub.functions.times import (
    COMPAT_DAY_LABELS,
    DAY_LABELS,
    HOURS_PER_WEEK,
    VALID_TIME_RANGE,
    dow_hour,
    local_time,
)
from hubbub.operators.selection import (
    Names,
    filter_authors,
    filter_communities,
    build_name_table,
)
from hubbub.operators.skew import leader, lookup
from hubbub.operators.trends import union_series
from hubbub.sources.scratch import materialize

# Hourly schedule columns: h1 starts at 00:00 and h24 starts at 23:00.
HOUR_COLUMNS = tuple(f"h{hour + 1}" for hour in range(24))


def author_activity(
    history: DataFrame, comments: DataFrame, registry: DataFrame, authors: Names = None
) -> DataFrame:
    """Return one row per author and comment id from the history and the registered communities.

    If a comment is in both tables, the history takes precedence and is recorded as its ``source``.
    Resolving this in the deduplication aggregate needs one shuffle and avoids joining the tables.
    """
    history_df, community_df = _filter_profile_sources(
        history, comments, registry, authors
    )
    combined = union_series(
        {"history": history_df, "community": community_df}, "source"
    )
    in_history = col("source") == "history"
    has_history = F.max(in_history)
    resolved_cols = (
        when(has_history, F.min(when(in_history, col(name))))
        .otherwise(F.min(name))
        .alias(name)
        for name in ("subreddit", "created_utc")
    )
    source = when(has_history, "history").otherwise("community")
    return combined.groupBy("author", "id").agg(*resolved_cols, source.alias("source"))


def exclude_history(comments: DataFrame, history: DataFrame) -> DataFrame:
    """Return comments with no match in the history on id and case-sensitive author name."""
    return lookup(
        comments,
        history.select("author", "id").distinct(),
        ["author", "id"],
        "left_anti",
    )


def user_schedule(
    history: DataFrame,
    comments: DataFrame,
    registry: DataFrame,
    authors: Names = None,
    compat: bool = False,
    zone: str = "UTC",
) -> DataFrame:
    """Return seven ``(author, dow, h1..h24)`` rows per author, zero-filled for requested authors with no comments.

    Each comment is counted once. ``compat`` reproduces legacy reports instead, which count stored rows,
    ignore out-of-range timestamps, and double-count a comment if its author has uppercase letters in the history.
    """
    if compat:
        history_df, community_df = _filter_profile_sources(
            history, comments, registry, authors
        )
        valid_time = when(VALID_TIME_RANGE.contains("created_utc"), col("created_utc"))
        activity = history_df.unionByName(
            exclude_history(community_df, history)
        ).withColumn("created_utc", valid_time)
    else:
        activity = author_activity(history, comments, registry, authors)
    if authors is not None:
        requested_authors = build_name_table(history.sparkSession, "author", authors)
        activity = activity.unionByName(requested_authors, allowMissingColumns=True)
    return pivot_schedule(count_by_dow_hour(activity, "author", zone), "author", compat)


def schedules_by_source(
    history: DataFrame,
    comments: DataFrame,
    communities: DataFrame,
    authors: Names = None,
    zone: str = "UTC",
) -> DataFrame:
    """Return ``(author, source, subreddit, dow, h1..h24)``: each author's schedules by source, plus a ``total``.

    There is one schedule for the ``history`` and one for each ``community`` that contributes additional comments.
    """
    community = when(col("source") == "community", col("subreddit")).alias("subreddit")
    activity = author_activity(history, comments, communities, authors)
    counts = count_by_dow_hour(
        activity.withColumn("part", struct("author", "source", community)), "part", zone
    )
    by_source = materialize(
        pivot_schedule(counts, "part").select("part.*", "dow", *HOUR_COLUMNS)
    )
    return by_source.unionByName(
        sum_schedules(by_source).withColumn("source", lit("total")),
        allowMissingColumns=True,
    )


def count_by_dow_hour(df: DataFrame, key: str, zone: str = "UTC") -> DataFrame:
    """Return row counts as ``(key, dow, hour, count)``. Null timestamps are grouped under a null day and hour."""
    return df.groupBy(key, *dow_hour(local_time("created_utc", zone))).count()


def weekly_counts(cells: DataFrame, key: str) -> DataFrame:
    """Return each key's ``total`` and a ``week`` map from hour of week (0 to 167) to count."""
    hour_of_week = col("dow") * 24 + col("hour")
    entries = collect_list(
        when(hour_of_week.isNotNull(), struct(hour_of_week, "count"))
    )
    return cells.groupBy(key).agg(
        map_from_entries(entries).alias("week"), F.sum("count").alias("total")
    )


def pivot_schedule(cells: DataFrame, key: str, compat: bool = False) -> DataFrame:
    """Pivot day-of-week and hour counts into seven ``dow, h1..h24`` rows per key, starting with Sunday."""
    labels = lit(list(COMPAT_DAY_LABELS if compat else DAY_LABELS))
    days = weekly_counts(cells, key).select(
        key, "week", posexplode(labels).alias("day", "dow")
    )
    hour_exprs = (
        f"coalesce(week[day * 24 + {hour}], 0) AS {name}"
        for hour, name in enumerate(HOUR_COLUMNS)
    )
    return days.selectExpr(key, "dow", *hour_exprs)


def sum_schedules(*schedules: DataFrame, key: str = "author") -> DataFrame:
    """Sum schedules element-wise, for example to combine separate archives."""
    sums = (F.sum(name).alias(name) for name in HOUR_COLUMNS)
    return reduce(DataFrame.unionByName, schedules).groupBy(key, "dow").agg(*sums)


def community_schedule(comments: DataFrame, zone: str) -> DataFrame:
    """Return each community's comment count and share for all 168 hours of the week in the given time zone."""
    valid_comments = (
        comments.filter(VALID_TIME_RANGE.contains("created_utc"))
        .groupBy(lower("subreddit").alias("subreddit"), "id")
        .agg(F.min("created_utc").alias("created_utc"))
    )
    weekly = weekly_counts(
        count_by_dow_hour(valid_comments, "subreddit", zone), "subreddit"
    )
    hourly = weekly.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    )
    count = coalesce_zero(expr("week[slot]"))
    return hourly.select(
        "subreddit",
        lit(list(DAY_LABELS))[expr("slot div 24")].alias("dow"),
        (col("slot") % 24).alias("hour"),
        count.alias("comments"),
        (count / col("total")).alias("share"),
    )


def user_breakdown(history: DataFrame, authors: Names = None) -> DataFrame:
    """Return the comment count, share and rank of every community in each author's history."""
    counts = count_by_community(filter_authors(history, authors))
    return rank_communities(with_community_share(counts)).select(
        "author",
        "subreddit",
        "post_count",
        "total",
        "share",
        percent_label("post_count", "total").alias("percent_label"),
        "rank",
    )


def count_by_community(history: DataFrame) -> DataFrame:
    """Return ``(author, subreddit, post_count)``. Conflicting duplicates use the minimum subreddit name."""
    comments = (
        filter_known_authors(history)
        .groupBy("author", "id")
        .agg(F.min("subreddit").alias("subreddit"))
    )
    return comments.groupBy("author", "subreddit").agg(F.count("*").alias("post_count"))


def with_author_total(counts: DataFrame) -> DataFrame:
    """Add ``total``, the sum of the author's counts across communities."""
    return counts.withColumn(
        "total", F.sum("post_count").over(Window.partitionBy("author"))
    )


def with_community_share(counts: DataFrame) -> DataFrame:
    """Add the author's ``total`` and each community's ``share`` of it."""
    return with_author_total(counts).withColumn(
        "share", col("post_count") / col("total")
    )


def rank_communities(counts: DataFrame) -> DataFrame:
    """Add each community's ``rank`` per author by descending post count, breaking ties by name."""
    window = Window.partitionBy("author").orderBy(
        desc("post_count"), asc_nulls_last("subreddit")
    )
    return counts.withColumn("rank", row_number().over(window))


def activity_span(history: DataFrame) -> DataFrame:
    """Return each author's ``newest`` and ``oldest`` comment timestamps and ``total`` comment count."""
    return (
        filter_known_authors(history)
        .groupBy("author")
        .agg(
            F.max("created_utc").alias("newest"),
            F.min("created_utc").alias("oldest"),
            count_distinct("id").alias("total"),
        )
    )


def profile_summary(schedule: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Return one row per author in the schedule with their total, top community and 168 hourly counts."""
    days = sort_array(collect_list(struct("dow", array(*HOUR_COLUMNS).alias("hours"))))
    weekly = schedule.groupBy("author").agg(flatten(days["hours"]).alias("schedule"))
    top_communities = breakdown.groupBy("author").agg(
        F.max("total").alias("total"),
        leader("subreddit", col("post_count")).alias("top_subreddit"),
        F.max(when(col("subreddit").isNotNull(), col("post_count"))).alias("top_count"),
    )
    joined = weekly.join(top_communities, "author", "left").fillna(
        0, subset=["total", "top_count"]
    )
    return joined.select("author", "total", "top_subreddit", "top_count", "schedule")


def filter_known_authors(df: DataFrame) -> DataFrame:
    """Return rows with a known author, with ``author`` and ``subreddit`` lowercased."""
    normalized = df.withColumns(
        {"author": author_key(), "subreddit": lower("subreddit")}
    )
    return normalized.filter(col("author").isNotNull())


def _filter_profile_sources(
    history: DataFrame, comments: DataFrame, registry: DataFrame, authors: Names
) -> tuple[DataFrame, DataFrame]:
    """Return the given authors' history rows and their comments in registered communities."""
    history_df, community_df = (
        filter_known_authors(filter_authors(df, authors)).select(
            "author", "id", "subreddit", "created_utc"
        )
        for df in (history, comments)
    )
    return history_df, filter_communities(community_df, registry)
