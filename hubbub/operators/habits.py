"""Author activity over time: posting rate, inactivity gaps, sessions and flair history.

Most functions take ``posting_times``, the output of :func:`hubbub.operators.copies.get_posting_times`.
Bots can heavily skew the data, so no function sorts all of an author's comments in one task. Comments
are sorted within time buckets or evenly sized slices, and only one summary row of each is sorted per author.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
)

from hubbub.functions.times import (
    MICROS_PER_SECOND,
    day_of,
    from_micros,
    epoch_hour,
    hour_start,
    micros_between,
    month_start,
    period_key,
    to_micros,
)
from hubbub.operators.copies import deduplicate_comments
from hubbub.operators.skew import with_range_slices, leader, mark_median_values


def posting_rate(posting_times: DataFrame) -> DataFrame:
    """Compute each author's comments per active day and peak clock hour."""
    hourly = posting_times.groupBy(
        "author",
        day_of("created_utc").alias("day"),
        epoch_hour("created_utc").alias("hour"),
    )
    comment_count = F.sum("count")
    active_days = count_distinct("day")
    return (
        hourly.count()
        .groupBy("author")
        .agg(
            comment_count.alias("comments"),
            active_days.alias("active_days"),
            count("*").alias("active_hours"),
            (comment_count / active_days).alias("per_active_day"),
            leader("hour", col("count")).alias("peak_hour"),
            F.max("count").alias("peak_comments"),
        )
        .withColumn("peak_hour", period_key(hour_start("peak_hour"), "hour"))
    )


def longest_gap(posting_times: DataFrame) -> DataFrame:
    """Compute the longest and median gap between comments for each author with at least two comments."""
    histogram = (
        _compute_gaps(posting_times)
        .groupBy("author", "micros")
        .agg(F.sum("count").alias("count"), F.min("since").alias("since"))
    )
    gap_stats = (
        mark_median_values(histogram, ["author"], "micros")
        .groupBy("author")
        .agg(
            max_by("since", "micros").alias("since"),
            F.max("micros").alias("micros"),
            avg("middle").alias("middle"),
        )
    )
    return gap_stats.select(
        "author",
        col("since").alias("gap_start"),
        from_micros(to_micros("since") + col("micros")).alias("gap_end"),
        (col("micros") / MICROS_PER_SECOND).alias("longest_seconds"),
        (col("middle") / MICROS_PER_SECOND).alias("median_seconds"),
    )


def usage_timeline(posting_times: DataFrame) -> DataFrame:
    """Compute zero-filled monthly comment counts and a running total from each author's first to last active month."""
    author_window = Window.partitionBy("author").orderBy("active")
    fill_end_month = coalesce(
        add_months(lead("active").over(author_window), -1), "active"
    )
    monthly = (
        posting_times.groupBy("author", month_start("created_utc").alias("active"))
        .count()
        .withColumns(
            {
                "running_total": F.sum("count").over(author_window),
                "last_silent": fill_end_month,
            }
        )
        .withColumn(
            "month",
            explode(sequence("active", "last_silent", expr("INTERVAL 1 MONTH"))),
        )
    )
    comment_count = when(col("month") == col("active"), col("count")).otherwise(0)
    period = period_key("month", "month")
    return monthly.select(
        "author",
        period.alias("period"),
        comment_count.alias("comments"),
        "running_total",
    )


def sessions(posting_times: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessionize each author's comments, starting a new session after a gap longer than ``gap_minutes``.

    Comments in the same time bucket of that width always share a session, so only buckets are sorted.
    """
    gap_micros = gap_minutes * 60 * MICROS_PER_SECOND
    buckets = posting_times.groupBy(
        "author", floor(to_micros("created_utc") / gap_micros)
    ).agg(
        F.min("created_utc").alias("started"),
        F.max("created_utc").alias("ended"),
        count("*").alias("comments"),
    )
    author_window = Window.partitionBy("author").orderBy("started")
    is_same_session = (
        micros_between(lag("ended").over(author_window), "started") <= gap_micros
    )
    return (
        buckets.withColumn("opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("opens").over(author_window).cast("int"))
        .groupBy("author", "session_no")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("comments").alias("comments"),
        )
    )


def flair_history(comments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 flair history per author and community, with one ``version`` per run of the same flair."""
    keys = ["author", "subreddit"]
    order_cols = ["created_utc", "id"]
    flair_events = (
        deduplicate_comments(comments, *keys, "created_utc", "author_flair_text")
        .dropna(subset=["author", "created_utc"])
        .select(
            *keys, *order_cols, coalesce("author_flair_text", lit("")).alias("flair")
        )
    )
    slice_keys = [*keys, "slice"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    flair_changed = coalesce(
        lag("flair").over(slice_window) != col("flair"), lit(False)
    )
    runs = (
        with_range_slices(flair_events, keys, order_cols)
        .withColumn("changes", flair_changed.cast("int"))
        .withColumn("run", F.sum("changes").over(slice_window))
        .groupBy(*slice_keys, "run", "flair")
        .agg(F.min("created_utc").alias("since"), count("*").alias("comments"))
    )
    run_end = coalesce(
        lead("since").over(Window.partitionBy(*slice_keys).orderBy("run")),
        "next_slice_since",
    )
    return (
        runs.join(_compute_slice_start_versions(runs, keys), slice_keys)
        .withColumns(
            {
                "version": (col("first_version") + col("run")).cast("int"),
                "until": run_end,
            }
        )
        .groupBy(*keys, "version", "flair")
        .agg(
            F.min("since").alias("valid_from"),
            max_by("until", "slice").alias("valid_to"),
            F.sum("comments").alias("comments"),
        )
    )


def _compute_slice_start_versions(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the version of each slice's first run, which may continue the previous slice's last run."""
    slice_stats = runs.groupBy(*keys, "slice").agg(
        min_by("flair", "run").alias("first_flair"),
        max_by("flair", "run").alias("last_flair"),
        F.max("run").alias("inner_changes"),
        F.min("since").alias("since"),
    )
    key_window = Window.partitionBy(*keys).orderBy("slice")
    starts_new_run = ~lag("last_flair").over(key_window).eqNullSafe(col("first_flair"))
    return slice_stats.withColumn(
        "new_runs", starts_new_run.cast("int") + col("inner_changes")
    ).select(
        *keys,
        "slice",
        (F.sum("new_runs").over(key_window) - col("inner_changes")).alias(
            "first_version"
        ),
        lead("since").over(key_window).alias("next_slice_since"),
    )


def _compute_gaps(posting_times: DataFrame) -> DataFrame:
    """Return ``(author, since, micros, count)`` for all zero-length, intra-hour and inter-hour comment gaps."""
    events = posting_times.select(
        "author",
        epoch_hour("created_utc").alias("hour"),
        col("created_utc").alias("since"),
    )
    hour_window = Window.partitionBy("author", "hour").orderBy("since")
    timestamps = (
        events.groupBy("author", "hour", "since")
        .count()
        .withColumn("next", lead("since").over(hour_window))
    )
    zero_gap = struct(
        lit(0).cast("long").alias("micros"), (col("count") - 1).alias("count")
    )
    next_gap = struct(
        micros_between("since", "next").alias("micros"),
        lit(1).cast("long").alias("count"),
    )
    intra_hour_gaps = timestamps.select(
        "author", "since", inline(array(zero_gap, next_gap))
    )

    hour_bounds = events.groupBy("author", "hour").agg(
        F.min("since").alias("first"), F.max("since").alias("last")
    )
    next_first_ts = lead("first").over(Window.partitionBy("author").orderBy("hour"))
    inter_hour_gaps = hour_bounds.select(
        "author", "last", micros_between("last", next_first_ts), lit(1)
    )
    return intra_hour_gaps.union(inter_hour_gaps).filter(
        col("micros").isNotNull() & (col("count") > 0)
    )
