"""Daily comment volume forecasts per subreddit."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    when,
)

from hubbub.functions.times import TimeRange, day_of
from hubbub.models.outputs import report_metrics
from hubbub.sources.scratch import materialize
from hubbub.sources.tables import filter_time_range
from hubbub.sources.versions import write_report

# Comments are bursty, so a subreddit needs this many before its weekday pattern weighs as much as the site-wide prior.
_PRIOR_COMMENTS = 5000
_MIN_HISTORY_DAYS = 28


def forecast_volume(
    comments: DataFrame,
    first_day: date,
    last_day: date,
    output_dir: str,
    horizon_days: int = 28,
    half_life_days: int = 56,
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and forecast the next ``horizon_days`` days.

    Each forecast is the subreddit's level (an exponentially weighted mean of its daily comment counts)
    times a weekday factor. The model is deterministic. Writes ``forecasts`` with the ``actual`` counts,
    and ``quality`` metrics against a seasonal naive baseline that repeats the last week.
    """
    time_range = TimeRange.of_days(first_day, last_day + timedelta(days=horizon_days))
    daily_counts = materialize(
        filter_time_range(comments, time_range)
        .groupBy(
            lower("subreddit").alias("subreddit"), day_of("created_utc").alias("day")
        )
        .agg(count_distinct("id").alias("actual"))
    )
    train_df = daily_counts.withColumn("age", datediff(lit(last_day), "day")).filter(
        col("age") >= 0
    )
    # The phase is a weekday index, counted backwards from the last training day.
    phase = pmod(-col("ahead"), lit(7))
    forecasts = (
        _fit_seasonal_model(train_df, (last_day - first_day).days + 1, half_life_days)
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("day", date_add(lit(last_day), col("ahead")))
        .join(daily_counts, ["subreddit", "day"], "left")
        .select(
            "subreddit",
            "day",
            coalesce("actual", lit(0)).alias("actual"),
            F.round(col("level") * col("factors")[phase], 6).alias("forecast"),
            col("last_week")[phase].alias("baseline"),
        )
    )
    forecasts = write_report(forecasts, f"{output_dir}/forecasts")
    prediction_cols = {
        "squared_error": "forecast",
        "baseline_squared_error": "baseline",
    }
    error_sums = (
        F.sum((col(column) - col("actual")) ** 2).alias(metric)
        for metric, column in prediction_cols.items()
    )
    report_metrics(forecasts.agg(*error_sums), output_dir)
    return forecasts.drop("baseline")


def _fit_seasonal_model(
    train_df: DataFrame, num_days: int, half_life_days: int
) -> DataFrame:
    """Compute each subreddit's ``level``, plus its weekday ``factors`` and ``last_week`` counts indexed by phase."""
    count, age = col("actual"), col("age")
    phase_totals = array(
        *(F.sum(when(age % 7 == phase, count).otherwise(0)) for phase in range(7))
    )
    site_totals = [total or 0 for total in train_df.agg(phase_totals).first()[0]]
    factors = []
    for phase in range(7):
        prior = _PRIOR_COMMENTS * site_totals[phase] / max(sum(site_totals), 1)
        share = (phase_totals[phase] + prior) / (F.sum(count) + _PRIOR_COMMENTS)
        occurrences = len(range(phase, num_days, 7))
        factors.append(share * num_days / occurrences if occurrences else lit(1.0))

    # Days without comments count as zeros, but only from roughly when the subreddit first appears.
    decay = 0.5 ** (1 / half_life_days)
    history_days = least(
        greatest(F.max(age) + 1, lit(_MIN_HISTORY_DAYS)), lit(num_days)
    )
    total_weight = (1 - F.pow(decay, history_days)) / (1 - decay)
    return train_df.groupBy("subreddit").agg(
        (F.sum(count * F.pow(decay, age)) / total_weight).alias("level"),
        array(*factors).alias("factors"),
        array(
            *(F.sum(when(age == phase, count).otherwise(0)) for phase in range(7))
        ).alias("last_week"),
    )
