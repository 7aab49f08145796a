"""Bot detection: score how automated each author's behavior appears."""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    count,
    count_distinct,
    count_if,
    crc32,
    hour,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hubbub.functions.text import DELETED_BODIES, author_key, normalize_body
from hubbub.functions.times import VALID_TIME_RANGE, day_of, seconds_between
from hubbub.models.outputs import UNLIMITED_ITERATIONS, report_metrics, save_and_reload
from hubbub.operators.communities import count_by_hour_window
from hubbub.operators.copies import union_authored_comments, deduplicate_comments
from hubbub.operators.replies import with_parents
from hubbub.sources.scratch import materialize
from hubbub.sources.versions import write_report

# The score each signal yields on its own at its maximum. These weights are hand-picked, not fitted.
SIGNAL_WEIGHTS = {
    "sleeplessness": 0.6,
    "pace": 0.5,
    "reply_speed": 0.7,
    "repetition": 0.8,
}

_PRIOR_COMMENTS = 10
_NIGHT_HOURS = 6
_BUSY_DAY_COMMENTS = 50
_FAST_REPLY_SECONDS = 30
_HOLDOUT_MODULUS = 4


def compute_automation_scores(comments: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each author's automation ``score`` and its four underlying signals, all ranging from 0 to 1.

    * ``sleeplessness``: activity in their quietest six hours of the day, relative to a uniform distribution.
    * ``pace``: comments per active day, scaled so that 50 maps to 0.5.
    * ``reply_speed``: the fraction of their replies posted within 30 seconds.
    * ``repetition``: the fraction of their comments that duplicate an earlier one, ignoring numbers.

    Signals are smoothed toward zero for authors with few comments, and any strong signal raises the score.
    The score ranks accounts for manual review; it is not a calibrated probability.
    """
    signals = _compute_activity_signals(comments, history).join(
        _compute_reply_speed(comments), "author", "left"
    )
    human_score = math.prod(
        1 - col(name) * weight for name, weight in SIGNAL_WEIGHTS.items()
    )
    filled_signals = signals.fillna(0.0, subset=list(SIGNAL_WEIGHTS))
    return filled_signals.select(
        "author", "comments", *SIGNAL_WEIGHTS, (1 - human_score).alias("score")
    )


def calibrate_scores(
    scores: DataFrame, reviews: DataFrame, output_path: str
) -> DataFrame:
    """Calibrate :func:`compute_automation_scores` into the ``probability`` that a moderator would label the account a bot.

    Fits a logistic regression on the four signals, labeled by each author's latest decided review (returned
    as ``reviewed_as``). A quarter of the authors are ``held_out``. Writes the ``model``, ``probabilities``
    and ``quality`` metrics (ROC AUC, with the raw score as the baseline) to ``output_path``.
    """
    latest_label = max_by("automated", struct("reviewed_at", "review_id")).alias(
        "reviewed_as"
    )
    labels = (
        reviews.filter(isnotnull("automated"))
        .groupBy(author_key().alias("author"))
        .agg(latest_label)
    )
    derived_cols = {
        "label": col("reviewed_as").cast("double"),
        "held_out": crc32("author") % _HOLDOUT_MODULUS == 0,
    }
    examples = materialize(
        scores.join(labels, "author", "left").withColumns(derived_cols)
    )
    train_df = examples.filter("label IS NOT NULL AND NOT held_out")
    if train_df.isEmpty():
        raise ValueError("no reviewed author has comments to learn from")

    stages = [
        VectorAssembler(inputCols=list(SIGNAL_WEIGHTS), outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=UNLIMITED_ITERATIONS),
    ]
    model = save_and_reload(
        scores.sparkSession, Pipeline(stages=stages).fit(train_df), output_path
    )
    probability = F.round(vector_to_array("probability")[1], 6).alias("probability")
    predictions = model.transform(examples).select(
        *scores.columns, probability, "reviewed_as", "held_out"
    )
    result = write_report(predictions, f"{output_path}/probabilities")

    holdout_df = result.filter("held_out AND reviewed_as IS NOT NULL").withColumn(
        "label", derived_cols["label"]
    )
    auc_scores = [
        BinaryClassificationEvaluator(rawPredictionCol=name).evaluate(holdout_df)
        for name in ("probability", "score")
    ]
    metrics = holdout_df.agg(count("*"), *map(lit, auc_scores)).toDF(
        "authors", "roc_area", "baseline_roc_area"
    )
    report_metrics(metrics, output_path)
    return result


def _compute_activity_signals(comments: DataFrame, history: DataFrame) -> DataFrame:
    template_hash = xxhash64(regexp_replace(normalize_body(), r"\d+", "0"))
    posts = materialize(
        union_authored_comments(comments, history, "id", "created_utc", "body")
        .groupBy("author", "id")
        .agg(
            F.min(
                when(VALID_TIME_RANGE.contains("created_utc"), col("created_utc"))
            ).alias("time"),
            F.min(when(~col("body").isin("", *DELETED_BODIES), template_hash)).alias(
                "wording"
            ),
        )
        .select(
            "author", day_of("time").alias("day"), hour("time").alias("hour"), "wording"
        )
    )
    n_with_time = count("hour")
    n_with_body = count("wording")
    daily_rate = try_divide(n_with_time, count_distinct("day"))
    scaled_off_peak_count = array_min(count_by_hour_window(_NIGHT_HOURS)) * (
        24 / _NIGHT_HOURS
    )
    # Aggregate separately: in a single aggregation, the two distinct counts would shuffle all 24 counters three times per comment.
    by_author = posts.groupBy("author")
    return (
        by_author.agg(
            count("*").alias("comments"),
            _smoothed_ratio(scaled_off_peak_count, n_with_time).alias("sleeplessness"),
        )
        .join(
            by_author.agg(
                _smoothed_ratio(
                    n_with_time * daily_rate / (daily_rate + _BUSY_DAY_COMMENTS),
                    n_with_time,
                ).alias("pace")
            ),
            "author",
        )
        .join(
            by_author.agg(
                _smoothed_ratio(
                    n_with_body - count_distinct("wording"), n_with_body
                ).alias("repetition")
            ),
            "author",
        )
    )


def _compute_reply_speed(comments: DataFrame) -> DataFrame:
    replies = with_parents(
        deduplicate_comments(comments, "parent_id", "author", "created_utc"),
        "created_utc",
    )
    delay = seconds_between("parent_created_utc", "created_utc")
    fast_reply_ratio = _smoothed_ratio(
        count_if(delay <= _FAST_REPLY_SECONDS), count("*")
    )
    return (
        replies.filter(delay >= 0)
        .groupBy("author")
        .agg(fast_reply_ratio.alias("reply_speed"))
    )


def _smoothed_ratio(numerator: Column, denominator: Column) -> Column:
    """Return a ratio smoothed toward zero by adding a pseudocount of ordinary comments to the denominator."""
    return numerator / (denominator + _PRIOR_COMMENTS)
