"""Submission score prediction from features available one hour after posting."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    hour,
    length,
    lit,
    log1p,
    lower,
    sqrt,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.functions.text import author_key
from hubbub.functions.times import time_literal
from hubbub.models.outputs import (
    UNLIMITED_ITERATIONS,
    report_metrics,
    save_and_reload,
    empty_predictions_or_raise,
)
from hubbub.operators.copies import deduplicate_submissions
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import materialize
from hubbub.sources.versions import write_report

_FEATURES = ["subreddit", "author", "domain", "hour", "early_comments", "title_length"]
_FEATURE_BUCKETS = 1 << 16

# Ridge penalty: the coefficient of a subreddit, author or domain with this many submissions is shrunk by half.
_PRIOR_SUBMISSIONS = 10


def predict_scores(
    submissions: DataFrame, comments: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on submissions before ``cutoff`` and predict ``ln(1 + score)`` for the rest.

    The model is a deterministic ridge regression over hashed features, so null and unseen values need
    no special handling. Writes ``model``, ``predictions`` and ``quality`` metrics against a baseline
    that always predicts the training mean.
    """
    examples = materialize(build_submission_features(submissions, comments))
    is_train = col("created_utc") < time_literal(cutoff)
    train_count, train_mean = (
        examples.filter(is_train).agg(count("*"), avg("actual")).first()
    )
    if not train_count:
        return empty_predictions_or_raise(
            examples, "id string, actual double, predicted double"
        )

    model = save_and_reload(
        submissions.sparkSession,
        _train(examples.filter(is_train), train_count),
        output_dir,
    )
    scored = model.transform(examples.filter(~is_train))
    predicted = F.round("prediction", 6).alias("predicted")
    predictions = write_report(
        scored.select("id", "actual", predicted), f"{output_dir}/predictions"
    )
    metrics = predictions.agg(
        count("*").alias("submissions"),
        _root_mean_squared_error(col("predicted")).alias("error"),
        _root_mean_squared_error(lit(train_mean)).alias("baseline_error"),
    )
    report_metrics(metrics, output_dir)
    return predictions


def build_submission_features(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Build the label (``actual``) for each scored submission, with features from its first hour only."""
    posts = deduplicate_submissions(
        submissions,
        "name",
        "subreddit",
        "author",
        "domain",
        "title",
        "created_utc",
        "score",
    ).dropna(subset=["created_utc", "score"])
    # If several submissions share a thread, use the earliest deadline so later comments leak into none of them.
    deadlines = posts.groupBy("name").agg(
        expr("min(created_utc) + INTERVAL 1 HOUR").alias("deadline")
    )
    early_comment_counts = (
        lookup(
            comments.select(col("link_id").alias("name"), "id", "created_utc"),
            deadlines,
            ["name"],
        )
        .filter(col("created_utc") < col("deadline"))
        .groupBy("name")
        .agg(count_distinct("id").alias("early_comments"))
    )
    return lookup(posts, early_comment_counts, ["name"], "left").select(
        "id",
        "created_utc",
        log1p(greatest("score", lit(0))).alias("actual"),
        "subreddit",
        author_key().alias("author"),
        lower("domain").alias("domain"),
        hour("created_utc").cast("string").alias("hour"),
        log1p(coalesce_zero("early_comments")).alias("early_comments"),
        log1p(coalesce_zero(length("title"))).alias("title_length"),
    )


def _train(train_df: DataFrame, train_count: int) -> PipelineModel:
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_FEATURE_BUCKETS
    )
    ridge = LinearRegression(
        labelCol="actual",
        regParam=_PRIOR_SUBMISSIONS / train_count,
        standardization=False,
    )
    ridge.setParams(solver="l-bfgs", maxIter=UNLIMITED_ITERATIONS)
    return Pipeline(stages=[hasher, ridge]).fit(train_df)


def _root_mean_squared_error(prediction: Column) -> Column:
    return sqrt(avg((prediction - col("actual")) ** 2))
