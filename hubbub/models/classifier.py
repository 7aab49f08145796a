"""Predict which community a comment belongs to from its text.

The model is naive Bayes over a comment's distinct words. It is stored as two tables and applied with
joins, so neither the vocabulary nor the set of communities has to fit on a single machine.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    coalesce,
    col,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    when,
    xxhash64,
)

from hubbub.functions.text import DELETED_BODIES, words
from hubbub.functions.times import time_literal
from hubbub.models.outputs import report_metrics, empty_predictions_or_raise
from hubbub.operators.copies import deduplicate_comments
from hubbub.operators.skew import repartition_for_explode, lookup
from hubbub.sources.scratch import Workspace, materialize
from hubbub.sources.versions import get_latest_version_path, stage_version, write_report

_PREDICTIONS_SCHEMA = "id string, subreddit string, predicted string, confidence double"
_SMOOTHING = 0.1

# Sentinel token added to every comment. Its counts are the community sizes, and its weights are the class priors.
_ANY_WORD_TOKEN = ""

# Log weights are stored as integer multiples of this unit, so their sums do not depend on summation order.
_FIXED_POINT_UNIT = 1e-9


class Classifier(NamedTuple):
    """``weights`` has a row per observed word-community pair; ``communities`` has each community's base cost per word."""

    weights: DataFrame
    communities: DataFrame


def classify_comments(
    comments: DataFrame, cutoff: datetime, output_path: str
) -> DataFrame:
    """Train on the comments before ``cutoff`` and predict the community of the later ones.

    Training is single-pass and deterministic. Writes the ``model``, ``predictions`` and ``quality``
    metrics, including a majority-class baseline that always predicts the largest community.
    """
    spark = comments.sparkSession
    texts = materialize(
        deduplicate_comments(comments, "subreddit", "created_utc", "body").filter(
            ~col("body").isin("", *DELETED_BODIES)
        )
    )
    is_before_cutoff = col("created_utc") < time_literal(cutoff)
    if texts.filter(is_before_cutoff).isEmpty():
        return empty_predictions_or_raise(
            texts.filter(~is_before_cutoff), _PREDICTIONS_SCHEMA
        )

    _train_classifier(texts.filter(is_before_cutoff), output_path)
    model = load_classifier(spark, output_path)
    scored = predict_communities(model, texts.filter(~is_before_cutoff))
    predictions = write_report(
        scored.select("id", "subreddit", "predicted", "confidence"),
        f"{output_path}/predictions",
    )
    true_label = col("subreddit")
    majority_class = model.communities.orderBy(desc("comments"), "subreddit").first()
    metrics = predictions.agg(
        F.count("*").alias("comments"),
        avg((true_label == col("predicted")).cast("int")).alias("accuracy"),
        avg((true_label == majority_class.subreddit).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    report_metrics(metrics, output_path)
    return predictions


def load_classifier(spark: SparkSession, output_path: str) -> Classifier:
    """Load the latest model version from the job's output directory."""
    model_dir = get_latest_version_path(spark, f"{output_path}/model")
    return Classifier(
        *(spark.read.parquet(f"{model_dir}/{name}") for name in Classifier._fields)
    )


def predict_communities(model: Classifier, comments: DataFrame) -> DataFrame:
    """Add the ``predicted`` community for each comment body, and its probability as ``confidence``."""
    keyed_comments = comments.withColumn("_text", xxhash64("body"))
    comment_words = _explode_words(keyed_comments.select("_text", "body").distinct())
    vocabulary = model.weights.select("word").distinct()
    known_word_counts = (
        lookup(comment_words, vocabulary, ["word"])
        .groupBy("_text")
        .agg((F.count("*") - 1).alias("known"))
    )
    weight_sums = (
        lookup(comment_words, model.weights, ["word"])
        .groupBy("_text", "label")
        .agg(F.sum("weight").alias("evidence"))
    )
    scores = lookup(weight_sums, model.communities, ["label"]).join(
        known_word_counts, "_text"
    )
    with Workspace(comments.sparkSession) as workspace:
        scores = workspace.save(
            scores.selectExpr(
                "_text", "subreddit", "evidence + known * word_cost AS score"
            )
        )
        max_scores = scores.groupBy("_text").agg(F.max("score").alias("best"))
        predictions = (
            scores.join(max_scores, "_text")
            .groupBy("_text")
            .agg(
                F.min(when(col("score") == col("best"), col("subreddit"))).alias(
                    "predicted"
                ),
                F.round(
                    1 / F.sum(exp((col("score") - col("best")) * _FIXED_POINT_UNIT)), 9
                ).alias("confidence"),
            )
        )
        return lookup(keyed_comments, workspace.keep(predictions), ["_text"]).drop(
            "_text"
        )


def _train_classifier(comments: DataFrame, output_path: str) -> None:
    spark = comments.sparkSession
    is_word = col("word") != _ANY_WORD_TOKEN
    count = col("count")
    with Workspace(spark) as workspace, stage_version(
        spark, f"{output_path}/model"
    ) as model_dir:
        counts = workspace.save(
            _explode_words(comments.select("subreddit", "body"))
            .groupBy("word", "subreddit")
            .count()
        )
        vocab_size = counts.select("word").distinct().count()
        label = xxhash64("subreddit").alias("label")
        weight = when(is_word, log1p(count / _SMOOTHING)).otherwise(log(count))
        counts.select(
            "word", label, (weight / _FIXED_POINT_UNIT).cast("long").alias("weight")
        ).write.parquet(f"{model_dir}/weights")
        word_cost = -log((F.sum(count) - F.max(count)) / _SMOOTHING + vocab_size)
        aggregations = [
            F.max(count).alias("comments"),
            (word_cost / _FIXED_POINT_UNIT).cast("long").alias("word_cost"),
        ]
        counts.groupBy("subreddit", label).agg(*aggregations).write.parquet(
            f"{model_dir}/communities"
        )


def _explode_words(comments: DataFrame) -> DataFrame:
    distinct_words = array_distinct(words(coalesce("body", lit(""))))
    return (
        repartition_for_explode(comments)
        .withColumn("word", explode(array_append(distinct_words, _ANY_WORD_TOKEN)))
        .drop("body")
    )
