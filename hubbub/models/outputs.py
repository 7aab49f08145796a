"""Helpers for persisting models and evaluation metrics in a job's output directory."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from hubbub.sources.versions import get_latest_version_path, stage_version, write_report

log = logging.getLogger(__name__)

# Spark estimators require an iteration limit. This one is high enough that only convergence ends a fit.
UNLIMITED_ITERATIONS = 2**31 - 1


def save_and_reload(
    spark: SparkSession, model: PipelineModel, output_dir: str
) -> PipelineModel:
    """Publish a model and reload it, so that scoring uses exactly what was persisted."""
    with stage_version(spark, f"{output_dir}/model") as staging_dir:
        model.save(staging_dir)
    return load_model(spark, output_dir)


def load_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the latest model version from a job's output directory."""
    return PipelineModel.load(get_latest_version_path(spark, f"{output_dir}/model"))


def empty_predictions_or_raise(unscored_df: DataFrame, schema: str) -> DataFrame:
    """Handle an empty training set: return empty predictions, or raise if there are rows to score."""
    if not unscored_df.isEmpty():
        raise ValueError("there is nothing before the cutoff to learn from")
    return unscored_df.sparkSession.createDataFrame([], schema)


def report_metrics(metrics: DataFrame, output_dir: str) -> None:
    """Publish and log a single row of evaluation metrics."""
    log.info(
        "quality of %s: %s",
        output_dir,
        write_report(metrics, f"{output_dir}/quality").first().asDict(),
    )
