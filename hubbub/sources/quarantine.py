"""Quarantine storage for rejected rows that need manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hubbub.sources import files


def set_aside(rows: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append rows to a quarantine, skipping those already present. ``keys`` identify each row's landed record."""
    spark = rows.sparkSession
    if files.exists(spark, path):
        if rows.isEmpty():
            return
        existing_keys = spark.read.schema(rows.select(*keys).schema).parquet(path)
        rows = rows.join(existing_keys, list(keys), "left_anti").select(*rows.columns)
    files.create_append_writer(rows.hint("rebalance")).parquet(path)
