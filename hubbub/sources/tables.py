"""Readers and writers for the stored tables.

Comments and submissions are partitioned by month. Within a partition the rows are sorted by an extra
``community`` column, the lowercased subreddit name, so Parquet statistics let readers skip other
communities without the many small files that partitioning by community would create. An existing
unpartitioned Parquet table is read and appended to without changing its layout.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lower
from pyspark.sql.types import StructField, StructType

from hubbub.functions.text import normalize_names
from hubbub.functions.times import TimeRange, month_label
from hubbub.sources import files, schemas
from hubbub.sources.versions import get_latest_version_path

_SORT_ORDER = ("month", "community", "created_utc")


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from a Parquet table."""
    return (
        spark.read.schema(schema)
        .parquet(get_latest_version_path(spark, path))
        .select(*schema.names)
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame if the table does not exist yet."""
    if files.exists(spark, path):
        return read_table(spark, path, schema)
    return spark.createDataFrame([], schema).limit(0)


def scan_comments(
    spark: SparkSession,
    path: str,
    communities: Iterable[str] | None = None,
    span: TimeRange | None = None,
) -> DataFrame:
    """Read the stored comments for the given communities and time range, skipping files that cannot match."""
    rows = open_comments(spark, path, communities)
    return (filter_time_range(rows, span) if span else rows).select(
        *schemas.COMMENTS.names
    )


def open_comments(
    spark: SparkSession, path: str, communities: Iterable[str] | None = None
) -> DataFrame:
    """Read the stored comments, optionally filtered by community.

    A partitioned table also exposes ``stored_month``, which :func:`filter_time_range` uses for partition pruning.
    """
    table_path = get_latest_version_path(spark, path)
    if files.list_partition_values(spark, table_path, "month"):
        layout_fields = [
            StructField(name, schemas.TEXT) for name in ("community", "month")
        ]
        rows = spark.read.schema(
            StructType([*schemas.COMMENTS, *layout_fields])
        ).parquet(table_path)
    else:
        rows = spark.read.schema(schemas.COMMENTS).parquet(table_path)
        rows = rows.select(
            *schemas.COMMENTS.names, lower("subreddit").alias("community")
        )
    if communities is not None:
        rows = rows.filter(col("community").isin(normalize_names(communities)))
    return rows.drop("community").withColumnRenamed("month", "stored_month")


def filter_time_range(rows: DataFrame, span: TimeRange) -> DataFrame:
    """Return the rows whose ``created_utc`` falls within the time range."""
    if "stored_month" in rows.columns:
        start_month, end_month = (
            f"{bound.year:04}{bound.month:02}" for bound in (span.start, span.end)
        )
        rows = rows.filter(col("stored_month").between(start_month, end_month))
    return rows.filter(span.contains("created_utc"))


def scan_community_tables(spark: SparkSession, store_path: str) -> DataFrame:
    """Read all comments from a store with one ``table=<name>`` partition per community.

    These tables leave ``subreddit`` empty, so it is populated from the table name.
    """
    schema = StructType([*schemas.COMMENTS, StructField("table", schemas.TEXT)])
    rows = spark.read.schema(schema).parquet(store_path)
    # Spark writes an empty name to its default partition, and reads that back as null.
    table_name = coalesce("table", lit(""))
    return rows.withColumn("subreddit", table_name).select(*schemas.COMMENTS.names)


def write_clustered(rows: DataFrame, path: str) -> None:
    """Write a full table partitioned by month, as a small number of evenly sized files.

    Range partitioning clusters a community's rows while still splitting a large community across files.
    """
    partitioned_df = _with_layout_columns(rows).repartitionByRange(*_SORT_ORDER, "id")
    partitioned_df.sortWithinPartitions(*_SORT_ORDER).write.partitionBy(
        "month"
    ).parquet(path)


def append_comments(rows: DataFrame, path: str) -> None:
    """Append to the comment table without deduplicating."""
    _append_by_month(rows.select(*schemas.COMMENTS.names), path)


def append_submissions(rows: DataFrame, path: str) -> None:
    """Append to the submission table without deduplicating."""
    _append_by_month(rows.select(*schemas.SUBMISSIONS.names), path)


def append_history(rows: DataFrame, path: str) -> None:
    """Atomically append one ``load`` partition to the history table. An unpartitioned table gets a plain append."""
    rows = rows.select(*schemas.HISTORY.names)
    if _is_unpartitioned(rows, path, "load"):
        files.create_append_writer(rows).parquet(path)
    else:
        files.write_once(rows, f"{path}/load={uuid.uuid4()}")


def _append_by_month(rows: DataFrame, path: str) -> None:
    table_path = get_latest_version_path(rows.sparkSession, path)
    if _is_unpartitioned(rows, table_path, "month"):
        files.create_append_writer(rows.hint("rebalance")).parquet(table_path)
        return
    rebalanced_df = files.rebalance_by_partition(
        _with_layout_columns(rows), "month"
    ).sortWithinPartitions(*_SORT_ORDER)
    files.create_append_writer(rebalanced_df).partitionBy("month").parquet(table_path)


def _with_layout_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"community": lower("subreddit"), "month": month_label("created_utc")}
    )


def _is_unpartitioned(rows: DataFrame, path: str, partition_col: str) -> bool:
    """Return whether the table has data files but no partition folders; Spark cannot read a mix of the two."""
    spark = rows.sparkSession
    if not files.exists(spark, path) or files.list_partition_values(
        spark, path, partition_col
    ):
        return False
    return bool(spark.read.schema(rows.schema).parquet(path).inputFiles())
