"""Readers for the raw records that the collectors land as Parquet tables or JSON Lines.

A JSON line is *unreadable* if it is truncated, has a type mismatch or lacks its landing sequence number.
Unreadable lines never fail a job or affect other lines.
"""

import logging

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from hubbub.sources import files, schemas
from hubbub.sources.quarantine import set_aside
from hubbub.sources.scratch import cached

log = logging.getLogger(__name__)

FORMATS = ("parquet", "json")
UNREADABLE_COLUMN = "unreadable"

_QUARANTINED_LINES_SCHEMA = "file string, line string, copies long, reason string"


def read_landed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    quarantine: str | None = None,
    require_sequence: bool = True,
) -> DataFrame:
    """Read the valid records at or under ``path``. Unreadable lines are logged and written to ``quarantine``, if set."""
    records = open_landed(spark.read, path, schema, file_format, require_sequence)
    set_aside_unreadable(records, quarantine)
    return filter_readable(records)


def open_landed(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    schema: StructType,
    file_format: str,
    require_sequence: bool = True,
) -> DataFrame:
    """Load all records as a batch or stream. Unreadable lines populate only ``unreadable``, with their file and text.

    Jobs that do not need the landing sequence number can disable ``require_sequence`` to accept lines without one.
    """
    if file_format not in FORMATS:
        raise ValueError(
            f"format must be one of {', '.join(FORMATS)}; got {file_format!r}"
        )
    reader = reader.option("recursiveFileLookup", "true")
    if file_format == "parquet":
        return reader.schema(schema).parquet(path)

    parse_schema = StructType([*schema, StructField("_damaged", schemas.TEXT)])
    parsed = from_json("value", parse_schema, {"columnNameOfCorruptRecord": "_damaged"})
    # explode() forces each line to be parsed once and in full, so column pruning cannot affect its validity.
    lines = reader.text(path).filter(col("value").rlike(r"\S"))
    records = lines.select(
        "value", "_metadata.file_path", explode(array(parsed)).alias("record")
    )
    record = col("record")
    is_valid = (
        record["_damaged"].isNull()
        & (record[schema.names[0]] if require_sequence else record).isNotNull()
    )
    source = struct(col("file_path").alias("file"), col("value").alias("line"))
    fields = (when(is_valid, record[name]).alias(name) for name in schema.names)
    return records.select(*fields, when(~is_valid, source).alias(UNREADABLE_COLUMN))


def filter_readable(records: DataFrame) -> DataFrame:
    """Drop the unreadable lines from the output of :func:`open_landed`."""
    return (
        records.filter(isnull(UNREADABLE_COLUMN)).drop(UNREADABLE_COLUMN)
        if UNREADABLE_COLUMN in records.columns
        else records
    )


def set_aside_unreadable(records: DataFrame, quarantine: str | None) -> int:
    """Log and return the number of unreadable lines, and write them deduplicated to ``quarantine``, if set."""
    if UNREADABLE_COLUMN not in records.columns:
        return 0
    grouped = (
        records.filter(isnotnull(UNREADABLE_COLUMN))
        .select(f"{UNREADABLE_COLUMN}.*")
        .groupBy("file", "line")
    )
    distinct_df = grouped.agg(count("*").alias("copies")).withColumn(
        "reason", lit(UNREADABLE_COLUMN)
    )
    with cached(distinct_df) as distinct_count:
        if not distinct_count:
            return 0
        total_count, example_file = distinct_df.agg(
            F.sum("copies"), F.min("file")
        ).first()
        log.warning("%d lines are unreadable, such as in %s", total_count, example_file)
        if quarantine:
            set_aside(
                distinct_df, _quarantined_lines_path(quarantine), ["file", "line"]
            )
    return total_count


def unreadable_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the quarantined lines as ``(file, line, copies, reason)``."""
    paths = (
        [_quarantined_lines_path(quarantine)]
        if files.exists(spark, _quarantined_lines_path(quarantine))
        else []
    )
    return spark.read.schema(_QUARANTINED_LINES_SCHEMA).parquet(*paths)


def _quarantined_lines_path(quarantine: str) -> str:
    """Return the path for unreadable lines.

    The leading underscore hides it from readers of the quarantined rows, which have a different schema.
    """
    return f"{quarantine}/_unreadable/lines"
