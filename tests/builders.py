"""Helpers for building small test tables. Columns omitted from a row default to null."""

import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def at(text: str) -> datetime:
    """Parse an ISO 8601 string that represents a UTC timestamp."""
    return datetime.fromisoformat(text)


def to_epoch(timestamp: datetime | str) -> float:
    """Convert a UTC timestamp to epoch seconds."""
    return (
        (at(timestamp) if isinstance(timestamp, str) else timestamp)
        - datetime(1970, 1, 1)
    ).total_seconds()


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame from dicts, or from tuples in schema order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_rows(table_dir: Path, schema: StructType, rows: list[dict]) -> str:
    """Append the rows to a Parquet directory as one new file, and return the directory path."""
    table_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(schema, rows), table_dir / f".{filename}")
    (table_dir / f".{filename}").rename(table_dir / filename)
    return str(table_dir)


def _to_arrow_table(schema: StructType, rows: list[dict] | list[tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
