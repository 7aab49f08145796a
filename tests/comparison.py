"""Helpers for comparing Spark results with DuckDB reference results."""

import importlib.util
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from hubbub.plans.catalog import PLANS


def get_reference_sql(plan_name: str) -> str | None:
    """Return the DuckDB reference query for a plan, or None if it has none."""
    module = f"{PLANS[plan_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), plan_name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(actual: pa.Table, data_dir: str | Path, sql: str) -> None:
    """Assert that the table has the same columns, types and rows as the query result, ignoring row order."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert list(map(_format_type, actual.schema.types)) == list(
        map(_format_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return _sorted_rows(df.toArrow())


def _format_type(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, comparing floating-point columns last because their final digits may differ."""
    sort_order = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.schema.types[index]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[index] is None, row[index]) for index in sort_order]
    )
