"""General-purpose column helpers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, from_json, lit

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace a null count or sum with zero."""
    return coalesce(value, lit(0))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, avoiding the conversion to double that ``/`` makes."""
    return call_function("div", dividend, divisor)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array, passed to Spark as a single literal regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
