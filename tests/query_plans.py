"""Test helpers for inspecting Spark query plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_shuffle_records(df: DataFrame) -> list[int]:
    """Execute the query and return the number of records written by each shuffle. The plan must not contain joins."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    record_counts = []
    while True:
        if node.nodeName() == "Exchange":
            record_counts.insert(
                0, node.metrics().apply("shuffleRecordsWritten").value()
            )
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        elif node.children().isEmpty():
            return record_counts
        else:
            node = node.children().head()
