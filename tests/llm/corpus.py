"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "text_key",
        "_key",
        "_route",
        "n_words",
        "host",
        "kept",
        "count",
        "node",
        "row",
        "class_id",
        "start",
        "end",
    ),
    *(
        "spans",
        "terms",
        "term",
        "score",
        "labels",
        "ids",
        "length",
        "offset",
        "held_out",
        "item_id",
        "a.b",
    ),
)


def prose(seed: int, n_words: int) -> list[str]:
    """Generate random words whose trigrams almost never repeat, within a text or across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(["an", "be", "ço", "di", "ül", "ka", "mo", "re"], k=3))
        for _ in range(n_words)
    ]


def text(seed: int, n_words: int) -> str:
    """Return the words from :func:`prose` joined with spaces."""
    return " ".join(prose(seed, n_words))


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0 and at most three partitions."""
    rows = [
        {"doc_id": doc_id, "text": doc_text, "source": "site"}
        for doc_id, doc_text in enumerate(texts)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, rows).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_rows(duplicate_text: str) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a reused ID and a null ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, text(904, 120_000)),
        (5, "x" * 300_000),
        (6, duplicate_text),
        (6, duplicate_text),
        (6, text(906, 60)),
        (None, text(907, 60) + " \0 🚀\u00a0\u2028"),
    ]


def make_edge_case_documents(spark: SparkSession, duplicate_text: str) -> DataFrame:
    """Create a DataFrame from :func:`make_edge_case_rows`, with null metadata and extra conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, make_edge_case_rows(duplicate_text)).coalesce(2)
    )
