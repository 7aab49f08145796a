"""Helpers for reading document tables and joining operator findings back to their rows.

Findings are keyed by ``DOC_KEY``: the ``doc_id`` and a hash of the text. This matches them to the right
row even if ids are null or duplicated. Rows with the same id and text get the same findings.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

DOC_KEY = ("doc_id", "text_key")
DOC_KEY_SCHEMA = "doc_id long, text_key int"

_ID_SLOTS = 1 << 22


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit(""))


def select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``DOC_KEY``, a non-null ``text`` column and ``extra_cols``."""
    return docs.select(*_key_columns(), text_or_empty().alias("text"), *extra_cols)


def join_on_doc_key(
    keyed_docs: DataFrame, findings: DataFrame, how: str = "left"
) -> DataFrame:
    """Join two DataFrames on ``DOC_KEY`` using null-safe equality."""
    left, right = (
        df.withColumn("_key", _key_struct(*DOC_KEY)) for df in (keyed_docs, findings)
    )
    return left.join(right.drop(*DOC_KEY), "_key", how).drop("_key")


def split_by_findings(
    docs: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may have findings and rows that have none, without shuffling text.

    Ids are hashed into a fixed number of slots to bound the broadcast size. As more slots fill up,
    the first DataFrame gets more false positives, which affects performance but not correctness.
    """
    slot_col = _temp_column_name()
    slot = pmod(xxhash64(col("doc_id").cast("long")), lit(_ID_SLOTS))
    occupied_slots = broadcast(findings.select(slot.alias(slot_col)).distinct())
    return docs.join(occupied_slots, slot == col(slot_col), "left_semi"), docs.join(
        occupied_slots, slot == col(slot_col), "left_anti"
    )


def anti_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``DOC_KEY`` is not in ``findings``, preserving all columns."""
    key_col = _temp_column_name()
    finding_keys = findings.select(_key_struct(*DOC_KEY).alias(key_col))
    return docs.join(
        finding_keys, _key_struct(*_key_columns()) == col(key_col), "left_anti"
    )


def deduplicate_and_anti_join(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Like :func:`anti_join_findings`, but also deduplicate on ``DOC_KEY``. Both steps share one shuffle."""
    key_col = _temp_column_name()
    row_number_col = _temp_column_name()
    finding_keys = findings.select(_key_struct(*DOC_KEY).alias(key_col))
    unmatched_docs = docs.withColumn(key_col, _key_struct(*_key_columns())).join(
        finding_keys.hint("merge"), key_col, "left_anti"
    )
    sort_cols = [
        docs[f"`{name.replace('`', '``')}`"].cast("string")
        for name in docs.columns
        if name != "text"
    ]
    ranked_docs = unmatched_docs.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(key_col).orderBy(*sort_cols)),
    )
    return ranked_docs.filter(col(row_number_col) == 1).drop(key_col, row_number_col)


def rewrite_matched_texts(
    docs: DataFrame, findings: DataFrame, rewrite: Callable[[Column, Column], Column]
) -> DataFrame:
    """Replace each text in ``docs`` that has findings with ``rewrite(text, findings_struct)``.

    Nearly all other rows bypass both the shuffle and ``rewrite``, which must return the text
    unchanged when its findings are null. Null texts stay null.
    """
    key_col = _temp_column_name()
    findings_col = _temp_column_name()
    candidate_docs, unmatched_docs = split_by_findings(docs, findings)
    keyed_findings = findings.select(
        _key_struct(*DOC_KEY).alias(key_col),
        struct(*findings.drop(*DOC_KEY).columns).alias(findings_col),
    )
    # Precompute the join key. As a join expression, it would rehash both texts on every sort comparison.
    joined_docs = candidate_docs.withColumn(key_col, _key_struct(*_key_columns())).join(
        keyed_findings, key_col, "left"
    )
    rewritten_docs = joined_docs.withColumn(
        "text", when(isnotnull("text"), rewrite(text_or_empty(), col(findings_col)))
    )
    return rewritten_docs.drop(key_col, findings_col).union(
        unmatched_docs.withColumn("text", when(isnotnull("text"), text_or_empty()))
    )


def _key_columns() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        F.hash(col("text").cast("string")).alias("text_key"),
    ]


def _key_struct(*cols: Column | str) -> Column:
    """Build the join key as a struct. Both sides need exactly the same type for the join's shuffle to be reused."""
    return struct(*cols).cast(f"struct<{DOC_KEY_SCHEMA}>")


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
