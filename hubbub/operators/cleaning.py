"""Normalization of raw records and validation against table constraints.

The ``normalize`` functions pass through extra columns, such as the landing sequence number that orders a load.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, struct

from hubbub.functions.text import clean_author_name, edited_flag, strip_nul
from hubbub.functions.times import from_epoch
from hubbub.sources.schemas import COMMENT_LIMITS

# Text columns to validate, in order, mapped to their maximum length in characters (None for no limit).
ColumnLengthLimits = Mapping[str, int | None]


def normalize_comments(raw_df: DataFrame) -> DataFrame:
    """Normalize raw comments to the comment table schema, for both batch and streaming input."""
    return _normalize(raw_df, "body").withColumns(
        {"subreddit": lower("subreddit"), "edited": edited_flag()}
    )


def normalize_history(raw_df: DataFrame) -> DataFrame:
    """Normalize raw comments to the history table schema."""
    return _normalize(raw_df, "body").drop("parent_id", "link_id", "edited")


def normalize_submissions(raw_df: DataFrame) -> DataFrame:
    """Normalize raw submissions to the submission table schema."""
    return _normalize(raw_df, "selftext")


def with_validation_errors(df: DataFrame, limits: ColumnLengthLimits) -> DataFrame:
    """Add ``reason`` and ``column_name`` for each row's first validation error; both are null for valid rows.

    The reasons, in order of precedence, are ``null_id``, ``too_long`` and ``nul_character``.
    """
    checks = [("id IS NULL", "null_id", "id")]
    checks += [
        (f"length({name}) > {limit}", "too_long", name)
        for name, limit in limits.items()
        if limit is not None
    ]
    checks += [(f"contains({name}, char(0))", "nul_character", name) for name in limits]
    when_clauses = " ".join(
        f"WHEN {condition} THEN array('{reason}', '{name}')"
        for condition, reason, name in checks
    )
    checked_df = df.withColumn("_fault", expr(f"CASE {when_clauses} END"))
    return checked_df.selectExpr(
        "* EXCEPT (_fault)", "_fault[0] AS reason", "_fault[1] AS column_name"
    )


def with_raw_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Annotate unmodified raw comments with the validation errors that would remain after cleaning."""
    limits = {
        name.replace("_css", "_css_class"): limit
        for name, limit in COMMENT_LIMITS.items()
    }
    stripped_df = raw_df.withColumns(
        {"_raw": struct("*"), "author": strip_nul("author"), "body": strip_nul("body")}
    )
    return with_validation_errors(stripped_df, limits).select(
        "_raw.*", "reason", "column_name"
    )


def split_rejects(
    df: DataFrame, limits: ColumnLengthLimits
) -> tuple[DataFrame, DataFrame]:
    """Split into valid and rejected rows. Rejected rows include ``reason`` and ``column_name``."""
    checked_df = with_validation_errors(df, limits)
    is_valid = col("reason").isNull()
    return checked_df.filter(is_valid).drop("reason", "column_name"), checked_df.filter(
        ~is_valid
    )


def _normalize(raw_df: DataFrame, text_col: str) -> DataFrame:
    cleaned_cols = {
        "author": clean_author_name(),
        text_col: strip_nul(text_col),
        "created": from_epoch("created"),
        "created_utc": from_epoch("created_utc"),
    }
    return raw_df.withColumns(cleaned_cols).withColumnRenamed(
        "author_flair_css_class", "author_flair_css"
    )
