"""Normalization and tokenization of names, text and URLs."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    lower,
    nanvl,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substr,
    substring_index,
    trim,
    when,
)

from hubbub.functions.columns import ColumnOrName, column, integer_divide

NUL = "\x00"

# Sentinel values for deleted accounts and deleted comment bodies in the stored tables.
DELETED_AUTHOR = "None"
DELETED_BODIES = ("[deleted]", "[removed]")

# The parent_id prefix indicates whether the parent is a comment or a submission.
COMMENT_ID_PREFIX = "t1_"
SUBMISSION_ID_PREFIX = "t3_"

WORD_PATTERN = r"[\p{L}\p{N}]+"


def normalize_names(names: Iterable[str]) -> list[str]:
    """Lowercase, deduplicate and sort user-supplied names for comparison."""
    if isinstance(names, str):
        raise TypeError(f"expected a list of names, got the text {names!r}")
    return sorted({name.lower() for name in names})


def strip_nul(text: ColumnOrName) -> Column:
    """Remove NUL characters (U+0000), which relational databases reject."""
    return replace(text, lit(NUL), lit(""))


def clean_author_name(author: ColumnOrName = "author") -> Column:
    """Clean a raw author name for storage: strip U+0000 and use ``"None"`` for a deleted account."""
    return coalesce(strip_nul(author), lit(DELETED_AUTHOR))


def author_key(author: ColumnOrName = "author") -> Column:
    """Return the lowercased name that identifies an author in reports, or null for a deleted account."""
    return nullif(lower(author), lit(DELETED_AUTHOR.lower()))


def edited_flag(edited: ColumnOrName = "edited") -> Column:
    """Check whether a comment was edited. The source value is either a boolean or the edit's epoch time."""
    edited = column(edited)
    edit_epoch = nanvl(edited.try_cast("double"), lit(0.0))
    return coalesce((edited == "true") | (edit_epoch != 0), lit(False))


def parent_comment(parent_id: ColumnOrName = "parent_id") -> Column:
    """Return the parent comment's id, or null if the parent is not a comment."""
    parent_id = column(parent_id)
    unprefixed_id = substr(parent_id, lit(len(COMMENT_ID_PREFIX) + 1))
    return when(parent_id.startswith(COMMENT_ID_PREFIX), unprefixed_id)


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase alphanumeric words, preserving their order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def normalize_body(body: ColumnOrName = "body") -> Column:
    """Lowercase the body and normalize its whitespace so that copy-pasted duplicates compare equal."""
    body = column(body)
    # Most bodies have no whitespace to collapse, and these checks are much cheaper than the regex replacement.
    needs_collapse = (
        body.contains("\n")
        | body.contains("  ")
        | body.contains("\t")
        | body.contains("\r")
    )
    return trim(
        lower(
            when(needs_collapse, regexp_replace(body, r"[ \t\r\n]+", " ")).otherwise(
                body
            )
        )
    )


def canonical_link(url: ColumnOrName) -> Column:
    """Strip the query string, fragment and trailing slashes from a URL. Returns null if the result is empty."""
    base_url = substring_index(substring_index(url, "?", 1), "#", 1)
    return nullif(rtrim(base_url, lit("/")), lit(""))


def percent_label(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Format ``part / total`` as a percentage such as `` 6.2%``, rounding half to even.

    Uses integer arithmetic because a double cannot distinguish an exact tie from a near tie.
    """
    scaled = column(part).cast("long") * 1000
    total = column(total)
    tenths = integer_divide(scaled, total)
    midpoint_diff = scaled % total * 2 - total
    tenths += ((midpoint_diff > 0) | ((midpoint_diff == 0) & (tenths % 2 == 1))).cast(
        "int"
    )
    return format_string("%2d.%d%%", integer_divide(tenths, lit(10)), tenths % 10)
