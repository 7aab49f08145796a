"""Search terms: LIKE patterns for lowercased text.

A pattern must match the whole text. ``%`` matches any sequence of characters, ``_`` matches one, and a
backslash escapes the next character. Patterns are not normalized, so one with uppercase letters never
matches, and ``% word %`` misses the word at the start of a text or next to punctuation.
"""

import operator
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column

# A pattern, or {"and": [searches]}, {"or": [searches]} or {"not": search}.
Search = str | Mapping[str, object]

_WILDCARDS = ("%", "_")
_BOOLEAN_OPERATORS = {"and": operator.and_, "or": operator.or_}


def match_term(text: Column, pattern: str) -> Column:
    """Check whether the lowercased ``text`` matches the LIKE pattern. Returns null for null text."""
    tokens = _tokenize_pattern(pattern)
    matches = text.like("".join(_to_spark_like_token(token) for token in tokens))
    if re.fullmatch(r"%?[^%_\\]*%?", pattern):
        return matches
    # Spark evaluates all other patterns as regexes; a substring prefilter avoids that cost for most rows.
    return text.contains(longest_literal_segment(pattern)) & matches


def match_any_term(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether the lowercased ``text`` matches at least one of the patterns."""
    return match_search(text, {"or": patterns})


def match_search(text: Column, search: Search) -> Column:
    """Check whether the lowercased ``text`` satisfies a nested AND/OR/NOT expression of patterns.

    For example ``{"and": ["%tax%", {"or": ["%vote%", "%law%"]}, {"not": "%edit:%"}]}``.
    """
    if isinstance(search, str):
        return match_term(text, search)
    if not isinstance(search, Mapping) or len(search) != 1:
        raise ValueError(
            f"a search is a pattern or a mapping with one key; got {search!r}"
        )
    ((op_name, operands),) = search.items()
    if op_name == "not":
        return ~match_search(text, operands)
    if op_name not in _BOOLEAN_OPERATORS:
        raise ValueError(
            f"a search combines terms with 'and', 'or' or 'not'; got {op_name!r}"
        )
    if not isinstance(operands, (list, tuple)) or not operands:
        raise ValueError(
            f"{op_name!r} takes a list of at least one search; got {operands!r}"
        )
    if len(operands) == 1:
        return match_search(text, operands[0])
    # Split the operands in half to keep the expression tree shallow for long lists.
    middle = len(operands) // 2
    conditions = (
        match_search(text, {op_name: half})
        for half in (operands[:middle], operands[middle:])
    )
    return _BOOLEAN_OPERATORS[op_name](*conditions)


def term_label(pattern: str) -> str:
    """Return a pattern's chart label, with ``%``, apostrophes and surrounding whitespace removed."""
    return re.sub("[%']", "", pattern).strip()


def extract_literal_segments(pattern: str) -> list[str]:
    """Split a pattern on its wildcards and return the literal segments."""
    segments = [""]
    for token in _tokenize_pattern(pattern):
        if token in _WILDCARDS:
            segments.append("")
        else:
            segments[-1] += token[-1]
    return segments


def longest_literal_segment(pattern: str) -> str:
    """Return the longest literal substring that every match must contain."""
    return max(extract_literal_segments(pattern), key=len)


def _tokenize_pattern(pattern: str) -> list[str]:
    """Split a pattern into single characters and backslash escape sequences."""
    return re.findall(r"\\.|.", pattern, flags=re.DOTALL)


def _to_spark_like_token(token: str) -> str:
    """Convert a token to Spark's LIKE syntax, which only allows escaping wildcards and backslashes."""
    if token in _WILDCARDS:
        return token
    character = token[-1]
    return "\\" + character if character in "%_\\" else character
