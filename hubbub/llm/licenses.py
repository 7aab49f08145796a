"""Rule-based license detection for documents.

A keyword prefilter selects candidate rules with a single set intersection, so most texts skip regex
matching entirely. Overlapping detections are resolved by containment, then by rule order.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    col,
    lit,
)

from hubbub.llm.batches import Columns, rows_to_columns, column_to_bytes, map_chunks
from hubbub.llm.documents import select_keyed_texts
from hubbub.llm.license_rules import RULES, LicenseRule

_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or bytes([byte]).isalnum() else 0x20 for byte in range(256)
).lower()
# Typographic spaces, dashes and quotation marks, but not an apostrophe inside a word.
_TYPOGRAPHIC_PUNCTUATION = re.compile(r"[\u00a0«»\u2000-\u2018\u201a-\u203a]|’(?!\w)")
_DETECTION_SCHEMA = "struct<start: long, end: long, rule: int, label: string, confidence: double, base: boolean>"


class Detection(NamedTuple):
    """A match of the rule at index ``rule``, spanning word offsets ``[start, end)``."""

    start: int
    end: int
    rule: int
    label: str
    confidence: float
    base: bool


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id, n_words, detections``, sorted ``labels`` and ``score`` for each input row.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased and zero-based
    offsets. A detection contained in a longer one is dropped, so "CC BY-NC-SA" is not also reported as
    "CC BY-NC". For any remaining overlap, the earlier rule takes precedence. Base rule detections are
    always kept. ``score`` is the maximum confidence, or 0. Runs in a single scan without a shuffle.

    Base rules match the words as defined above. Other rules match after also lowercasing non-ASCII
    letters and splitting on typographic spaces, dashes and quotation marks. Their offsets are mapped
    back to the original words.

    Null or empty text has no words and no detections. Duplicate rows are preserved, IDs are passed
    through, text is never truncated, and other columns are ignored. Empty input returns an empty
    DataFrame.
    """
    schema = f"doc_id long, n_words long, detections array<{_DETECTION_SCHEMA}>"
    scanned = map_chunks(
        select_keyed_texts(docs).select("doc_id", "text"),
        partial(_scan_chunk, rules, _index_rules_by_keyword(rules)),
        schema,
    )
    score = coalesce(array_max("detections.confidence"), lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(col("detections")), "score": score}
    )


def distinct_labels(detections: Column) -> Column:
    """Return the sorted, distinct labels from an array of detections."""
    return array_sort(array_distinct(detections["label"]))


def resolve_detections(detections: list[Detection]) -> list[Detection]:
    """Resolve overlapping detections and sort the result by position. Base detections are always kept."""
    outermost, max_end = [], 0
    for detection in sorted(detections, key=lambda d: (d.start, -d.end, d.rule)):
        if detection.end > max_end:
            outermost.append(detection)
            max_end = detection.end

    resolved = {detection for detection in detections if detection.base}
    covered_offsets = set()
    for detection in sorted(outermost, key=lambda d: d.rule):
        if covered_offsets.isdisjoint(range(detection.start, detection.end)):
            covered_offsets.update(range(detection.start, detection.end))
            resolved.add(detection)
    return sorted(resolved)


def _index_rules_by_keyword(rules: Sequence[LicenseRule]) -> dict[bytes, list[int]]:
    """Build an inverted index from keyword to rule indices."""
    keyword_index = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for keyword in rule.keywords:
            keyword_index[keyword.encode()].append(rule_index)
    return dict(keyword_index)


def _scan_chunk(
    rules: Sequence[LicenseRule], gates: dict[bytes, list[int]], chunk: pa.RecordBatch
) -> Columns:
    keywords, rows = frozenset(gates), []
    for text in column_to_bytes(chunk):
        ascii_normalized = text.translate(_ASCII_NORMALIZATION_TABLE)
        words, normalized = ascii_normalized.split(), _normalize_text(ascii_normalized)
        tokens = words if normalized == ascii_normalized else normalized.split()
        candidate_rules = {
            i: rules[i]
            for keyword in keywords.intersection(tokens)
            for i in gates[keyword]
        }
        detections = _detect_licenses(
            tokens, {i: rule for i, rule in candidate_rules.items() if not rule.base}
        )
        if detections and tokens is not words:
            token_to_word = [
                i for i, word in enumerate(words) for _ in _normalize_text(word).split()
            ]
            detections = [
                d._replace(
                    start=token_to_word[d.start], end=token_to_word[d.end - 1] + 1
                )
                for d in detections
            ]
        detections += _detect_licenses(
            words, {i: rule for i, rule in candidate_rules.items() if rule.base}
        )
        rows.append((len(words), resolve_detections(detections)))
    return rows_to_columns(["n_words", "detections"], rows)


def _normalize_text(text: bytes) -> bytes:
    """Lowercase non-ASCII text and replace typographic punctuation with spaces. ASCII text is unchanged."""
    return (
        text
        if text.isascii()
        else _TYPOGRAPHIC_PUNCTUATION.sub(" ", text.decode().lower()).encode()
    )


def _detect_licenses(
    words: list[bytes], rules: dict[int, LicenseRule]
) -> list[Detection]:
    padded_text = b" ".join([b"", *words, b""]) if rules else b""
    return [
        detection
        for rule_index, rule in rules.items()
        for detection in _match_rule(padded_text, rule_index, rule)
    ]


def _match_rule(
    padded_text: bytes, rule_index: int, rule: LicenseRule
) -> Iterator[Detection]:
    """Yield a detection per match. Exactly one space precedes each word, so space counts give word offsets."""
    word_offset, byte_offset = 0, 0
    for match in re.finditer(f" (?:{rule.pattern})(?= )".encode(), padded_text):
        word_offset = word_offset + padded_text.count(b" ", byte_offset, match.start())
        byte_offset = match.start()
        yield Detection(
            word_offset,
            word_offset + match[0].count(b" "),
            rule_index,
            rule.label,
            rule.confidence,
            rule.base,
        )
