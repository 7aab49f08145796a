"""Compare column expressions with plain Python reference implementations."""

import itertools
import re
from datetime import datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit

from hubbub.functions import text, times
from hubbub.functions.patterns import match_search, match_term, term_label
from hubbub.operators.watchlist import Watchlist
from tests.builders import at, make_df
from tests.comparison import collect_sorted

SYMBOLS = ["a", "🚀", "%", "_", "\\"]
PATTERNS = [
    "".join(parts)
    for length in range(4)
    for parts in itertools.product(SYMBOLS, repeat=length)
]
PATTERNS += ["%a\\%a%", "%\\a_\\\\%", "%A%", "a\\\n%", "%aaaaaa🚀%"]
TEXTS = [
    "".join(parts)
    for length in range(4)
    for parts in itertools.product([*SYMBOLS, "\n"], repeat=length)
]
TEXTS += ["A", "aaaaaaa🚀", "aaaaa🚀"]


def evaluate(spark, expression, data_type: str, values: list) -> list:
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    return [
        value
        for _, value in collect_sorted(df.select("place", expression(col("value"))))
    ]


def matches_like_pattern(value: str, pattern: str) -> bool:
    regex, characters = "", iter(pattern)
    for character in characters:
        if character == "\\":
            regex += re.escape(next(characters, "\\"))
        else:
            regex += {"%": ".*", "_": "."}.get(character, re.escape(character))
    return re.fullmatch(regex, value.lower(), re.DOTALL) is not None


@pytest.mark.parametrize(
    "limits", [(500, 0), (3, 1 << 20), (3, 0)], ids=["inline", "scanned", "joined"]
)
def test_short_patterns_follow_sql_like_semantics(spark, limits):
    terms = make_df(
        spark,
        "topic string, pattern string",
        [(pattern, pattern) for pattern in PATTERNS],
    )
    texts = make_df(
        spark, "id string, body string", [(value, value) for value in [*TEXTS, None]]
    )
    matches = Watchlist(terms, *limits).mentions(texts)
    assert collect_sorted(matches) == sorted(
        (value, p)
        for value in TEXTS
        for p in PATTERNS
        if matches_like_pattern(value, p)
    )


def test_null_text_matches_neither_term_nor_negation(spark):
    assert evaluate(spark, lambda value: match_term(value, "%"), "string", [None]) == [
        None
    ]
    assert evaluate(
        spark, lambda value: match_search(value, {"not": "%a_"}), "string", [None, "b"]
    ) == [None, True]


@pytest.mark.parametrize(
    "search",
    [
        None,
        {},
        ["%a%"],
        {"xor": ["%a%"]},
        {"and": []},
        {"or": "%a%"},
        {"not": ["%a%"]},
        {"and": [1], "or": []},
    ],
)
def test_malformed_searches_are_rejected(spark, search):
    with pytest.raises(ValueError):
        match_search(col("body"), search)


def test_term_labels():
    assert [term_label(p) for p in ("% cia %", "% o'neil\t%", "%a_b c%")] == [
        "cia",
        "oneil",
        "a_b c",
    ]


def test_from_epoch_preserves_microseconds_and_returns_null_for_invalid_values(spark):
    expected = {
        1483228800.0: at("2017-01-01"),
        1489285800.000001: at("2017-03-12 02:30:00.000001"),
        1483228800.29: at("2017-01-01 00:00:00.29"),
        -0.5: at("1969-12-31 23:59:59.5"),
        -62135596800.0: datetime.min,
        253402300799.0: at("9999-12-31 23:59:59"),
    } | dict.fromkeys(
        [None, float("nan"), float("-inf"), 1e300, -62135596801.0, 253402300800.0]
    )
    assert evaluate(spark, times.from_epoch, "double", list(expected)) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("grain", "compat", "layout"),
    [
        ("hour", False, "%Y%m%d%H"),
        ("day", False, "%Y%m%d"),
        ("week", False, "%G%V"),
        ("week", True, "%Y%V"),
    ],
)
def test_period_keys_match_strftime(spark, grain, compat, layout):
    timestamps = [
        at("2016-12-20 00:30") + timedelta(hours=hour) for hour in range(24 * 750)
    ]
    keys = evaluate(
        spark,
        lambda value: times.period_key(value, grain, compat),
        "timestamp_ntz",
        timestamps,
    )
    assert keys == [timestamp.strftime(layout) for timestamp in timestamps]


@pytest.mark.parametrize(
    "bound", [None, "", "2017", "2017-01-01", "20171301000000", "201701010000000"]
)
def test_malformed_ranges_are_rejected(bound):
    with pytest.raises(ValueError):
        times.TimeRange.parse("20170101000000", bound)


def test_edited_flag(spark):
    values = ["true", "1483228800.0", "-1", "false", "0", "0.0", "NaN", "soon", None]
    assert (
        evaluate(spark, text.edited_flag, "string", values) == [True] * 3 + [False] * 6
    )


def test_percent_labels_round_half_to_even(spark):
    labels = evaluate(
        spark,
        lambda value: text.percent_label(value, lit(2000)),
        "long",
        list(range(2001)),
    )
    assert labels == [
        f"{round(Fraction(numerator, 2)) / 10:4.1f}%" for numerator in range(2001)
    ]
    assert (labels[125], labels[2000]) == (" 6.2%", "100.0%")


def test_canonical_links(spark):
    urls = ["http://a/b//?q=/", "http://a/B#x?y", "?q", "/", None]
    assert evaluate(spark, text.canonical_link, "string", urls) == [
        "http://a/b",
        "http://a/B",
        None,
        None,
        None,
    ]
