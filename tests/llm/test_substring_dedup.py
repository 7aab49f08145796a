"""Tests for substring deduplication against brute-force n-gram counting."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubbub.llm import queries, queries_sql
from hubbub.llm.relative_lz import ReferenceBlock
from hubbub.llm.substring_dedup import remove_repeated_passages
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, prose, text


def find_duplicate_positions(texts: list[list], window: int) -> list[set[int]]:
    ngrams_by_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


def make_reference_block(excerpts: list[list[int]]) -> ReferenceBlock:
    return ReferenceBlock(
        np.concatenate(excerpts),
        np.array(list(map(len, excerpts))),
        np.zeros(len(excerpts), bool),
    )


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=25), min_size=1, max_size=5
    ),
    st.integers(2, 6),
)
@settings(deadline=None, database=None, max_examples=300)
def test_duplicate_spans_match_brute_force(excerpts, window):
    actual = [set() for _ in excerpts]
    for excerpt_index, start, end in zip(
        *make_reference_block(excerpts).duplicate_spans(window)
    ):
        actual[excerpt_index].update(range(start, end))
    assert actual == find_duplicate_positions(excerpts, window)


def test_recovers_match_split_by_greedy_parsing():
    block = make_reference_block([[1, 2, 3, 4, 5], [1, 2, 3], [2, 3, 4, 5]])
    assert sorted(zip(*block.factors()))[:2] == [(0, 3), (3, 5)]
    assert list(zip(*block.duplicate_spans(4))) == [(0, 1, 5), (2, 0, 4)]


@pytest.mark.parametrize(("window", "crowd"), [(35, 2000), (35, 1), (4, 3)])
def test_removes_duplicate_passages_at_any_position(spark, window, crowd):
    rng, passage = random.Random(1), prose(0, 90)
    texts = [
        prose(n, 30) + passage[rng.randrange(30) :][: 30 + n] + prose(99 + n, 9)
        for n in range(1, 25)
    ]
    texts += [
        prose(50, 34) + ["x"] + prose(50, 34),
        prose(51, 35) + ["x"] + prose(51, 35),
        ["la"] * 35,
        ["lo"] * 36,
    ]
    texts += [
        ["tick", "tock"] * 200,
        prose(52, 60),
        [word.upper() for word in prose(52, 60)],
        *[prose(53, 70)] * 30,
    ]
    docs = documents(
        spark,
        [
            "".join(word + rng.choice([" ", "\n", " \t"]) for word in doc_words)
            for doc_words in texts
        ],
    )
    actual = remove_repeated_passages(docs, window, crowd).orderBy("doc_id").collect()
    for row, words, duplicate_positions in zip(
        actual, texts, find_duplicate_positions(texts, window), strict=True
    ):
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            duplicate_positions
        )
        assert (row.n_words, row.n_removed) == (len(words), len(duplicate_positions))
        assert row.text == " ".join(
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, text(1, 40))
    actual = collect_sorted(
        remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed")
    )
    assert actual[:5] == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 120_000, 0), (5, 1, 0)]
    assert actual[5:] == [(6, 40, 40), (6, 40, 40), (6, 60, 0), (None, 62, 0)]
    assert remove_repeated_passages(docs.limit(0)).isEmpty()


def test_report_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
    )
    expected = sorted(connection.sql(queries_sql.REPEATED_PASSAGES).fetchall())
    assert (
        collect_sorted(queries.repeated_passages(spark, data_root / "sf0.01"))
        == expected
    )
    assert any(0 < n_removed < n_words for _, n_words, n_removed, _ in expected)
