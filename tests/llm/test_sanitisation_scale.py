"""Tests for the optimisations that keep PII detection fast at scale. All addresses and numbers are synthetic."""

from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hubbub.llm import sanitisation
from hubbub.llm.sanitisation import RedactionPolicy, find_personal_data
from tests.comparison import collect_sorted
from tests.llm.corpus import documents
from tests.llm.test_sanitisation import TEXT_FRAGMENTS, filler, find_expected_matches

TEXTS = ["Quillon at kim@mail.example", *map(filler, range(99))]


@pytest.fixture
def texts_read(spark):
    """Yield an accumulator that counts the rows passed to Python through mapInArrow."""
    counter = spark.sparkContext.accumulator(0)
    df_class = type(spark.range(0))
    original_map_in_arrow = df_class.mapInArrow

    def count_rows(batch):
        counter.add(len(batch))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(count_rows, batches)), schema
        )

    with patch.object(df_class, "mapInArrow", map_in_arrow_spy):
        yield counter


def test_text_without_personal_data_is_scanned_only_once(spark, texts_read):
    actual = collect_sorted(
        find_personal_data(documents(spark, TEXTS)).selectExpr("doc_id", "spans.kind")
    )
    assert [kinds for _, kinds in actual] == [["email", "term"]] + [[]] * 99
    assert texts_read.value == len(TEXTS) + 1


def test_spans_are_independent_of_batch_size_and_id_slot_collisions(spark):
    long_texts = [f"{filler(seed)} " * 8000 + "shared" for seed in range(3)]
    docs = documents(
        spark, ["shared Quillon at kim@mail.example", *long_texts, "", "at at", "at"]
    ).coalesce(1)
    with (
        patch.multiple(sanitisation, _CHUNKS_PER_TALLY=2, _TERMS_PER_ROW=3),
        patch("hubbub.llm.documents._ID_SLOTS", 2),
    ):
        actual = collect_sorted(
            find_personal_data(docs).selectExpr("doc_id", "spans.start")
        )
    assert [starts for _, starts in actual] == [[18, 7]] + [[]] * 6


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
@settings(deadline=None, database=None, max_examples=1500)
def test_identifier_prefilter_has_no_false_negatives(text):
    _, mentions = RedactionPolicy().mentions(pa.array([text])).get(0, (text, []))
    assert mentions == find_expected_matches(text)
