"""Tests that sequence packing round-trips token IDs exactly and that its subset-sum solver matches brute force."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, product
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hubbub.llm import queries
from hubbub.llm.packing import assemble_sequences, solve_subset_sum, pack_documents
from hubbub.llm.subwords import DEFAULT_TOKENIZER, TiktokenTokenizer, SubwordTokenizer
from hubbub.sources.scratch import materialize
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows
from tests.query_plans import get_physical_plan

TEXT_FRAGMENTS = [
    *"aZ9é森🚀.,!'<\0 \n\t\x1c\x85\u00a0\u2028\u3000’",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def ids_of(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module", params=[SubwordTokenizer, TiktokenTokenizer])
def subwords(request, definition) -> SubwordTokenizer:
    return request.param(definition)


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=4
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_cached_encoding_matches_reference_tokenizer(subwords, ids_of, texts):
    with patch("hubbub.llm.subwords._CACHED_PIECES", 40):
        ids, offsets = subwords.encode([text.encode() for text in texts])
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_rejects_tokenizer_that_cannot_split_on_whitespace():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(
                encoding="utf-8"
            )
        )


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 80),
)
@settings(deadline=None, database=None)
def test_subset_sum_minimises_slack(length_counts, capacity):
    candidates = product(
        *(
            range(0, length * count + 1, length)
            for length, count in length_counts.items()
        )
    )
    selected = solve_subset_sum(length_counts.items(), capacity)
    assert all(0 < count <= length_counts[length] for length, count in selected.items())
    assert sum(length * count for length, count in selected.items()) == max(
        s for s in map(sum, candidates) if s <= capacity
    )


def test_finds_optimal_packing_where_first_fit_needs_extra_sequence(spark):
    docs = documents(
        spark, [" a" * (n_tokens - 1) for n_tokens in (5, 4, 3, 3, 3, 2)]
    ).coalesce(1)
    pieces_df = pack_documents(docs, capacity=10, max_slack=10)
    assert collect_sorted(pieces_df.select("sequence_id", "length")) == [
        (0, 2),
        (0, 3),
        (0, 5),
        (1, 3),
        (1, 3),
        (1, 4),
    ]


def test_splits_documents_that_cannot_share_a_sequence_and_pads_remainder(
    spark, ids_of
):
    pieces_df = materialize(
        pack_documents(
            documents(spark, [" a" * 5] * 4).coalesce(1), capacity=10, max_slack=0
        )
    )
    sequences = collect_sorted(assemble_sequences(pieces_df, capacity=10, pad_id=7))
    assert [length for _, length, _, _ in sequences] == [10, 10, 4]
    ids = np.frombuffer(b"".join(row[3] for row in sequences), "<u4").tolist()
    assert sorted(ids[:24]) == [1] * 4 + ids_of(" a") * 20 and ids[24:] == [7] * 6


def test_handles_edge_case_rows(spark, ids_of):
    docs = make_edge_case_documents(spark, "twice")
    expected = defaultdict(list)
    actual = defaultdict(list)
    for doc_id, text in make_edge_case_rows("twice"):
        expected[doc_id] += [*ids_of(text), 1]
    for doc_id, _, ids in collect_sorted(
        pack_documents(docs, pool_size=2).select("doc_id", "start", "ids")
    ):
        actual[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert sorted(actual.pop(6)) == sorted(expected.pop(6)) and actual == expected
    assert pack_documents(docs.limit(0)).isEmpty()


def test_report_packs_every_token_once_with_low_padding_and_no_shuffle(
    spark, data_root, ids_of
):
    data_dir = data_root / "sf0.01"
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    ids_by_doc = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts}
    report_df = queries.packed_pieces(spark, data_dir)
    packed_counts = defaultdict(int)
    sequences = defaultdict(list)
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in collect_sorted(report_df):
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids_by_doc[doc_id]))
        assert checksum == zlib.crc32(ids_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    for offsets, lengths in (zip(*sorted(pieces)) for pieces in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= 2048
    assert sum(packed_counts.values()) > 0.995 * 2048 * len(sequences)
    assert "Exchange" not in get_physical_plan(report_df)
