"""Tests for vectorised word tokenization and the batch helpers against pure-Python references."""

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from hubbub.llm.batches import group_offsets, map_groups, column_to_numpy
from hubbub.llm.hash_filter import BloomFilter
from hubbub.llm.words import TokenizedTexts
from tests.comparison import collect_sorted

TEXT_FRAGMENTS = [
    "a",
    "b",
    "abcdefgh",
    "é",
    "🚀",
    "\0",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    ",",
    "’",
    "\u00a0",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_unigram_and_bigram_hashes_are_consistent_and_collision_free(texts):
    words_by_doc = [doc.encode().split() for doc in texts]
    tokenized = TokenizedTexts([doc.encode() for doc in texts])
    unigrams = [word for doc in words_by_doc for word in doc]
    bigrams = [bigram for doc in words_by_doc for bigram in zip(doc, doc[1:])]
    assert tokenized.counts.tolist() == [len(doc) for doc in words_by_doc]
    for ngrams, hashes in [
        (unigrams, tokenized.hashes),
        (bigrams, tokenized.grams(2)[1]),
    ]:
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_spans_use_code_point_offsets_when_splitting_on_punctuation(texts):
    tokenized = TokenizedTexts(
        [text.encode() for text in texts], split_punctuation=True
    )
    expected = [
        match.span() for text in texts for match in re.finditer("[a-hé🚀]+", text)
    ]
    assert list(zip(*tokenized.code_point_spans(np.arange(len(tokenized))))) == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).withColumn("hash", xxhash64("id"))
    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    matched_indices = BloomFilter.of(df.filter("id < 3000"), "hash").passing(hashes)
    assert set(range(3000)) <= set(matched_indices) and len(matched_indices) < 3030


def test_map_groups_never_splits_group_across_chunks(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 12000, -1, id % 50) AS key", "repeat('x', 100) AS text"
    )

    def compute_group_sizes(chunk):
        offsets = group_offsets(chunk, ["key"])
        return {
            "key": column_to_numpy(chunk, "key")[offsets[:-1]],
            "size": np.diff(offsets),
        }

    assert collect_sorted(
        map_groups(df, ["key"], compute_group_sizes, "key long, size long")
    ) == collect_sorted(df.groupBy("key").count())
