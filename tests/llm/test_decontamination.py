"""Tests for spaced-seed decontamination against brute-force alignment. All benchmark leaks are synthetic."""

import random
import re
from itertools import combinations

import numpy as np

from hubbub.llm import queries
from hubbub.llm.decontamination import (
    OverlapConfig,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, prose, text

ITEM_SCHEMA = "item_id long, text string"


def overlaps(doc_words: list[str], item_words: list[str]) -> bool:
    match_matrix = np.equal.outer(doc_words, item_words).astype(int)
    diagonals = (
        match_matrix.diagonal(shift)
        for shift in range(1 - len(doc_words), len(item_words))
    )
    return len(item_words) >= 8 and max(
        np.convolve(diagonal, np.ones(17)).max() for diagonal in diagonals
    ) >= min(13, len(item_words))


def test_seed_masks_cover_all_allowed_substitutions():
    config = OverlapConfig()
    shifted_masks = [
        {shift + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in config.masks
        for shift in range(config.span - len(mask) + 1)
    ]
    for substitutions in combinations(
        range(config.span), config.span - config.min_matches
    ):
        assert any(positions.isdisjoint(substitutions) for positions in shifted_masks)
    assert min(map(len, config.masks)) <= config.min_item_words


def test_overlaps_match_brute_force_alignment(spark):
    rng = random.Random(2)
    items = [prose(size, size) for size in (7, 8, 12, 14, 20, 45)]
    texts = []
    for seed in range(100, 300):
        substitution_rate = rng.choice([0, 0.1, 0.25, 0.4])
        leaked_words = [
            "other" if rng.random() < substitution_rate else word
            for word in rng.choice(items)
        ]
        texts.append(
            prose(seed, rng.choice([0, 3, 30]))
            + leaked_words
            + prose(seed + 500, rng.choice([0, 20]))
        )
    benchmark_df = make_df(spark, ITEM_SCHEMA, list(enumerate(map(" ".join, items))))
    overlaps_df = find_benchmark_overlaps(
        documents(spark, list(map(" ".join, texts))), benchmark_df
    ).select("doc_id", "item_id")
    expected = [
        (d, i)
        for d, document in enumerate(texts)
        for i, item in enumerate(items)
        if overlaps(document, item)
    ]
    assert (
        collect_sorted(overlaps_df.distinct()) == expected and 40 < len(expected) < 160
    )


def test_detects_contamination_despite_case_punctuation_and_substitutions(spark):
    leaked_words = [
        word.upper() if index % 4 < 3 else "other"
        for index, word in enumerate(prose(1, 31))
    ]
    docs_df = documents(
        spark,
        [f"{text(2, 10)} “{',\n'.join(leaked_words)}” {text(3, 10)}", text(1, 12)],
    )
    flags = (
        flag_contaminated(docs_df, make_df(spark, ITEM_SCHEMA, [(5, text(1, 31))]))
        .orderBy("doc_id")
        .collect()
    )
    assert flags == [(0, True, 1, 31, [(10, 41, 5)]), (1, False, 0, 0, [])]


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, text(1, 20))
    suffix = " ".join(prose(904, 120_000)[-15:])
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [(1, text(1, 20)), (1, text(1, 20)), (None, suffix), (2, None), (3, "")],
    )
    flags = collect_sorted(
        flag_contaminated(docs_df, benchmark_df).select(
            "doc_id", "n_items", "longest_overlap"
        )
    )
    assert len(flags) == 9 and [row for row in flags if row[1]] == [
        (4, 1, 15),
        (6, 1, 20),
        (6, 1, 20),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted(
        clean_df.select("doc_id")
    ) == [(1,), (2,), (3,), (5,), (6,), (None,)]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 9
    assert flag_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


def test_report_flags_documents_sharing_13_gram_with_benchmark(spark, data_root):
    def extract_ngrams(content: str) -> set[tuple]:
        words = re.findall(r"[^\W_]+", content.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    data_dir = data_root / "sf0.01"
    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item_text)
            for _, item_text in collect_sorted(
                queries.read_corpus_table(spark, data_dir, "benchmark")
            )
        )
    )
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(doc_text)))
        for doc_id, doc_text in texts
    ]
    assert [
        row[:2]
        for row in collect_sorted(queries.benchmark_contamination(spark, data_dir))
    ] == expected
    assert any(flag for _, flag in expected)
