"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from hubbub.llm import jaccard_join, queries
from hubbub.llm.batches import map_groups
from hubbub.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from hubbub.llm.minhash import MinHashConfig
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, prose, text


def cluster_by_brute_force(texts: list[str]) -> list[tuple]:
    """Return ``(doc_id, class_id, class_size, n_links, is_representative)`` per text, with IDs starting at 0."""
    tokenized = [doc_text.encode().lower().split() for doc_text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized
    ]
    labels, degrees = list(range(len(texts))), [0] * len(texts)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted([len(left), len(right)])
        if 5 * min_size >= 4 * max_size and 9 * len(left & right) >= 4 * (
            min_size + max_size
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_label, max_label = sorted([labels[a], labels[b]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, label, labels.count(label), degrees[n], n == label)
        for n, label in enumerate(labels)
    ]


def make_signature_pairs(n_shared: int, n_unique: int, n_pairs: int) -> np.ndarray:
    """Return MinHash signatures for pairs of random sets, with pair ``i`` in rows ``2 * i`` and ``2 * i + 1``."""
    values = np.random.default_rng(0).integers(
        1 << 64, size=(n_pairs, n_shared + 2 * n_unique), dtype=np.uint64
    )
    shingles = np.hstack([values[:, n_unique:], values[:, :-n_unique]]).ravel()
    return MinHashConfig().signatures(
        shingles, np.arange(2 * n_pairs + 1) * (n_shared + n_unique)
    )


def test_posterior_matches_beta_tail_probability():
    rates = (np.arange(100_000) + 0.5) / 100_000
    density = rates**18 * (1 - rates) ** 7
    assert MinHashConfig().posterior(18, 25) == pytest.approx(
        density[rates >= 0.8].sum() / density.sum()
    )


@pytest.mark.parametrize(
    ("shared", "own", "survivors"), [(80, 10, 5000), (8, 1, 5000), (40, 30, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, own, survivors
):
    config = MinHashConfig()
    signatures = make_signature_pairs(shared, own, 5000)
    buckets = config.buckets(signatures)
    candidates = 2 * np.flatnonzero((buckets[0::2] == buckets[1::2]).any(axis=1))
    assert len(candidates) > 1000
    assert len(config.prune(signatures, candidates, candidates + 1)[0]) == survivors


@pytest.mark.parametrize("block_size", [800, 7])
def test_counts_each_edge_once_regardless_of_block_size(spark, block_size):
    rng = random.Random(1)
    near_duplicates = [
        [f"x{n}" if rng.random() < 0.015 else word for word in prose(1, 150)]
        for n in range(90)
    ]
    sliding_windows = [prose(2, 400)[start : start + 104] for start in range(0, 200, 8)]
    threshold_cases = [prose(3, 104), prose(3, 84), prose(4, 104), prose(4, 83)]
    same_footer = [prose(seed, 20) + prose(5, 80) for seed in range(100, 140)]
    short_texts = [["One", "two"], ["one", "two"], ["one"], ["la"] * 9, ["la"] * 12]
    texts = [
        " ".join(words)
        for words in near_duplicates
        + near_duplicates[:9]
        + sliding_windows
        + threshold_cases
        + same_footer
        + short_texts
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), block_size=block_size
    )
    assert collect_sorted(clusters_df.drop("text_key")) == cluster_by_brute_force(texts)


def test_limits_comparisons_on_shared_boilerplate_without_losing_edges(spark):
    texts = [f"{text(seed, 24)} {text(5, 80)}" for seed in range(100, 400)]
    texts += [f"{texts[0]} indeed", f"{text(6, 19)} {text(5, 80)}", text(5, 80)]
    row_counts = []

    def map_groups_spy(tiles_df, *args):
        row_counts.append(tiles_df.count())
        return map_groups(tiles_df, *args)

    with patch.object(jaccard_join, "map_groups", map_groups_spy):
        clusters_df = cluster_near_duplicates(documents(spark, texts), block_size=2)
    assert collect_sorted(clusters_df.drop("text_key")) == cluster_by_brute_force(texts)
    assert row_counts[0] < len(texts) ** 2 / 4


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, text(907, 60))
    actual = collect_sorted(
        cluster_near_duplicates(docs_df).select("doc_id", "class_id", "n_links")
    )
    assert actual == [
        *((n, n, 0) for n in range(1, 7)),
        (6, 6, 2),
        (6, 6, 2),
        (None, 6, 2),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted(
        deduped_df.select("doc_id")
    ) == [(n,) for n in (1, 2, 3, 4, 5, 6, 6)]
    assert cluster_near_duplicates(docs_df.limit(0)).isEmpty()


def test_report_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = [
        doc_text
        for _, doc_text in collect_sorted(
            queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    ]
    assert collect_sorted(
        queries.near_duplicate_classes(spark, data_dir)
    ) == cluster_by_brute_force(texts)
