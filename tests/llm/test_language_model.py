"""Tests for the attention model's gradients, probabilities and generalisation to held-out text."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from hubbub.llm import queries
from hubbub.llm.attention import BOUNDARY_SYMBOL, AttentionNetwork, ModelConfig
from hubbub.llm.batches import map_shards
from hubbub.llm.language_model import TrainingConfig, score_documents
from hubbub.llm.unigram import compute_unigram_scores
from tests.comparison import collect_sorted
from tests.llm.corpus import documents, make_edge_case_documents, make_edge_case_rows
from tests.query_plans import get_physical_plan

SHAPE = ModelConfig(width=4, hidden=6, context=6, stride=4)
VOCAB_SIZE = 40


@pytest.fixture(scope="module")
def network() -> AttentionNetwork:
    return AttentionNetwork(SHAPE, np.arange(1, VOCAB_SIZE + 1) ** 2)


@pytest.fixture(scope="module")
def weights(network) -> np.ndarray:
    initial_weights = network.initial_weights()
    return np.maximum(initial_weights, -25) + np.random.default_rng(1).normal(
        0, 0.4, len(initial_weights)
    )


def make_random_windows(count: int) -> np.ndarray:
    return np.random.default_rng(2).integers(
        VOCAB_SIZE, size=(count, SHAPE.context + 1)
    )


def compute_expected_unigram_scores(
    texts: list[str | None], held_out: list[bool]
) -> list[tuple]:
    tokenized = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    scores = (
        sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        for tokens in tokenized
    )
    known_counts = (sum(token in counts for token in tokens) for tokens in tokenized)
    return [
        (len(tokens), n_known, total, pytest.approx(score))
        for tokens, n_known, score in zip(tokenized, known_counts, scores)
    ]


def test_gradient_matches_finite_differences(network, weights):
    windows = make_random_windows(9)
    loss_mask = windows[:, : SHAPE.stride] % 3 > 0

    def compute_loss(params: np.ndarray) -> float:
        return -network.log_probabilities(params, windows)[loss_mask].sum()

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert network.gradient(weights, windows, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_predictions_sum_to_one_and_are_causal(network, weights):
    windows = make_random_windows(1).repeat(VOCAB_SIZE, axis=0)
    windows[:, -3] = range(VOCAB_SIZE)
    earlier_log_probs, target_log_probs, _, later_log_probs = network.log_probabilities(
        weights, windows
    ).T
    assert np.exp(target_log_probs).sum() == pytest.approx(1)
    assert np.ptp(earlier_log_probs) < 1e-12 < 1e-3 < np.ptp(later_log_probs)


def test_overlapping_windows_predict_each_token_once_without_crossing_documents():
    texts = [list(range(100 * size + 1, 101 * size + 1)) for size in (0, 3, 4, 13)]
    windows, loss_mask, doc_indices = SHAPE.windows(
        np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)])
    )
    for doc_index, text in enumerate(texts):
        doc_mask = doc_indices == doc_index
        assert windows[doc_mask, -SHAPE.stride :][loss_mask[doc_mask]].tolist() == [
            *text,
            BOUNDARY_SYMBOL,
        ]
        assert set(windows[doc_mask].ravel()) == {*text, BOUNDARY_SYMBOL}
    assert windows[-2].tolist() == list(range(1306, 1313))


def test_held_out_text_has_lower_perplexity_than_shuffled_text_regardless_of_partitioning(
    spark,
):
    rng = random.Random(3)
    slots = [
        "the one",
        "red old shy",
        "cat dog owl",
        "eats sees",
        "some more",
        "fish corn rice",
    ]
    texts = [[rng.choice(slot.split()) for slot in slots * 20] for _ in range(1500)]
    shuffled = [rng.sample(words, len(words)) for words in texts[:20]]
    docs_df = documents(spark, [" ".join(words) for words in shuffled + texts])
    config = TrainingConfig(shard_tokens=40_000, waves=2, first_batch=8, batch=16)
    runs = (
        score_documents(docs_df.repartition(n), col("doc_id") < 40, config)
        for n in (1, 4)
    )
    first, second = (
        [row[1] for row in collect_sorted(run.select("doc_id", "perplexity"))]
        for run in runs
    )
    assert first == pytest.approx(second, rel=1e-5)
    assert max(first[20:40]) < 3.5 and min(first[:20]) > 15


def test_each_shard_runs_in_separate_task(spark):
    def get_task_info(shard: pa.Table) -> pa.Table:
        return pa.table(
            {"task": [TaskContext.get().partitionId()], "texts": [len(shard)]}
        )

    shards_df = spark.range(70, numPartitions=2).selectExpr("int(5 + id % 7) AS shard")
    tasks_df = map_shards(shards_df, "shard", 7, get_task_info, "task long, texts long")
    assert collect_sorted(tasks_df) == [(task, 10) for task in range(7)]
    assert "hashpartitioning" not in get_physical_plan(tasks_df)


def test_handles_edge_case_rows(spark):
    docs_df = make_edge_case_documents(spark, "Twice twice")
    held_out = col("doc_id") == 5
    scores = collect_sorted(
        score_documents(docs_df, held_out).select("doc_id", "n_subwords", "score")
    )
    assert len(scores) == 9 and all(-math.inf < score < 0 for *_, score in scores)
    assert [row[1:] for row in scores[:3]] == [(1, pytest.approx(scores[0][2]))] * 3
    assert scores[5] == pytest.approx(scores[6])

    unigram_df = compute_unigram_scores(docs_df, held_out, words_in_scan=3).drop(
        "text_key", "held_out"
    )
    ids, texts = zip(*make_edge_case_rows("Twice twice"))
    assert [
        row[1:] for row in collect_sorted(unigram_df)
    ] == compute_expected_unigram_scores(texts, [doc_id == 5 for doc_id in ids])
    assert (
        score_documents(docs_df.limit(0), held_out).isEmpty()
        and compute_unigram_scores(docs_df.limit(0), held_out).isEmpty()
    )


def test_scores_documents_with_empty_training_set(spark):
    docs_df = documents(spark, ["cat", "dog"])
    (cat_score,), (dog_score,) = collect_sorted(
        score_documents(docs_df, lit(True)).select("score")
    )
    assert cat_score == dog_score == pytest.approx(-math.log10(4 * 50_257))
    assert (
        collect_sorted(
            compute_unigram_scores(docs_df, lit(True)).select(
                "n_known", "train_tokens", "base_score"
            )
        )
        == [(0, 0, 0)] * 2
    )


def test_report_has_expected_unigram_scores_and_low_held_out_perplexity(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    ids, texts = zip(
        *collect_sorted(
            queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    report = queries.language_model_scores(spark, data_dir).orderBy("doc_id").collect()
    assert [row[:2] for row in report] == list(zip(ids, held_out))
    assert [row[2:6] for row in report] == compute_expected_unigram_scores(
        texts, held_out
    )
    held_out_rows = [row for row in report if row.held_out]
    assert (
        10
        ** (
            -sum(row.score for row in held_out_rows)
            / sum(row.n_subwords for row in held_out_rows)
        )
        < 80
    )
