"""Tests for quality rules against a pure-Python reference and for host filtering on synthetic hosts."""

import re
from collections import Counter

import numpy as np
import pytest

from hubbub.llm import queries
from hubbub.llm.quality import drop_low_quality, fit_beta_prior, evaluate_quality
from tests.builders import make_df
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    prose,
    text,
)
from tests.query_plans import get_physical_plan


def compute_expected_metrics(doc_text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", doc_text)
    lines = [
        line for line in doc_text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", doc_text)), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_each_rule_flags_only_its_violation_and_thresholds_are_inclusive(spark):
    # The low-quality samples are synthetic.
    cases = {
        text(1, 50): [],
        text(1, 49): ["too_short"],
        f"{text(1, 15)} {text(2, 30)} {text(1, 15)}": [],
        f"{text(1, 15)} {text(2, 29)} {text(1, 15)}": ["repetitive"],
        "## ".join(prose(1, 60)): ["symbols"],
        " ".join(word * 3 for word in prose(1, 60)): ["word_length"],
        text(1, 60) + "\nmore" * 5: ["duplicate_lines"],
        text(1, 60).upper(): ["capitals"],
        " ".join(map(str, range(1000, 1060))): ["digits"],
    }
    results = collect_sorted(
        evaluate_quality(documents(spark, list(cases))).select(
            "doc_id", "failed_rules", "kept"
        )
    )
    assert [row[1:] for row in results] == [
        (rules, not rules) for rules in cases.values()
    ]


def test_rejects_all_pages_of_spam_host_but_not_of_host_with_small_sample(spark):
    hosts = {f"good{i}.example": (20, i % 4) for i in range(20)}
    hosts |= {
        "https://WWW.spam.example:80/a?b": (40, 36),
        "spam.example": (1, 0),
        "tiny.example": (4, 3),
        None: (9, 8),
    }
    rows = [
        {"text": text(page, 9 if page < n_failures else 60), "source": host}
        for host, (n_pages, n_failures) in hosts.items()
        for page in range(n_pages)
    ]
    docs = make_df(
        spark, DOCUMENT_SCHEMA, [row | {"doc_id": i} for i, row in enumerate(rows)]
    ).coalesce(3)
    quality_df = evaluate_quality(docs)
    assert collect_sorted(
        quality_df.filter("host_rejected").groupBy("host").count()
    ) == [("spam.example", 41)]
    assert "text:" not in get_physical_plan(quality_df)
    retained_counts = Counter(
        source for (source,) in collect_sorted(drop_low_quality(docs).select("source"))
    )
    assert retained_counts == {
        host: n_pages - n_failures
        for host, (n_pages, n_failures) in hosts.items()
        if "spam" not in str(host)
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    rows = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(3, 12, len(sizes))).tolist())
    )
    assert fit_beta_prior(
        make_df(spark, "documents long, failures long", rows)
    ) == pytest.approx((0.2, 15), rel=0.1)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark, text(1, 50))
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df.select("doc_id", "kept")) == [
        (doc_id, "extra") for doc_id in (4, 6, 6, 6, None)
    ]
    results = collect_sorted(
        evaluate_quality(docs).select(
            "doc_id", "n_words", "word_chars", "host_failure_rate"
        )
    )
    sizes = [(0, 0), (0, 0), (0, 0), (120_000, 720_000), (1, 300_000)]
    assert results[:5] == [
        (doc_id, *size, None) for doc_id, size in enumerate(sizes, 1)
    ]
    assert evaluate_quality(docs.limit(0)).isEmpty()


def test_report_matches_reference_metrics_and_quality_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    texts = collect_sorted(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    report_df = queries.quality_results(spark, data_dir)
    assert [row[:7] for row in collect_sorted(report_df)] == [
        (doc_id, *compute_expected_metrics(doc_text)) for doc_id, doc_text in texts
    ]
    labelled_df = report_df.join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.filter("kept <> (quality = 1 AND NOT base_failed)").count()
        <= 0.01 * labelled_df.count()
    )
