"""Rule-based quality filtering at the document and host level.

If most of a host's pages fail the rules, its other pages are rarely worth keeping. Failure rates from
small samples are unreliable, so each host's rate is shrunk towards a beta prior fitted to all hosts.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    struct,
    trim,
    var_samp,
    when,
)

from hubbub.llm.arrays import interval_mask, mix64
from hubbub.llm.batches import Columns, column_to_bytes, iter_chunks, map_chunks
from hubbub.llm.documents import select_keyed_texts, text_or_empty
from hubbub.llm.words import TokenizedTexts
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import materialize

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
)

_METRICS_SCHEMA = ", ".join(f"{name} long" for name in METRICS)
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3
# Bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 5.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A host is rejected if its smoothed failure rate exceeds both ``max_host_failure_rate`` and the mean
    host rate plus ``host_margin``. The margin avoids dropping all of a uniformly low-quality corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_duplicate_line_share: float = 0.5
    max_capital_share: float = 0.5
    max_digit_share: float = 0.5
    max_host_failure_rate: float = 0.6
    host_margin: float = 0.2

    def failed(self, metrics: Column) -> Column:
        """Return the names of the failed rules, given a struct from :func:`compute_text_metrics`."""
        n_words = metrics["n_words"]
        n_chars = metrics["word_chars"]
        min_length, max_length = self.mean_word_length
        failure_conditions = {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * n_words,
            "symbols": metrics["n_symbols"] > self.max_symbols_per_word * n_words,
            "word_length": ~n_chars.between(min_length * n_words, max_length * n_words),
            "duplicate_lines": metrics["n_dup_lines"]
            > self.max_duplicate_line_share * metrics["n_lines"],
            "capitals": metrics["n_capitals"] > self.max_capital_share * n_chars,
            "digits": metrics["n_digits"] > self.max_digit_share * n_chars,
        }
        return array_compact(
            array(
                *(
                    when(condition, lit(name))
                    for name, condition in failure_conditions.items()
                )
            )
        )


def evaluate_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``METRICS``, ``failed_rules``, the host-level result and ``kept`` for each input row.

    ``host_col`` names a column of URLs or host names. A document is kept if it passes every rule and
    its host is not rejected. The texts are scanned once and never shuffled.

    A null text is treated as empty, so it fails as too short. A document with a null or empty host
    has no host failure rate and is evaluated on the document rules only. Duplicate rows are counted
    separately, ids are passed through, texts are never truncated, other columns are ignored, and
    empty input gives empty output.
    """
    doc_results = materialize(_apply_quality_rules(docs, host_col, rules))
    host_results = evaluate_hosts(doc_results, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = lookup(doc_results, host_results, ["host"], "left").fillna(
        {"host_rejected": False}
    )
    return joined.withColumn(
        "kept", (size("failed_rules") == 0) & ~col("host_rejected")
    )


def drop_low_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`evaluate_quality` keeps, preserving all columns.

    Metrics are recomputed in the filter, so the texts only need to be joined to the rejected hosts.
    """
    rejected_hosts = materialize(
        evaluate_hosts(_apply_quality_rules(docs, host_col, rules), rules)
        .filter("host_rejected")
        .select("host")
    )
    allowed_docs = docs.join(
        rejected_hosts, domain(docs[host_col]) == rejected_hosts["host"], "left_anti"
    )
    return allowed_docs.filter(
        size(rules.failed(compute_text_metrics(text_or_empty()))) == 0
    )


def compute_text_metrics(text: Column) -> Column:
    """Compute ``METRICS`` for a non-null text column and return them as a struct."""

    @arrow_udf(_METRICS_SCHEMA)
    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(_compute_chunk_metrics(chunk))
            for chunk in iter_chunks(pa.record_batch({"text": texts}))
        ]
        return pa.concat_batches(batches).to_struct_array()

    return compute_metrics(text)


def evaluate_hosts(
    doc_results: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``documents``, ``failures``, the smoothed ``host_failure_rate`` and ``host_rejected`` per ``host``."""
    count_exprs = [
        count("*").alias("documents"),
        count_if(size("failed_rules") > 0).alias("failures"),
    ]
    host_counts = materialize(
        doc_results.filter(isnotnull("host")).groupBy("host").agg(*count_exprs)
    )
    prior_mean, prior_strength = fit_beta_prior(host_counts)
    smoothed_rate = (col("failures") + prior_mean * prior_strength) / (
        col("documents") + prior_strength
    )
    threshold = max(rules.max_host_failure_rate, prior_mean + rules.host_margin)
    return host_counts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_rejected": smoothed_rate > threshold}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the mean and strength (alpha + beta) of the prior on host failure rates by the method of moments.

    Sampling variance is subtracted first. Hosts are weighted equally, so a very large host does not
    dominate the prior.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_noise = host_counts.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    if not variance or sampling_noise == 1:
        return mean or 0.0, _STRONGEST_PRIOR
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def domain(url: Column) -> Column:
    """Extract the lowercase host from a URL or host name, stripping a leading ``www.`` or ``m.``; null if absent."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:(?:www|m)\.)?([^/?#:]*)"
    return nullif(regexp_extract(lower(trim(url.cast("string"))), pattern, 1), lit(""))


def _apply_quality_rules(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    texts = select_keyed_texts(docs, domain(col(host_col)).alias("host")).drop(
        "text_key"
    )
    metrics = map_chunks(
        texts, _compute_chunk_metrics, f"doc_id long, host string, {_METRICS_SCHEMA}"
    )
    return metrics.withColumn("failed_rules", rules.failed(struct(*METRICS)))


def _compute_chunk_metrics(chunk: pa.RecordBatch) -> Columns:
    texts = column_to_bytes(chunk)
    words = TokenizedTexts(texts)
    word_bytes = np.bincount(words.owner, words.ends - words.starts, len(texts)).astype(
        np.int64
    )
    lines_per_doc = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - words.count_bytes(_CONTINUATION_BYTES),
        "n_symbols": words.count_bytes(_SYMBOLS),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_doc],
        "n_repeat_words": words.count_words(_repeated_ngram_mask(words)),
        "n_lines": [len(lines) for lines in lines_per_doc],
        "n_capitals": words.count_bytes(string.ascii_uppercase.encode()),
        "n_digits": words.count_bytes(string.digits.encode()),
    }


def _repeated_ngram_mask(words: TokenizedTexts) -> np.ndarray:
    ngram_starts, hashes = words.grams(_REPEAT_NGRAM_SIZE)
    hashes += mix64(np.arange(len(words.counts), dtype=np.uint64))[
        words.owner[ngram_starts]
    ]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = ngram_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return interval_mask(
        len(words), repeated_starts, repeated_starts + _REPEAT_NGRAM_SIZE
    )
