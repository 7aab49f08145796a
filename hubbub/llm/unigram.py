"""A corpus-wide word unigram model with add-one smoothing, used as a baseline for stronger models.

The vocabulary grows with the corpus, so it stays in a DataFrame. A bounded number of the most frequent
words are broadcast for a map-side lookup. Only the remaining words are shuffled to join with their counts.
"""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    size,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.llm.batches import Columns, column_to_bytes, map_chunks
from hubbub.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from hubbub.llm.word_counts import count_hashes
from hubbub.llm.words import TokenizedTexts
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import Workspace


def compute_unigram_scores(
    docs: DataFrame, held_out: Column, words_in_scan: int = 500_000
) -> DataFrame:
    """Return the key, ``held_out, n_tokens, n_known, train_tokens`` and ``base_score`` for each input row.

    Tokens are whitespace-separated words with A-Z lowercased, plus one end token. The model is trained on the
    rows not ``held_out``: a token seen c times among N tokens of V types scores log10((c + 1) / (N + V + 1)).
    ``words_in_scan`` does not affect the result. Edge cases are handled as in ``score_documents``.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    train_texts = texts.where("NOT held_out").select("text")
    with Workspace(spark) as workspace:
        counts = workspace.save(
            count_hashes(train_texts, lambda chunk: _tokenize_chunk(chunk).hashes)
        )
        n_end_tokens = train_texts.count()
        vocab_size, n_train_words = counts.agg(
            count("*"), coalesce_zero(F.sum("count"))
        ).first()
        frequent_words = _select_frequent_words(counts, words_in_scan).toArrow()
        broadcast_vocab = spark.sparkContext.broadcast(
            (
                pd.Index(frequent_words["term"].to_numpy()),
                np.append(np.log10(frequent_words["count"].to_numpy() + 1), 0),
            )
        )

        def score_frequent_words(chunk: pa.RecordBatch) -> Columns:
            words, (vocab_index, log_counts) = (
                _tokenize_chunk(chunk),
                broadcast_vocab.value,
            )
            hashes = words.hashes.view(np.int64)
            positions = vocab_index.get_indexer(hashes)
            rare_idx = np.flatnonzero(positions < 0)
            return {
                "n_words": words.counts,
                "logs": np.bincount(words.owner, log_counts[positions], len(chunk)),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_idx, words.bounds).astype(np.int32),
                    hashes[rare_idx],
                ),
            }

        schema = f"{DOC_KEY_SCHEMA}, held_out boolean, n_words long, logs double, rare array<long>"
        partial_scores = workspace.save(
            map_chunks(texts, score_frequent_words, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        rare_counts = lookup(
            partial_scores.select("row", explode("rare").alias("term")),
            counts,
            ["term"],
        )
        rare_scores = rare_counts.groupBy("row").agg(
            count("*").alias("found"), expr("sum(log10(count + 1)) AS rare_logs")
        )

        n_tokens = col("n_words") + 1
        end_token_known = int(n_end_tokens > 0)
        log_numerator = (
            col("logs") + coalesce_zero("rare_logs") + math.log10(n_end_tokens + 1)
        )
        scores = (
            partial_scores.withColumn("rare", size("rare"))
            .join(rare_scores, "row", "left")
            .select(
                *DOC_KEY,
                "held_out",
                n_tokens.alias("n_tokens"),
                (
                    col("n_words")
                    - col("rare")
                    + coalesce_zero("found")
                    + end_token_known
                ).alias("n_known"),
                lit(n_train_words + n_end_tokens).cast("long").alias("train_tokens"),
                (
                    log_numerator
                    - n_tokens
                    * math.log10(
                        n_train_words + n_end_tokens + vocab_size + end_token_known + 1
                    )
                ).alias("base_score"),
            )
        )
        return workspace.keep(scores)


def _select_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Select at most ``limit`` frequent words, using a power-of-two threshold from a histogram of the counts."""
    bit_length = length(F.bin("count"))
    for bucket, n_words in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            return counts.where(bit_length > bucket)
    return counts


def _tokenize_chunk(chunk: pa.RecordBatch) -> TokenizedTexts:
    return TokenizedTexts([text.lower() for text in column_to_bytes(chunk)])
