"""Train a causal self-attention model on a full corpus and use it to score documents.

Texts are tokenized once. Training then runs for one epoch using iterative parameter mixing
(McDonald, Hall and Mann): documents are hash-partitioned into shards of bounded size, each shard in a
round trains a copy of the weights, and Spark averages the copies. Shard assignment depends only on
the documents, so neither input partitioning nor task retries affect the model.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from hubbub.llm.arrays import counts_to_offsets
from hubbub.llm.attention import AttentionNetwork, ModelConfig
from hubbub.llm.batches import (
    Columns,
    column_to_bytes,
    group_offsets,
    map_chunks,
    map_groups,
    map_shards,
    column_to_numpy,
    share,
)
from hubbub.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from hubbub.llm.subwords import (
    TOKENIZER_CHUNK_BYTES,
    TiktokenTokenizer,
    broadcast_tokenizer,
)
from hubbub.sources.scratch import Workspace

# Symbol for any subword not seen in training. It comes right after the network's boundary symbol.
_UNKNOWN_SYMBOL = 1
_SCORING_BATCH_SIZE = 768
# Weights are averaged in fixed point at this resolution, because integer sums are order-independent.
_WEIGHT_UNIT = 2.0**-24
# Weights are shuffled in blocks, sized so that all copies of one block total about this many weights.
_WEIGHTS_PER_GROUP = 1 << 14


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The first shard is trained alone, in smaller batches, to give all copies a common warm start.

    The remaining shards are trained in ``waves`` rounds. ``batch`` is the batch size in windows.
    """

    shape: ModelConfig = ModelConfig()
    shard_tokens: int = 2_000_000
    waves: int = 3
    batch: int = 384
    first_batch: int = 64
    rate: float = 0.02


@dataclass(frozen=True)
class LanguageModel:
    """A trained network. ``symbol_of`` maps each subword id to a symbol in the network's vocabulary."""

    network: AttentionNetwork
    weights: np.ndarray
    symbol_of: np.ndarray

    def windows(
        self, packed_ids: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split tokenized texts into context windows."""
        dtype = _token_id_dtype(len(self.symbol_of))
        symbols = self.symbol_of.take(np.frombuffer(b"".join(packed_ids), dtype))
        return self.network.shape.windows(
            symbols,
            counts_to_offsets([len(ids) // dtype.itemsize for ids in packed_ids]),
        )

    def log10_probabilities(self, packed_ids: list[bytes]) -> np.ndarray:
        """Return the log10 probability of each tokenized text, including its end token.

        The unknown symbol's probability is divided evenly among unseen subwords.
        """
        windows, target_mask, text_idx = self.windows(packed_ids)
        batches = (
            windows[start : start + _SCORING_BATCH_SIZE]
            for start in range(0, len(windows), _SCORING_BATCH_SIZE)
        )
        log_probs = np.concatenate(
            [self.network.log_probabilities(self.weights, batch) for batch in batches]
        )
        log_probs[
            windows[:, -self.network.shape.stride :] == _UNKNOWN_SYMBOL
        ] -= math.log(max((self.symbol_of == _UNKNOWN_SYMBOL).sum(), 1))
        return np.bincount(
            text_idx, np.einsum("ij,ij->i", log_probs, target_mask)
        ) / math.log(10)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    config: TrainingConfig = TrainingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return ``DOC_KEY``, ``held_out``, ``n_subwords``, ``score`` and ``perplexity`` for each input row.

    The model is trained on rows where ``held_out`` is not true, then scores all rows. Each text's
    words, with A-Z lowercased, are encoded as subwords followed by one end token. ``score`` is the
    log10 probability of that sequence and ``perplexity`` is per subword.

    A null or empty text consists of just the end token. Duplicate rows are each trained on and
    scored, and ids may be null. Without training rows, all subwords are equally likely. Texts are
    never truncated, other columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file, TiktokenTokenizer)
    vocabulary_size = tokenizer.value.vocabulary_size

    def tokenize(chunk: pa.RecordBatch) -> Columns:
        ids, bounds = tokenizer.value.encode(
            [_normalize_text(text) for text in column_to_bytes(chunk)]
        )
        sequences = np.split(ids.astype(_token_id_dtype(vocabulary_size)), bounds[1:-1])
        return {
            "n_subwords": np.diff(bounds) + 1,
            "ids": [sequence.tobytes() for sequence in sequences],
        }

    base_schema = f"{DOC_KEY_SCHEMA}, held_out boolean, n_subwords long"
    texts = select_keyed_texts(docs, coalesce(held_out, lit(False)).alias("held_out"))
    with Workspace(spark) as workspace:
        tokenized = workspace.save(
            map_chunks(
                texts, tokenize, f"{base_schema}, ids binary", TOKENIZER_CHUNK_BYTES
            )
        )
        model = share(
            spark,
            train_model(tokenized.filter("NOT held_out"), vocabulary_size, config),
        )

        def score(chunk: pa.RecordBatch) -> Columns:
            return {"score": model.value.log10_probabilities(chunk["ids"].to_pylist())}

        scored_docs = workspace.keep(
            map_chunks(tokenized, score, f"{base_schema}, score double")
        )
    return scored_docs.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_subwords"))
    )


def train_model(
    tokenized: DataFrame,
    vocabulary_size: int,
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train on every token in a materialized DataFrame of tokenized texts. Model size is bounded by the vocabulary."""
    num_texts = tokenized.count()
    id_counts = _count_token_ids(tokenized, vocabulary_size)
    seen_ids = np.flatnonzero(id_counts)
    symbol_of = np.full(
        vocabulary_size,
        _UNKNOWN_SYMBOL,
        _token_id_dtype(len(seen_ids) + _UNKNOWN_SYMBOL + 1),
    )
    symbol_of[seen_ids] = _UNKNOWN_SYMBOL + 1 + np.arange(len(seen_ids))
    network = AttentionNetwork(
        config.shape,
        np.array([max(num_texts, 1), 1 + (id_counts == 1).sum(), *id_counts[seen_ids]]),
    )
    model = LanguageModel(network, network.initial_weights(), symbol_of)

    num_shards = max(math.ceil(id_counts.sum() / config.shard_tokens), 1)
    sharded_texts = tokenized.select(
        pmod(xxhash64(*DOC_KEY), lit(num_shards)).cast("int").alias("shard"), "ids"
    )
    model = _train_and_average_shards(
        model, sharded_texts.filter("shard = 0"), 1, config.first_batch, config.rate
    )
    round_bounds = np.linspace(1, num_shards, config.waves + 1).astype(int).tolist()
    for start, end in zip(round_bounds, round_bounds[1:]):
        if end > start:
            round_texts = sharded_texts.filter(col("shard").between(start, end - 1))
            model = _train_and_average_shards(
                model, round_texts, end - start, config.batch, config.rate
            )
    return model


def _train_and_average_shards(
    model: LanguageModel,
    sharded_texts: DataFrame,
    num_shards: int,
    batch_size: int,
    learning_rate: float,
) -> LanguageModel:
    """Train a copy of the weights on each shard and return a model with the averaged weights."""
    broadcast_model = share(sharded_texts.sparkSession, model)
    block_size = max(_WEIGHTS_PER_GROUP // num_shards, 1)

    def train_shard(shard: pa.Table) -> pa.Table:
        base_model = broadcast_model.value
        windows, target_mask, _ = base_model.windows(sorted(shard["ids"].to_pylist()))
        weights = base_model.network.train(
            base_model.weights, windows, target_mask, batch_size, learning_rate
        )
        quantized_weights = np.rint(weights / _WEIGHT_UNIT).astype(np.int64)
        offsets = np.arange(0, len(weights), block_size)
        return pa.table(
            {
                "place": offsets,
                "units": [
                    quantized_weights[offset : offset + block_size].tobytes()
                    for offset in offsets
                ],
            }
        )

    shard_weights = map_shards(
        sharded_texts, "shard", num_shards, train_shard, "place long, units binary"
    )
    weights = model.weights.copy()
    with Workspace(sharded_texts.sparkSession) as workspace:
        means = workspace.save(
            map_groups(
                shard_weights, ["place"], _average_weights, "place long, units binary"
            )
        ).toArrow()
    for offset, packed_block in zip(*means.to_pydict().values()):
        weights[offset : offset + block_size] = (
            np.frombuffer(packed_block, np.int64) * _WEIGHT_UNIT
        )
    broadcast_model.destroy()
    return LanguageModel(model.network, weights, model.symbol_of)


def _average_weights(copies: pa.RecordBatch) -> Columns:
    bounds = group_offsets(copies, ["place"])
    weight_blocks = [
        np.frombuffer(packed_block, np.int64)
        for packed_block in copies["units"].to_pylist()
    ]
    means = [
        (sum(weight_blocks[start:end]) // (end - start)).tobytes()
        for start, end in pairwise(bounds)
    ]
    return {"place": column_to_numpy(copies, "place")[bounds[:-1]], "units": means}


def _count_token_ids(tokenized: DataFrame, vocabulary_size: int) -> np.ndarray:
    def count_chunk_tokens(chunk: pa.RecordBatch) -> Columns:
        counts = np.bincount(
            np.frombuffer(
                b"".join(chunk["ids"].to_pylist()), _token_id_dtype(vocabulary_size)
            )
        )
        return {"id": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_chunks(
        tokenized.select("ids"),
        count_chunk_tokens,
        "id long, count long",
        TOKENIZER_CHUNK_BYTES,
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _normalize_text(text: bytes) -> bytes:
    """Lowercase each word and prefix it with one space, so it tokenizes the same way in any position."""
    return b" ".join([b"", *text.lower().split()])


def _token_id_dtype(vocabulary_size: int) -> np.dtype:
    return np.min_scalar_type(vocabulary_size - 1).newbyteorder("<")
