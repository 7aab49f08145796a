"""Pack tokenized documents into training sequences with minimum bin slack bin packing.

Each document is first split into as many full sequences as possible, and its remainder is added to
a pool. Each subsequent sequence is seeded with the longest pooled piece and filled by solving a
subset-sum over the remaining lengths (Gupta and Ho's heuristic, with Fleszar and Hindi's seeding).

Each scan task packs its own partition using a bounded pool, so tokens are never shuffled and only
a task's last sequence needs to be underfilled.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    struct,
)

from hubbub.llm.batches import Columns, rows_to_columns, column_to_bytes, map_partition
from hubbub.llm.documents import select_keyed_texts
from hubbub.llm.subwords import (
    TOKEN_ID_DTYPE,
    TOKENIZER_CHUNK_BYTES,
    broadcast_tokenizer,
)

_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_SEQUENCES_PER_TASK = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Self, Self]:
        """Split the piece into its first ``length`` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 1,
    max_slack: int = 8,
    pool_size: int = 4096,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece.

    The output columns are ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``. Each
    document is encoded as its subword ids followed by ``eos_id``, and ``ids`` stores a piece's
    tokens as little-endian 32-bit integers. If the best subset leaves more than ``max_slack``
    positions unused, another piece is split to fill them; with ``max_slack=capacity``, a document
    that fits is never split. Sequence ids are unique but not consecutive. They depend on the input's
    partitioning and row order, so pack a stored table, or save the pieces before shuffling them.

    A null or empty text is encoded as just ``eos_id``, and a long text spans as many sequences as
    needed. Pieces of equal length are packed in FIFO order. Duplicate rows are packed separately,
    document ids are passed through, other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "the capacity must be positive and the slack must not be negative"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def pack_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pool = PiecePool(capacity, max_slack)
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
        for chunk in chunks:
            ids, bounds = tokenizer.value.encode(column_to_bytes(chunk))
            sequences = []
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(bounds.tolist())
            ):
                doc_token_ids = np.append(ids[start:end], TOKEN_ID_DTYPE.type(eos_id))
                sequences += pool.add_document(
                    Piece(doc_id, 0, len(doc_token_ids), doc_token_ids)
                )
                sequences += pool.drain(pool_size)
            yield _sequences_to_columns(sequences, sequence_ids)
        yield _sequences_to_columns(pool.drain(0), sequence_ids)

    schema = ", ".join([*(f"{name} long" for name in _NUMERIC_COLUMNS), "ids binary"])
    return map_partition(
        select_keyed_texts(docs).select("doc_id", "text"),
        pack_partition,
        schema,
        TOKENIZER_CHUNK_BYTES,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Aggregate saved pieces into one row per sequence, with its ``length``, piece ``offsets`` and padded ``ids``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_ids = rpad(
        concatenated_ids,
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], target: int
) -> dict[int, int]:
    """Return the piece count per length that maximizes the total length without exceeding ``target``.

    ``length_counts`` lists ``(length, available count)`` pairs. Bit ``s`` of the ``reachable`` bitset is set
    if some subset sums to ``s``. The search stops at the first exact fit, so earlier lengths are preferred.
    """
    reachable = 1
    target_mask = (2 << target) - 1
    history = []
    for length, available in length_counts:
        history.append((length, reachable))
        remaining = min(available, target // length)
        batch_size = 1
        while remaining:
            batch_size = min(batch_size, remaining)
            reachable |= (reachable << length * batch_size) & target_mask
            remaining = remaining - batch_size
            batch_size = 2 * batch_size
        if reachable >> target:
            break

    total = reachable.bit_length() - 1
    selected_counts = {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected_counts[length] = selected_counts.get(length, 0) + 1
            total -= length
    return selected_counts


class PiecePool:
    """A buffer of pieces that have not been packed yet, indexed by length."""

    def __init__(self, capacity: int, max_slack: int):
        self._capacity = capacity
        self._max_slack = max_slack
        self._waiting: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []
        self._size = 0

    def add_document(self, piece: Piece) -> list[list[Piece]]:
        """Split off and return a document's full sequences, and add any remainder to the pool."""
        sequences = []
        while len(piece.ids) >= self._capacity:
            full_piece, piece = piece.split(self._capacity)
            sequences.append([full_piece])
        if len(piece.ids):
            self._put(piece._replace(ids=piece.ids.copy()) if sequences else piece)
        return sequences

    def drain(self, max_size: int) -> Iterator[list[Piece]]:
        """Yield packed sequences until at most ``max_size`` pieces remain in the pool."""
        while self._size > max_size:
            sequence = [self._take(self._lengths[-1])]
            slack = self._capacity - len(sequence[0].ids)
            candidate_lengths = reversed(
                self._lengths[: bisect_right(self._lengths, slack)]
            )
            for length, n_pieces in solve_subset_sum(
                ((size, len(self._waiting[size])) for size in candidate_lengths), slack
            ).items():
                sequence += [self._take(length) for _ in range(n_pieces)]
                slack -= length * n_pieces
            if slack > self._max_slack and self._size:
                filler, remainder = self._take(self._lengths[-1]).split(slack)
                sequence.append(filler)
                self._put(remainder)
            yield sequence

    def _put(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._waiting:
            self._waiting[length] = deque()
            insort(self._lengths, length)
        self._waiting[length].append(piece)
        self._size += 1

    def _take(self, length: int) -> Piece:
        piece = self._waiting[length].popleft()
        if not self._waiting[length]:
            del self._waiting[length], self._lengths[bisect_left(self._lengths, length)]
        self._size -= 1
        return piece


def _sequences_to_columns(
    sequences: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Columns:
    rows = []
    for sequence, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for doc_id, start, doc_tokens, ids in sequence:
            rows.append(
                (
                    doc_id,
                    start,
                    len(ids),
                    doc_tokens,
                    sequence_id,
                    offset,
                    ids.tobytes(),
                )
            )
            offset += len(ids)
    return rows_to_columns([*_NUMERIC_COLUMNS, "ids"], rows)
