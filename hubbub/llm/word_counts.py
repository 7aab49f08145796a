"""Corpus-wide counts of hashed words, with map-side aggregation before the shuffle."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hubbub.llm.batches import Columns, map_partition

_HASHES_PER_FLUSH = 1 << 22


def count_hashes(
    df: DataFrame, hash_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Count the occurrences of each hash that ``hash_fn`` produces across all rows, returning ``(term, count)``."""

    def aggregate_hashes(hash_arrays: list[np.ndarray]) -> Columns:
        return dict(
            zip(
                ("term", "count"),
                np.unique(np.concatenate(hash_arrays), return_counts=True),
            )
        )

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_buffered = [], 0
        for chunk in chunks:
            buffer.append(hash_fn(chunk))
            n_buffered += len(buffer[-1])
            if n_buffered >= _HASHES_PER_FLUSH:
                yield aggregate_hashes(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield aggregate_hashes(buffer)

    return (
        map_partition(df, count_partition, "term long, count long")
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )
