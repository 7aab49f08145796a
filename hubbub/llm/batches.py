"""Helpers for running NumPy code over a DataFrame in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hubbub.llm.arrays import counts_to_offsets

Columns = Mapping[str, object]

CHUNK_BYTES = 1 << 19
_ROW_BYTES = 64


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``chunk_bytes``. Oversized rows are never split.

    ``func`` returns columns by name. Any ``schema`` columns it omits are copied from the input chunk.
    """

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield dict(zip(chunk.column_names, chunk.columns)) | dict(func(chunk))

    return map_partition(df, process_chunks, schema, chunk_bytes)


def map_partition(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Like :func:`map_chunks`, but ``func`` can keep state across chunks and must yield all output columns."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in iter_chunks(batch, chunk_bytes)
        ):
            yield pa.record_batch(
                [
                    _to_arrow_array(columns[field.name], field.type)
                    for field in arrow_schema
                ],
                schema=arrow_schema,
            )
        # Release unused memory so an idle worker does not hold its peak allocation while others run.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle by integer keys and apply ``func`` to chunks of complete groups. The caller must bound group size.

    Batching many small groups into one call makes this cheaper than ``applyInArrow``.
    """

    def process_groups(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffered = []
        for chunk in chunks:
            last_group_start = int(group_offsets(chunk, keys)[-2])
            if last_group_start:
                yield func(
                    pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
                )
                buffered = []
            buffered.append(chunk.slice(last_group_start))
        if buffered:
            yield func(pa.concat_batches(buffered))

    return map_partition(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def map_shards(
    df: DataFrame,
    key: str,
    num_shards: int,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply an expensive ``func`` to shards of bounded size, with one task per shard.

    ``key`` is an ``int`` column of consecutive shard ids. Hash partitioning on it would leave a third
    of the tasks empty and assign several shards to others.
    """
    return df.repartitionById(num_shards, key).groupBy(key).applyInArrow(func, schema)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size using cloudpickle, so executors do not need its code installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def group_offsets(chunk: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    key_changed = np.logical_or.reduce(
        [np.diff(column_to_numpy(chunk, key)) != 0 for key in keys]
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(chunk)]])


def column_to_bytes(chunk: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """Convert a non-null string column to a list of UTF-8 byte strings."""
    return chunk[name].cast(pa.large_binary()).to_pylist()


def column_to_numpy(chunk: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a non-null numeric or boolean column to a NumPy array."""
    return chunk[name].to_numpy(zero_copy_only=False)


def take_rows(
    chunk: pa.RecordBatch, names: Sequence[str], row_indices: Sequence[int] | np.ndarray
) -> dict[str, pa.Array]:
    """Return the named columns at the given row indices."""
    indices = pa.array(row_indices, pa.int64())
    return {name: chunk[name].take(indices) for name in names}


def rows_to_columns(names: Sequence[str], rows: Sequence[tuple]) -> dict[str, Sequence]:
    """Transpose row tuples into named columns."""
    return dict(zip(names, zip(*rows) if rows else [()] * len(names)))


def iter_chunks(
    batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch at row boundaries into slices of about ``chunk_bytes``."""
    row_sizes = np.full(len(batch), _ROW_BYTES)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    chunk_starts = np.flatnonzero(
        np.diff(counts_to_offsets(row_sizes)[:-1] // chunk_bytes, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts.tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def _to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
    """Convert values to an Arrow array. Spark has no unsigned types, so uint64 hashes are reinterpreted as int64."""
    if isinstance(values, pa.Array):
        return values.cast(data_type)
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.array(values, data_type)
