"""Approximate nearest neighbor search for authors with similar weekly schedules.

An inverted file (IVF) index avoids an all-pairs comparison: k-means partitions the schedules into cells,
and each author is compared only with the vectors in the nearest few. Similarities are computed as matrix
products over blocks of bounded size, so a skewed cell is split across many tasks.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    xxhash64,
)

from hubbub.functions.times import HOURS_PER_WEEK
from hubbub.operators.profiles import count_by_dow_hour, weekly_counts
from hubbub.operators.skew import top_k
from hubbub.session import register_module_by_value
from hubbub.sources.scratch import materialize, materialize_with_metric

register_module_by_value(__name__)

# Every task holds all centroids in memory: at most 22 MB.
MAX_CELLS = 16_384
BLOCK_ROWS = 2000

_SAMPLED_AUTHORS = 500
_TOLERANCE = 0.05

_CELL_ASSIGNMENT_SCHEMA = "author string, vector array<double>, cells array<long>"
_MATCH_SCHEMA = "author string, neighbor string, similarity double"


def find_similar_schedules(
    comment_times: DataFrame,
    count: int = 5,
    min_comments: int = 20,
    recall: float = 0.99,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``(author, rank, neighbor, similarity)`` for each active author's ``count`` nearest neighbors.

    ``similarity`` is the exact cosine similarity of the two schedules. Enough cells are probed for a
    fraction ``recall`` of the matches to score within 0.05 of the true nearest neighbors, as estimated
    by a brute-force search for a sample of authors.
    """
    schedules = materialize(_build_schedule_vectors(comment_times, min_comments))
    # Authors with identical schedules tie, so only count + 1 of them need to be indexed.
    candidates = top_k(schedules, ["vector"], ["author"], count + 1)
    is_first = col("rank") == 1
    candidates, num_distinct = materialize_with_metric(candidates, count_if(is_first))
    centers = _fit_centroids(candidates.where(is_first), num_distinct, seed)
    indexed = materialize(
        _with_nearest_cells(candidates, centers, 1).withColumn("seeks", lit(False))
    )
    # Probe by cosine similarity. Euclidean distance would penalize tight cells, which often hold the best matches.
    directions = centers / np.linalg.norm(centers, axis=1, keepdims=True)
    num_probes = _estimate_num_probes(schedules, indexed, directions, count, recall)
    queries = _with_nearest_cells(schedules, directions, num_probes).withColumn(
        "seeks", lit(True)
    )
    assignments = indexed.union(materialize(queries)).select(
        "author", "vector", "seeks", explode("cells").alias("cell")
    )
    matches = _compute_block_similarities(assignments, count, block_rows)
    top_matches = top_k(matches, ["author"], [desc("similarity"), "neighbor"], count)
    return top_matches.select("author", "rank", "neighbor", "similarity")


def _build_schedule_vectors(comment_times: DataFrame, min_comments: int) -> DataFrame:
    """Return ``(author, vector)`` with each active author's 168 hour-of-week counts, L2-normalized."""
    counts = weekly_counts(count_by_dow_hour(comment_times, "author"), "author").where(
        col("total") >= min_comments
    )
    norm_sql = (
        "sqrt(aggregate(map_values(week), 0D, (squares, n) -> squares + pow(n, 2)))"
    )
    vector_sql = f"transform(sequence(0, {HOURS_PER_WEEK - 1}), slot -> coalesce(week[slot], 0) / length)"
    return counts.withColumn("length", expr(norm_sql)).select(
        "author", expr(vector_sql).alias("vector")
    )


def _fit_centroids(schedules: DataFrame, num_distinct: int, seed: int) -> np.ndarray:
    """Cluster the schedules into about ``sqrt(num_distinct)`` cells and return the centroids of non-empty cells."""
    num_cells = min(math.isqrt(num_distinct), MAX_CELLS)
    if num_cells < 2:
        return np.ones((1, HOURS_PER_WEEK))
    vectors = schedules.select(array_to_vector("vector").alias("features"))
    model = KMeans(k=num_cells, initMode="random", maxIter=3, seed=seed).fit(vectors)
    return np.array(model.clusterCenters())[np.flatnonzero(model.summary.clusterSizes)]


def _estimate_num_probes(
    schedules: DataFrame,
    indexed: DataFrame,
    directions: np.ndarray,
    count: int,
    recall: float,
) -> int:
    """Return the smallest probe count that meets ``recall`` on a sample, doubling up to an exhaustive search."""
    widths = [count + 1]
    while widths[-1] < len(directions):
        widths.append(2 * widths[-1])
    if len(widths) == 1:
        return widths[0]
    sample = np.array(
        [
            row.vector
            for row in schedules.orderBy(xxhash64("author")).take(_SAMPLED_AUTHORS)
        ]
    )
    search_partition = partial(
        _top_similarities_by_probe_count,
        sample=sample,
        directions=directions,
        widths=widths,
        count=count + 1,
    )
    matches = indexed.mapInArrow(
        search_partition, "width long, seeker long, similarity double"
    )
    top_matches = (
        top_k(matches, ["width", "seeker"], [desc("similarity")], count + 1)
        .where("rank > 1")
        .toPandas()
    )
    by_width = top_matches.pivot(
        index=["seeker", "rank"], columns="width", values="similarity"
    )
    return next(
        width
        for width in widths
        if (by_width[width] >= by_width[widths[-1]] - _TOLERANCE).mean() >= recall
    )


def _with_nearest_cells(
    schedules: DataFrame, centers: np.ndarray, cells: int
) -> DataFrame:
    return schedules.select("author", "vector").mapInArrow(
        partial(_assign_nearest_cells, centers=centers, cells=cells),
        _CELL_ASSIGNMENT_SCHEMA,
    )


def _compute_block_similarities(
    assignments: DataFrame, count: int, block_rows: int
) -> DataFrame:
    """Split each cell's similarity matrix (queries by indexed vectors) into blocks and return each block's top matches."""
    is_query = col("seeks")
    # There is one row per cell, so at most MAX_CELLS rows are broadcast.
    grid_sizes = assignments.groupBy("cell").agg(
        ceil(count_if(is_query) / block_rows).alias("rows"),
        ceil(count_if(~is_query) / block_rows).alias("columns"),
    )
    blocks = (
        assignments.join(
            broadcast(grid_sizes.where("rows > 0 AND columns > 0")), "cell"
        )
        .withColumn("own", expr("pmod(xxhash64(author), if(seeks, rows, columns))"))
        .withColumn(
            "other", expr("explode(sequence(0L, if(seeks, columns, rows) - 1))")
        )
        .selectExpr(
            *assignments.columns,
            "if(seeks, own, other) AS row",
            "if(seeks, other, own) AS column",
        )
        .groupBy("cell", "row", "column")
    )
    matches = blocks.applyInArrow(
        lambda block: _find_top_matches(block, count), _MATCH_SCHEMA
    )
    return matches.where(col("author") != col("neighbor"))


def _assign_nearest_cells(
    batches: Iterable[pa.RecordBatch], centers: np.ndarray, cells: int
) -> Iterator[pa.RecordBatch]:
    squared_norms = (centers**2).sum(axis=1)
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            nearest = _smallest_k_indices(
                squared_norms - 2 * _to_matrix(block["vector"]) @ centers.T, cells
            )
            yield block.append_column("cells", pa.array(list(nearest)))


def _top_similarities_by_probe_count(
    batches: Iterable[pa.RecordBatch],
    sample: np.ndarray,
    directions: np.ndarray,
    widths: list[int],
    count: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each sampled query's top cosine similarities within a partition, for each probe count in ``widths``."""
    cell_ranks = np.argsort(np.argsort(-sample @ directions.T))
    top_scores = np.full((len(widths), len(sample), count), -1.0)
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            block = batch.slice(start, BLOCK_ROWS)
            similarities = sample @ _to_matrix(block["vector"]).T
            cell_rank = cell_ranks[:, block["cells"].flatten().to_numpy()]
            for scores, width in zip(top_scores, widths):
                scores[:] = np.partition(
                    np.hstack([scores, np.where(cell_rank < width, similarities, -1)]),
                    -count,
                )[:, -count:]
    width, query_index, _ = np.indices(top_scores.shape).reshape(3, -1)
    yield pa.record_batch(
        {
            "width": np.take(widths, width),
            "seeker": query_index,
            "similarity": top_scores.ravel(),
        }
    )


def _find_top_matches(block: pa.Table, count: int) -> pa.Table:
    """Return the top ``count + 1`` matches per query, since one of them may be a self-match."""
    queries = block.filter(block["seeks"])
    indexed = block.filter(pc.invert(block["seeks"]))
    similarities = (
        _to_matrix(queries["vector"].combine_chunks())
        @ _to_matrix(indexed["vector"].combine_chunks()).T
    )
    top_indices = _smallest_k_indices(-similarities, count + 1)
    return pa.table(
        {
            "author": queries["author"].take(
                np.arange(len(queries)).repeat(top_indices.shape[1])
            ),
            "neighbor": indexed["author"].take(top_indices.ravel()),
            "similarity": np.take_along_axis(similarities, top_indices, axis=1)
            .ravel()
            .clip(max=1.0),
        }
    )


def _smallest_k_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of each row's ``count`` smallest values, in no particular order."""
    count = min(count, values.shape[1])
    return np.argpartition(values, count - 1, axis=1)[:, :count]


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, HOURS_PER_WEEK)
