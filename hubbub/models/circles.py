"""Detect clusters ("circles") of authors who mostly reply to each other.

Implements the Louvain method (Blondel et al., "Fast unfolding of communities in large networks") with
joins and aggregations: nodes move to the neighboring cluster with the highest modularity gain, then each
cluster is collapsed into one node and the process repeats. Unlike plain label propagation, this prevents
a few hubs from merging all nodes into a single cluster.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    xxhash64,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.operators.profiles import count_by_community
from hubbub.operators.replies import reply_graph
from hubbub.operators.skew import leader, lookup
from hubbub.sources.scratch import Workspace, materialize

# Local moving stops when the total modularity gain of all candidate moves is within this tolerance. Simultaneous
# moves can oscillate forever, so it also stops when the gain over the last _PATIENCE iterations is within it.
_TOLERANCE = 0.01
_PATIENCE = 3


def cluster_authors(comments: DataFrame, seed: int = 0) -> DataFrame:
    """Cluster the reply graph and return one row per author.

    ``circle`` is the lexicographically smallest author name in the cluster. ``inside_share`` is the fraction
    of the author's ``replies``, sent and received, that stay within the cluster. ``circle_communities`` counts
    the distinct ``home_subreddit`` values of its members, which shows how many communities it spans.
    """
    edges = materialize(
        reply_graph(comments)
        .selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbor)", "weight"
        )
        .groupBy("node", "neighbor")
        .agg(F.sum("weight").alias("weight"))
    )
    internal_weight = when(col("circle") == col("neighbor_circle"), col("weight"))
    home_subreddits = (
        count_by_community(comments)
        .groupBy("author")
        .agg(leader("subreddit", col("post_count")).alias("home_subreddit"))
    )
    members = materialize(
        _join_cluster_labels(edges, cluster_by_modularity(edges, seed))
        .groupBy(col("node").alias("author"), "circle")
        .agg(
            F.sum("weight").alias("replies"),
            (coalesce_zero(F.sum(internal_weight)) / F.sum("weight")).alias(
                "inside_share"
            ),
        )
        .join(home_subreddits.hint("shuffle_hash"), "author", "left")
    )
    cluster_stats = members.groupBy("circle").agg(
        F.min("author").alias("name"),
        count("*").alias("circle_size"),
        count_distinct("home_subreddit").alias("circle_communities"),
    )
    return _join_without_broadcast(members, cluster_stats, "circle").selectExpr(
        "author",
        "name AS circle",
        "circle_size",
        "circle_communities",
        "home_subreddit",
        "replies",
        "inside_share",
    )


def cluster_by_modularity(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``(node, circle)`` assignments for ``(node, neighbor, weight)`` edges listed in both directions."""
    with Workspace(edges.sparkSession) as workspace:
        labels = edges.selectExpr("node", "node AS circle").distinct()
        for level in itertools.count():
            state, modularity_gain = _run_local_moving(
                workspace, edges, f"{seed}/{level}"
            )
            level_labels, stale_dfs = state.select("node", "circle"), (
                labels,
                edges,
                state,
            )
            merged_labels = _join_without_broadcast(
                labels, level_labels.toDF("circle", "wider"), "circle"
            ).selectExpr("node", "wider AS circle")
            if modularity_gain <= _TOLERANCE:
                return workspace.keep(merged_labels)
            coarsened_edges = (
                _join_cluster_labels(edges, level_labels)
                .groupBy("circle", "neighbor_circle")
                .sum("weight")
            )
            labels, edges = workspace.save(merged_labels), workspace.save(
                coarsened_edges.toDF(*edges.columns)
            )
            workspace.release(*stale_dfs)


def _run_local_moving(
    workspace: Workspace, edges: DataFrame, seed: str
) -> tuple[DataFrame, float]:
    """Run the local moving phase from singleton clusters. Return the final state and the modularity gain."""
    degrees = edges.groupBy("node").agg(F.sum("weight").alias("degree"))
    state, total_degree = workspace.save_measured(
        degrees.withColumn("circle", col("node")), F.sum("degree")
    )
    # The modularity before each iteration, up to a constant.
    history = []
    while total_degree:
        previous_state = state
        next_state = _reassign_nodes(
            edges, state, total_degree, f"{seed}/{len(history)}"
        )
        state, (score, gain) = workspace.save_measured(
            next_state, struct(F.sum("worth"), F.sum("gain"))
        )
        workspace.release(previous_state)
        history.append(score / total_degree)
        stalled = (
            len(history) > _PATIENCE
            and max(history[-_PATIENCE:]) <= max(history[:-_PATIENCE]) + _TOLERANCE
        )
        if stalled or 2 * gain / total_degree <= _TOLERANCE:
            return state, history[-1] - history[0]
    return state, 0.0


def _reassign_nodes(
    edges: DataFrame, state: DataFrame, total_degree: int, seed: str
) -> DataFrame:
    """Move each node to its best cluster: always if that has over twice the volume, otherwise with probability 0.5.

    If all nodes moved at once, neighbors could swap clusters indefinitely.
    """
    neighbor_labels = state.selectExpr("node AS neighbor", "circle")
    node_cluster_weights = (
        _join_without_broadcast(edges, neighbor_labels, "neighbor")
        .selectExpr("node", "circle", "if(node = neighbor, 0, weight) AS pull")
        .union(state.selectExpr("node", "circle", "0"))
        .groupBy("node", "circle")
        .agg(F.sum("pull").alias("pull"))
    )
    volumes = state.groupBy("circle").agg(F.sum("degree").alias("volume"))
    current_labels = state.selectExpr("node", "degree", "circle AS home")
    candidates = _join_without_broadcast(
        _join_without_broadcast(node_cluster_weights, volumes, "circle"),
        current_labels,
        "node",
    )

    degree = col("degree")
    volume = col("volume")
    is_current_cluster = col("circle") == col("home")
    score = col("pull") - degree * (
        when(is_current_cluster, volume - degree).otherwise(volume) / total_degree
    )
    candidate = struct(score.alias("worth"), "volume", "circle")
    best_moves = (
        candidates.groupBy("node", "degree")
        .agg(
            F.max(candidate).alias("best"),
            F.max(when(is_current_cluster, candidate)).alias("home"),
        )
        .withColumn("gain", col("best.worth") - col("home.worth"))
    )
    may_move = (col("best.volume") > col("home.volume") * 2) | (
        xxhash64("node", lit(seed)) > 0
    )
    new_label = when((col("gain") > 0) & may_move, col("best.circle")).otherwise(
        col("home.circle")
    )
    return best_moves.select(
        "node", "degree", new_label.alias("circle"), "home.worth", "gain"
    )


def _join_cluster_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    return _join_without_broadcast(
        _join_without_broadcast(edges, labels, "node"),
        labels.toDF("neighbor", "neighbor_circle"),
        "neighbor",
    )


def _join_without_broadcast(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join a table with one row per node or cluster using a shuffle hash join.

    These tables compress so well that Spark would otherwise broadcast them through the driver on every iteration.
    """
    return lookup(rows, table.hint("shuffle_hash"), [key])
