"""Weighted PageRank implemented with iterative joins.

In each iteration, every node receives its incoming edge contributions plus a uniform share: the teleport
term and the rank of *dangling nodes*, which have no outgoing edges. Recomputing that share would take a
separate job per iteration. However, the next share is a weighted sum of the current ranks and the
current share, so it is tracked as a virtual node, the *pool*. Each iteration then needs only one join and
one aggregation, and several iterations run in a single job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
)

from hubbub.operators.skew import lookup
from hubbub.sources.scratch import (
    cached,
    checkpoint,
    materialize,
    materialize_with_metric,
)

LINKS_PER_SHARD = 100_000
_ITERATIONS_PER_CHECKPOINT = 5
_POOL_NODE_ID = -1


@dataclass(frozen=True)
class _Graph:
    """A graph's edges and indexed nodes, with the pool node's id and shard count as literal columns."""

    edges: DataFrame
    nodes: DataFrame
    size: int
    dead_ends: int
    pool: tuple[Column, Column]

    def one_row(self, *columns: Column) -> DataFrame:
        return self.edges.sparkSession.range(1, numPartitions=1).select(*columns)


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute ``(node, rank, incoming)`` for ``(source, target, weight)`` edges, starting from uniform ranks.

    Links are partitioned once and cached, so each iteration shuffles only one value per node. To limit
    skew, the links of a high-degree node are sharded and its rank is replicated to each shard.
    """
    graph = _build_indexed_graph(materialize(edges), links_per_shard)
    initial_share = (1 - damping + damping * graph.dead_ends / graph.size) / graph.size
    ranks = graph.nodes.select("number", "shards", lit(1 / graph.size).alias("rank"))
    ranks = ranks.union(graph.one_row(*graph.pool, lit(initial_share)))

    join_keys = ["sender", "shard"]
    links = (
        materialize(_build_links(graph, damping))
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
    )
    with cached(links):
        for iteration in range(1, iterations + 1):
            messages = ranks.selectExpr(
                "number AS sender", "explode(sequence(0, shards - 1)) AS shard", "rank"
            )
            ranks = (
                links.join(messages, join_keys)
                .groupBy("number", "shards")
                .agg(expr("sum(rank * factor) AS rank"))
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = checkpoint(ranks)
    return ranks.join(graph.nodes, "number").select("node", "rank", "incoming")


def _build_indexed_graph(edges: DataFrame, links_per_shard: int) -> _Graph:
    """Assign numeric node ids, which are much faster to join and shuffle than names."""
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, outgoing, incoming)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("outgoing").alias("outgoing"),
        F.sum("incoming").alias("incoming"),
        (floor(count_if(col("outgoing") > 0) / links_per_shard) + 1).alias("shards"),
    )
    nodes, (num_nodes, num_dangling) = materialize_with_metric(
        nodes.withColumn("number", monotonically_increasing_id()),
        array(count("*"), count_if(col("outgoing") == 0)),
    )
    return _Graph(
        edges,
        nodes,
        max(num_nodes, 1),
        num_dangling,
        (lit(_POOL_NODE_ID), lit(num_nodes // links_per_shard + 1)),
    )


def _build_links(graph: _Graph, damping: float) -> DataFrame:
    """Build ``(sender, shard, number, shards, factor)`` links. Each passes ``factor`` times the sender's rank."""
    sources = graph.nodes.selectExpr(
        "node AS source", "number AS sender", "shards AS sender_shards", "outgoing"
    )
    targets = graph.nodes.selectExpr(
        "node AS target", "number", "shards", "outgoing = 0 AS is_dead_end"
    )
    edges = lookup(lookup(graph.edges, sources, ["source"]), targets, ["target"])
    edge_factor = col("weight") / col("outgoing") * damping
    sender_cols = ("sender", "sender_shards")
    node_cols = ("number", "shards")
    pool_cols = graph.pool
    links = (
        edges.select(*sender_cols, *node_cols, edge_factor.alias("factor"))
        .union(graph.nodes.select(*pool_cols, *node_cols, lit(1.0)))
        .union(
            graph.nodes.select(*node_cols, *pool_cols, lit((1 - damping) / graph.size))
        )
        # Rank that reaches a dangling node, via an edge or the pool, is redistributed in the next iteration.
        .union(
            edges.filter("is_dead_end").select(
                *sender_cols, *pool_cols, edge_factor * damping / graph.size
            )
        )
        .union(
            graph.one_row(
                *pool_cols, *pool_cols, lit(graph.dead_ends * damping / graph.size)
            )
        )
    )
    return links.selectExpr(
        "sender", "pmod(xxhash64(number), sender_shards) AS shard", *node_cols, "factor"
    )
