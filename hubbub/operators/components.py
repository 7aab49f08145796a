"""Connected components of a graph. Each iteration is materialized to the shared scratch directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from hubbub.operators.skew import lookup
from hubbub.sources.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(high, low)`` edges. A component's id is its minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond". They never increase the edge count and converge quickly even on long chains.
    """
    workspace = Workspace(edges.sparkSession)
    changed = True
    while changed:
        prev_edges = edges
        edges, changed = workspace.save_measured(
            _small_star(_large_star(prev_edges)), count_if("moved")
        )
        workspace.release(prev_edges)
    roots = edges.selectExpr("low AS node", "low AS component").distinct()
    return roots.union(edges.select("high", "low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbor, if it has one."""
    min_neighbors = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = lookup(edges, min_neighbors, ["low"], "left")
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the minimum node among them."""
    min_neighbors = edges.groupBy("high").agg(F.min("low").alias("least"))
    relinked = lookup(edges, min_neighbors, ["high"]).selectExpr(
        "if(low = least, high, low) AS high",
        "least AS low",
        "moved OR low <> least AS moved",
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))
