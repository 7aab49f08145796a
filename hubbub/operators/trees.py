"""Reconstruct reply trees from flat rows, handling arbitrary depth and cycles.

Resolving ancestors with joins alone shuffles the table once for every doubling of the depth. Since
a reply is almost always in its parent's thread, comments are instead sorted by thread and each
task resolves parent links within bounded chunks. This produces *fragments*: usually whole trees,
but partial ones when a thread is very large, crosses a chunk boundary, or has cross-thread replies.
Only links between fragments are then resolved with joins. The result is independent of chunk boundaries.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_replace,
    struct,
    substring_index,
    unhex,
    when,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.functions.text import SUBMISSION_ID_PREFIX, parent_comment
from hubbub.operators.copies import deduplicate_comments
from hubbub.operators.skew import lookup
from hubbub.operators.watchlist import Watchlist
from hubbub.session import register_module_by_value
from hubbub.sources.scratch import Workspace, materialize

register_module_by_value(__name__)

CHUNK_ROWS = 500_000

_FRAGMENT_SCHEMA = (
    "id string, parent string, top string, top_parent_id string, steps long,"
    " direct_replies long, descendants long, height long"
)
_SIZE_COLUMNS = ("id", "direct_replies", "descendants", "height")


def comment_depths(comments: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return each comment's root (topmost stored ancestor) and depth; both are null in or below a cycle.

    ``complete`` is true when the root replies directly to the submission, so no ancestor is missing.
    """
    return _compute_depths(
        deduplicate_comments(comments, "parent_id", "link_id"), chunk_rows
    )


def subtree_sizes(comments: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return the direct reply count, descendant count and subtree height of each comment with replies."""
    fragments = _build_fragments(
        deduplicate_comments(comments, "parent_id", "link_id"), chunk_rows
    )
    fragment_roots = _resolve_fragment_roots(fragments)
    sizes = fragments.filter(col("top").isNotNull())
    if fragment_roots is not None:
        rooted = _attach_roots(fragments, fragment_roots).filter(col("top").isNotNull())
        split_roots = fragment_roots.select(col("root").alias("top")).distinct()
        unsplit = lookup(rooted, split_roots, ["top"], "left_anti").select(
            *_SIZE_COLUMNS
        )
        sizes = unsplit.unionByName(
            _compute_sizes_by_pointer_jumping(
                lookup(rooted, split_roots, ["top"], "left_semi")
            )
        )
    with_replies = sizes.filter(col("direct_replies") > 0).select(*_SIZE_COLUMNS)
    return with_replies.withColumn("height", col("height").cast("int"))


def topic_cascades(
    comments: DataFrame, watchlist: Watchlist, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Return the size and depth of each tree of two or more comments that all mention a topic.

    Comment ids are suffixed with the topic so that each topic forms a separate forest.
    """
    mentions = (
        watchlist.mentions(comments.select("id", "body"))
        .groupBy("id")
        .agg(collect_set("topic"))
    )
    topic_comments = deduplicate_comments(comments, "parent_id", "link_id").join(
        mentions.toDF("id", "topics"), "id"
    )
    suffix = concat(lit("/"), F.hex("topic"))
    nodes = topic_comments.withColumn("topic", explode("topics")).withColumns(
        {name: concat(name, suffix) for name in ("id", "parent_id")}
    )
    cascades = (
        _compute_depths(nodes, chunk_rows)
        .filter(col("depth") > 0)
        .groupBy("root_id")
        .agg((count("*") + 1).alias("comments"), F.max("depth").alias("depth"))
    )
    topic = unhex(substring_index("root_id", "/", -1)).cast("string")
    root_id = regexp_replace("root_id", r"/[^/]*\z", "")
    return cascades.select(
        topic.alias("topic"), root_id.alias("root_id"), "comments", "depth"
    )


def _compute_depths(nodes: DataFrame, chunk_rows: int) -> DataFrame:
    fragments = _build_fragments(nodes, chunk_rows)
    fragment_roots = _resolve_fragment_roots(fragments)
    rooted = (
        fragments
        if fragment_roots is None
        else _attach_roots(fragments, fragment_roots)
    )
    has_root = col("top").isNotNull()
    is_complete = coalesce(
        has_root & col("top_parent_id").startswith(SUBMISSION_ID_PREFIX), lit(False)
    )
    depth = when(has_root, col("steps")).cast("int")
    return rooted.select(
        "id",
        col("top").alias("root_id"),
        depth.alias("depth"),
        is_complete.alias("complete"),
    )


def _build_fragments(nodes: DataFrame, chunk_rows: int) -> DataFrame:
    """Return each node's fragment root (``top``), distance to it (``steps``) and fragment-local subtree sizes."""
    by_thread = nodes.hint("rebalance", "link_id").sortWithinPartitions("link_id", "id")
    links = by_thread.select("id", parent_comment().alias("parent"), "parent_id")
    return materialize(
        links.mapInArrow(
            partial(_resolve_chunks, chunk_rows=chunk_rows), _FRAGMENT_SCHEMA
        )
    )


def _resolve_fragment_roots(fragments: DataFrame) -> DataFrame | None:
    """Return the tree ``root`` of each child fragment and the ``hops`` from its ``top`` to that root.

    Pointer jumping doubles each link's distance per iteration. If an iteration resolves no links, the rest
    lead into cycles and get a null root. Returns None if no fragment has a parent fragment.
    """
    local_roots = fragments.filter(col("id") == col("top")).select("top", "parent")
    parents = fragments.selectExpr(
        "id AS parent",
        "top AS root",
        "top_parent_id AS root_parent_id",
        "steps + 1 AS hops",
    )
    pending_metric = count_if(~col("settled"))
    initial_links = (
        lookup(local_roots, parents, ["parent"])
        .drop("parent")
        .withColumn("settled", lit(False))
    )
    workspace = Workspace(fragments.sparkSession)
    links, pending_count = workspace.save_measured(initial_links, pending_metric)
    if not pending_count:
        return None
    previous_count = None
    while pending_count not in (0, previous_count):
        next_links = links.select(
            col("top").alias("root"), struct(*links.columns).alias("next")
        )
        advanced = lookup(
            links.filter(~col("settled")), next_links, ["root"], "left"
        ).selectExpr(
            "top",
            "if(next IS NULL, root, next.root) AS root",
            "if(next IS NULL, root_parent_id, next.root_parent_id) AS root_parent_id",
            "hops + coalesce(next.hops, 0) AS hops",
            "coalesce(next.settled, true) AS settled",
        )
        previous_links = links
        previous_count = pending_count
        links, pending_count = workspace.save_measured(
            links.filter("settled").unionByName(advanced), pending_metric
        )
        workspace.release(previous_links)
    return links.withColumn("root", when(col("settled"), col("root"))).drop("settled")


def _attach_roots(fragments: DataFrame, fragment_roots: DataFrame) -> DataFrame:
    """Update ``top`` and ``steps`` to refer to the root of the whole tree instead of the fragment."""
    is_root_fragment = col("hops").isNull()
    return lookup(fragments, fragment_roots, ["top"], "left").withColumns(
        {
            "top": when(is_root_fragment, col("top")).otherwise(col("root")),
            "top_parent_id": when(is_root_fragment, col("top_parent_id")).otherwise(
                col("root_parent_id")
            ),
            "steps": col("steps") + coalesce_zero("hops"),
        }
    )


def _compute_sizes_by_pointer_jumping(nodes: DataFrame) -> DataFrame:
    """Compute subtree sizes for trees that span multiple fragments.

    Each node tracks its descendants closer than ``distance`` and its ancestor at exactly that distance.
    Each iteration propagates the descendant totals to that ancestor, doubling the distance.
    """
    state = nodes.selectExpr(
        "id",
        "if(steps > 0, parent, NULL) AS ancestor",
        "0L AS direct_replies",
        "0L AS descendants",
        "0L AS height",
    )
    workspace = Workspace(nodes.sparkSession)
    state, active_count = workspace.save_measured(state, count("ancestor"))
    distance = 1
    while active_count:
        active_nodes = state.filter(col("ancestor").isNotNull())
        contributions = active_nodes.groupBy(col("ancestor").alias("id")).agg(
            F.sum(col("descendants") + 1).alias("more"),
            (F.max("height") + distance).alias("deeper"),
        )
        ancestor_links = active_nodes.select("id", "ancestor").toDF(
            "ancestor", "further"
        )
        next_ancestors = lookup(active_nodes, ancestor_links, ["ancestor"]).select(
            "id", "further"
        )
        next_state = (
            state.join(contributions, "id", "left")
            .join(next_ancestors, "id", "left")
            .select(
                "id",
                col("further").alias("ancestor"),
                (
                    coalesce_zero("more") if distance == 1 else col("direct_replies")
                ).alias("direct_replies"),
                (col("descendants") + coalesce_zero("more")).alias("descendants"),
                greatest("height", "deeper").alias("height"),
            )
        )
        previous_state = state
        state, active_count = workspace.save_measured(next_state, count("ancestor"))
        workspace.release(previous_state)
        distance *= 2
    return state.drop("ancestor")


def _resolve_chunks(
    batches: Iterable[pa.RecordBatch], chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    buffer = None
    for batch in batches:
        batch_table = pa.Table.from_batches([batch])
        buffer = (
            batch_table if buffer is None else pa.concat_tables([buffer, batch_table])
        )
        while len(buffer) >= chunk_rows:
            yield from _resolve(buffer[:chunk_rows]).to_batches()
            buffer = buffer[chunk_rows:]
    if buffer:
        yield from _resolve(buffer).to_batches()


def _resolve(chunk: pa.Table) -> pa.Table:
    """Resolve parent links within one chunk. Nodes in or below a cycle get a null ``top``."""
    size = len(chunk)
    parent_idx = (
        pc.index_in(chunk["parent"], value_set=chunk["id"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    has_parent = parent_idx >= 0
    root_idx = np.where(has_parent, parent_idx, np.arange(size))
    depth = has_parent.astype(np.int64)
    for _ in range(size.bit_length()):
        root_idx, depth = root_idx[root_idx], depth + depth[root_idx]
    reaches_cycle = has_parent[root_idx]

    reply_idx = np.flatnonzero(has_parent & ~reaches_cycle)
    reply_idx = reply_idx[np.argsort(-depth[reply_idx])]
    descendants = np.zeros(size, np.int64)
    height = np.zeros(size, np.int64)
    for level in np.split(reply_idx, np.flatnonzero(np.diff(depth[reply_idx])) + 1):
        np.add.at(descendants, parent_idx[level], descendants[level] + 1)
        np.maximum.at(height, parent_idx[level], height[level] + 1)

    local_roots = chunk.take(pa.array(root_idx, mask=reaches_cycle))
    return pa.table(
        {
            "id": chunk["id"],
            "parent": chunk["parent"],
            "top": local_roots["id"],
            "top_parent_id": local_roots["parent_id"],
            "steps": depth,
            "direct_replies": np.bincount(parent_idx[reply_idx], minlength=size),
            "descendants": descendants,
            "height": height,
        }
    )
