"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with identical words collapse into one *node*, so exact duplicates are compared only once.
2. Nodes that share a MinHash band are candidates. Buckets with the same minimum node form one
   *group*, so each text is shuffled about once rather than once per band. Widely shared passages
   create oversized groups, from which members with too many unique shingles are pruned first.
3. Large groups are split into blocks, and each pair of blocks is a *tile* of bounded size. Within a
   tile, candidates are pruned by the Bayesian test and the rest are verified on their shingle sets.
4. Each tile emits link counts and a spanning forest instead of its pairs. The connected components
   of the forests are the clusters.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from hubbub.functions.columns import coalesce_zero
from hubbub.llm.arrays import counts_to_offsets, mix64
from hubbub.llm.batches import (
    Columns,
    column_to_bytes,
    group_offsets,
    map_chunks,
    map_groups,
    column_to_numpy,
)
from hubbub.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    deduplicate_and_anti_join,
    join_on_doc_key,
)
from hubbub.llm.minhash import MinHashConfig
from hubbub.llm.words import TokenizedTexts
from hubbub.operators.components import connected_components
from hubbub.operators.skew import lookup
from hubbub.sources.scratch import Workspace

_TILE = ("leader", "low_block", "high_block")
# Texts with more shingles than this count as more than one text towards the block size.
_SHINGLES_PER_PLACE = 400
# Above this many blocks, counting a group's shingles is cheaper than replicating its texts to all their tiles.
_CROWDED_BLOCKS = 32
_STRIPE_ROWS = 64
_STRIPE_COLUMNS = 1024


def cluster_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig(), block_size: int = 800
) -> DataFrame:
    """Return ``class_id``, ``class_size``, ``n_links`` and ``is_representative`` for each input row.

    Texts are split on whitespace, with A-Z lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least the threshold; ``n_links`` counts a document's
    links, including exact duplicates. A cluster is a connected component of the link graph. Its
    representative has the smallest ``doc_id``, which becomes the ``class_id``. ``block_size``
    limits the number of texts per task and does not affect the result.

    A text shorter than a shingle counts as one shingle. Null texts and texts without words have no
    links. Repeated rows count as exact duplicates and get the same result. Null ids sort last, and
    ties are broken by a hash of the text. Texts are never truncated, other columns are ignored,
    and empty input produces empty output.
    """
    texts = select_keyed_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.save(_compute_signatures(texts, similarity))
        sort_key = struct(isnull("doc_id").alias("unnamed"), *DOC_KEY)
        node_aggs = [
            F.min("row").alias("node"),
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
        ]
        nodes = workspace.save(signatures.groupBy("wording").agg(*node_aggs))
        node_signatures = signatures.withColumnRenamed("row", "node").join(
            nodes.select("node", "copies"), "node"
        )
        members = _prune_unmatchable_members(
            workspace,
            workspace.save(_build_candidate_groups(node_signatures)),
            texts,
            similarity,
            block_size,
        )
        tiles = _assign_tiles(members, texts, block_size)
        linked = workspace.save(
            map_groups(
                tiles,
                _TILE,
                partial(_link_similar_pairs, similarity),
                "node long, root long, links long",
            )
        )
        clusters = _build_clusters(workspace, nodes, linked)
        clustered_docs = lookup(
            signatures.select(*DOC_KEY, "wording"), clusters, ["wording"]
        )
        is_representative = (sort_key == col("first")).alias("is_representative")
        return workspace.keep(
            clustered_docs.select(
                *DOC_KEY,
                col("first.doc_id").alias("class_id"),
                "class_size",
                "n_links",
                is_representative,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one representative row per cluster from :func:`cluster_near_duplicates`, preserving all columns."""
    return deduplicate_and_anti_join(
        docs,
        cluster_near_duplicates(docs, similarity).filter(~col("is_representative")),
    )


def _compute_signatures(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Compute each document's ``wording`` digest, shingle count and LSH buckets. ``row`` is stable only once materialized."""

    def compute_chunk_signatures(chunk: pa.RecordBatch) -> Columns:
        shingles, bounds = _compute_shingles(chunk, similarity)
        sizes = np.diff(bounds)
        buckets = similarity.buckets(similarity.signatures(shingles, bounds)[sizes > 0])
        offsets = counts_to_offsets((sizes > 0) * similarity.bands).astype(np.int32)
        return {
            "wording": [
                xxhash.xxh3_128_digest(shingles[start:end].tobytes())
                for start, end in pairwise(bounds)
            ],
            "size": sizes,
            "buckets": pa.ListArray.from_arrays(
                offsets, buckets.view(np.int64).ravel()
            ),
        }

    signatures = map_chunks(
        texts,
        compute_chunk_signatures,
        f"{DOC_KEY_SCHEMA}, wording binary, size long, buckets array<long>",
    )
    with_row_ids = signatures.withColumn("row", monotonically_increasing_id())
    return with_row_ids.withColumn(
        "wording", expr("if(size > 0, wording, binary(string(row)))")
    )


def _build_candidate_groups(node_signatures: DataFrame) -> DataFrame:
    """Return one row per node and group, with a bitmask of the ``bands`` where it shares a bucket with the ``leader``."""
    entries = node_signatures.select(
        "node", posexplode("buckets").alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("nodes")
    )
    collisions = lookup(entries, buckets.filter("nodes > 1").drop("nodes"), ["bucket"])
    members = collisions.groupBy("leader", "node").agg(
        expr("bit_or(shiftleft(1L, band)) AS bands")
    )
    return members.join(
        node_signatures.select("node", *DOC_KEY, "size", "copies"), "node"
    )


def _count_blocks(members: DataFrame, block_size: int) -> DataFrame:
    weighted_count = (
        F.sum(greatest("size", lit(_SHINGLES_PER_PLACE))) / _SHINGLES_PER_PLACE
    )
    return members.groupBy("leader").agg(
        least(ceil(weighted_count / block_size), count("*")).alias("blocks")
    )


def _prune_unmatchable_members(
    workspace: Workspace,
    members: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
    block_size: int,
) -> DataFrame:
    """Remove members of oversized groups that cannot reach the similarity threshold there. No links are lost.

    A text's similarity to any other member is at most the fraction of its shingles that occur in other members.
    """
    oversized_groups = _count_blocks(members, block_size).filter(
        col("blocks") > _CROWDED_BLOCKS
    )
    if oversized_groups.isEmpty():
        return members

    def explode_shingles(chunk: pa.RecordBatch) -> Columns:
        shingle_sets = _to_shingle_sets(*_compute_shingles(chunk, similarity))
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        node_ids = column_to_numpy(chunk, "node")
        return {
            "shingle": np.concatenate(shingle_sets),
            "node": node_ids.repeat(sizes),
            "size": sizes.repeat(sizes),
        }

    with_block_counts = lookup(members, oversized_groups, ["leader"], "left")
    candidate_texts = join_on_doc_key(
        texts,
        with_block_counts.filter(isnotnull("blocks"))
        .select("node", *DOC_KEY)
        .distinct(),
        "inner",
    )
    by_shingle = map_chunks(
        candidate_texts, explode_shingles, "shingle long, node long, size long"
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.min("node").alias("node"),
        F.max("node").alias("last"),
        F.min("size").alias("size"),
    )
    unique_shingle_counts = (
        shingle_stats.filter("node = last").groupBy("node", "size").count()
    )
    unmatchable_nodes = unique_shingle_counts.filter(
        (col("size") - col("count")) / col("size") < similarity.threshold
    )
    flagged_members = with_block_counts.join(
        unmatchable_nodes.select("node", lit(True).alias("loner")), "node", "left"
    )
    return workspace.save(
        flagged_members.filter("blocks IS NULL OR loner IS NULL").select(
            *members.columns
        )
    )


def _assign_tiles(members: DataFrame, texts: DataFrame, block_size: int) -> DataFrame:
    """Join each member to its text and replicate it to every tile that includes its block."""
    with_block_counts = lookup(members, _count_blocks(members, block_size), ["leader"])
    with_block_ids = with_block_counts.withColumn(
        "block", pmod(xxhash64("node"), col("blocks"))
    )
    # Force a sort-merge join: the members table grows with the corpus, so it must not be broadcast.
    with_texts = join_on_doc_key(texts, with_block_ids.hint("merge"), "inner")
    block_pairs = with_texts.withColumn(
        "other", expr("explode(sequence(0, blocks - 1))")
    )
    tile_cols = [
        least("block", "other").alias("low_block"),
        greatest("block", "other").alias("high_block"),
    ]
    return block_pairs.select(
        "leader", *tile_cols, "block", "node", "bands", "copies", "text"
    )


def _build_clusters(
    workspace: Workspace, nodes: DataFrame, linked: DataFrame
) -> DataFrame:
    """Return the link count, cluster size and cluster representative (``first``) for each ``wording`` digest."""
    edges = linked.filter("node <> root").selectExpr(
        "greatest(node, root) AS high", "least(node, root) AS low"
    )
    link_counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    joined_nodes = nodes.join(connected_components(edges), "node", "left").join(
        link_counts, "node", "left"
    )
    derived_cols = {
        "component": coalesce("component", "node"),
        "n_links": coalesce_zero("links") + col("copies") - 1,
    }
    clustered_nodes = workspace.save(joined_nodes.withColumns(derived_cols))
    clusters = clustered_nodes.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    return lookup(
        clustered_nodes.select("wording", "component", "n_links"),
        clusters,
        ["component"],
    )


def _compute_shingles(
    chunk: pa.RecordBatch, similarity: MinHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    return TokenizedTexts([text.lower() for text in column_to_bytes(chunk)]).shingles(
        similarity.shingle_words
    )


def _to_shingle_sets(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [
        np.unique_counts(shingles[start:end]).values for start, end in pairwise(bounds)
    ]


def _link_similar_pairs(similarity: MinHashConfig, chunk: pa.RecordBatch) -> Columns:
    """Link similar pairs within each tile and return each linked member's link count and union-find root."""
    shingles, bounds = _compute_shingles(chunk, similarity)
    signatures = similarity.signatures(shingles, bounds)
    buckets = similarity.buckets(signatures)
    shingle_sets = _to_shingle_sets(shingles, bounds)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    node_ids, bands, doc_counts = (
        column_to_numpy(chunk, name) for name in ("node", "bands", "copies")
    )
    is_low, is_high = (
        column_to_numpy(chunk, "block") == column_to_numpy(chunk, side)
        for side in ("low_block", "high_block")
    )

    link_counts = np.zeros(len(chunk), np.int64)
    root = np.arange(len(chunk))
    for start, end in pairwise(group_offsets(chunk, _TILE)):
        rows = start + np.unique(node_ids[start:end], return_index=True)[1]
        candidate_batches = _generate_candidate_pairs(
            buckets, bands, rows[is_low[rows]], rows[is_high[rows]]
        )
        filtered_batches = [
            np.stack(similarity.prune(signatures, *pairs))
            for pairs in candidate_batches
        ]
        if not any(pairs.size for pairs in filtered_batches):
            continue
        left, right = np.concatenate(filtered_batches, axis=1)
        intersection_sizes = _count_shared_shingles(shingle_sets, left, right)
        is_similar = (
            intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
            >= similarity.threshold
        )
        left, right = left[is_similar], right[is_similar]
        np.add.at(link_counts, left, doc_counts[right])
        np.add.at(link_counts, right, doc_counts[left])
        _union_components(root, left, right)
    linked_rows = np.flatnonzero(link_counts)
    return {
        "node": node_ids[linked_rows],
        "root": node_ids[root[linked_rows]],
        "links": link_counts[linked_rows],
    }


def _generate_candidate_pairs(
    buckets: np.ndarray, bands: np.ndarray, low_rows: np.ndarray, high_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs whose first shared bucket belongs to this group, so no pair is compared in two groups."""
    same_block = np.array_equal(low_rows, high_rows)
    for start in range(0, len(low_rows), _STRIPE_ROWS):
        stripe = low_rows[start : start + _STRIPE_ROWS, None]
        band_matches = buckets[stripe] == buckets[high_rows]
        in_group = band_matches.any(axis=2) & (
            bands[stripe] >> band_matches.argmax(axis=2) & 1
        ).astype(bool)
        left, right = np.nonzero(
            in_group & (stripe < high_rows) if same_block else in_group
        )
        if len(left):
            yield stripe[left, 0], high_rows[right]


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size by multiplying the text-by-shingle matrix by its transpose.

    Shingles that occur in exactly the same texts share one weighted column, and shingles unique to
    one text are dropped, so near-duplicates need only a few columns.
    """
    rows = np.flatnonzero(np.bincount(np.concatenate([left, right])))
    text_idx = np.repeat(np.arange(len(rows)), [len(shingle_sets[row]) for row in rows])
    _, shingle_idx, doc_freqs = np.unique(
        np.concatenate([shingle_sets[row] for row in rows]), False, True, True
    )
    text_set_hashes = np.zeros(len(doc_freqs), np.uint64)
    np.add.at(text_set_hashes, shingle_idx, mix64(text_idx.view(np.uint64) + 1))
    shared_shingles = np.flatnonzero(doc_freqs > 1)
    _, first_idx, weights = np.unique(
        text_set_hashes[shared_shingles], return_index=True, return_counts=True
    )
    column_idx = np.full(len(doc_freqs), -1)
    column_idx[shared_shingles[first_idx]] = np.arange(len(first_idx))
    column_idx = column_idx[shingle_idx]

    product = np.zeros((len(rows), len(rows)))
    for start in range(0, len(weights), _STRIPE_COLUMNS):
        stripe_weights = weights[start : start + _STRIPE_COLUMNS]
        in_stripe = (column_idx >= start) & (column_idx < start + _STRIPE_COLUMNS)
        matrix = np.zeros((len(rows), len(stripe_weights)))
        matrix[text_idx[in_stripe], column_idx[in_stripe] - start] = 1
        product += (matrix * stripe_weights) @ matrix.T
    return product[np.searchsorted(rows, left), np.searchsorted(rows, right)]


def _union_components(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update the union-find array ``root`` in place until both endpoints of every link have the same root."""
    while (roots_differ := root[left] != root[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root[:] = root[root]
