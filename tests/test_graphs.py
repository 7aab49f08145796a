"""Compare tree and graph algorithms with brute-force results on edge-case topologies."""

import random
from collections import Counter

import numpy as np
import pytest

from hubbub.operators import trees
from hubbub.operators.components import connected_components
from hubbub.operators.page_rank import page_rank
from hubbub.sources import schemas
from tests.builders import make_df
from tests.comparison import collect_sorted


@pytest.fixture(scope="module")
def parents() -> dict[str, str | None]:
    """Map comment IDs to parent IDs for a long chain, a star, a random tree, an orphan, and cycles with descendants."""
    rng = random.Random(1)
    parent_ids = {
        "chain0": "t3_x",
        "star": None,
        "bush0": "t3_x",
        "orphan": "t1_gone",
        "self": "t1_self",
    }
    parent_ids |= {f"chain{n}": f"t1_chain{n - 1}" for n in range(1, 130)}
    parent_ids |= {f"ray{n}": "t1_star" for n in range(80)}
    parent_ids |= {f"bush{n}": f"t1_bush{rng.randrange(n)}" for n in range(1, 60)}
    parent_ids |= {f"loop{n}": f"t1_loop{(n + 1) % 16}" for n in range(16)}
    return parent_ids | {
        "below": "t1_loop3",
        "under": "t1_below",
        "aside": "t1_self",
        "zed": "t1_orphan",
    }


def find_ancestors(comment_id: str, parents: dict) -> list[str] | None:
    """Return the path from the comment to its root, inclusive, or None if it reaches a cycle."""
    path = [comment_id]
    while (parent := (parents[path[-1]] or "").removeprefix("t1_")) in parents:
        if parent in path:
            return None
        path.append(parent)
    return path


@pytest.mark.parametrize("chunk_rows", [7, trees.CHUNK_ROWS])
def test_tree_metrics_are_independent_of_chunk_size(spark, parents, chunk_rows):
    rows = [
        {"id": node, "parent_id": parent, "link_id": "t3_x"}
        for node, parent in parents.items()
    ]
    comments = make_df(spark, schemas.COMMENTS, rows + [{"id": "chain5"}])
    paths = {node: find_ancestors(node, parents) for node in sorted(parents)}
    assert collect_sorted(trees.comment_depths(comments, chunk_rows)) == [
        (
            (node, path[-1], len(path) - 1, parents[path[-1]] == "t3_x")
            if path
            else (node, None, None, False)
        )
        for node, path in paths.items()
    ]
    descendant_depths = {
        node: [path.index(node) for path in paths.values() if path and node in path[1:]]
        for node in paths
    }
    assert collect_sorted(trees.subtree_sizes(comments, chunk_rows)) == [
        (node, depths.count(1), len(depths), max(depths))
        for node, depths in descendant_depths.items()
        if depths
    ]


def test_connected_components_of_shuffled_chain_star_and_pair(spark):
    chain = [f"n{number:03}" for number in random.Random(2).sample(range(200), 200)]
    pairs = [
        *zip(chain, chain[1:]),
        *((f"s{number:02}", "s99") for number in range(60)),
        ("x", "y"),
    ]
    edges = make_df(
        spark, "high string, low string", [(max(pair), min(pair)) for pair in pairs]
    )
    members = collect_sorted(connected_components(edges))
    assert Counter(component for _, component in members) == {
        "n000": 200,
        "s00": 61,
        "x": 2,
    }
    assert len(dict(members)) == len(members)


def test_page_rank_with_sharded_hub_matches_power_iteration(spark):
    num_nodes = 30
    weights = np.random.default_rng(3).poisson(0.08, (num_nodes, num_nodes))
    weights[0, 1:] = np.arange(1, num_nodes)
    out_weights = weights.sum(axis=1, keepdims=True)
    assert (out_weights == 0).any()
    transition_matrix = np.where(
        out_weights > 0, weights / out_weights.clip(1), 1 / num_nodes
    )
    expected = np.full(num_nodes, 1 / num_nodes)
    for _ in range(7):
        expected = 0.15 / num_nodes + 0.85 * expected @ transition_matrix

    rows = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in zip(*weights.nonzero())
    ]
    edges = make_df(spark, "source int, target int, weight long", rows)
    _, ranks, in_weights = zip(
        *collect_sorted(page_rank(edges, 7, 0.85, links_per_shard=4))
    )
    assert ranks == pytest.approx(expected, rel=1e-12)
    assert list(in_weights) == weights.sum(axis=0).tolist()
