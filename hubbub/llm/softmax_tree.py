"""Hierarchical softmax (Morin and Bengio): score a token with a few small softmaxes instead of a full-vocabulary one."""

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

BRANCHING_FACTOR = 16


class LevelDecisions(NamedTuple):
    """The branch decisions at one level of the tree, sorted by node.

    ``rows`` holds the index of each decision's parent in the previous level, ``branches`` the branch
    taken, and ``nodes`` each node's slice of those arrays.
    """

    rows: np.ndarray
    branches: np.ndarray
    nodes: list[tuple[int, slice]]


class SoftmaxTree:
    """A 16-way Huffman tree built from the counts of two or more symbols. Frequent symbols are closer to the root.

    Every internal node is full; the lowest-frequency one is padded with dummy leaves as needed.
    """

    def __init__(self, counts: np.ndarray):
        n_symbols = len(counts)
        n_leaves = n_symbols + (1 - n_symbols) % (BRANCHING_FACTOR - 1)
        heap = [
            (int(counts[item]) if item < n_symbols else 0, item)
            for item in range(n_leaves)
        ]
        heapq.heapify(heap)
        self.nodes = (n_leaves - 1) // (BRANCHING_FACTOR - 1)
        branch_counts, paths, children = (
            np.zeros((self.nodes, BRANCHING_FACTOR)),
            {n_leaves + self.nodes - 1: []},
            [],
        )
        for node in range(self.nodes):
            branch_counts[node], items = zip(
                *(heapq.heappop(heap) for _ in range(BRANCHING_FACTOR))
            )
            children.append(items)
            heapq.heappush(heap, (int(branch_counts[node].sum()), n_leaves + node))
        self.frequency_logits = np.log(
            np.maximum(branch_counts / branch_counts.sum(axis=1, keepdims=True), 1e-13)
        )

        for node in reversed(range(self.nodes)):
            paths |= {
                item: [*paths[n_leaves + node], (node, branch)]
                for branch, item in enumerate(children[node])
            }
        # Pad each symbol's path past its leaf with a sentinel node id that sorts after all real ones.
        shape = max(map(len, paths.values())), 2, n_symbols
        self._steps = np.full(shape, self.nodes, np.min_scalar_type(self.nodes))
        for symbol in range(n_symbols):
            self._steps[: len(paths[symbol]), :, symbol] = paths[symbol]

    def choices(self, symbols: np.ndarray) -> Iterator[LevelDecisions]:
        """Yield the branch decisions on the paths to the given symbols, level by level from the root."""
        for node_by_symbol, branch_by_symbol in self._steps:
            nodes = node_by_symbol.take(symbols)
            node_counts = np.bincount(nodes)[: self.nodes]
            active_nodes = np.flatnonzero(node_counts)
            if not len(active_nodes):
                return
            ends = np.cumsum(node_counts[active_nodes]).tolist()
            rows = np.argsort(nodes, kind="stable")[: ends[-1]]
            symbols = symbols.take(rows)
            yield LevelDecisions(
                rows,
                branch_by_symbol.take(symbols),
                list(zip(active_nodes.tolist(), map(slice, [0, *ends], ends))),
            )
