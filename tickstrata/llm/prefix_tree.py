"""Prefix tree (trie) that each Jaccard join task builds over its block of sets."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from tickstrata.llm.arrays import get_parent_indices, concat_ranges

MATRIX_CELLS = 1 << 22


@dataclass
class Node:
    """A node of a path-compressed trie.

    Attributes:
        edge: Tokens on the incoming edge.
        smallest: Minimum set size in the subtree.
        below: Maximum weight of a path from this node to a leaf.
        children: Child nodes, keyed by the first token of their edge.
        ends: Indices of the sets that end at this node.
    """

    edge: list[int]
    smallest: int
    below: int = 0
    children: dict[int, "Node"] = field(default_factory=dict)
    ends: list[int] = field(default_factory=list)


class PrefixTree:
    """Index of weighted token sets for Jaccard similarity search.

    Token ids start at 0, follow the global token order, and must be sorted ascending within each set.
    ``sizes`` also counts elements unique to a set, so it may exceed the total weight of the set's tokens.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        sizes: np.ndarray,
    ):
        self._tokens = tokens
        self._offsets = offsets
        self._weights = weights
        self._sizes = sizes
        self._root = Node([], int(sizes.min()))
        for set_id, (start, end) in enumerate(pairwise(offsets.tolist())):
            self._insert(set_id, tokens[start:end].tolist())

    def _insert(self, set_id: int, path: list[int]) -> None:
        size = int(self._sizes[set_id])
        suffix_weights = [*np.cumsum(self._weights[path[::-1]]).tolist()[::-1], 0]
        node, depth = self._root, 0
        while True:
            segment = path[depth : depth + len(node.edge)]
            if segment != node.edge:
                prefix_len = next(
                    (i for i, token in enumerate(segment) if token != node.edge[i]),
                    len(segment),
                )
                child = Node(
                    node.edge[prefix_len:],
                    node.smallest,
                    node.below,
                    node.children,
                    node.ends,
                )
                node.below += int(self._weights[child.edge].sum())
                node.edge, node.children, node.ends = (
                    node.edge[:prefix_len],
                    {child.edge[0]: child},
                    [],
                )
            depth += len(node.edge)
            node.smallest, node.below = min(node.smallest, size), max(
                node.below, suffix_weights[depth]
            )
            if depth == len(path):
                node.ends.append(set_id)
                return
            if path[depth] not in node.children:
                node.children[path[depth]] = Node(path[depth:], size)
            node = node.children[path[depth]]

    def _weights_from(self, probes: np.ndarray) -> np.ndarray:
        """Return suffix sums, where entry ``[t, p]`` is the total weight of probe ``p``'s tokens with id >= ``t``."""
        lengths = np.diff(self._offsets)[probes]
        probe_tokens = self._tokens[concat_ranges(self._offsets[probes], lengths)]
        matrix = np.zeros((len(self._weights) + 1, len(probes)), np.int32)
        matrix[probe_tokens, get_parent_indices(lengths)] = self._weights[probe_tokens]
        return np.cumsum(matrix[::-1], axis=0, dtype=np.int32)[::-1]

    def similar(
        self, probes: np.ndarray, threshold_pct: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(set_id, matching_probes)`` for a Jaccard similarity of at least ``threshold_pct`` percent.

        Probes traverse the tree in batches, so the overlap with a shared prefix is computed once. A probe
        is pruned from a subtree when the remaining weight cannot reach the required overlap.
        """
        batch_size = max(MATRIX_CELLS // (len(self._weights) + 1), 1)
        for start in range(0, len(probes), batch_size):
            batch = probes[start : start + batch_size]
            suffix_weights = self._weights_from(batch)
            sizes = self._sizes[batch]
            stack = [
                (self._root, np.arange(len(batch)), np.zeros(len(batch), np.int64))
            ]
            while stack:
                node, active, overlap = stack.pop()
                edge = np.array(node.edge, np.int64)[:, None]
                overlap = overlap + (
                    suffix_weights[edge, active] - suffix_weights[edge + 1, active]
                ).sum(axis=0)
                max_remaining = np.minimum(
                    suffix_weights[node.edge[-1] + 1 if node.edge else 0, active],
                    node.below,
                )
                can_match = (100 + threshold_pct) * (
                    overlap + max_remaining
                ) >= threshold_pct * (sizes[active] + node.smallest)
                active, overlap = active[can_match], overlap[can_match]
                if not len(active):
                    continue
                for set_id in node.ends:
                    required = threshold_pct * (sizes[active] + self._sizes[set_id])
                    yield set_id, batch[
                        active[(100 + threshold_pct) * overlap >= required]
                    ]
                stack.extend(
                    (child, active, overlap) for child in node.children.values()
                )
