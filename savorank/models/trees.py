"""Regression trees grown leaf by leaf from distributed gradient histograms.

Rows stay on the executors with each feature's value as one of at most 64 bins. For the leaves that may be split next,
tasks sum gradients, hessians and rows per feature and bin. These sums (not the rows) tell every split's gain, so
the tree is grown where the gain is largest, as deep as it goes, until it has enough leaves. Many leaves are
looked at in one pass; their order is settled afterwards, so the tree equals one grown a leaf at a time.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark import cloudpickle

MOST_BINS = 64

# These functions run in Python workers; sent by value, executors need only NumPy and PyArrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class Node:
    """A leaf, or a split: rows whose ``feature`` is in ``bin`` or below go to ``left``, others to ``right``."""

    gradient: float
    hessian: float
    rows: float
    feature: int = -1
    bin: int = -1
    left: int = -1
    right: int = -1
    gain: float = 0.0

    @property
    def value(self) -> float:
        """The Newton step of the node's rows."""
        return self.gradient / self.hessian if self.hessian > 0 else 0.0


@dataclass
class Tree:
    """Nodes by number. Node 0 is the root, and children have greater numbers than their parent."""

    nodes: list[Node] = field(default_factory=list)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The number of the leaf that each row of ``bins`` (rows by features) falls in."""
        at = np.zeros(len(bins), np.int32)
        for number, node in enumerate(self.nodes):
            if node.feature >= 0:
                here = np.flatnonzero(at == number)
                at[here] = np.where(bins[here, node.feature] <= node.bin, node.left, node.right)
        return at


def histograms(bins: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, leaves: np.ndarray,
               wanted: list[int]) -> np.ndarray:
    """Sums of gradients, hessians and rows: one block (features, bins, 3) for each leaf in ``wanted``."""
    place = np.full(max([*wanted, leaves.max(initial=0)]) + 1, -1)
    place[wanted] = np.arange(len(wanted))
    place = place[leaves]
    inside = np.flatnonzero(place >= 0)
    bins, place, features = bins[inside], place[inside], bins.shape[1]
    out = np.zeros((len(wanted), features, MOST_BINS, 3))
    for f in range(features):
        cell = place * MOST_BINS + bins[:, f]
        for part, weights in enumerate((gradients[inside], hessians[inside], None)):
            out[:, f, :, part] = np.bincount(cell, weights, len(wanted) * MOST_BINS).reshape(len(wanted), MOST_BINS)
    return out


def best_split(sums: np.ndarray, least_rows: int, least_hessian: float) -> tuple[float, int, int, np.ndarray] | None:
    """(gain, feature, bin, sums of the left side) of the best split that leaves enough on both sides, if any.

    A split of P into A and B gains GA^2/HA + GB^2/HB - GP^2/HP.
    """
    left = sums.cumsum(1)
    total = left[:, -1:]
    right = total - left
    fits = np.minimum(left[..., 2], right[..., 2]) >= least_rows
    # Differences of sums are off by rounding, so a side without hessian may seem to have a little.
    fits &= np.minimum(left[..., 1], right[..., 1]) >= max(least_hessian, 1e-9)
    if not fits.any():
        return None
    part = lambda s: s[..., 0] ** 2 / np.where(s[..., 1] > 0, s[..., 1], 1.0)
    gains = np.where(fits, part(left) + part(right) - part(total), 0.0)
    feature, cut = np.unravel_index(np.argmax(gains), gains.shape)
    gain = float(gains[feature, cut])
    return (gain, int(feature), int(cut), left[feature, cut]) if gain > 1e-12 else None


def grow(measure: Callable[[Tree, list[int]], np.ndarray], most_leaves: int, least_rows: int,
         least_hessian: float) -> Tree:
    """Grow a tree; ``measure(tree, leaves)`` gives the histograms of some of its leaves."""
    tree = Tree([Node(0.0, 0.0, 0.0)])
    measured: set[int] = set()

    def choose() -> tuple[list[int], list[int]]:
        """The splits to keep, the best first, and the leaves to measure before that is certain."""
        kept, unknown = [], []
        open_nodes = [(-tree.nodes[0].gain, 0)]
        while open_nodes and len(kept) < most_leaves - 1:
            _, number = heapq.heappop(open_nodes)
            node = tree.nodes[number]
            if node.feature < 0:
                continue
            kept.append(number)
            for child in (node.left, node.right):
                if child in measured:
                    heapq.heappush(open_nodes, (-tree.nodes[child].gain, child))
                elif tree.nodes[child].rows >= 2 * least_rows and tree.nodes[child].hessian >= 2 * least_hessian:
                    unknown.append(child)
        return kept, unknown

    wanted = [0]
    while wanted:
        for number, sums in zip(wanted, measure(tree, wanted)):
            node = tree.nodes[number]
            if number == 0:
                node.gradient, node.hessian, node.rows = sums[0].sum(0).tolist()
            measured.add(number)
            if split := best_split(sums, least_rows, least_hessian):
                node.gain, node.feature, node.bin, left = split
                node.left, node.right = len(tree.nodes), len(tree.nodes) + 1
                tree.nodes += [Node(*left.tolist()), Node(*(sums[node.feature].sum(0) - left).tolist())]
        kept, wanted = choose()
    return _pruned(tree, set(kept))


def _pruned(tree: Tree, kept: set[int]) -> Tree:
    """The tree with only the splits in ``kept``, numbered anew."""
    numbers = [0] + sorted(c for k in kept for c in (tree.nodes[k].left, tree.nodes[k].right))
    new = {old: i for i, old in enumerate(numbers)}
    nodes = []
    for old in numbers:
        node = tree.nodes[old]
        leaf = Node(node.gradient, node.hessian, node.rows)
        nodes.append(leaf if old not in kept else Node(node.gradient, node.hessian, node.rows, node.feature, node.bin,
                                                       new[node.left], new[node.right], node.gain))
    return Tree(nodes)
