"""Executor-side NumPy routines for training and scoring large forests on blocks of binned rows.

A block is a matrix of bin indices with shape (n_features, n_rows). Different features are read for
each row, so access is fastest when a row's bins are contiguous in memory. Trees store their nodes
in level order: the children of the n-th split are nodes 2n + 1 and 2n + 2.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MAX_BINS = 256
LEAF = -1
# A node during training. `key` seeds its feature sampling, and `counts` holds row counts per class.
NODE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("counts", "<i8", 2),
        ("gain", "<f8"),
        ("depth", "<i8"),
        ("slot", "<i8"),
        ("cut", "u1"),
    ],
    align=True,
)
SAVED_NODE_DTYPE = np.dtype([("slot", "<i4"), ("cut", "u1"), ("vote", "<i8")])

# Number of traversal steps to take before filtering out rows that have reached a leaf.
_STEPS = 4
# Rows per chunk, sized to stay in the CPU cache while all their sampled features are read.
_CACHED_ROWS = 4096

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Binning:
    """Per-feature bin edges. Features with few bins are bit-packed together for the shuffle."""

    def __init__(self, edges: Sequence[Sequence[float]]) -> None:
        self.edges, self.n_bytes = edges, 0
        n_bits = [max(1, len(feature_edges).bit_length()) for feature_edges in edges]
        self._masks = np.array([2**n - 1 for n in n_bits], np.uint8)
        self._bytes = np.zeros(len(edges), int)
        self._shifts = np.zeros(len(edges), np.uint8)
        by_free_bits = defaultdict(list)
        for feature in sorted(range(len(edges)), key=lambda feature: -n_bits[feature]):
            free_bits = next(
                (bits for bits in range(n_bits[feature], 8) if by_free_bits[bits]), 8
            )
            byte = by_free_bits[free_bits].pop() if free_bits < 8 else self.n_bytes
            self._bytes[feature], self._shifts[feature] = byte, 8 - free_bits
            by_free_bits[free_bits - n_bits[feature]].append(byte)
            self.n_bytes = max(self.n_bytes, byte + 1)

    def packed(self, vectors: np.ndarray) -> np.ndarray:
        block = np.zeros((self.n_bytes, len(vectors)), np.uint8)
        for feature, (edges, values) in enumerate(
            zip(self.edges, vectors.T, strict=True)
        ):
            bins = np.searchsorted(edges, values).astype(np.uint8)
            block[self._bytes[feature]] |= bins << self._shifts[feature]
        return block

    def unpacked(self, packed: np.ndarray) -> np.ndarray:
        return (packed[self._bytes] >> self._shifts[:, None]) & self._masks[:, None]

    def by_row(self, packed: np.ndarray) -> np.ndarray:
        """Unpack a block in Fortran order, so each row's bins are contiguous in memory."""
        return np.asfortranarray(self.unpacked(packed))


def picked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be valid. Bounds checking would double the run time."""
    return values.take(places, mode="wrap")


def to_dense_matrix(vectors: pa.StructArray) -> np.ndarray:
    """Convert unwrapped MLlib vectors, sparse or dense, to a matrix with one row per vector."""
    vector_types, sizes, indices, values = vectors.flatten()
    is_dense = vector_types.to_numpy() == 1
    lengths = values.value_lengths().to_numpy()
    widths = np.where(is_dense, lengths, sizes.fill_null(0).to_numpy())
    if len(np.unique(widths)) > 1:
        raise ValueError("the vectors differ in size")
    matrix = np.zeros((len(vectors), widths.max(initial=0)))
    data = values.flatten().to_numpy()
    if is_dense.any():
        matrix[is_dense] = data[is_dense.repeat(lengths)].reshape(is_dense.sum(), -1)
        data = data[~is_dense.repeat(lengths)]
    row_offsets = (np.arange(len(vectors)) * matrix.shape[1]).repeat(
        lengths * ~is_dense
    )
    matrix.ravel()[row_offsets + indices.flatten().to_numpy()] = data
    return matrix


def compute_bin_thresholds(
    values: np.ndarray, counts: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return midpoints between sorted distinct `values` that give roughly equal-frequency bins."""
    indices = np.arange(len(values) - 1)
    if len(values) > n_bins:
        target_ranks = np.arange(1, n_bins) * counts.sum() / n_bins
        indices = np.unique(
            np.abs(np.cumsum(counts)[:-1, None] - target_ranks).argmin(0)
        )
    return values[indices] / 2 + values[indices + 1] / 2


def _generate_random_numbers(seeds: np.ndarray, offset: int, count: int) -> np.ndarray:
    """Return `count` random numbers per seed, starting at `offset` in its SplitMix64 sequence."""
    positions = np.arange(offset + 1, offset + count + 1, dtype=np.uint64)
    mixed = seeds + positions[:, None] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def root(seed: int, tree_id: int) -> np.ndarray:
    node = np.zeros(1, NODE_DTYPE)
    node["key"], node["slot"] = (
        _generate_random_numbers(np.array([seed % 2**64], np.uint64), tree_id, 1)[0],
        LEAF,
    )
    return node


class SplitRule(NamedTuple):
    """Selects each node's best weighted Gini split among sqrt(n_features) random features."""

    width: int
    n_bins: int
    max_depth: int
    min_child: int
    weights: tuple[float, float]

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        counts = nodes["counts"]
        below_max_depth = nodes["depth"] < self.max_depth
        return below_max_depth & counts.all(1) & (counts.sum(1) >= 2 * self.min_child)

    def probabilities(self, nodes: np.ndarray) -> np.ndarray:
        weighted = nodes["counts"] * self.weights
        return weighted[..., 1] / weighted.sum(-1)

    def drawn(self, nodes: np.ndarray) -> np.ndarray:
        """Sample distinct feature indices with Floyd's algorithm, returning one column per node."""
        count = math.ceil(math.sqrt(self.width))
        bounds = np.arange(self.width - count, self.width, dtype=np.uint64) + 1
        features = (
            _generate_random_numbers(nodes["key"], 2, count) % bounds[:, None]
        ).astype(int)
        for i in range(1, count):
            features[i, (features[:i] == features[i]).any(0)] = self.width - count + i
        return features

    def histograms(
        self,
        features: np.ndarray,
        block: np.ndarray,
        labels: np.ndarray,
        rows: np.ndarray,
        node_ids: np.ndarray,
    ) -> np.ndarray:
        """Count `rows` by class, node, sampled feature and bin. `node_ids` maps rows to nodes."""
        n_sampled, n_nodes = features.shape
        bins = block.ravel("F")
        row_offsets = rows * len(block)
        counts = np.zeros((2, n_nodes, n_sampled, self.n_bins), np.int64)
        first_cells = (picked(labels, rows).astype(int) * n_nodes + node_ids) * (
            n_sampled * self.n_bins
        )
        count_views = [counts.ravel()[i * self.n_bins :] for i in range(n_sampled)]
        for start in range(0, len(rows), _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            chunk_nodes = node_ids[chunk]
            chunk_offsets = row_offsets[chunk]
            chunk_cells = first_cells[chunk]
            for feature_by_node, count_view in zip(features, count_views):
                indices = picked(feature_by_node, chunk_nodes)
                indices += chunk_offsets
                np.add.at(
                    count_view,
                    np.add(chunk_cells, picked(bins, indices), out=indices),
                    1,
                )
        return counts

    def split(
        self, nodes: np.ndarray, features: np.ndarray, histograms: np.ndarray
    ) -> np.ndarray:
        """Record each node's best split in place if its gain is positive; return the children."""
        by_class = histograms.reshape(2, -1)
        totals = histograms[:, :, 0].sum(-1)
        cells = np.flatnonzero(np.logical_or(*by_class))
        hist_ids = cells // self.n_bins
        hist_totals = totals.repeat(len(features), 1)
        left = by_class.take(cells, 1).cumsum(1) - (
            hist_totals.cumsum(1) - hist_totals
        ).take(hist_ids, 1)
        right = hist_totals.take(hist_ids, 1) - left
        valid = np.flatnonzero(np.minimum(left.sum(0), right.sum(0)) >= self.min_child)
        cells = cells[valid]
        left = left.take(valid, 1)
        right = right.take(valid, 1)

        w0, w1 = self.weights
        w_left = w0 * left[0] + w1 * left[1]
        w_right = w0 * right[0] + w1 * right[1]
        # This form makes the weighted impurity decrease exactly 0 when both class ratios are equal.
        contrast = w0 * w1 * (1.0 * left[0] * right[1] - 1.0 * left[1] * right[0])
        gains = np.zeros((len(nodes), len(features) * self.n_bins))
        gains.put(cells, 2 * contrast**2 / (w_left * w_right * (w_left + w_right)))
        best = gains.argmax(1) + np.arange(len(nodes)) * gains.shape[1]
        nodes["counts"], nodes["gain"] = totals.T, gains.take(best)
        parents = np.flatnonzero(nodes["gain"])
        best = best[parents]
        nodes["slot"][parents] = features[best // self.n_bins % len(features), parents]
        nodes["cut"][parents] = best % self.n_bins

        children = np.zeros((len(parents), 2), NODE_DTYPE)
        chosen = np.searchsorted(cells, best)
        children["counts"] = np.stack([left[:, chosen].T, right[:, chosen].T], 1)
        children["key"] = _generate_random_numbers(nodes["key"][parents], 0, 2).T
        children["depth"], children["slot"] = nodes["depth"][parents, None] + 1, LEAF
        return children.ravel()

    def branch(
        self, subtree_root: np.ndarray, block: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Grow a subtree and return its nodes. `block` must hold all rows of `subtree_root`."""
        levels = [subtree_root.copy()]
        can_split = self.may_split(subtree_root)
        rows = np.arange(len(labels))
        node_ids = np.zeros(len(labels), int)
        block = np.asfortranarray(block)
        while can_split.any():
            nodes = levels[-1][can_split]
            features = self.drawn(nodes)
            children = self.split(
                nodes,
                features,
                self.histograms(features, block, labels, rows, node_ids),
            )
            levels[-1][can_split] = nodes
            levels.append(children)
            can_split = self.may_split(children)
            next_ids = np.full(2 * len(nodes), -1)
            next_ids[(nodes["slot"] != LEAF).repeat(2)] = np.where(
                can_split, can_split.cumsum() - 1, -1
            )
            bins = picked(
                block.ravel("F"), picked(nodes["slot"], node_ids) + rows * len(block)
            )
            node_ids = picked(
                next_ids, 2 * node_ids + (bins > picked(nodes["cut"], node_ids))
            )
            if not (is_active := node_ids >= 0).all():
                active = np.flatnonzero(is_active)
                rows = picked(rows, active)
                node_ids = picked(node_ids, active)
        return self._pruned(levels)

    def _pruned(self, levels: list[np.ndarray]) -> np.ndarray:
        """Merge sibling leaves that predict the same class, matching pruning in small forests."""
        for depth in reversed(range(1, len(levels))):
            siblings = levels[depth].reshape(-1, 2)
            parent_features = levels[depth - 1]["slot"]
            classes = self.probabilities(siblings) > 0.5
            should_merge = (siblings["slot"] == LEAF).all(1) & (
                classes[:, 0] == classes[:, 1]
            )
            parent_features[np.flatnonzero(parent_features != LEAF)[should_merge]] = (
                LEAF
            )
            levels[depth] = siblings[~should_merge].ravel()
        return np.concatenate(levels)


class TreeRouter:
    """Routes rows through a tree's top levels and any subtrees (`branches`) attached below them.

    `nodes` holds the nodes of the top levels, followed by those of each subtree.
    """

    def __init__(
        self, top_nodes: np.ndarray, branches: Mapping[int, np.ndarray] | None = None
    ) -> None:
        branches = branches or {}
        parts = [top_nodes, *branches.values()]
        offsets = np.cumsum([0, *map(len, parts[:-1])])
        left_children = [
            2 * np.cumsum(part["slot"] != LEAF) - 1 + offset
            for part, offset in zip(parts, offsets)
        ]
        self.nodes = np.concatenate(parts)
        # A leaf routes all rows left: to its subtree if it has one, and otherwise to itself.
        is_leaf = self.nodes["slot"] == LEAF
        node_ids = np.arange(len(self.nodes))
        self._slots = np.where(is_leaf, 0, self.nodes["slot"]).astype(int)
        self._cuts = np.where(is_leaf, MAX_BINS - 1, self.nodes["cut"])
        self._lefts = np.where(is_leaf, node_ids, np.concatenate(left_children))
        self._lefts[list(branches)] = offsets[1:]
        self._goes_on = self._lefts != node_ids

    def ends(self, block: np.ndarray) -> np.ndarray:
        """Return the index of the leaf node that each row of the block reaches."""
        (n_features, n_rows), bins = block.shape, block.ravel("F")
        rows = np.arange(n_rows)
        node_ids = np.zeros(n_rows, int)
        leaf_ids = np.zeros(n_rows, int)
        while len(rows):
            row_offsets = rows * n_features
            for _ in range(_STEPS):
                indices = picked(self._slots, node_ids)
                indices += row_offsets
                goes_right = picked(bins, indices) > picked(self._cuts, node_ids)
                node_ids = picked(self._lefts, node_ids)
                node_ids += goes_right
            if not (is_active := picked(self._goes_on, node_ids)).all():
                leaf_ids[rows], active = node_ids, np.flatnonzero(is_active)
                rows = picked(rows, active)
                node_ids = picked(node_ids, active)
        return leaf_ids
