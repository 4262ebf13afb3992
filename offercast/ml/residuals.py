"""Executor-side histogram computation over row blocks for gradient-boosted tree training.

A block's `codes` has shape (bundles, rows). Features with few distinct bin combinations, such as
one-hot columns, share a bundle so that one aggregation covers them all. A row's tag is a hash of
its key with the label in the lowest bit, and its margin is half its current log odds.

A histogram has one cell per threshold, covering the bin just above it, and a final cell for all
rows. Sums are integers, so the result does not depend on summation order.
"""

import gc
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
from pyspark import cloudpickle

from offercast.ml.binned import picked

# Weighted residuals are quantized to multiples of this step.
QUANTIZATION_STEP = 2.0**-24
BLOCK_ROWS = 2**16

_MAX_CODES = 256
# Number of rows used to choose a feature's candidate bundle. The fit is then checked on all rows.
_SAMPLE_ROWS = 1024
# Per-block row counts are packed into the low bits of the residual sums.
_COUNT_BITS = BLOCK_ROWS.bit_length()
_MANY_OBJECTS = 20_000
# Below this average number of rows per node in a block, aggregate by cell instead of by code.
_ROWS_BY_CODE = 512
# Down to this depth, evaluating every split on all rows is faster than per-row traversal.
_TOP_DEPTH = 6

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_block(
    bins: np.ndarray, tags: np.ndarray, first_cells: np.ndarray
) -> SimpleNamespace:
    """Encode a (features, rows) array of bin indices as a block of at most `BLOCK_ROWS` rows."""
    bundles, bundle_ids = _bundle_features(bins)
    first_codes = np.cumsum([0, *[int(bundle.max()) + 1 for bundle in bundles]])
    code_to_bin = np.zeros((len(bins), _MAX_CODES), np.uint8)
    for lookup, bundle_id, feature_bins in zip(code_to_bin, bundle_ids, bins):
        lookup[bundles[bundle_id]] = feature_bins
    features, codes = np.nonzero(code_to_bin)
    cells = first_cells[features] + code_to_bin[features, codes] - 1
    cells = np.append(cells, np.full(first_codes[1], first_cells[-1]))
    sources = np.append(
        first_codes[bundle_ids[features]] + codes, np.arange(first_codes[1])
    )
    order = np.argsort(cells)
    cell_maps = _build_code_to_cell_maps(cells, sources, first_codes)
    cells, first_sources = np.unique(cells[order], return_index=True)
    return SimpleNamespace(
        codes=bundles,
        tags=tags,
        margins=np.zeros(len(tags), np.float32),
        line_of=bundle_ids,
        meanings=code_to_bin,
        first_codes=first_codes,
        cells=cells,
        sources=sources[order],
        first_sources=first_sources,
        layers=cell_maps,
    )


def build_routing_table(tree: np.ndarray) -> SimpleNamespace:
    """Extract a tree's routing arrays. A leaf is its own left child and routes no rows right."""
    return SimpleNamespace(
        slots=tree["slot"].astype(np.min_scalar_type(tree["slot"].max())),
        lefts=tree["left"].astype(np.min_scalar_type(len(tree))),
        cuts=tree["cut"].copy(),
        depth=int(tree["depth"].max()),
    )


def advanced(
    trees: Sequence[tuple[SimpleNamespace, np.ndarray]],
    blocks: Iterable[SimpleNamespace],
) -> Iterator[SimpleNamespace]:
    """Yield blocks with margins updated by `trees`, given as (routing table, node values) pairs."""
    _spare_loaded_modules()
    for block in blocks:
        margins = _update_margins(trees, block, block.codes, block.margins)
        yield SimpleNamespace(**vars(block) | {"margins": margins})


def summed(
    sample: SimpleNamespace,
    tree: SimpleNamespace,
    wanted: np.ndarray,
    blocks: Iterable[SimpleNamespace],
) -> Iterator[SimpleNamespace]:
    """Aggregate class counts and weighted residuals of sampled rows by `wanted` node and cell."""
    _spare_loaded_modules()
    totals = np.zeros((3, len(wanted), sample.n_cells), np.int64)
    node_to_index = np.full(
        len(tree.lefts), len(wanted), np.min_scalar_type(len(wanted))
    )
    node_to_index[wanted] = np.arange(len(wanted))
    for block in blocks:
        if tree.depth:
            nodes = _lookup_leaf_values(node_to_index, tree, block, block.codes)
            sums = _compute_node_histograms(sample, block, nodes, len(wanted))
        else:
            sums = _compute_root_histogram(sample, block)
        by_class = sums.reshape(2, len(wanted), -1)
        totals[:2] += by_class & (2**_COUNT_BITS - 1)
        totals[2] += (by_class[0] + by_class[1]) >> _COUNT_BITS
    yield _to_sparse_histogram(totals)


def total(parts: Sequence[SimpleNamespace]) -> np.ndarray:
    """Merge the sparse partial histograms from `summed` into one dense histogram."""
    totals = np.zeros(parts[0].shape, np.int64)
    for part in parts:
        indices = np.flatnonzero(np.unpackbits(part.filled).view(bool))
        for stat_totals, values in zip(
            totals.reshape(3, -1), [*part.counts, part.residuals]
        ):
            stat_totals[indices] += values.astype(np.int64)
    return totals


def merged(*parts: SimpleNamespace) -> SimpleNamespace:
    return _to_sparse_histogram(total(parts))


def _to_sparse_histogram(totals: np.ndarray) -> SimpleNamespace:
    """Compress a histogram by dropping empty cells, which are the majority in a deep tree."""
    stats = totals.reshape(3, -1)
    nonempty = (stats[0] | stats[1]) > 0
    values = stats.compress(nonempty, 1)
    counts = values[:2].astype(np.min_scalar_type(values[:2].max(initial=0)))
    return SimpleNamespace(
        shape=totals.shape,
        filled=np.packbits(nonempty),
        counts=counts,
        residuals=values[2],
    )


def _compute_root_histogram(
    sample: SimpleNamespace, block: SimpleNamespace
) -> np.ndarray:
    """Aggregate by class and cell. Most rows are sampled, so the rest are zeroed, not filtered out.

    With only two groups, a joint histogram per pair of bundles is affordable and halves the passes.
    """
    labels = (block.tags & 1).astype(int)
    values = _values(sample, block, block.codes, labels, block.margins)
    values *= _random_uint32_per_row(block.tags, sample.salt) <= sample.last_draw
    by_code = np.zeros((2, block.first_codes[-1]), np.int64)
    sizes = np.diff(block.first_codes)
    by_bundle = np.hsplit(by_code, block.first_codes[1:-1])
    order = sizes.argsort()
    labels_uint16 = labels.astype(np.uint16)
    for small, large in zip(order[: (len(order) + 1) // 2], order[::-1]):
        n_small = int(sizes[small])
        n_large = int(sizes[large])
        pair_sums = np.zeros((2, n_small, n_large), np.int64)
        indices = labels_uint16 * n_small + block.codes[small]
        indices = (
            indices * np.min_scalar_type(pair_sums.size).type(n_large)
            + block.codes[large]
        )
        np.add.at(pair_sums.ravel(), indices, values)
        by_bundle[small][:], by_bundle[large][:] = pair_sums.sum(2), pair_sums.sum(1)
    return _code_sums_to_cell_sums(block, by_code)


def _compute_node_histograms(
    sample: SimpleNamespace, block: SimpleNamespace, nodes: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Aggregate sampled rows by class, node and cell, for node indices below `n_nodes`."""
    rows = np.flatnonzero(nodes < n_nodes)
    is_sampled = (
        _random_uint32_per_row(picked(block.tags, rows), sample.salt)
        <= sample.last_draw
    )
    rows = picked(rows, np.flatnonzero(is_sampled))
    codes = block.codes.take(rows, 1, mode="clip")
    labels = (picked(block.tags, rows) & 1).astype(int)
    values = _values(sample, block, codes, labels, picked(block.margins, rows))
    aggregate = _by_code if len(rows) >= _ROWS_BY_CODE * n_nodes else _sum_rows_by_cell
    return aggregate(
        block, codes, values, labels * n_nodes + picked(nodes, rows), 2 * n_nodes
    )


def _values(
    sample: SimpleNamespace,
    block: SimpleNamespace,
    codes: np.ndarray,
    labels: np.ndarray,
    margins: np.ndarray,
) -> np.ndarray:
    """Pack each row's quantized weighted residual (high bits) with a count of 1 (low bits)."""
    residuals = signs = 2 * labels.astype(np.float32) - 1
    if not sample.is_first:
        margins = _update_margins(sample.pending, block, codes, margins)
        with np.errstate(over="ignore"):
            residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
    quantized = np.rint(
        residuals * picked(sample.weights / QUANTIZATION_STEP, labels)
    ).astype(np.int64)
    return (quantized << _COUNT_BITS) + 1


def _by_code(
    block: SimpleNamespace,
    codes: np.ndarray,
    values: np.ndarray,
    groups: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Sum `values` by group and code in one pass per bundle, then roll the codes up into cells."""
    by_code = np.zeros((n_groups, block.first_codes[-1]), np.int64)
    offsets = groups * by_code.shape[1]
    indices = np.empty_like(groups)
    for first_code, bundle in zip(block.first_codes, codes):
        np.add.at(
            by_code.ravel()[first_code:], np.add(offsets, bundle, out=indices), values
        )
    return _code_sums_to_cell_sums(block, by_code)


def _code_sums_to_cell_sums(block: SimpleNamespace, by_code: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(by_code), block.cells[-1] + 1), np.int64)
    sums[:, block.cells] = np.add.reduceat(
        by_code.take(block.sources, 1), block.first_sources, 1
    )
    return sums


def _sum_rows_by_cell(
    block: SimpleNamespace,
    codes: np.ndarray,
    values: np.ndarray,
    groups: np.ndarray,
    n_groups: int,
) -> np.ndarray:
    """Sum `values` directly by group and cell, which is faster when most codes have no rows."""
    sums = np.zeros((n_groups, block.cells[-1] + 2), np.int64)
    offsets = groups * sums.shape[1]
    indices = np.empty_like(groups)
    for cell_map, bundle in zip(block.layers, codes):
        for cells in cell_map:
            np.add.at(
                sums.ravel(),
                np.add(offsets, picked(cells, bundle), out=indices),
                values,
            )
    return sums[:, :-1]


def _build_code_to_cell_maps(
    cells: np.ndarray, sources: np.ndarray, first_codes: np.ndarray
) -> list[np.ndarray]:
    """Build a table per bundle with one column of cells per code, padded with the last cell + 1."""
    order = np.argsort(sources)
    sizes = np.bincount(sources, minlength=first_codes[-1])
    ranks = np.arange(len(sources)) - (sizes.cumsum() - sizes).repeat(sizes)
    sentinel = cells.max() + 1
    table = np.full((sizes.max(), len(sizes)), sentinel, np.min_scalar_type(sentinel))
    table[ranks, sources[order]] = cells[order]
    return [table[: sizes[a:b].max(), a:b].copy() for a, b in pairwise(first_codes)]


def _bundle_features(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Greedily bundle features, returning the bundle codes and each feature's bundle index.

    A feature joins the bundle it adds the fewest codes to, or starts a new one if it does not fit.
    """
    bundles = np.zeros_like(bins)
    bundle_ids = np.zeros(len(bins), int)
    n_bundles = 1
    for feature, values in enumerate(bins):
        sample = bundles[:n_bundles, :_SAMPLE_ROWS].astype(np.uint32) * _MAX_CODES
        best = np.argmin(
            _count_distinct(sample + values[:_SAMPLE_ROWS]) - _count_distinct(sample)
        )
        pairs = bundles[best].astype(int) * (int(values.max()) + 1) + values
        pair_to_code = np.cumsum(np.bincount(pairs) > 0) - 1
        if pair_to_code[-1] < _MAX_CODES:
            bundles[best], bundle_ids[feature] = (
                pair_to_code.astype(np.uint8).take(pairs),
                best,
            )
        else:
            bundles[n_bundles], bundle_ids[feature] = values, n_bundles
            n_bundles += 1
    return bundles[:n_bundles].copy(), bundle_ids


def _count_distinct(bundles: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(bundles)), axis=1)


def _update_margins(
    trees: Sequence[tuple[SimpleNamespace, np.ndarray]],
    block: SimpleNamespace,
    codes: np.ndarray,
    margins: np.ndarray,
) -> np.ndarray:
    for tree, node_values in trees:
        margins = margins + _lookup_leaf_values(node_values, tree, block, codes)
    return margins


def _lookup_leaf_values(
    values: np.ndarray, tree: SimpleNamespace, block: SimpleNamespace, codes: np.ndarray
) -> np.ndarray:
    """Route each row (a column of `codes`) to its leaf and return that leaf's entry in `values`."""
    n_rows = codes.shape[1]
    if not tree.depth:
        return values.repeat(n_rows)
    goes_right = block.meanings[tree.slots] > tree.cuts[:, None]
    bundles = block.line_of[tree.slots]
    # When every code at or above a cutoff goes right, a comparison can replace the table lookup.
    cutoffs = goes_right.argmax(1)
    cutoffs[cutoffs + goes_right.sum(1) < np.diff(block.first_codes)[bundles]] = -1
    splits = [*zip(tree.lefts.tolist(), bundles.tolist(), cutoffs.tolist(), goes_right)]
    frontier = []
    indices = _route_top_levels(0, _TOP_DEPTH, splits, codes, frontier)
    if tree.depth <= _TOP_DEPTH:
        return picked(values[frontier], indices)
    offsets = bundles * n_rows
    left_children = tree.lefts.astype(int)
    rows = np.arange(n_rows)
    nodes = picked(np.array(frontier), indices)
    for _ in range(_TOP_DEPTH, tree.depth):
        row_codes = picked(codes, picked(offsets, nodes) + rows)
        nodes = picked(left_children, nodes) + picked(
            goes_right, nodes * _MAX_CODES + row_codes
        )
    return picked(values, nodes)


def _route_top_levels(
    node: int,
    depth: int,
    splits: Sequence[tuple],
    codes: np.ndarray,
    frontier: list[int],
) -> np.ndarray | int:
    """Route rows up to `depth` levels below `node`.

    Appends the nodes where routing stops to `frontier` and returns each row's index in that list.
    """
    left, bundle_id, cutoff, goes_right = splits[node]
    if left == node or not depth:
        frontier.append(node)
        return len(frontier) - 1
    n_before = len(frontier)
    left_indices = _route_top_levels(left, depth - 1, splits, codes, frontier)
    right_indices = _route_top_levels(left + 1, depth - 1, splits, codes, frontier)
    if cutoff >= 0:
        indices = (codes[bundle_id] >= cutoff).view(np.uint8)
    else:
        indices = np.frombuffer(
            bytearray(codes[bundle_id]).translate(goes_right.tobytes()), np.uint8
        )
    if len(frontier) > n_before + 2:
        right_indices -= left_indices
        indices *= right_indices
    indices += left_indices
    return indices


def _random_uint32_per_row(tags: np.ndarray, salt: np.uint32) -> np.ndarray:
    """Hash each row's tag and `salt` to a pseudorandom uint32, ignoring the label bit."""
    hashes = (tags >> 1) + salt
    for factor in (0x7FEB352D, 0x846CA68B):
        hashes = (hashes ^ (hashes >> 16)) * np.uint32(factor)
    return hashes


def _spare_loaded_modules() -> None:
    """Freeze live objects so that garbage collection skips loaded modules.

    Workers run the GC after each task, and scanning modules can take longer than a short task.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
