"""Tests for per-task residual histograms of a deep boosted tree, using synthetic bins."""

import pickle
from types import SimpleNamespace

import numpy as np
import pytest

from offercast.ml import boosting, residuals


@pytest.mark.parametrize("rows_by_code", [0, 10**6])
def test_deep_tree_histograms_are_exact_and_sparse(rows_by_code, monkeypatch):
    monkeypatch.setattr(residuals, "_ROWS_BY_CODE", rows_by_code)
    monkeypatch.setattr(residuals, "_spare_loaded_modules", lambda: None)
    rng = np.random.default_rng(1)
    n_bins = np.array([32, 2, 32, 4, 2, 256, 8])
    bins = np.array([rng.integers(n, size=2000) for n in n_bins], np.uint8)
    cell_offsets = np.cumsum([0, *(n_bins - 1)])
    tags = np.arange(2000, dtype=np.uint32)
    tree = np.zeros(511, boosting._NODE_DTYPE)
    leaves = np.arange(255, 511)
    tree["slot"], tree["depth"] = rng.integers(7, size=511), np.log2(np.arange(1, 512))
    tree["cut"], tree["left"] = (
        rng.integers(n_bins[tree["slot"]]),
        2 * np.arange(511) + 1,
    )
    tree["cut"][leaves], tree["left"][leaves] = 255, leaves

    expected = np.zeros((3, 256, cell_offsets[-1] + 1), np.int64)
    for row_bins, label in zip(bins.T, (tags & 1).tolist()):
        node = 0
        while node < 255:
            node = tree["left"][node] + (
                row_bins[tree["slot"][node]] > tree["cut"][node]
            )
        cells = [*(cell_offsets[:-1] + row_bins - 1)[row_bins > 0], -1]
        expected[label, node - 255, cells] += 1
        expected[2, node - 255, cells] += int(
            (2 * label - 1) / residuals.QUANTIZATION_STEP
        )

    sample = SimpleNamespace(is_first=True, salt=np.uint32(0), last_draw=2**32 - 1)
    sample.weights, sample.n_cells = np.ones(2), expected.shape[2]
    block = residuals.encode_block(bins, tags, cell_offsets)
    [sums] = residuals.summed(
        sample, residuals.build_routing_table(tree), leaves, [block]
    )
    assert (residuals.total([sums]) == expected).all()
    assert (
        residuals.total([residuals.merged(*[sums] * 300), sums]) == 301 * expected
    ).all()
    assert len(pickle.dumps(sums)) < expected.nbytes / 10
