"""Tests for the per-task residual histogram of a boosted tree's root, using synthetic bins."""

from types import SimpleNamespace

import numpy as np
import pytest

from offercast.ml import boosting, residuals
from tests.support import inject_failure


@pytest.mark.parametrize(
    "sizes", [[1], [256], [256, 256], [128, 256], [32, 2, 32, 4, 200, 30, 17]]
)
def test_root_histogram_is_exact_and_skips_per_code_aggregation(sizes, monkeypatch):
    monkeypatch.setattr(residuals, "_spare_loaded_modules", lambda: None)
    inject_failure(monkeypatch, residuals, "_by_code")
    rng = np.random.default_rng(1)
    tags = np.arange(3000, dtype=np.uint32)
    bins = np.array([rng.integers(n, size=len(tags)) for n in sizes], np.uint8)
    cell_offsets = np.cumsum([0, *[n - 1 for n in sizes]])
    sample = SimpleNamespace(is_first=True, salt=np.uint32(5), last_draw=3 * 2**30)
    sample.weights, sample.n_cells = np.ones(2), cell_offsets[-1] + 1

    is_sampled = residuals._random_uint32_per_row(tags, sample.salt) <= sample.last_draw
    expected = np.zeros((3, 1, sample.n_cells), np.int64)
    for row_bins, label in zip(bins.T[is_sampled], (tags[is_sampled] & 1).tolist()):
        cells = [*(cell_offsets[:-1] + row_bins - 1)[row_bins > 0], -1]
        expected[label, 0, cells] += 1
        expected[2, 0, cells] += int((2 * label - 1) / residuals.QUANTIZATION_STEP)

    routing_table = residuals.build_routing_table(np.zeros(1, boosting._NODE_DTYPE))
    block = residuals.encode_block(bins, tags, cell_offsets)
    [sums] = residuals.summed(sample, routing_table, np.zeros(1, int), [block])
    assert (residuals.total([sums]) == expected).all()
