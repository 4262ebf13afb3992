"""Tests for the histograms used to choose random forest splits, using synthetic binned features."""

import tracemalloc

import numpy as np

from offercast.ml import binned


def test_histograms_are_built_without_copying_sampled_feature_bins():
    rng, n_rows = np.random.default_rng(1), 100_000
    feature_bins = np.asfortranarray(
        rng.integers(32, size=(81, n_rows), dtype=np.uint8)
    )
    labels = rng.integers(2, size=n_rows, dtype=np.uint8)
    nodes = rng.integers(3, size=n_rows)
    rule = binned.SplitRule(81, 32, 30, 5, (1.0, 1.0))
    row_indices = np.arange(n_rows)
    sampled_features = rule.drawn(
        np.concatenate([binned.root(42, tree) for tree in range(3)])
    )
    expected = np.zeros((2, 3, 9, 32), int)
    for position, feature_indices in enumerate(sampled_features):
        np.add.at(
            expected,
            (
                labels,
                nodes,
                position,
                feature_bins[feature_indices[nodes], row_indices],
            ),
            1,
        )

    tracemalloc.start()
    try:
        actual = rule.histograms(
            sampled_features, feature_bins, labels, row_indices, nodes
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (actual == expected).all()
    assert peak_bytes < 28 * n_rows
