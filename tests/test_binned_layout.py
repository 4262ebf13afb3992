"""Test blocks that store each row contiguously in memory, using synthetic binned features."""

import numpy as np

from offercast.ml import binned


def test_histograms_and_leaf_routing_cover_all_rows_in_row_contiguous_blocks():
    rng = np.random.default_rng(1)
    binning = binned.Binning([list(range(7))] * 9)
    packed = binning.packed(rng.integers(8, size=(9000, 9)))
    block = binning.by_row(packed)
    bins = binning.unpacked(packed)
    assert block.flags.f_contiguous and (block == bins).all()
    labels = np.uint8(bins[0] + rng.normal(0, 2, 9000) > 3)
    rule = binned.SplitRule(9, 8, 30, 5, (1.0, 1.0))

    row_ids = np.arange(1, 9000)
    node_ids = rng.integers(3, size=8999)
    sampled_features = rule.drawn(
        np.concatenate([binned.root(42, tree_id) for tree_id in range(3)])
    )
    expected = np.zeros((2, 3, 3, 8), int)
    for i, feature_ids in enumerate(sampled_features):
        np.add.at(
            expected,
            (labels[row_ids], node_ids, i, bins[feature_ids[node_ids], row_ids]),
            1,
        )
    assert (
        rule.histograms(sampled_features, block, labels, row_ids, node_ids) == expected
    ).all()

    root_node = binned.root(42, 0)
    root_node["counts"] = np.bincount(labels)
    tree = rule.branch(root_node, block, labels)
    leaf_counts = np.bincount(binned.TreeRouter(tree).ends(block), minlength=len(tree))
    assert len(tree) > 100
    assert (leaf_counts == tree["counts"].sum(1) * (tree["slot"] == binned.LEAF)).all()
