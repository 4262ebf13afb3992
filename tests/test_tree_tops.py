"""Tests for vectorized evaluation of the top levels of boosted trees, using synthetic trees."""

import numpy as np
import pytest

from offercast.ml import node_tables

SAVED_TREE_SCHEMA = """treeID int, nodeData struct<id int, prediction double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"""


def make_random_tree(rng, depth):
    depths, nodes = [0], []
    for node_id, level in enumerate(depths):
        if level < depth and (node_id == len(depths) - 1 or rng.random() < 0.8):
            split = int(rng.integers(9)), [float(rng.integers(4))]
            nodes.append((node_id, 0.0, len(depths), len(depths) + 1, split))
            depths += [level + 1] * 2
        else:
            nodes.append((node_id, 1.0, -1, -1, (-1, [])))
    return nodes


def find_leaf(nodes, row):
    node_id, _, left, right, (feature, thresholds) = nodes[0]
    while left >= 0:
        node_id, _, left, right, (feature, thresholds) = nodes[
            left if row[feature] <= thresholds[0] else right
        ]
    return node_id


@pytest.mark.parametrize("deepest", [0, 1, 6, 9])
def test_finds_leaf_nodes_with_one_lookup_for_top_six_levels(
    spark, deepest, monkeypatch
):
    rng = np.random.default_rng(1)
    depths = [n % (deepest + 1) for n in range(40)]
    trees = [make_random_tree(rng, depth) for depth in depths]
    node_rows = [
        (tree_id, node) for tree_id, nodes in enumerate(trees) for node in nodes
    ]
    table = node_tables._build_node_table(
        spark.createDataFrame(node_rows, SAVED_TREE_SCHEMA), np.ones(len(trees))
    )
    values = rng.choice([-np.inf, 0, 1, 2, 3, 4, np.nan], (101, 9))
    original_lookup, lookups = node_tables.picked, []
    monkeypatch.setattr(
        node_tables, "picked", lambda *args: lookups.append(1) or original_lookup(*args)
    )
    leaf_ids = (
        np.array(list(node_tables._find_leaf_nodes(table, values)))
        - table.roots[:, None]
    )
    assert leaf_ids.tolist() == [
        [find_leaf(nodes, row) for row in values] for nodes in trees
    ]
    assert len(lookups) == sum(1 + 4 * max(0, depth - 6) for depth in depths)
