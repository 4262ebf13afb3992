"""Tests for large forests. Limits are lowered so small synthetic data triggers tree-group training."""

import random
from dataclasses import replace

import numpy as np
import pytest

from offercast.ml import binned, forest, stands
from offercast.ml.classifier import (
    Classifier,
    ColumnRoles,
    classify,
    build_training_set,
)
from offercast.ml.trees import Forest
from tests.support import assert_same_rows, make_df, macro_f1, rows, inject_failure
from tests.test_models import SCHEMA, ROLES, make_training_df

DEEP_FOREST = Forest(n_trees=6)


@pytest.fixture(scope="module")
def data(spark):
    return build_training_set(make_training_df(spark, 1), ROLES, n_folds=2)


@pytest.fixture
def in_stands(monkeypatch):
    monkeypatch.setattr(forest, "LARGE_TREE_NODES", 4)
    monkeypatch.setattr(stands, "BRANCH_ROWS", 450)


@pytest.fixture(scope="module")
def both_ways(spark):
    """Return vectors and their MLlib and tree-group forests. Every node samples both features."""
    rng, records = random.Random(3), []
    for key in range(3000):
        x, noise = rng.randrange(20), rng.randrange(12)
        records.append(
            (key, int(x - noise / 2 + rng.gauss(0, 5) > 9), float(x), float(noise), "a")
        )
    roles = ColumnRoles("key", "outcome", ["noise", "x"], [], [])
    data = build_training_set(make_df(spark, SCHEMA, records), roles)
    settings = Forest(n_trees=2, max_depth=6, min_split=60)
    mllib_forest = data.fit(settings)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(forest, "LARGE_TREE_NODES", 4)
        return data.vectors, mllib_forest, data.fit(settings)


def scores(classifier, vectors_df):
    return rows(classify(classifier.model, vectors_df, ["key", "label"]))


def test_tree_group_splits_match_mllib(both_ways):
    vectors_df, mllib_forest, grouped_forest = both_ways
    assert [type(shard) for shard in grouped_forest.model.shards] == [stands.Stand]
    assert (
        grouped_forest.tree_shapes() == mllib_forest.tree_shapes()
        and grouped_forest.tree_shapes()[0][1] > 10
    )
    assert_same_rows(
        classify(grouped_forest.model, vectors_df, ["key", "label"]),
        scores(mllib_forest, vectors_df),
    )


def test_large_trees_are_grouped_to_share_training_passes():
    assert forest.get_training_ranges(Forest(), 26_000) == forest.get_shard_ranges(
        Forest(), 26_000
    )
    assert [len(trees) for trees in forest.get_training_ranges(Forest(), 260_000)] == [
        100
    ] * 3
    for n_rows in (260_000, 16_000_000, 10**10):
        ranges = forest.get_training_ranges(Forest(), n_rows)
        assert [tree for trees in ranges for tree in trees] == list(range(300))
        assert (
            ranges
            == forest.get_training_ranges(Forest(n_trees=500), n_rows)[: len(ranges)]
        )


def test_tree_group_training_is_independent_of_partitioning(
    spark, data, in_stands, tmp_path, monkeypatch
):
    inject_failure(monkeypatch, Forest, "_fitted")
    fitted = data.fit(DEEP_FOREST)
    test_df = make_training_df(spark, 2)
    predictions = rows(fitted.predict(test_df, ["key", "outcome"]))
    assert len(predictions) == 600 and macro_f1(row[1::2] for row in predictions) > 0.85
    assert len(set(fitted.tree_shapes())) > 1

    replace(data, vectors=data.vectors.repartition(3)).fit(DEEP_FOREST).save(
        spark, f"{tmp_path}/model"
    )
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    assert loaded.tree_shapes() == fitted.tree_shapes()
    assert loaded.predict(test_df.filter("key < 0"), ["key"]).isEmpty()
    monkeypatch.setattr(
        stands, "LOT_NODES", max(n_leaves for _, n_leaves in fitted.tree_shapes())
    )
    assert rows(loaded.predict(test_df, ["key", "outcome"])) == predictions


def test_bit_packing_round_trips_bin_indices():
    edges = [list(range(n)) for n in (0, 1, 31, 1, 255, 3, 1, 7, 31)]
    vectors = np.random.default_rng(1).integers(-1, 257, (2000, len(edges))) * 1.0
    binning = binned.Binning(edges)
    expected = [
        [sum(x > edge for edge in bin_edges) for x in xs]
        for bin_edges, xs in zip(edges, vectors.T)
    ]
    assert binning.unpacked(binning.packed(vectors)).tolist() == expected
    assert binning.n_bytes == 4


def test_nodes_sample_features_uniformly_without_replacement():
    roots = np.concatenate([binned.root(42, tree) for tree in range(4000)])
    sampled_features = binned.SplitRule(20, 32, 30, 5, (1.0, 1.0)).drawn(roots)
    assert {len(set(features)) for features in sampled_features.T} == {5}
    assert np.bincount(sampled_features.ravel()).tolist() == pytest.approx(
        [1000] * 20, rel=0.1
    )


def test_tree_group_feature_importances_match_mllib(both_ways):
    _, mllib_forest, grouped_forest = both_ways
    assert grouped_forest.importances() == pytest.approx(mllib_forest.importances())
