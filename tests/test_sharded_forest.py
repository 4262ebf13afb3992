"""Tests for sharded forests. Size limits are lowered so a small dataset needs several shards."""

from dataclasses import replace
from statistics import fmean

import pytest

from offercast.errors import DataError, InputError
from offercast.ml import forest, trees
from offercast.ml.classifier import (
    Classifier,
    ColumnRoles,
    classify,
    max_concurrent_models,
    build_training_set,
)
from offercast.ml.trees import Forest
from offercast.sources import files
from tests.support import InjectedFailure, make_df, macro_f1, rows, inject_failure
from tests.test_models import BOOSTED, SCHEMA, ROLES, make_training_df

SMALL_FOREST = Forest(n_trees=5, max_depth=3)


@pytest.fixture(scope="module")
def data(spark):
    return build_training_set(make_training_df(spark, 1), ROLES)


@pytest.fixture
def two_trees_a_shard(monkeypatch):
    for limit in ("SHARD_NODES", "PASS_NODES", "TREE_NODES"):
        monkeypatch.setattr(forest, limit, 32)


def probabilities(classifier, data):
    return [p for _, p, _ in rows(classify(classifier.model, data.vectors, ["key"]))]


def test_shard_size_is_bounded_for_any_row_count():
    for n_rows in (10, 26_000, 2_600_000, 10**10):
        shards = forest.get_shard_ranges(Forest(), n_rows)
        assert [tree for shard in shards for tree in shard] == list(range(300))
        assert (
            shards
            == forest.get_shard_ranges(Forest(n_trees=500), n_rows)[: len(shards)]
        )
        size = len(shards[0])
        assert (
            size == 1
            or Forest(n_trees=size).estimated_nodes(n_rows) <= forest.SHARD_NODES
        )


def test_small_heap_limits_shard_concurrency(monkeypatch):
    monkeypatch.setattr(trees, "heap_bytes", lambda heap_gib: heap_gib * 2**30)
    assert [
        forest.max_concurrent_shards(heap, Forest(), 26_000) for heap in (0.5, 1, 8)
    ] == [1, 3, 8]
    assert [
        forest.max_concurrent_shards(heap, Forest(), 10**10) for heap in (0.5, 1, 8)
    ] == [1, 1, 8]
    assert (
        max_concurrent_models(8, [Forest()], 26_000)
        == 1
        < max_concurrent_models(8, [SMALL_FOREST], 26_000)
    )


def test_probabilities_average_all_trees_for_any_heap_size(
    data, two_trees_a_shard, monkeypatch
):
    fitted = data.fit(SMALL_FOREST)
    models = [shard.model() for shard in fitted.model.shards]
    assert [model.getNumTrees for model in models] == [2, 2, 1]
    assert not any(shard.resident for shard in fitted.model.shards)
    all_trees = [tree for model in models for tree in model.trees]
    sample_vectors = [row.features for row in data.vectors.orderBy("key").head(10)]
    expected = [
        fmean(tree.predictProbability(x)[1] for tree in all_trees)
        for x in sample_vectors
    ]
    multi_pass_probs = probabilities(fitted, data)
    assert multi_pass_probs[:10] == pytest.approx(expected, abs=1e-11)

    importances = sum(tree.featureImportances.toArray() for tree in all_trees) / len(
        all_trees
    )
    assert fitted.model.importances() == pytest.approx(
        {i: x for i, x in enumerate(importances) if x}
    )

    monkeypatch.setattr(trees, "heap_bytes", lambda spark: 1)
    low_memory_classifier = data.fit(SMALL_FOREST)
    monkeypatch.setattr(forest, "PASS_NODES", 10_000)
    assert probabilities(low_memory_classifier, data) == multi_pass_probs


def test_tree_larger_than_a_shard_is_trained_as_subtrees(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(forest, "TREE_NODES", 8)
    monkeypatch.setattr(forest, "CROWN_DEPTH", 1)
    data.fit(Forest(n_trees=1, max_depth=4)).save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    [tree] = loaded.model.shards
    assert any(branch.branches for branch in tree.branches)
    models = {subtree.name: subtree.model() for subtree in tree.pieces()}
    assert max(model.totalNumNodes for model in models.values()) <= 8

    def predict_probability(subtree, features):
        leaf = int(models[subtree.name].predictLeaf(features)[0])
        if subtree.branches:
            return predict_probability(subtree.branches[leaf], features)
        return models[subtree.name].predictProbability(features)[1]

    predictions = rows(classify(loaded.model, data.vectors, ["key", "label"]))
    expected = [
        predict_probability(tree, row.features)
        for row in data.vectors.orderBy("key").head(40)
    ]
    assert [row[2] for row in predictions[:40]] == pytest.approx(expected, abs=1e-11)
    assert len(predictions) == 600 and macro_f1(row[1::2] for row in predictions) > 0.8
    n_splits = sum(model.totalNumNodes // 2 for model in models.values())
    assert loaded.tree_shapes() == [(4, n_splits + 1)]
    assert sum(loaded.importances().values()) == pytest.approx(1)


def test_extend_resumes_after_failure(
    spark, data, tmp_path, two_trees_a_shard, monkeypatch
):
    data.fit(replace(SMALL_FOREST, n_trees=2)).save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    baseline = data.fit(SMALL_FOREST)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(
            patch, files, "write_json", lambda _, path, content: "trees-4-5" in path
        )
        data.extend(loaded, 5, f"{tmp_path}/work")

    fit, tree_counts = Forest.fit, []
    monkeypatch.setattr(
        Forest,
        "fit",
        lambda self, *args: tree_counts.append(self.n_trees) or fit(self, *args),
    )
    extended = data.extend(loaded, 5, f"{tmp_path}/work")
    assert tree_counts == [1] and extended.settings == SMALL_FOREST
    probs_by_size = rows(
        extended.model.probabilities(data.vectors, ["key"], {"before": 2, "after": 5})
    )
    assert [row[1] for row in probs_by_size] == probabilities(loaded, data)
    assert [row[2] for row in probs_by_size] == probabilities(baseline, data)


def test_extend_rejects_different_data_fewer_trees_and_non_forest_models(
    spark, data, tmp_path
):
    fitted = data.fit(SMALL_FOREST)
    other_data = build_training_set(
        make_training_df(spark, 2), ROLES, preprocessor=fitted.preprocessor
    )
    with pytest.raises(DataError, match="other rows"):
        other_data.extend(fitted, 6, str(tmp_path))
    with pytest.raises(InputError, match="more than 4 trees"):
        data.extend(fitted, 4, str(tmp_path))
    with pytest.raises(InputError, match="only a forest"):
        data.extend(data.fit(BOOSTED), 6, str(tmp_path))


def test_splitting_continues_when_all_root_subtree_leaves_predict_same_class(
    spark, monkeypatch
):
    # Class 1 covers a narrow range and has too little weight to be the majority after any single split.
    records = [
        (key, int(key % 20 == 12), key % 20 / 10, 0.0, "a") for key in range(400)
    ]
    data = build_training_set(
        make_df(spark, SCHEMA, records), ColumnRoles("key", "outcome", ["x"], [], [])
    )
    settings = Forest(n_trees=1, max_depth=2)
    balanced_counts = {0: 200, 1: 200}
    baseline = forest.ShardedForest(spark).grown(
        settings, data.vectors, balanced_counts
    )
    monkeypatch.setattr(forest, "TREE_NODES", 4)
    monkeypatch.setattr(forest, "CROWN_DEPTH", 1)
    partitioned = forest.ShardedForest(spark).grown(
        settings, data.vectors, balanced_counts
    )
    assert partitioned.tree_shapes() == baseline.tree_shapes() == [(2, 3)]
    actual, expected = (
        rows(classify(model, data.vectors, ["key"]))
        for model in (partitioned, baseline)
    )
    assert actual == expected


def test_resumed_training_reuses_completed_subtrees(data, tmp_path, monkeypatch):
    monkeypatch.setattr(forest, "TREE_NODES", 2)
    monkeypatch.setattr(forest, "CROWN_DEPTH", 1)
    tree_settings = replace(SMALL_FOREST, n_trees=1)
    fit_calls = []

    def spy_fit(settings, *args, fit=Forest._fitted):
        fit_calls.append(settings)
        return fit(settings, *args)

    def is_last_branch(_, path, content):
        return len(fit_calls) == n_fits and "-leaf-" in path

    monkeypatch.setattr(Forest, "_fitted", spy_fit)
    baseline = data.fit(tree_settings)
    n_fits, last_call = len(fit_calls), fit_calls[-1]
    assert any(branch.branches for branch in baseline.model.shards[0].branches)

    fit_calls.clear()
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        inject_failure(patch, files, "write_json", is_last_branch)
        data.extend(data.bare_forest(tree_settings), 1, str(tmp_path))
    fit_calls.clear()
    resumed = data.extend(data.bare_forest(tree_settings), 1, str(tmp_path))
    assert fit_calls == [last_call]
    assert resumed.tree_shapes() == baseline.tree_shapes()
    assert probabilities(resumed, data) == probabilities(baseline, data)
