"""Test block-based boosting for large inputs. Lowered thresholds let small synthetic tables use it."""

import random
from dataclasses import replace

import numpy as np
import pytest

from offercast.ml import boosting, residuals
from offercast.ml.classifier import (
    Classifier,
    ColumnRoles,
    classify,
    build_training_set,
)
from offercast.ml.explanations import Explainer, save_explainable_model
from offercast.ml.trees import Boosted
from tests.support import make_df, macro_f1, rows, inject_failure
from tests.test_models import SCHEMA, ROLES, make_training_df

SMALL_BOOSTED = Boosted(n_rounds=5, max_depth=3)
NO_SUBSAMPLING = replace(SMALL_BOOSTED, row_share=1, feature_share=1)


def force_block_training(monkeypatch):
    monkeypatch.setattr(boosting, "MANY_ROWS", 10)
    monkeypatch.setattr(boosting, "_UPDATES_PER_CHECKPOINT", 2)
    inject_failure(monkeypatch, Boosted, "fit")


@pytest.fixture(scope="module")
def data(spark):
    return build_training_set(make_training_df(spark, 1), ROLES, n_folds=2)


@pytest.fixture(scope="module")
def few_values(spark):
    """Build a low-cardinality training set where each distinct feature value gets its own bin."""
    rng, records = random.Random(3), []
    for key in range(3000):
        x = rng.randrange(20)
        noise = rng.randrange(25)
        word = rng.choice("abc")
        outcome = int(x - noise / 4 + 3 * (word == "b") + rng.gauss(0, 5) > 9)
        records.append((key, outcome, float(x), float(noise), word))
    roles = ColumnRoles("key", "outcome", ["noise", "x"], ["word"], [])
    return build_training_set(make_df(spark, SCHEMA, records), roles)


def probabilities(classifier, training_set):
    return [
        p for _, p, _ in rows(classify(classifier.model, training_set.vectors, ["key"]))
    ]


def assert_matches_mllib(training_set, params, monkeypatch):
    expected = training_set.fit(params)
    force_block_training(monkeypatch)
    actual = training_set.fit(params)
    assert actual.tree_shapes() == expected.tree_shapes()
    assert probabilities(actual, training_set) == pytest.approx(
        probabilities(expected, training_set), abs=1e-6
    )
    return actual, expected


def test_trees_match_mllib_without_subsampling(few_values, monkeypatch):
    actual, _ = assert_matches_mllib(few_values, NO_SUBSAMPLING, monkeypatch)
    assert actual.tree_shapes() == [(3, 8)] * 5


def test_block_training_is_independent_of_partitioning_and_unpersists_rdds(
    spark, data, monkeypatch
):
    force_block_training(monkeypatch)
    cached_rdd_ids = set(spark._jsc.getPersistentRDDs())
    fitted = data.fit(SMALL_BOOSTED)
    assert set(spark._jsc.getPersistentRDDs()) <= cached_rdd_ids
    predictions = rows(fitted.predict(make_training_df(spark, 2), ["outcome"]))
    assert macro_f1(row[::2] for row in predictions) > 0.85
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 70)
    refitted = replace(data, vectors=data.vectors.repartition(3)).fit(SMALL_BOOSTED)
    assert probabilities(refitted, data) == probabilities(fitted, data)


def test_rows_and_features_are_subsampled_per_tree(few_values, monkeypatch):
    force_block_training(monkeypatch)
    model = few_values.fit(Boosted(n_rounds=6, max_depth=1, feature_share=0.2)).model
    roots = [tree.rootNode() for tree in model._java_obj.trees()]
    sample_sizes = [root.impurityStats().rawCount() for root in roots]
    assert (
        sample_sizes == pytest.approx([2400] * 6, abs=90) and len(set(sample_sizes)) > 3
    )
    assert len({root.split().featureIndex() for root in roots}) > 1


def test_constant_features_produce_no_splits(spark, monkeypatch):
    constant_df = make_df(
        spark, SCHEMA, [(n, int(n < 20), 1.0, 1.0, "a") for n in range(100)]
    )
    assert_matches_mllib(
        build_training_set(constant_df, ROLES), NO_SUBSAMPLING, monkeypatch
    )


def test_feature_bundling_preserves_all_bins():
    rng = np.random.default_rng(1)
    bins_per_feature = [1, 2, 32, 2, 256, 4, 2, 8, 32, 200]
    bins = np.array([rng.integers(n, size=5000) for n in bins_per_feature], np.uint8)
    bins[-1, :2000] = 0
    feature_offsets = np.cumsum([0, *[n - 1 for n in bins_per_feature]])
    block = residuals.encode_block(bins, np.zeros(5000, np.uint32), feature_offsets)
    assert len(block.codes) < len(bins_per_feature)
    assert (
        np.take_along_axis(block.meanings, block.codes[block.line_of], 1) == bins
    ).all()


def test_deep_tree_pruning_matches_mllib(few_values, monkeypatch):
    monkeypatch.setattr(boosting, "_PASS_CELLS", 150)
    params = replace(NO_SUBSAMPLING, n_rounds=2, max_depth=10, min_gain=8.0)
    actual, _ = assert_matches_mllib(few_values, params, monkeypatch)
    assert actual.tree_shapes()[0][0] > 3


def test_feature_importances_match_mllib(few_values, monkeypatch):
    actual, expected = assert_matches_mllib(
        few_values, replace(NO_SUBSAMPLING, n_rounds=2), monkeypatch
    )
    assert actual.importances() == pytest.approx(expected.importances(), abs=1e-6)


def test_block_trained_model_save_load_round_trip(spark, data, tmp_path, monkeypatch):
    force_block_training(monkeypatch)
    fitted = data.fit(SMALL_BOOSTED)
    fitted.save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    assert (
        loaded.settings == SMALL_BOOSTED
        and loaded.tree_shapes() == fitted.tree_shapes()
    )
    assert probabilities(loaded, data) == probabilities(fitted, data)


def test_block_trained_model_explanations_reproduce_predictions(
    spark, data, tmp_path, monkeypatch
):
    force_block_training(monkeypatch)
    training_df = make_training_df(spark, 1)
    fitted = data.fit(Boosted(n_rounds=2, max_depth=5))
    assert 6 < fitted.tree_shapes()[0][1] < 2**5
    save_explainable_model(fitted, training_df, f"{tmp_path}/model")
    explanations = (
        Explainer.load(spark, f"{tmp_path}/model").explain(training_df, []).collect()
    )
    log_odds = np.array(
        [row.base_log_odds + sum(row.contributions) for row in explanations]
    )
    expected = [row.probability for row in explanations]
    assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(expected, abs=1e-9)
    assert log_odds.mean() == pytest.approx(explanations[0].base_log_odds)
