"""Tests comparing feature contributions with a reference traversal of every tree."""

import math
from collections import Counter
from statistics import fmean

import pytest

from offercast.errors import InputError
from offercast.ml.classifier import build_training_set
from offercast.ml.explanations import Explainer, save_explainable_model
from offercast.ml.trees import Boosted
from tests.support import make_df
from tests.test_models import SCHEMA, FOREST, ROLES, make_training_df


def build_reference_tree(node, weight, vectors):
    """Return the subtree as (value, split, left, right) and a leaf value for each of `vectors`."""
    if not node.numDescendants():
        value = 2 * weight * node.prediction()
        return (value, None, None, None), [value] * len(vectors)
    feature_index, threshold = split = (
        node.split().featureIndex(),
        node.split().threshold(),
    )
    left, left_values = build_reference_tree(
        node.leftChild(), weight, [x for x in vectors if x[feature_index] <= threshold]
    )
    right, right_values = build_reference_tree(
        node.rightChild(), weight, [x for x in vectors if x[feature_index] > threshold]
    )
    return (
        fmean(left_values + right_values),
        split,
        left,
        right,
    ), left_values + right_values


def test_contributions_match_value_changes_along_decision_paths(spark, tmp_path):
    train_df = make_training_df(spark, 1)
    test_df = make_training_df(spark, 2, 60).union(
        make_df(spark, SCHEMA, [(-1, 0, None, None, "new")])
    )
    classifier = build_training_set(train_df, ROLES).fit(
        Boosted(n_rounds=3, max_depth=3)
    )
    save_explainable_model(classifier, train_df, f"{tmp_path}/model")
    explainer = Explainer.load(spark, f"{tmp_path}/model")

    train_vectors, test_vectors = (
        dict(classifier.preprocessor.transform(df, ["key"]).collect())
        for df in (train_df, test_df)
    )
    roots = [
        build_reference_tree(tree.rootNode(), weight, list(train_vectors.values()))[0]
        for tree, weight in zip(
            classifier.model._java_obj.trees(), classifier.model.treeWeights
        )
    ]
    source_columns = classifier.preprocessor.sources()
    predictors = ["noise", "word", "x"]
    probabilities = {
        row.key: row.probability
        for row in classifier.predict(test_df, ["key"]).collect()
    }
    explanations = explainer.explain(test_df, ["key"]).collect()
    assert len(explanations) == 61
    for row in explanations:
        contributions = Counter()
        for value, split, left, right in roots:
            while split:
                child = left if test_vectors[row.key][split[0]] <= split[1] else right
                contributions[source_columns[split[0]]] += child[0] - value
                value, split, left, right = child
        assert row.contributions == pytest.approx(
            [contributions[name] for name in predictors]
        )
        assert row.main_predictor == max(
            predictors, key=lambda name: abs(contributions[name])
        )
        assert row.base_log_odds == pytest.approx(sum(root[0] for root in roots))
        log_odds = row.base_log_odds + sum(row.contributions)
        assert (
            probabilities[row.key]
            == row.probability
            == pytest.approx(1 / (1 + math.exp(-log_odds)))
        )
    assert explainer.explain(test_df.filter("key < -1"), ["key"]).isEmpty()


def test_trees_without_splits_have_zero_contributions(spark, tmp_path):
    constant_df = make_df(spark, SCHEMA, [(n, n % 2, 1.0, 1.0, "a") for n in range(20)])
    training_set = build_training_set(constant_df, ROLES)
    save_explainable_model(
        training_set.fit(Boosted(n_rounds=2)), constant_df, f"{tmp_path}/model"
    )
    row = Explainer.load(spark, f"{tmp_path}/model").explain(constant_df, []).first()
    assert (row.contributions, row.main_predictor) == ([0, 0, 0], "noise")
    with pytest.raises(InputError, match="only boosted"):
        save_explainable_model(
            training_set.bare_forest(FOREST), constant_df, f"{tmp_path}/forest"
        )
