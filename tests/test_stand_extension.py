"""Tests for adding large trees to a saved forest, using a small synthetic dataset."""

from dataclasses import replace

from offercast.ml import forest, stands
from offercast.ml.classifier import Classifier, build_training_set
from offercast.ml.trees import Forest
from tests.support import rows, inject_failure
from tests.test_models import ROLES, make_training_df
from tests.test_sharded_forest import probabilities


def test_tree_groups_extend_any_saved_forest_without_retraining(
    spark, tmp_path, monkeypatch
):
    data = build_training_set(make_training_df(spark, 1), ROLES)
    base_settings = Forest(n_trees=2, max_depth=4)
    mllib_forest = data.fit(base_settings)
    monkeypatch.setattr(forest, "LARGE_TREE_NODES", 4)
    inject_failure(monkeypatch, Forest, "_fitted")
    data.extend(mllib_forest, 4, f"{tmp_path}/work").save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    extended = data.extend(loaded, 6, f"{tmp_path}/work")
    assert extended.settings == replace(base_settings, n_trees=6)

    inject_failure(monkeypatch, stands.TreeGroupTrainer, "__init__")
    assert data.extend(loaded, 6, f"{tmp_path}/work").model == extended.model
    probs_by_size_df = extended.model.probabilities(
        data.vectors, ["key"], {"two": 2, "four": 4, "six": 6}
    )
    _, probs_2, probs_4, probs_6 = map(list, zip(*rows(probs_by_size_df)))
    assert (
        probs_2 == probabilities(mllib_forest, data)
        and probs_4 == probabilities(loaded, data) != probs_6
    )
    assert all(
        -1e-9 <= 3 * after - 2 * before <= 1 + 1e-9
        for before, after in zip(probs_4, probs_6)
    )
