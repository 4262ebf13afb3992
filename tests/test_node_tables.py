"""Tests for batch inference with boosted trees on a small synthetic dataset."""

import pytest
from pyspark.ml.linalg import Vectors

from offercast.ml import node_tables
from offercast.ml.classifier import Classifier, classify, build_training_set
from offercast.ml.trees import Boosted
from tests.support import NAN, get_physical_plan
from tests.test_boosting import force_block_training
from tests.test_models import ROLES, make_training_df


def test_batch_inference_matches_mllib_before_and_after_reload(
    spark, tmp_path, monkeypatch
):
    data = build_training_set(make_training_df(spark, 1), ROLES)
    force_block_training(monkeypatch)
    monkeypatch.setattr(node_tables, "FEWEST_TREES", 2)
    monkeypatch.setattr(node_tables, "_CACHED_VALUES", 500)
    fitted = data.fit(Boosted(n_rounds=3, max_depth=5))
    n_features = data.preprocessor.width
    fitted.save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")

    edge_cases = [
        (-1, Vectors.dense([NAN] * n_features)),
        (-2, Vectors.sparse(n_features, {})),
    ]
    vectors = (
        data.vectors.select("key", "features")
        .union(spark.createDataFrame(edge_cases))
        .coalesce(1)
    )
    expected = sorted(
        fitted.model.transform(vectors, {fitted.model.leafCol: "leaves"}).collect()
    )
    before, after = (
        sorted(
            node_tables.apply_model(clf.model, vectors, leaves=True)
            .drop("features")
            .collect()
        )
        for clf in (fitted, loaded)
    )
    assert before == after
    assert [row.leaves for row in before] == [list(row.leaves) for row in expected]
    mllib_probabilities = [row.probability[1] for row in expected]
    assert [row.probability for row in before] == pytest.approx(
        mllib_probabilities, abs=1e-14
    )

    scored_df = classify(loaded.model, vectors, ["key"])
    assert "ArrowEvalPython" in get_physical_plan(scored_df)
    assert [row[:2] for row in sorted(scored_df.collect())] == [
        row[:2] for row in before
    ]
    assert sorted(
        loaded.predict(make_training_df(spark, 1), ["key"]).collect()
    ) == sorted(scored_df.filter("key >= 0").collect())
