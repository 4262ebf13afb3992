"""Tests for the classifiers on a small synthetic dataset with a known signal."""

import math
import random
from dataclasses import replace
from statistics import fmean

import pytest

from offercast.errors import DataError
from offercast.ml import classifier as classifiers
from offercast.ml import trees
from offercast.ml.classifier import Classifier, ColumnRoles, build_training_set
from offercast.ml.trees import Boosted, Forest
from tests.support import column, make_df, macro_f1, rows

SCHEMA = "key bigint, outcome bigint, x double, noise double, word string"
ROLES = ColumnRoles("key", "outcome", ["noise", "x"], ["word"], ["x"])
FOREST = Forest(n_trees=8, max_depth=4)
BOOSTED = Boosted(n_rounds=4, max_depth=2)


def make_training_df(spark, seed, count=600):
    rng = random.Random(seed)
    records = []
    for key in range(count):
        x = rng.uniform(-2, 2)
        word = rng.choice(["a", "b", "", None])
        outcome = int(x + (word == "b") + rng.gauss(0, 0.4) > 0.6)
        records.append((key, outcome, x if key % 50 else None, rng.random(), word))
    return make_df(spark, SCHEMA, records)


@pytest.fixture(scope="module")
def data(spark):
    return build_training_set(make_training_df(spark, 1), ROLES, n_folds=3)


def test_hyperparameter_grid_defaults_and_overrides():
    assert (
        len(set(trees.grid("forest"))) == 9 and len(set(trees.grid("boosted"))) == 216
    )
    assert Forest() in trees.grid("forest") and Boosted() in trees.grid("boosted")
    assert trees.grid("forest", n_trees=[5], min_split=[2]) == [
        Forest(n_trees=5, min_split=2)
    ]


@pytest.mark.parametrize(
    "settings", [FOREST, BOOSTED], ids=lambda settings: settings.kind
)
def test_model_is_accurate_deterministic_and_reloadable(
    spark, data, tmp_path, settings
):
    test_df = make_training_df(spark, 2).union(
        make_df(spark, SCHEMA, [(-1, 0, None, None, "new")])
    )
    classifier = data.fit(settings)
    predictions = rows(classifier.predict(test_df, ["key", "outcome"]))
    assert (
        macro_f1((outcome, prediction) for _, outcome, _, prediction in predictions)
        > 0.85
    )
    assert all(
        0 <= p <= 1 and prediction == (p > 0.5) for _, _, p, prediction in predictions
    )

    repartitioned = build_training_set(
        make_training_df(spark, 1).repartition(7, "noise"), ROLES
    )
    assert (
        rows(repartitioned.fit(settings).predict(test_df, ["key", "outcome"]))
        == predictions
    )

    classifier.save(spark, f"{tmp_path}/model")
    loaded = Classifier.load(spark, f"{tmp_path}/model")
    assert loaded.settings == settings
    assert rows(loaded.predict(test_df, ["key", "outcome"])) == predictions
    assert (
        rows(loaded.predict(test_df.filter("key < 0"), ["key", "outcome"]))
        == predictions[:1]
    )


@pytest.mark.parametrize(
    "settings, probability",
    [(FOREST, 0.5), (Boosted(n_rounds=1, row_share=1), 1 / (1 + math.exp(2 * 5 / 11)))],
    ids=["balanced", "positives count one and a half"],
)
def test_training_applies_class_weights(spark, settings, probability):
    constant_df = make_df(
        spark, SCHEMA, [(n, int(n < 20), 1.0, 1.0, "a") for n in range(100)]
    )
    training_set = build_training_set(constant_df, ROLES)
    result = training_set.fit(settings).predict(constant_df, []).first()
    assert result.probability == pytest.approx(probability)


@pytest.mark.parametrize(
    "settings", [FOREST, BOOSTED], ids=lambda settings: settings.kind
)
def test_model_trained_on_single_class_predicts_that_class(spark, settings):
    negative_df = make_training_df(spark, 1, count=40).filter("outcome = 0")
    training_set = build_training_set(negative_df, ROLES)
    assert set(
        column(training_set.fit(settings).predict(negative_df, []), "prediction")
    ) == {0}


def test_min_split_and_min_gain_prevent_splits(data):
    assert (
        data.fit(replace(FOREST, min_split=601)).tree_shapes()
        == [(0, 1)] * FOREST.n_trees
    )
    assert (
        data.fit(replace(BOOSTED, min_gain=1000)).model.totalNumNodes
        == BOOSTED.n_rounds
    )


def test_loss_curve_matches_log_loss_of_truncated_models(spark, data, monkeypatch):
    monkeypatch.setattr(classifiers, "_TREES_PER_PASS", 3)
    test_df = make_training_df(spark, 2)
    curve = data.fit(BOOSTED).loss_by_round(test_df, "outcome")
    for n in (1, BOOSTED.n_rounds):
        predictions = rows(
            data.fit(replace(BOOSTED, n_rounds=n)).predict(test_df, ["outcome"])
        )
        loss = fmean(
            -math.log(p if outcome else 1 - p) for outcome, p, _ in predictions
        )
        assert curve[n - 1] == pytest.approx(loss)


def test_log_loss_clips_probability_of_confident_misclassification(spark):
    positive_df = make_df(spark, SCHEMA, [(n, 1, 1.0, 1.0, "a") for n in range(20)])
    fitted = build_training_set(positive_df, ROLES).fit(Boosted(n_rounds=1))
    weights = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    weights[0] = 500.0
    scala_class = trees._get_scala_class("GBTClassificationModel")
    saturated = Boosted.model_class(
        scala_class("certain", fitted.model._java_obj.trees(), weights)
    )
    negative_df = make_df(spark, SCHEMA, [(0, 0, 1.0, 1.0, "a")])
    curve = replace(fitted, model=saturated).loss_by_round(negative_df, "outcome")
    assert curve == [pytest.approx(-math.log(1e-15))]


def test_fit_parallelism_depends_on_memory_estimate(data):
    def with_row_count(count):
        return replace(data, sizes={(0, 0): count})

    deep_settings = Boosted(max_depth=30)
    assert (
        1
        <= with_row_count(10_000).fits_at_once([deep_settings])
        < data.fits_at_once([deep_settings])
    )
    assert with_row_count(10**9).fits_at_once([Forest()]) > 1
    with pytest.raises(DataError, match="needs a heap"):
        with_row_count(10**9).fit(deep_settings)


def test_loss_curve_job_count_is_independent_of_tree_batch_size(
    spark, data, monkeypatch
):
    fitted = data.fit(BOOSTED)
    test_df = make_training_df(spark, 2)
    scheduler = spark._jsc.sc().dagScheduler()
    curves = []
    n_jobs = []
    for n_trees in (BOOSTED.n_rounds, 1):
        monkeypatch.setattr(classifiers, "_TREES_PER_PASS", n_trees)
        jobs_before = scheduler.numTotalJobs()
        curves.append(fitted.loss_by_round(test_df, "outcome"))
        n_jobs.append(scheduler.numTotalJobs() - jobs_before)
    assert curves[0] == pytest.approx(curves[1]) and n_jobs[0] == n_jobs[1]
