"""Tests for the model jobs, using a dataset large enough to evaluate model quality."""

import json

import pytest
from pyspark.sql.functions import expr

from offercast import schemas as s
from offercast.errors import InputError
from offercast.jobs import training
from offercast.jobs.features import build_feature_tables
from offercast.ml.classifier import Classifier
from offercast.ml.trees import QUICK_SETTINGS, QUICK_GRIDS
from offercast.plans.modelling import infer_column_roles, part, split_training
from offercast.sources.book import Book
from offercast.sources.outputs import resolve_latest_path
from tests.support import data_folder, macro_f1, rows


@pytest.fixture(scope="module")
def book(spark):
    return Book(spark, data_folder("sf0.01"))


@pytest.fixture(scope="module")
def paths(book, tmp_path_factory):
    return build_feature_tables(
        book, str(tmp_path_factory.mktemp("features")), checks=False
    )


@pytest.fixture(scope="module")
def table(spark, paths):
    return spark.read.parquet(paths.training_table)


@pytest.fixture(scope="module")
def assert_beats_existing_score(table):
    baseline_predictions = {
        row.line_no: int((row.prob_propension_0 or 0) >= 0.5) for row in table.collect()
    }

    def assert_beats_baseline(predictions, f1=None):
        assert len(predictions) >= 500
        f1 = f1 or macro_f1((row[s.LABEL], row.prediction) for row in predictions)
        assert f1 > macro_f1(
            (row[s.LABEL], baseline_predictions[row.line_no]) for row in predictions
        )

    return assert_beats_baseline


def test_models_use_only_the_27_predictors(table):
    roles = infer_column_roles(split_training(table))
    assert (len(roles.numeric), len(roles.categorical)) == (19, 8)
    assert roles.logged == [
        *[f"pago_total_{n}" for n in range(3)],
        s.ASSETS,
        s.NET_WORTH,
        s.INCOME,
    ]


def test_holdout_rows_do_not_leak_into_training(table):
    split_df = split_training(table)
    perturbed_df = split_df.withColumns(
        {
            "prob_propension_0": expr("IF(split = 'train', prob_propension_0, 7)"),
            "segm": expr("IF(split = 'train', segm, 'held out')"),
        }
    )
    [original_model], [perturbed_model] = (
        training.fit_on_train_split(df, QUICK_SETTINGS["forest"])
        for df in (split_df, perturbed_df)
    )
    assert original_model.preprocessor == perturbed_model.preprocessor
    assert rows(original_model.predict(table, [s.LINE_NO])) == rows(
        perturbed_model.predict(table, [s.LINE_NO])
    )


def test_tuning_saves_best_model(spark, table, tmp_path):
    candidates_df = training.tune(table, str(tmp_path), QUICK_GRIDS["forest"])
    assert candidates_df.columns[:3] == ["n_trees", "min_split", "max_depth"]
    [best] = candidates_df.filter("is_best").collect()
    assert (
        Classifier.load(spark, f"{tmp_path}/latest/model").settings.min_split
        == best.min_split
    )


def test_train_and_score_validates_input_schemas(spark, book, paths, tmp_path):
    swapped_paths = (paths.scoring_table, paths.training_table, book.path(s.TARGETS))
    with pytest.raises(InputError, match=s.LABEL):
        training.train_and_score(spark, *swapped_paths, str(tmp_path), "forest")
