"""CLI tests for training, grid search, cross-validation and explanations, using small models."""

import math
from collections import Counter
from statistics import correlation, fmean

import pytest

from offercast import schemas as s
from offercast import short_runs
from offercast.cli import main
from offercast.jobs.features import build_feature_tables
from offercast.ml.classifier import Classifier
from offercast.ml.trees import Forest
from offercast.sources.book import Book
from offercast.sources.csv_files import read_csv
from tests.support import macro_f1, rows


@pytest.fixture(scope="module")
def paths(spark, odd_book, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("features"))
    return build_feature_tables(Book(spark, odd_book), output_dir, checks=False)


@pytest.fixture
def offercast(spark, capsys, tmp_path):
    def run_command(command):
        main([*command.split(), "--output", f"{tmp_path}/{command.split()[0]}"])
        return capsys.readouterr().out.strip()

    return run_command


def test_grow_forest_warm_starts_from_saved_model(spark, offercast, paths):
    command = f"grow-forest --training {paths.training_table}"
    first_dir = offercast(f"{command} --trees 2 --set max_depth=3")
    second_dir = offercast(f"{command} --trees 5 --saved-model {first_dir}/model")
    initial, extended = (
        Classifier.load(spark, f"{output_dir}/model")
        for output_dir in (first_dir, second_dir)
    )
    assert extended.settings == Forest(n_trees=5, max_depth=3)
    assert extended.preprocessor == initial.preprocessor
    assert extended.model.shards[0].name == initial.model.shards[0].name
    assert read_csv(spark, f"{second_dir}/reports.csv").count() == 10


def test_each_forest_extension_contributes_valid_probabilities(spark, odd_book, paths):
    predictions_df = short_runs.extend_saved_forest(spark, odd_book)
    pairs_df = spark.read.parquet(paths.scoring_table).select(*s.PAIR_COLUMNS)
    assert rows(predictions_df.select(*s.PAIR_COLUMNS)) == rows(pairs_df)
    for *_, p_3_trees, p_4_trees, p_5_trees, prediction in predictions_df.collect():
        assert -1e-9 <= 4 * p_4_trees - 3 * p_3_trees <= 1 + 1e-9
        assert -1e-9 <= 5 * p_5_trees - 4 * p_4_trees <= 1 + 1e-9
        assert p_3_trees != p_4_trees != p_5_trees and prediction == (p_5_trees > 0.5)


def test_grid_search_pauses_and_resumes(spark, offercast, paths):
    command = f"search --training {paths.training_table} --model forest --short"
    assert "2 of 6 results" in offercast(f"{command} --stop-after 2")
    output_dir = offercast(command)
    fold_results_df = spark.read.parquet(f"{output_dir}/fold_results.parquet")
    assert rows(fold_results_df.groupBy("run_no").count()) == [(1, 2), (2, 4)]
    assert fold_results_df.filter("is_best").count() == 3
    assert read_csv(spark, f"{output_dir}/reports.csv").count() == 10


def test_cross_validation_fits_preprocessing_per_fold(spark, offercast, paths):
    output_dir = offercast(
        f"cross-validate --training {paths.training_table} --set n_rounds=2"
    )
    predictions = spark.read.parquet(f"{output_dir}/predictions.parquet").collect()
    training_df = spark.read.parquet(paths.training_table)
    labelled_rows = {
        row.line_no: row for row in training_df.filter(f"{s.LABEL} IN (0, 1)").collect()
    }
    categorical_columns = [
        name for name, dtype in training_df.dtypes if dtype == "string"
    ]
    assert sorted(row.line_no for row in predictions) == sorted(labelled_rows)
    for fold in range(3):
        validation_rows = [row for row in predictions if row.fold == fold]
        train_rows = [
            labelled_rows[row.line_no] for row in predictions if row.fold != fold
        ]
        income_counts = Counter(
            row.total_ing for row in train_rows if row.total_ing is not None
        )
        mode = min(income_counts, key=lambda income: (-income_counts[income], income))
        mean = fmean(row.total_ing or mode for row in train_rows)
        n_categories = sum(
            len({row[name] for row in train_rows} - {None})
            for name in categorical_columns
        )
        f1 = macro_f1((row[s.LABEL], row.prediction) for row in validation_rows)
        for row in validation_rows:
            assert (row.n_fit, row.n_features) == (len(train_rows), 25 + n_categories)
            assert (row.income_mean, row.fold_f1) == pytest.approx(
                (mean, f1), rel=1e-10
            )


def test_contributions_reconstruct_predicted_probability(spark, offercast, paths):
    model_path = offercast(
        f"fit-explainable --training {paths.training_table} --set n_rounds=3"
    )
    output_dir = offercast(
        f"explain --saved-model {model_path} --scoring {paths.scoring_table}"
    )
    scoring_df = spark.read.parquet(paths.scoring_table)
    explanations_df = spark.read.parquet(f"{output_dir}/explanations.parquet").join(
        scoring_df, [*s.PAIR_COLUMNS]
    )
    assert explanations_df.count() == scoring_df.count()
    predictor_index = sorted(
        set(scoring_df.columns) - set(s.NON_FEATURE_COLUMNS)
    ).index("prob_propension_0")
    pairs = []
    for row in explanations_df.dropna(subset="prob_propension_0").collect():
        log_odds = row.base_log_odds + sum(row.contributions)
        assert row.probability == pytest.approx(
            1 / (1 + math.exp(-log_odds)), abs=1e-12
        )
        pairs.append((row.prob_propension_0, row.contributions[predictor_index]))
    assert correlation(*zip(*pairs)) > 0


def test_tuned_linear_pipeline_is_saved_and_used_for_scoring(spark, offercast, paths):
    command = f"select-model --training {paths.training_table} --grid maxIter=5"
    output_dir = offercast(f"{command} --grid regParam=1000,0.1")
    underfit, best = spark.read.parquet(f"{output_dir}/candidates.parquet").collect()
    assert (underfit.regParam, underfit.is_best, best.is_best) == (1000, False, True)
    assert underfit.mean_f1 < 0.45 < best.mean_f1
    assert read_csv(spark, f"{output_dir}/reports.csv").count() == 10

    predictions_dir = offercast(
        f"score --saved-model {output_dir}/model --scoring {paths.scoring_table}"
    )
    predictions_df = spark.read.parquet(f"{predictions_dir}/predictions.parquet")
    assert predictions_df.count() == spark.read.parquet(paths.scoring_table).count()
    assert {
        (p > 0.5, prediction) for *_, p, prediction in predictions_df.collect()
    } == {(False, 0), (True, 1)}
    with pytest.raises(SystemExit):
        offercast(f"{command} --grid noSuchParam=1")
