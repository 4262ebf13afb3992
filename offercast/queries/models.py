"""Queries that train, evaluate and apply models.

Each query takes model settings or a parameter grid and defaults to the full-size configuration. A
full grid search can take hours even on a small loan book; `offercast.short_runs` provides the same
queries with small models.
"""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offercast import schemas as s
from offercast.config import Calendar
from offercast.errors import Paused
from offercast.jobs import (
    cross_validation,
    evaluation,
    explaining,
    forests,
    model_selection,
    promotion,
    rehearsal,
    scoring,
    thresholds,
    training,
)
from offercast.jobs.features import build_feature_tables
from offercast.jobs.training import ParamGrid
from offercast.ml.trees import Boosted, Forest, ModelSettings
from offercast.plans.features import FeatureTables, stage_training_table
from offercast.runtime import create_scratch_folder, stage
from offercast.sources.book import Book
from offercast.sources.outputs import LATEST


def _prepare_training_and_output(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, str]:
    return stage_training_table(Book(spark, folder)), create_scratch_folder(
        spark, "model"
    )


def _train_and_score(spark: SparkSession, folder: str, grid: ParamGrid) -> DataFrame:
    book = Book(spark, folder)
    paths = build_feature_tables(
        book, create_scratch_folder(spark, "features"), checks=False
    )
    return training.train_and_score(
        spark,
        paths.training_table,
        paths.scoring_table,
        book.path(s.TARGETS),
        create_scratch_folder(spark, "answer"),
        grid,
    )


def forest_train_and_score(
    spark: SparkSession, folder: str, grid: ParamGrid = "forest"
) -> DataFrame:
    """Run the end-to-end model job and score every target with a tuned random forest."""
    return _train_and_score(spark, folder, grid)


def boosted_train_and_score(
    spark: SparkSession, folder: str, grid: ParamGrid = "boosted"
) -> DataFrame:
    """Run the end-to-end model job and score every target with tuned boosted trees."""
    return _train_and_score(spark, folder, grid)


def forest_fit_predict(
    spark: SparkSession, folder: str, settings: Forest = Forest()
) -> DataFrame:
    """Fit a random forest and return predictions for the train, validation and test splits."""
    return evaluation.fit_predict(
        *_prepare_training_and_output(spark, folder), settings
    )


def boosted_fit_predict(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Fit a boosted model and return predictions for the train, validation and test splits."""
    return evaluation.fit_predict(
        *_prepare_training_and_output(spark, folder), settings
    )


def forest_grid_search(
    spark: SparkSession, folder: str, grid: ParamGrid = "forest"
) -> DataFrame:
    """Report each forest candidate's cross-validated macro-F1, and refit and save the best."""
    return training.tune(*_prepare_training_and_output(spark, folder), grid)


def boosted_grid_search(
    spark: SparkSession, folder: str, grid: ParamGrid = "boosted"
) -> DataFrame:
    """Report each boosted candidate's cross-validated macro-F1, and refit and save the best."""
    return training.tune(*_prepare_training_and_output(spark, folder), grid)


def model_holdout_reports(
    spark: SparkSession,
    folder: str,
    settings: Sequence[ModelSettings] = (Forest(), Boosted()),
) -> DataFrame:
    """Build classification reports for each model on the same validation and test splits."""
    return evaluation.compare_models(
        *_prepare_training_and_output(spark, folder), settings
    )


def out_of_time_backtest(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Backtest boosted trees on each label window, training only on earlier windows."""
    return evaluation.backtest(*_prepare_training_and_output(spark, folder), settings)


def boosting_loss_curve(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Compute the training and validation log loss after each boosting round."""
    return evaluation.loss_curve(*_prepare_training_and_output(spark, folder), settings)


def saved_model_scoring(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Fit, save and reload a boosted model, then apply it to the scoring table."""
    tables = FeatureTables.build(Book(spark, folder))
    training_df = stage(tables.training(), "training")
    model_path = training.fit_and_save(
        training_df, create_scratch_folder(spark, "model"), settings
    )
    return scoring.score_with_saved_model(
        tables.scoring(), model_path, create_scratch_folder(spark, "scores")
    )


def tuned_threshold_answer(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Predict every target using the decision threshold with the best validation macro-F1."""
    book = Book(spark, folder)
    tables = FeatureTables.build(book).staged()
    output_path = create_scratch_folder(spark, "answer")
    return thresholds.predict_with_tuned_threshold(
        *tables, book[s.TARGETS], output_path, settings
    )


def graded_answer_rehearsal(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Predict responses for the calendar's last month from earlier data and evaluate the result."""
    output_path = create_scratch_folder(spark, "rehearsal")
    return rehearsal.run_backtest(
        Book(spark, folder), output_path, Calendar.last, settings
    )


def retrain_and_promote(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Compare the pre- and post-delivery models on the latest month and report which is active."""
    store_path = create_scratch_folder(spark, "store")
    return promotion.retrain_and_promote(Book(spark, folder), store_path, settings)


def full_size_model_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-tree structure and evaluation metrics for both models at full default size."""
    return evaluation.tree_report(*_prepare_training_and_output(spark, folder))


def split_gain_pruning(
    spark: SparkSession, folder: str, n_rounds: int = Boosted.n_rounds
) -> DataFrame:
    """Report how much a minimum split gain of 1 prunes boosted trees at the grid's maximum depth."""
    settings = Boosted(n_rounds=n_rounds, max_depth=max(Boosted.full_grid["max_depth"]))
    return evaluation.pruning_report(
        *_prepare_training_and_output(spark, folder), settings
    )


def resumable_full_search(
    spark: SparkSession, folder: str, grid: ParamGrid = "forest"
) -> DataFrame:
    """Pause and resume a forest grid search, then return each candidate's per-fold results."""
    training_df, checkpoint_path = _prepare_training_and_output(spark, folder)
    with suppress(Paused):
        training.run_grid_search(
            training_df, checkpoint_path, grid, stop_after=training.N_FOLDS + 1
        )
    return (
        training.run_grid_search(training_df, checkpoint_path, grid)
        .fold_table(spark)
        .drop("max_depth")
    )


def extend_saved_forest(
    spark: SparkSession,
    folder: str,
    settings: Forest = Forest(),
    tree_counts: Sequence[int] = Forest.full_grid["n_trees"],
) -> DataFrame:
    """Incrementally extend a saved forest and return scoring probabilities at each tree count."""
    book = Book(spark, folder)
    store_path = create_scratch_folder(spark, "forest")
    training_df, scoring_df = FeatureTables.build(book).staged()
    model_path = f"{store_path}/{LATEST}/{training.MODEL_DIR}"
    initial_forest = forests.start_forest(
        training_df, store_path, replace(settings, n_trees=tree_counts[0])
    )
    for n_trees in tree_counts[1:]:
        forests.extend_forest(training_df, model_path, n_trees, store_path)
    scored_df = forests.answer_by_size(
        scoring_df, book[s.TARGETS], model_path, tree_counts, f"{store_path}/answer"
    )
    n_train = lit(initial_forest.notes["n_train"]).cast("bigint").alias("n_train")
    return scored_df.select(
        *s.PAIR_COLUMNS, n_train, *scored_df.columns[len(s.PAIR_COLUMNS) :]
    )


def cross_validate_whole_model(
    spark: SparkSession, folder: str, settings: ModelSettings = Boosted()
) -> DataFrame:
    """Return out-of-fold predictions for labelled rows, fitting preprocessing and model per fold."""
    return cross_validation.cross_validate(
        *_prepare_training_and_output(spark, folder), settings
    )


def linear_baseline_search(spark: SparkSession, folder: str) -> DataFrame:
    """Report the cross-validated macro-F1 of logistic regressions as a baseline for tree models."""
    estimator_and_grid = LogisticRegression(), model_selection.LINEAR_GRID
    return model_selection.select_model(
        *_prepare_training_and_output(spark, folder), *estimator_and_grid
    )


def explain_predictions(
    spark: SparkSession, folder: str, settings: Boosted = Boosted()
) -> DataFrame:
    """Compute each predictor's contribution to every scoring row's log odds of acceptance."""
    training_df, scoring_df = FeatureTables.build(Book(spark, folder)).staged()
    model = explaining.fit_explainable(
        training_df, create_scratch_folder(spark, "model"), settings
    )
    return explaining.explain(
        scoring_df, model, create_scratch_folder(spark, "explanations")
    )


def answer_from_latest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Build a baseline submission from the existing propensity score, without training a model."""
    return scoring.answer_from_latest_scores(
        Book(spark, folder), create_scratch_folder(spark, "answer")
    )
