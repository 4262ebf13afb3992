"""Faster variants of the model queries for initial exploration: `offercast query NAME --short`.

They use the full dataset, with two candidates per parameter grid and fewer, shallower trees.
"""

from pyspark.sql import DataFrame, SparkSession

from offercast.ml.trees import QUICK_SETTINGS, QUICK_GRIDS
from offercast.queries import diagnostics, models


def forest_train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    return models.forest_train_and_score(spark, folder, QUICK_GRIDS["forest"])


def boosted_train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    return models.boosted_train_and_score(spark, folder, QUICK_GRIDS["boosted"])


def forest_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    return models.forest_fit_predict(spark, folder, QUICK_SETTINGS["forest"])


def boosted_fit_predict(spark: SparkSession, folder: str) -> DataFrame:
    return models.boosted_fit_predict(spark, folder, QUICK_SETTINGS["boosted"])


def forest_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return models.forest_grid_search(spark, folder, QUICK_GRIDS["forest"])


def boosted_grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return models.boosted_grid_search(spark, folder, QUICK_GRIDS["boosted"])


def model_holdout_reports(spark: SparkSession, folder: str) -> DataFrame:
    return models.model_holdout_reports(spark, folder, list(QUICK_SETTINGS.values()))


def out_of_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return models.out_of_time_backtest(spark, folder, QUICK_SETTINGS["boosted"])


def boosting_loss_curve(spark: SparkSession, folder: str) -> DataFrame:
    return models.boosting_loss_curve(spark, folder, QUICK_SETTINGS["boosted"])


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return models.saved_model_scoring(spark, folder, QUICK_SETTINGS["boosted"])


def tuned_threshold_submission(spark: SparkSession, folder: str) -> DataFrame:
    return models.tuned_threshold_answer(spark, folder, QUICK_SETTINGS["boosted"])


def evaluate_mock_submission(spark: SparkSession, folder: str) -> DataFrame:
    return models.graded_answer_rehearsal(spark, folder, QUICK_SETTINGS["boosted"])


def retrain_and_promote(spark: SparkSession, folder: str) -> DataFrame:
    return models.retrain_and_promote(spark, folder, QUICK_SETTINGS["boosted"])


def split_gain_pruning(spark: SparkSession, folder: str) -> DataFrame:
    return models.split_gain_pruning(spark, folder, QUICK_SETTINGS["boosted"].n_rounds)


def resumable_full_search(spark: SparkSession, folder: str) -> DataFrame:
    return models.resumable_full_search(spark, folder, QUICK_GRIDS["forest"])


def extend_saved_forest(spark: SparkSession, folder: str) -> DataFrame:
    return models.extend_saved_forest(
        spark, folder, QUICK_SETTINGS["forest"], (12, 16, 20)
    )


def cross_validate_whole_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.cross_validate_whole_model(spark, folder, QUICK_SETTINGS["boosted"])


def explain_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return models.explain_predictions(spark, folder, QUICK_SETTINGS["boosted"])


def predictor_importances(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.predictor_importances(
        spark, folder, list(QUICK_SETTINGS.values())
    )


def model_lift_by_decile(spark: SparkSession, folder: str) -> DataFrame:
    return diagnostics.model_lift_by_decile(spark, folder, QUICK_SETTINGS["boosted"])
