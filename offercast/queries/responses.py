"""Queries that analyse offer acceptance and evaluate the existing propensity score."""

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.operators import metrics
from offercast.plans import responses
from offercast.plans.features import training_table
from offercast.sources.book import Book


def _load_scored_responses(spark: SparkSession, folder: str) -> DataFrame:
    return responses.join_responses_to_scores(
        *Book(spark, folder).open(s.LABELLED, s.SCORES)
    )


def response_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the acceptance rate for every value of each categorical predictor."""
    return responses.response_rate_by_category(training_table(Book(spark, folder)))


def response_by_score_quintile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute acceptance rates by month and quintile of the previous month's propensity score."""
    return responses.response_by_score_quintile(_load_scored_responses(spark, folder))


def propensity_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the propensity score's precision, recall, F1 and accuracy on next month's responses."""
    return metrics.classification_report(
        _load_scored_responses(spark, folder), s.LABEL, s.PREDICTION
    )


def macro_f1_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion counts and macro-F1 at each propensity threshold from 1% to 99%."""
    return metrics.confusion_by_threshold(
        _load_scored_responses(spark, folder), s.LABEL, s.PROPENSITY
    )


def propensity_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the propensity score's monthly log loss with a constant-prediction baseline."""
    return metrics.log_loss(
        _load_scored_responses(spark, folder), s.LABEL, s.PROPENSITY, [s.RESPONSE_MONTH]
    )


def score_ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each existing score's exact ROC AUC and Kolmogorov-Smirnov statistic by month.

    Month 0 holds the metrics across all months.
    """
    return responses.compute_score_ranking_metrics(
        *Book(spark, folder).open(s.LABELLED, s.SCORES)
    )
