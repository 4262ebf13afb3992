"""Queries over the score and payment histories."""

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.config import Calendar
from offercast.functions.scalars import is_positive
from offercast.jobs.features import export_sorted_payments
from offercast.operators.cleaning import nan_to_null, trim_log_outliers
from offercast.operators.panel import densify_periods
from offercast.plans import histories
from offercast.runtime import create_scratch_folder
from offercast.sources.book import Book

WHOLE_YEAR = Calendar(202301, 202312, window_size=6)


def score_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build sliding three-month score windows for the targets, with nulls for missing months."""
    scores, targets = Book(spark, folder).open(s.SCORES, s.TARGETS)
    return histories.build_history_windows(scores, s.SCORES, targets)


def payment_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build sliding three-month payment windows for the targets, excluding denylisted customers."""
    payments, targets, denylist = Book(spark, folder).open(
        s.PAYMENTS, s.TARGETS, s.DENYLIST
    )
    pairs = histories.get_allowed_targets(targets, denylist)
    return histories.build_history_windows(payments, s.PAYMENTS, pairs)


def six_month_payment_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build sliding six-month payment windows over one year for all obligations."""
    return histories.build_history_windows(
        Book(spark, folder)[s.PAYMENTS], s.PAYMENTS, None, WHOLE_YEAR
    )


def dense_score_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Densify the score history by adding a null row for each obligation's missing months."""
    scores = Book(spark, folder)[s.SCORES].select(
        *s.PAIR_COLUMNS, s.CUT_OFF, s.LINE_NO, *s.PROBABILITY_COLUMNS
    )
    return densify_periods(
        nan_to_null(scores), s.PAIR_COLUMNS, s.CUT_OFF, Calendar().months
    )


def sorted_target_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Export the targets' payments, globally sorted by customer, obligation and month."""
    return export_sorted_payments(
        Book(spark, folder), create_scratch_folder(spark, "sorted")
    )


def customer_payment_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build lag windows of each customer's monthly payment totals and join the customer segment."""
    return histories.build_customer_payment_windows(
        *Book(spark, folder).open(s.PAYMENTS, s.SNAPSHOTS)
    )


def month_aligned_label_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Join each offer to its scores and payments from the previous three calendar months."""
    labelled, scores, payments = Book(spark, folder).open(
        s.LABELLED, s.SCORES, s.PAYMENTS
    )
    return histories.with_monthly_lags(
        labelled.select(s.LINE_NO, *s.PAIR_COLUMNS, s.RESPONSE_MONTH, s.LABEL),
        {s.SCORES: scores, s.PAYMENTS: payments},
        Calendar().window_size,
    )


def trim_payment_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return positive payments with the top and bottom 1% trimmed."""
    positive_payments = Book(spark, folder)[s.PAYMENTS].filter(is_positive(s.PAID))
    return trim_log_outliers(positive_payments, s.PAID, alpha=0.01)
