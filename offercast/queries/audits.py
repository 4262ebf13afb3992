"""Queries that validate and profile the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.operators.statistics import find_frequent_values
from offercast.plans import audits
from offercast.sources.book import Book

MIN_SUPPORT = 0.01


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Check the five input tables for null IDs, duplicates, invalid dates and implausible values."""
    return audits.validate_inputs(Book(spark, folder))


def recode_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List each raw category with its recoded value to detect unmapped spellings."""
    return audits.recode_audit(Book(spark, folder))


def repeated_month_report(spark: SparkSession, folder: str) -> DataFrame:
    """Find obligations with multiple history rows in a month, which shift their lag windows."""
    return audits.find_duplicate_months(Book(spark, folder))


def target_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which inputs cover each target and why it would get the default prediction."""
    return audits.target_coverage(Book(spark, folder))


def column_modes_and_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact mode, mean and missing-value count of each customer attribute."""
    return audits.compute_modes_and_means(
        Book(spark, folder)[s.SNAPSHOTS], list(s.ATTRIBUTE_SCHEMA)
    )


def history_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact score and payment modes that imputation would use for missing values."""
    return audits.compute_history_modes(Book(spark, folder))


def exact_money_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact trimming and binning quantiles for payments, income, assets and expenses."""
    return audits.compute_amount_quantiles(Book(spark, folder))


def approx_money_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate `exact_money_quantiles` in one pass, within a relative rank error of 0.001."""
    return audits.compute_amount_quantiles(Book(spark, folder), exact=False)


def approx_monthly_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customer and obligation counts in each history, per month and overall."""
    return audits.approx_monthly_coverage(Book(spark, folder))


def approx_frequent_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find amounts with at least 1% support in each monetary column, in a single pass."""
    monetary_columns = (s.INCOME, s.ASSETS, s.LIABILITIES, s.EXPENSES, s.NET_WORTH)
    amounts = audits.unpivot_amounts(Book(spark, folder), monetary_columns)
    return find_frequent_values(amounts, "amount", ["column_name"], MIN_SUPPORT)
