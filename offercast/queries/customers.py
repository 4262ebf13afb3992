"""Queries over customer snapshots and profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast import schemas as s
from offercast.config import ProfileConfig
from offercast.functions.dates import make_date_key
from offercast.plans import customers
from offercast.sources.book import Book


def latest_customer_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's latest snapshot row, with its ingestion date as a string."""
    latest_df = customers.get_latest_snapshots(Book(spark, folder)[s.SNAPSHOTS])
    ingestion_date = make_date_key(*map(col, s.SNAPSHOT_DATE_COLUMNS)).alias(
        "ingestion"
    )
    return latest_df.select(s.CUSTOMER, s.LINE_NO, ingestion_date, *s.ATTRIBUTE_SCHEMA)


def repaired_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values, recode categories and derive flags in each customer's latest record."""
    snapshots, rules = Book(spark, folder).open(s.SNAPSHOTS, s.RECODE_RULES)
    return customers.repair(
        customers.stage_latest_snapshots(snapshots), rules, ProfileConfig()
    )


def customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned customers with expense quintiles, excluding income and asset outliers."""
    return customers.customer_profile(
        *Book(spark, folder).open(s.SNAPSHOTS, s.RECODE_RULES)
    )


def approx_customer_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer profile with approximate quantile bounds, which take one pass each."""
    snapshots, rules = Book(spark, folder).open(s.SNAPSHOTS, s.RECODE_RULES)
    return customers.customer_profile(
        snapshots, rules, ProfileConfig(exact_quantiles=False)
    )


def profile_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many customers each profile filter removes, and both sets of outlier bounds."""
    return customers.compute_filter_funnel(Book(spark, folder)[s.SNAPSHOTS])


def expense_quintiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's monthly expense quintile and its bin edges."""
    return customers.compute_expense_quintiles(Book(spark, folder)[s.SNAPSHOTS])


def customer_as_of_label(spark: SparkSession, folder: str) -> DataFrame:
    """As-of join each offer to the latest customer snapshot before its response month."""
    return customers.join_snapshots_as_of(
        *Book(spark, folder).open(s.LABELLED, s.SNAPSHOTS)
    )
