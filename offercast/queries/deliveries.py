"""Queries that ingest the next delivery of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.jobs import deliveries as jobs
from offercast.jobs.training_store import TrainingStore
from offercast.runtime import create_scratch_folder
from offercast.sources import deliveries
from offercast.sources.book import Book

DELIVERY_MONTH = 202401


def infer_file_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each delivered file's column types to detect schema drift within a feed."""
    return deliveries.infer_file_schemas(Book(spark, folder).delivery())


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine delivered rows that cannot be loaded and return them with a rejection reason."""
    delivery = Book(spark, folder).delivery()
    return jobs.quarantine_bad_lines(delivery, create_scratch_folder(spark, "store"))


def load_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered customer files into a single typed table."""
    delivery = Book(spark, folder).delivery()
    return jobs.load_feed(delivery, s.SNAPSHOTS, create_scratch_folder(spark, "store"))


def upsert_latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivery and return the latest stored record for each customer."""
    book = Book(spark, folder)
    store_path = create_scratch_folder(spark, "store")
    return jobs.upsert_latest_customers(book[s.SNAPSHOTS], book.delivery(), store_path)


def merge_late_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivery's late-arriving payments and return the stored payment windows."""
    return jobs.merge_late_payments(
        Book(spark, folder), create_scratch_folder(spark, "store")
    )


def roll_forward_scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build next month's scoring table from the existing inputs plus the delivery."""
    return jobs.roll_forward(
        Book(spark, folder), create_scratch_folder(spark, "store"), DELIVERY_MONTH
    )


def training_table_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """List the training rows the delivery inserts, deletes or updates, with the changed columns."""
    book = Book(spark, folder)
    store = TrainingStore(spark, create_scratch_folder(spark, "store"))
    store.start(book)
    return store.apply(book.delivery())
