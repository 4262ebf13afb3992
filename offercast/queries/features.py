"""Queries that build and profile the feature tables."""

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.jobs import features as job
from offercast.operators.components import connected_components
from offercast.plans import bucketed, features, responses
from offercast.runtime import create_scratch_folder
from offercast.sources.book import Book
from offercast.sources.pair_buckets import BucketedBook


def build_feature_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Run the feature job and return the union of both output tables, tagged by `dataset`."""
    paths = job.build_feature_tables(
        Book(spark, folder), create_scratch_folder(spark, "features")
    )
    return paths.both_tables(spark)


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return past offers with their lag features, customer and product attributes, and label."""
    return features.training_table(Book(spark, folder))


def bucketed_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the training table from bucketed inputs to avoid a shuffle on the pair key."""
    bucketed_book = BucketedBook.store(
        Book(spark, folder), create_scratch_folder(spark, "book")
    )
    training_df, _ = bucketed.feature_tables(bucketed_book)
    return training_df


def scoring_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last window's predictors for each target with both score and payment history."""
    return features.scoring_table(Book(spark, folder))


def feature_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the training table to CSV and read it back as the model jobs would."""
    return job.export_feature_files(
        training_table(spark, folder), create_scratch_folder(spark, "files")
    )


def product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Return each obligation's product group and booking system, omitting excluded groups."""
    return features.build_product_dimension(
        *Book(spark, folder).open(s.LABELLED, s.RECODE_RULES)
    )


def label_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each offer the lag window index that corresponds to its response month."""
    offers, _ = features.label_windows(Book(spark, folder)[s.LABELLED])
    return offers


def join_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count first-window rows after each training table join to detect row loss or fan-out."""
    return features.FeatureTables.build(Book(spark, folder)).stage_counts()


def class_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 30-bin histogram of the latest early-warning score for each response class."""
    return responses.log_histogram(features.labelled_windows(Book(spark, folder)))


def predictor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each predictor's type, null count and range in the training and scoring tables."""
    tables = features.FeatureTables.build(Book(spark, folder))
    return responses.predictor_summary(
        {"training": tables.training(), "scoring": tables.scoring()}
    )


def obligation_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group loans into connected components using their links to original obligations."""
    labelled_edges, target_edges = (
        df.select(s.OBLIGATION, s.ORIGINAL_OBLIGATION)
        for df in Book(spark, folder).open(s.LABELLED, s.TARGETS)
    )
    components = connected_components(
        labelled_edges.unionByName(target_edges), s.OBLIGATION, s.ORIGINAL_OBLIGATION
    )
    return components.toDF("obligation_id", "family_id", "family_size")
