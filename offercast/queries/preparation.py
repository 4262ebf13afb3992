"""Queries that split, weight and encode rows for the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast import schemas as s
from offercast.functions.dates import make_year_month
from offercast.functions.scalars import composite_key
from offercast.jobs.explaining import publish_feature_dictionary
from offercast.ml.preprocessing import ModeImputer, Standardizer
from offercast.ml.trees import Boosted
from offercast.ml.vocabulary import OneHot
from offercast.operators import sampling
from offercast.plans.features import (
    FeatureTables,
    labelled_windows,
    filter_known_labels,
)
from offercast.plans.modelling import STRATA, infer_column_roles, split_training
from offercast.runtime import create_scratch_folder, stage
from offercast.sources.book import Book

LAST_FITTING_MONTH = 202309
HOLDOUT_SHARE = 0.2

_TEXT_COLUMNS = [
    name for name, dtype in s.ATTRIBUTE_SCHEMA.items() if dtype == "string"
]
_NUMERIC_COLUMNS = [
    name for name, dtype in s.ATTRIBUTE_SCHEMA.items() if dtype == "double"
]


def _load_responses(spark: SparkSession, folder: str) -> DataFrame:
    return filter_known_labels(Book(spark, folder)[s.LABELLED])


def stratified_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Hold out exactly 20% of the offers, stratified by response month and label."""
    strata = [s.RESPONSE_MONTH, s.LABEL]
    fractions = {sampling.TEST: HOLDOUT_SHARE}
    split_df = sampling.stratified_split(
        _load_responses(spark, folder), strata, s.LINE_NO, fractions
    )
    return split_df.select(
        s.LINE_NO, composite_key(strata, "_").alias("stratum"), sampling.SPLIT
    )


def train_val_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training rows 60/20/20, stratified by window and label."""
    keys_df = stage(
        labelled_windows(Book(spark, folder)).select(s.LINE_NO, *STRATA), "keys"
    )
    stratum = composite_key(STRATA, "_").alias("stratum")
    return split_training(keys_df).select(s.LINE_NO, *STRATA, stratum, sampling.SPLIT)


def customer_grouped_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the training rows roughly 60/20/20, keeping each customer in a single split."""
    labelled = filter_known_labels(labelled_windows(Book(spark, folder)))
    keys_df = stage(labelled.select(s.LINE_NO, s.CUSTOMER, *STRATA), "keys")
    return sampling.grouped_split(keys_df, s.CUSTOMER)


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the offers to three cross-validation folds, stratified by label."""
    responses = _load_responses(spark, folder).select(s.LINE_NO, s.LABEL)
    return sampling.stratified_folds(responses, s.LABEL, s.LINE_NO)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each offer's class weight for the random forest (balanced) and the boosted trees."""
    responses = _load_responses(spark, folder)
    balanced_weights = sampling.compute_balanced_weights(
        sampling.class_counts(responses, s.LABEL)
    )
    return responses.select(
        s.LINE_NO,
        s.LABEL,
        sampling.class_weight(s.LABEL, balanced_weights).alias("balanced_weight"),
        sampling.class_weight(s.LABEL, {1: Boosted().positive_weight}).alias(
            "positive_weight"
        ),
    )


def _save_and_reload(spark: SparkSession, transformer):
    """Save a fitted transformer and return the reloaded copy that a later run would use."""
    path = f"{create_scratch_folder(spark, 'learned')}/learned"
    transformer.save(spark, path)
    return type(transformer).load(spark, path)


def _fit_transform_snapshots(
    spark: SparkSession,
    folder: str,
    transformer_cls: type[ModeImputer | Standardizer | OneHot],
    columns: Sequence[str],
) -> DataFrame:
    in_fit_period = make_year_month(col("year"), col("month")) <= LAST_FITTING_MONTH
    snapshots = Book(spark, folder)[s.SNAPSHOTS].select(
        s.LINE_NO, in_fit_period.alias("is_fit"), *columns
    )
    return _save_and_reload(
        spark, transformer_cls.fit(snapshots.filter("is_fit"), columns)
    ).transform(snapshots)


def impute_most_frequent(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing values in all snapshots using the modes from the fitting period."""
    return _fit_transform_snapshots(
        spark, folder, ModeImputer, list(s.ATTRIBUTE_SCHEMA)
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise numeric snapshot columns by the fitting period's mean and standard deviation."""
    return _fit_transform_snapshots(spark, folder, Standardizer, _NUMERIC_COLUMNS)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode categorical snapshot columns using the values seen in the fitting period."""
    return _fit_transform_snapshots(spark, folder, OneHot, _TEXT_COLUMNS).drop(
        *_TEXT_COLUMNS
    )


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build each scoring row's feature vector with a preprocessor fitted on the training table."""
    tables = FeatureTables.build(Book(spark, folder))
    training_df = stage(filter_known_labels(tables.training()), "training")
    preprocessor = infer_column_roles(training_df).fit_preprocessor(training_df)
    return _save_and_reload(spark, preprocessor).transform(
        tables.scoring(), s.PAIR_COLUMNS
    )


def feature_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Describe each index of the feature vector, as fitted on the training table."""
    tables = FeatureTables.build(Book(spark, folder))
    training_df = stage(tables.training(), "training")
    return publish_feature_dictionary(
        training_df, tables.scoring(), create_scratch_folder(spark, "dictionary")
    )
