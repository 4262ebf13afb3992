"""Feature engineering job: build and write training and scoring tables from raw inputs."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from offercast import schemas as s
from offercast.config import Calendar, FeatureConfig
from offercast.plans.features import FeatureTables
from offercast.plans.histories import get_allowed_targets, sort_payments
from offercast.plans.responses import log_histogram
from offercast.runtime import run_in_parallel, written
from offercast.sources.book import Book, read_table, write_table
from offercast.sources.csv_files import read_csv, write_csv
from offercast.sources.outputs import Output


class FeatureFiles(NamedTuple):
    """Output table paths for one run of the feature job."""

    training_table: str
    scoring_table: str
    join_stage_counts: str
    class_histogram: str

    @classmethod
    def under(cls, folder: str, file_format: str) -> "FeatureFiles":
        return cls(*[f"{folder}/{name}.{file_format}" for name in cls._fields])

    def both_tables(self, spark: SparkSession, window_size: int = 3) -> DataFrame:
        """Union the training and scoring tables, recording each row's source in `dataset`."""
        training_df = read_table(
            spark, self.training_table, s.training_schema(window_size)
        )
        scoring_df = read_table(
            spark, self.scoring_table, s.scoring_schema(window_size)
        )
        return training_df.select(lit("training").alias("dataset"), "*").unionByName(
            scoring_df.withColumn("dataset", lit("scoring")), allowMissingColumns=True
        )


def build_feature_tables(
    book: Book,
    output: str,
    config: FeatureConfig = FeatureConfig(),
    *,
    file_format: str = "parquet",
    checks: bool = True,
    fingerprint: str | None = None,
) -> FeatureFiles:
    """Publish the training and scoring tables as 'parquet' or 'csv' in one version of `output`.

    If `checks` is set, also publish the row counts after each join and the early-warning score
    histogram. A missing input table or column raises an error before anything is written.
    """
    tables = FeatureTables.build(book, config)
    with Output(book.spark, output).publish(fingerprint=fingerprint) as version:
        paths = FeatureFiles.under(version.path, file_format)
        builders = {
            paths.training_table: tables.training,
            paths.scoring_table: tables.scoring,
        }
        if checks:
            builders[paths.join_stage_counts] = tables.stage_counts
            builders[paths.class_histogram] = lambda: log_histogram(
                tables.labelled_windows()
            )

        def build_and_write(path: str) -> None:
            write_table(builders[path](), path)

        run_in_parallel(
            book.spark, *[partial(build_and_write, path) for path in builders]
        )
    return paths


def build_features_from_extracts(
    spark: SparkSession,
    input_folder: str,
    output: str,
    config: FeatureConfig = FeatureConfig(),
    *,
    no_rules: bool = False,
    nobody_denied: bool = False,
) -> DataFrame:
    """Run `build_feature_tables` on a folder of plain CSV extracts and union both output tables.

    `record_no` is a training row's record position in the labelled extract.
    """
    is_empty = {s.RECODE_RULES: no_rules, s.DENYLIST: nobody_denied}
    book = Book(
        spark, input_folder, empty=[table for table in is_empty if is_empty[table]]
    )
    paths = build_feature_tables(book, output, config)
    features_df = paths.both_tables(spark, config.calendar.window_size)
    return features_df.withColumnRenamed(s.LINE_NO, "record_no")


def export_feature_files(table: DataFrame, output: str) -> DataFrame:
    """Publish a feature table as CSV files with headers, then read them back as a DataFrame."""
    with Output(table.sparkSession, output).publish() as version:
        write_csv(table, version.path)
    return read_csv(table.sparkSession, version.path, dict(table.dtypes))


def export_sorted_payments(
    book: Book, output: str, calendar: Calendar = Calendar()
) -> DataFrame:
    """Publish the allowed targets' payments, sorted by `sort_no` across files in filename order."""
    payments_df, targets_df, denylist_df = book.open(s.PAYMENTS, s.TARGETS, s.DENYLIST)
    sorted_df = sort_payments(
        payments_df, get_allowed_targets(targets_df, denylist_df), calendar
    )
    with Output(book.spark, output).publish() as version:
        return written(sorted_df, version.path)
