"""Stateless streaming jobs that process each row independently and append it exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from offercast import schemas as s
from offercast.functions.dates import is_valid_month, year_month
from offercast.ml.classifier import Classifier
from offercast.plans.answers import answer_targets
from offercast.runtime import scratch_scope
from offercast.sources.clustering import BucketFolders, TouchedPairs
from offercast.sources.deliveries import QUARANTINE, good_lines, parse_feed
from offercast.sources.outputs import StoredTable
from offercast.streaming.feeds import StreamJob, start

STATUS_FOLDER, MONTH_FOLDER = "status", "month"
LOADED, QUARANTINED = "loaded", "quarantined"


def payment_files(
    deliveries: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Append the lines of incoming payment files to `<output>/table`, parsing each file once.

    Valid lines go to `status=loaded`, partitioned by month. Those without a valid month share the
    month 0 partition, so bad data cannot inflate the partition count. Invalid lines go to
    `status=quarantined` and can be read with `read_quarantined_lines`. A batch's valid and invalid
    lines are committed together.
    """
    parsed_df = parse_feed(deliveries, s.PAYMENTS).withColumn(
        s.MONTH, year_month(col(s.CUT_OFF))
    )
    is_valid = isnull("reason")
    month = col(s.MONTH)
    output_columns = {
        "raw_line": when(~is_valid, col("raw_line")),
        STATUS_FOLDER: when(is_valid, LOADED).otherwise(QUARANTINED),
        MONTH_FOLDER: when(is_valid & is_valid_month(month), month).otherwise(0),
    }
    writer = parsed_df.withColumns(output_columns).writeStream.partitionBy(
        STATUS_FOLDER, MONTH_FOLDER
    )
    sink = writer.format("parquet").option("path", f"{output}/table")
    read_loaded = partial(
        _read_lines_by_status,
        deliveries.sparkSession,
        output,
        LOADED,
        dict(good_lines(parsed_df).dtypes),
    )
    return StreamJob([start(sink, f"{output}/checkpoint", every)], read_loaded)


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined by `payment_files`, with their rejection reasons."""
    return _read_lines_by_status(spark, output, QUARANTINED, QUARANTINE)


def _read_lines_by_status(
    spark: SparkSession, output: str, status: str, schema: s.Schema
) -> DataFrame:
    reader = spark.read.schema(s.to_ddl({**schema, STATUS_FOLDER: "string"}))
    return (
        reader.parquet(f"{output}/table")
        .filter(col(STATUS_FOLDER) == status)
        .select(*schema)
    )


def start_target_scoring(
    targets: DataFrame,
    features: DataFrame,
    model_path: str,
    output: str,
    every: str | None = None,
) -> StreamJob:
    """Score incoming targets using the model at `model_path` and the static `features` table.

    The model is loaded once. Each micro-batch scores only its own pairs, once per pair.
    """
    classifier = Classifier.load(targets.sparkSession, model_path)
    output_table = StoredTable(targets.sparkSession, f"{output}/table")
    feature_buckets = BucketFolders.scratch(features, "scoring")

    @scratch_scope()
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_features_df = TouchedPairs.of(batch_df).rows_in(feature_buckets)
        output_table.append(
            answer_targets(
                batch_df, classifier.predict(batch_features_df, s.PAIR_COLUMNS)
            ),
            batch_id,
        )

    writer = targets.writeStream.foreachBatch(score_batch)
    return StreamJob([start(writer, f"{output}/checkpoint", every)], output_table.read)
