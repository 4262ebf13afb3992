"""Streaming aggregations that maintain one small value per key.

Each task partially aggregates its rows before the shuffle, so hot keys do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, min_by, struct

from offercast import schemas as s
from offercast.functions.dates import subtract_months
from offercast.operators.cleaning import drop_nulls, nan_to_null
from offercast.operators.metrics import confusion_counts, macro_f1_from_counts
from offercast.operators.ordering import newest_first
from offercast.operators.skew import salted_join
from offercast.plans.features import filter_known_labels
from offercast.plans.histories import PAIR_MONTH_KEY, get_monthly_values, with_month
from offercast.plans.responses import binarize_score
from offercast.runtime import scratch_scope
from offercast.sources.clustering import BucketFolders, TouchedPairs
from offercast.sources.outputs import StoredTable
from offercast.streaming.feeds import StreamJob, start


def latest_customers(
    snapshots: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain each customer's latest record and snapshot count, regardless of arrival order.

    Spark's state store holds the records, and each micro-batch upserts the customers it changed.
    A replayed batch must rebuild its state, and then upserts the same rows.
    """
    record = struct(s.LINE_NO, *s.SNAPSHOT_DATE_COLUMNS, *s.ATTRIBUTE_SCHEMA)
    latest = min_by(record, struct(*newest_first(s.SNAPSHOT_DATE_COLUMNS, [s.LINE_NO])))
    customers_df = (
        nan_to_null(drop_nulls(snapshots, [s.CUSTOMER]))
        .groupBy(s.CUSTOMER)
        .agg(latest.alias("record"), count("*").alias("n_snapshots"))
        .select(s.CUSTOMER, "record.*", "n_snapshots")
    )
    table = StoredTable(snapshots.sparkSession, f"{output}/table", [s.CUSTOMER])
    writer = customers_df.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    query = start(writer.outputMode("update"), f"{output}/checkpoint", every)
    return StreamJob([query], table.read)


def start_response_monitor(
    labelled: DataFrame, scores: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Maintain confusion counts and macro-F1 for the static `scores`, per response month.

    Each micro-batch adds its counts to the stored totals. The batch id is committed as the table's
    mark, so a replayed batch is not counted twice.
    """
    propensities_df = with_month(
        scores.select(s.LINE_NO, *s.PAIR_COLUMNS, s.CUT_OFF, s.PROPENSITY), s.SCORES
    )
    prediction = binarize_score(col(s.PROPENSITY)).alias(s.PREDICTION)
    monthly_df = get_monthly_values({s.SCORES: propensities_df})
    prediction_buckets = BucketFolders.scratch(
        monthly_df.select(*PAIR_MONTH_KEY, prediction), "classes"
    )
    table = StoredTable(labelled.sparkSession, f"{output}/table")

    @scratch_scope()
    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_reached(batch_id):
            return
        # Filter the static side first so that a small batch avoids shuffling it.
        predictions_df = TouchedPairs.of(batch_df).rows_in(prediction_buckets)
        by_month = salted_join(batch_df, predictions_df, PAIR_MONTH_KEY).groupBy(
            s.RESPONSE_MONTH
        )
        counts_df = by_month.agg(
            count_if(isnull(s.PREDICTION)).alias("n_unscored"),
            *confusion_counts(s.LABEL, s.PREDICTION),
        )
        if table.exists():
            combined = counts_df.unionByName(table.read().drop("macro_f1")).groupBy(
                s.RESPONSE_MONTH
            )
            counts_df = combined.agg(
                *[F.sum(name).alias(name) for name in counts_df.columns[1:]]
            )
        table.replace(
            counts_df.withColumn("macro_f1", macro_f1_from_counts()), batch_id
        )

    previous_month = subtract_months(col(s.RESPONSE_MONTH), 1)
    writer = (
        filter_known_labels(labelled).withColumn(s.MONTH, previous_month).writeStream
    )
    return StreamJob(
        [start(writer.foreachBatch(update_metrics), f"{output}/checkpoint", every)],
        table.read,
    )
