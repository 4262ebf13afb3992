"""An as-of join that avoids a per-key Cartesian product of facts and records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from offercast.operators.skew import salted_join


def join_as_of(
    facts: DataFrame,
    records: DataFrame,
    key: str,
    period: str,
    *,
    record_period: Column,
    preference: Sequence[Column],
    columns: Sequence[str],
) -> DataFrame:
    """Join each fact to `columns` of the best record for its key strictly before its `period`.

    The best record is the first when sorted ascending by `preference`. Unmatched facts get nulls.
    Both sides are first reduced to one row per key and period, so the cost per key scales with
    its number of periods rather than its number of rows.
    """
    record = struct(
        struct(*preference).alias("preference"), struct(*columns).alias("row")
    )
    best_per_period_df = (
        records.filter(col(key).isNotNull() & record_period.isNotNull())
        .groupBy(key, record_period.alias(period))
        .agg(F.min(record).alias("_record"))
    )
    fact_keys_df = facts.select(key, period).distinct()
    timeline_df = best_per_period_df.unionByName(fact_keys_df, allowMissingColumns=True)

    # Facts sort before records of the same period, which keeps those out of the window frame.
    is_record = col("_record").isNotNull()
    running_window = Window.partitionBy(key).orderBy(period, is_record)
    matches_df = (
        timeline_df.withColumn("_best", F.min("_record").over(running_window))
        .filter(~is_record)
        .select(key, period, "_best.row.*")
    )
    return salted_join(facts, matches_df, [key, period]).select(
        *facts.columns, *columns
    )
