"""Top-N selection, row numbering and running sums over an explicit sort order."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from offercast.functions.scalars import collection_literal
from offercast.operators.skew import salted_join
from offercast.runtime import checkpoint, stage

MAX_LISTED_PERIODS = 256
MAX_PARTIAL_RANK = 999

# Spark pads part numbers to five digits, so only this many files sort by name in partition order.
_MAX_RANGES = 100_000
# Number of low bits that monotonically_increasing_id uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first `n` rows for each key in ascending `order`.

    Spark applies the limit in every task before the shuffle (a partial WindowGroupLimit), so each
    task shuffles at most `n` rows per key, regardless of skew.
    """
    if n > MAX_PARTIAL_RANK:
        raise ValueError(
            f"Spark cuts a key before the shuffle only up to {MAX_PARTIAL_RANK} rows"
        )
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(f"_rank <= {n}").drop("_rank")


def newest_first(date_cols: Sequence[str], tiebreak: Sequence[str]) -> list[Column]:
    """Build ascending sort keys that order by latest integer `date_cols`, then by `tiebreak`."""
    return [*[bitwise_not(name).alias(name) for name in date_cols], *map(col, tiebreak)]


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    date_cols: Sequence[str],
    tiebreak: Sequence[str],
) -> DataFrame:
    """Return the latest row per key by `date_cols`, breaking ties by the lowest `tiebreak`."""
    return first_per_key(df, keys, newest_first(date_cols, tiebreak))


def number_rows(
    df: DataFrame, order: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort by `order`, nulls last, and assign consecutive row numbers from `start`.

    Each range partition is numbered independently and offset by the sizes of the preceding
    partitions. The result keeps that partitioning, so output files are in row number order.
    """
    sort_cols = [col(column).asc_nulls_last() for column in order]
    if int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) > _MAX_RANGES:
        partitioned = df.repartitionByRange(_MAX_RANGES, *sort_cols)
    else:
        partitioned = df.repartitionByRange(*sort_cols)
    indexed = checkpoint(
        partitioned.sortWithinPartitions(*sort_cols).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    partition_id = shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    ordered_sizes = [
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    ]
    offsets = collection_literal(
        list(accumulate(ordered_sizes, initial=start)), "array<bigint>"
    )
    return indexed.withColumn(
        output_col, offsets[partition_id] + col(output_col) % 2**_ROW_OFFSET_BITS
    )


def add_running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a running sum (`<column>_so_far`) and total (`<column>_total`) within each `by` group.

    `order` must be unique within a group. Groups are range-partitioned to support any size. Each
    partition is summed independently and offset by the sums of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = stage(partitioned, "ranges")
    range_keys = [*by, "_range"]
    range_sums = partitioned.groupBy(range_keys).agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    group_window = Window.partitionBy(*by or [lit(0)])
    range_window = Window.partitionBy(range_keys).orderBy(*order)
    total_cols = {f"{c}_total": F.sum(c).over(group_window) for c in columns}
    offset_cols = {
        f"{c}_so_far": F.sum(c).over(group_window.orderBy("_range")) - col(c)
        for c in columns
    }
    offsets = range_sums.withColumns(total_cols | offset_cols).drop(*columns)
    running_sums = {
        f"{c}_so_far": col(f"{c}_so_far") + F.sum(c).over(range_window) for c in columns
    }
    return (
        partitioned.join(offsets, range_keys).withColumns(running_sums).drop("_range")
    )


def add_period_index(
    df: DataFrame, period: str, output_col: str, periods: Sequence | None = None
) -> tuple[DataFrame, int]:
    """Index the sorted distinct values of `period` from 0; return the result and the period count.

    If `periods` is given, they are indexed in that order. Rows with an unlisted or null period are
    dropped. A short list of periods is inlined as a literal; a long one is indexed and joined.
    """
    if periods is None:
        distinct_periods = df.select(period).filter(col(period).isNotNull()).distinct()
        periods = sorted(
            row[0] for row in distinct_periods.limit(MAX_LISTED_PERIODS + 1).collect()
        )
        if len(periods) > MAX_LISTED_PERIODS:
            period_lookup = number_rows(distinct_periods, [period], output_col)
            joined = salted_join(df, period_lookup, [period], "inner")
            return joined.select(*df.columns, output_col), period_lookup.count()
    filtered = df.filter(col(period).isin(list(periods)))
    return filtered.withColumn(output_col, index_in(periods, df, period)), len(periods)


def index_in(values: Sequence, df: DataFrame, column: str) -> Column:
    """Return the zero-based index of the column's value in `values`, or -1 if not found."""
    values_array = collection_literal(
        list(values), f"array<{df.schema[column].dataType.simpleString()}>"
    )
    return array_position(values_array, col(column)) - 1
