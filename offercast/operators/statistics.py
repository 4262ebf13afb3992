"""Column statistics, all computed with partial aggregation before the shuffle."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType

from offercast.functions.scalars import collection_literal, number
from offercast.runtime import (
    SKETCH_GROUP,
    collect_bounded,
    create_small_dataframe,
    with_sketch_group,
)

MAX_CLASSES = 10_000

_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}


def get_columns_by_kind(
    df: DataFrame, kind: str, exclude: Iterable[str] = ()
) -> list[str]:
    """Return the names of the 'numeric' or 'text' columns, in schema order."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _TYPES_BY_KIND[kind])
        and field.name not in excluded
    ]


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns`, with the column index in `place` and the value in `text` or `number`.

    Both value columns are null for a missing value.
    """
    text_columns = set(get_columns_by_kind(df, "text"))
    # Adding zero normalizes -0.0 to 0.0.
    values_df = df.select(
        *[c if c in text_columns else (number(c) + 0.0).alias(c) for c in columns]
    )
    stack_args = [
        (
            f"{index}, `{name}`, double(NULL)"
            if name in text_columns
            else f"{index}, string(NULL), `{name}`"
        )
        for index, name in enumerate(columns)
    ]
    return values_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (place, text, number)"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value per column, using one scan and one shuffle.

    The result has `column_name`, the `text` and `number` columns from `unpivot_columns`, and `n`.
    """
    unpivoted_df = unpivot_columns(df, columns)
    counts = unpivoted_df.groupBy("place", "text", "number").agg(count("*").alias("n"))
    column_name = collection_literal(list(columns), "array<string>")[col("place")]
    return counts.select(column_name.alias("column_name"), "text", "number", "n")


def compute_column_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of exact statistics per column, even if `df` is empty.

    Null and NaN count as missing. Ties for the mode resolve to the smallest value, comparing
    numbers by value and strings by code point.
    """
    names_df = create_small_dataframe(
        df.sparkSession, [(name,) for name in columns], {"column_name": "string"}
    )
    counts = value_counts(df, columns).unionByName(names_df, allowMissingColumns=True)
    has_value = col("text").isNotNull() | col("number").isNotNull()
    frequency = when(has_value, col("n"))
    summary = counts.groupBy("column_name").agg(
        F.sum(frequency).alias("n_filled"),
        F.sum(when(~has_value, col("n"))).alias("n_null"),
        count(frequency).alias("n_distinct"),
        F.max(frequency).alias("mode_count"),
        F.min(when(has_value, struct(-col("n"), "text", "number"))).alias("mode"),
        F.min("number").alias("min_value"),
        (F.sum(col("number") * frequency) / F.sum(frequency)).alias("mean_value"),
        F.max("number").alias("max_value"),
    )
    mode_columns = {"mode_text": col("mode.text"), "mode_number": col("mode.number")}
    return (
        summary.withColumns(mode_columns)
        .drop("mode")
        .fillna(0, ["n_filled", "n_null", "mode_count"])
    )


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the mean of each column, or None for a column with no values."""
    return df.agg(*[avg(number(name)).alias(name) for name in columns]).first().asDict()


class Moments(NamedTuple):
    """A numeric column's counts, minimum, maximum, mean and population variance."""

    n_filled: int = 0
    n_null: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    variance: float | None = None

    def filled_with(self, fill_value: float) -> "Moments":
        """Return the moments after imputing nulls with `fill_value`, which must occur in the column."""
        n_rows = self.n_filled + self.n_null
        null_fraction = self.n_null / n_rows
        delta = fill_value - self.mean
        variance = (1 - null_fraction) * (self.variance + null_fraction * delta * delta)
        return Moments(
            n_rows, 0, self.low, self.high, self.mean + null_fraction * delta, variance
        )


def compute_column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each numeric column in a single scan."""
    if not columns:
        return {}
    unpivoted_df = df.select(
        posexplode(array(*map(number, columns))).alias("place", "x")
    )
    agg_exprs = [
        "count(x)",
        "count_if(x IS NULL)",
        "min(x)",
        "max(x)",
        "avg(x)",
        "var_pop(x)",
    ]
    summary = unpivoted_df.groupBy("place").agg(*map(expr, agg_exprs))
    moments_by_index = {index: Moments(*values) for index, *values in summary.collect()}
    return {
        name: moments_by_index.get(index, Moments())
        for index, name in enumerate(columns)
    }


def find_frequent_values(
    df: DataFrame, column: str, group_keys: Sequence[str], support: float
) -> DataFrame:
    """Find numeric values with a relative frequency of at least `support` per group, in one pass.

    Uses a fixed-size frequent-items sketch instead of exact counts. Its error is under a quarter
    of `support`, so values with a frequency below half of `support` are never returned.
    """
    top_k = round(2 / support)
    # Adding zero normalizes -0.0 to 0.0; the sketch would otherwise count them separately.
    values_df = df.select(*group_keys, (number(column) + 0.0).alias(column)).filter(
        col(column).isNotNull()
    )
    partial_sketches = (
        with_sketch_group(values_df)
        .groupBy(*group_keys, SKETCH_GROUP)
        .agg(
            count("*").alias("n_values"),
            expr(f"approx_top_k_accumulate(`{column}`, {10 * top_k})").alias("sketch"),
        )
    )
    combine_expr = f"approx_top_k_combine(sketch, {10 * top_k})"
    # Without a grouping key, an empty partition would still emit an empty sketch and fail.
    top_k_df = partial_sketches.groupBy(*group_keys, lit(True).alias("_all")).agg(
        F.sum("n_values").alias("n_values"),
        expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias("top"),
    )
    candidates = top_k_df.select(
        *group_keys, "n_values", inline("top").alias(column, "est_count")
    )
    return candidates.filter(
        col("est_count") >= 0.75 * support * col("n_values")
    ).select(*group_keys, column, "n_values", "est_count")


def class_histogram(
    df: DataFrame, column: str, label: str, n_bins: int = 30
) -> DataFrame:
    """Compute a histogram per class, with `n_bins` equal-width bins over that class's range.

    Bins include their lower edge, and the last bin also includes its upper edge. A class with one
    distinct value gets a range of width 1 around it. Empty bins are included. `df` is read twice.
    """
    values_df = df.select(label, number(column).alias("value")).dropna()
    min_max_df = values_df.groupBy(label).agg(F.min("value"), F.max("value"))
    ranges = create_small_dataframe(
        df.sparkSession,
        [
            (name, low, high) if low < high else (name, low - 0.5, high + 0.5)
            for name, low, high in collect_bounded(
                min_max_df, MAX_CLASSES, f"classes in {label}"
            )
        ],
        {label: dict(df.dtypes)[label], "low": "double", "high": "double"},
    )
    value, low, high, bin_no = map(col, ("value", "low", "high", "bin_no"))

    def get_edge(index: Column) -> Column:
        return when(index == n_bins, high).otherwise(
            low + index * ((high - low) / n_bins)
        )

    # Floating-point division can be off by one bin near an edge, so correct against the output edges.
    approx_bin = floor((value - low) / (high - low) * n_bins)
    exact_bin = (
        when(value < get_edge(approx_bin), -1)
        .when(value >= get_edge(approx_bin + 1), 1)
        .otherwise(0)
        + approx_bin
    )
    counts = (
        values_df.join(broadcast(ranges), label)
        .groupBy(label, least(exact_bin, lit(n_bins - 1)).alias("bin_no"))
        .count()
    )
    all_bins = ranges.withColumn(
        "bin_no", explode(expr(f"sequence(0L, {n_bins - 1}L)"))
    )
    return all_bins.join(counts, [label, "bin_no"], "left").select(
        label,
        "bin_no",
        get_edge(bin_no).alias("low_edge"),
        get_edge(bin_no + 1).alias("high_edge"),
        coalesce("count", lit(0)).alias("n_rows"),
    )
