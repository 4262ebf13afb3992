"""Imputation, value recoding, outlier trimming and quantile binning."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, get, lit, try_element_at, when

from offercast.errors import DataError
from offercast.functions.scalars import collection_literal, number
from offercast.operators.profiles import compute_column_modes
from offercast.operators.quantiles import as_fraction, quantiles
from offercast.operators.skew import salted_join
from offercast.operators.statistics import compute_column_means

MAX_LISTED_RULES = 256


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns so missing values have one representation."""
    return df.withColumns(
        {name: number(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def filled_with_mode(df: DataFrame, column: str) -> Column:
    """Impute nulls in a string column with its mode in `df`."""
    return coalesce(column, lit(compute_column_modes(df, [column])[column]))


def repaired_range(df: DataFrame, column: str, low: float, high: float) -> Column:
    """Impute missing or out-of-range values with the column's mean in `df`.

    The mean includes the out-of-range values and is not rounded.
    """
    mean = compute_column_means(df, [column])[column]
    return when(col(column).between(low, high), col(column)).otherwise(lit(mean))


def recode_values(df: DataFrame, rules: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Recode `columns` using the mapping in `rules` (`column_name`, `raw_value`, `clean_value`).

    Rules match strings exactly, apply once and never chain. Unmatched values and nulls are left
    unchanged. At most one rule is allowed per column and raw value. Small rule sets are inlined
    as map literals; larger ones are joined.
    """
    collected_rules = rules.limit(MAX_LISTED_RULES + 1).collect()
    if len(collected_rules) <= MAX_LISTED_RULES:

        def recode_column(name: str) -> Column:
            mapping = {
                rule.raw_value: rule.clean_value
                for rule in collected_rules
                if rule.column_name == name
            }
            return coalesce(
                try_element_at(
                    collection_literal(mapping, "map<string, string>"), name
                ),
                name,
            )

        return df.withColumns({name: recode_column(name) for name in columns})

    for name in columns:
        mapping_df = rules.filter(col("column_name") == name).select(
            col("raw_value").alias(name), col("clean_value").alias("_clean")
        )
        joined_df = salted_join(df, mapping_df, [name]).withColumn(
            name, coalesce("_clean", name)
        )
        df = joined_df.select(*df.columns)
    return df


@dataclass(frozen=True)
class LogTrim:
    """Outlier filter that keeps values between two quantiles on the ln(1 + x) scale, inclusive.

    The logarithm is monotonic, so `low` and `high`, the smallest and largest retained values, are
    equivalent to `log_low` and `log_high` as bounds and can be pushed down to the scan.
    """

    column: str
    low: float | None = None
    high: float | None = None
    log_low: float | None = None
    log_high: float | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, alpha: float, exact: bool = True
    ) -> "LogTrim":
        """Compute bounds that trim the fraction `alpha` from each tail of the values above -1."""
        probabilities = [as_fraction(alpha), 1 - as_fraction(alpha)]
        bounds = quantiles(df.filter(col(column) > -1), column, probabilities, exact)
        if not bounds:
            return cls(column)
        lower, upper = bounds
        return cls(
            column,
            lower.above,
            upper.below,
            lower.on_scale(math.log1p),
            upper.on_scale(math.log1p),
        )

    def keeps(self) -> Column:
        return col(self.column).between(lit(self.low), lit(self.high))


def trim_log_outliers(df: DataFrame, column: str, alpha: float = 0.01) -> DataFrame:
    """Trim the fraction `alpha` from each tail of the column. Ties are kept or dropped together."""
    return df.filter(LogTrim.fit(df, column, alpha).keeps())


@dataclass(frozen=True)
class QuantileBins:
    """Equal-frequency bins that are closed on the right, so equal values share a bin."""

    column: str
    edges: Sequence[float]

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, n_bins: int = 5, exact: bool = True
    ) -> "QuantileBins":
        probabilities = [Fraction(i, n_bins) for i in range(n_bins + 1)]
        return cls(
            column, [edge.value for edge in quantiles(df, column, probabilities, exact)]
        )

    def require_distinct_edges(self) -> "QuantileBins":
        if len(set(self.edges)) < len(self.edges):
            raise DataError(
                f"{self.column} has too many equal values for quantile bins: "
                f"the edges {list(self.edges)} repeat"
            )
        return self

    def number(self) -> Column:
        """Return the bin number (1 + inner edges strictly below the value), or null if missing."""
        value = number(self.column)
        bin_number = sum(
            ((value > edge).cast("int") for edge in self.edges[1:-1]), lit(1)
        )
        return when(value.isNotNull(), bin_number)

    def label(self) -> Column:
        return concat(lit("Q"), self.number().cast("string"))

    def low_edge(self) -> Column:
        return self._edge(self.number() - 1)

    def high_edge(self) -> Column:
        return self._edge(self.number())

    def _edge(self, index: Column) -> Column:
        return get(lit(list(self.edges)).cast("array<double>"), index)
