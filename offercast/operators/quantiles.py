"""Exact and approximate quantiles without sorting or collecting the values.

Spark's exact `percentile` holds every distinct value in one task. This module instead uses a
bounded histogram to locate the bucket containing each requested rank, then refines only those
buckets. Two to four passes are typical, as each one narrows a bucket about a thousandfold.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    percentile_approx,
    when,
)

from offercast.errors import DataError
from offercast.functions.scalars import collection_literal, number
from offercast.runtime import SKETCH_GROUP, collect_bounded, with_sketch_group

GroupKey = tuple
Proportion = float | Fraction

# The rank error of an approximate quantile is at most n_values / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000
MAX_BUCKETS = 4_000_000

_FIRST_BITS, _BITS_PER_PASS = 6, 10


def as_fraction(proportion: Proportion) -> Fraction:
    """Convert a proportion to an exact fraction: 0.2 becomes 1/5, not the nearest double."""
    fraction = Fraction(str(proportion))
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share lies between 0 and 1, which {proportion} does not")
    return fraction


def floating_grid(bits: int) -> str:
    """Build SQL that buckets doubles of any magnitude by exponent and `bits` mantissa bits."""
    exponent = "least(greatest(floor(log2(abs(_value))), -1000), 1000)"
    return f"{exponent}, rint(_value * pow(2, -{exponent}) * pow(2, {bits}))"


def integer_grid(bits: int) -> str:
    """Build SQL that buckets by the leading `bits`, for values spanning the full BIGINT range."""
    return f"shiftright(_value, {max(64 - bits, 0)})"


class _Bucket(NamedTuple):
    """A contiguous range of one group's sorted values."""

    low: float
    high: float
    size: int
    id: int
    first_rank: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at `rank` if the bucket's bounds determine it, otherwise None."""
        if rank == self.first_rank or self.low == self.high:
            return self.low
        return self.high if rank == self.first_rank + self.size - 1 else None


def _build_ranked_buckets(
    summaries: Iterable[Sequence], first_rank: int
) -> list[_Bucket]:
    buckets = []
    for summary in sorted(summaries):
        buckets.append(_Bucket(*summary, first_rank))
        first_rank += buckets[-1].size
    return buckets


def _find_bucket_by_rank(buckets: Sequence[_Bucket], rank: int) -> _Bucket:
    return buckets[
        bisect_right(buckets, rank, key=lambda bucket: bucket.first_rank) - 1
    ]


def _compute_histogram(values: DataFrame, by: Sequence[str]) -> dict[GroupKey, list]:
    buckets = values.groupBy(*by, "_cell").agg(
        F.min("_value"), F.max("_value"), F.count("*")
    )
    histograms = defaultdict(list)
    for *group, bucket_id, low, high, size in collect_bounded(
        buckets, MAX_BUCKETS, "cells in all groups"
    ):
        histograms[tuple(group)].append((low, high, size, bucket_id))
    return histograms


class OrderStatistics:
    """Look up each group's sorted non-null values by zero-based rank.

    `counts` holds the number of non-null values in each group.
    """

    def __init__(
        self,
        df: DataFrame,
        value: Column,
        by: Sequence[str] = (),
        grid: Callable[[int], str] = floating_grid,
    ) -> None:
        group_sql = "".join(f"isnull(`{name}`), `{name}`, " for name in by)
        self._grid = grid
        self._values = (
            df.select(*by, value.alias("_value"))
            .filter("_value IS NOT NULL")
            .selectExpr("*", f"xxhash64({group_sql}{grid(_FIRST_BITS)}) AS _cell")
        )
        self._cells = {
            group: _build_ranked_buckets(summaries, 0)
            for group, summaries in _compute_histogram(self._values, by).items()
        }
        self.counts = {
            group: buckets[-1].first_rank + buckets[-1].size
            for group, buckets in self._cells.items()
        }

    def at(
        self, ranks: Mapping[GroupKey, Iterable[int]]
    ) -> dict[tuple[GroupKey, int], float]:
        """Return the value at each requested rank per group. All lookups share the same passes."""
        buckets = {
            (group, rank): _find_bucket_by_rank(self._cells[group], rank)
            for group, group_ranks in ranks.items()
            for rank in group_ranks
        }
        values, bits = self._values, _FIRST_BITS
        while unresolved := {
            key: b for key, b in buckets.items() if b.value_at(key[1]) is None
        }:
            bits += _BITS_PER_PASS
            bucket_ids = ", ".join(
                map(str, {bucket.id for bucket in unresolved.values()})
            )
            values = values.filter(f"_cell IN ({bucket_ids})").selectExpr(
                "_value",
                "_cell AS _parent",
                f"xxhash64(_cell, {self._grid(bits)}) AS _cell",
            )
            histograms = _compute_histogram(values, ["_parent"])
            for (group, rank), bucket in unresolved.items():
                children = _build_ranked_buckets(
                    histograms[(bucket.id,)], bucket.first_rank
                )
                if sum(child.size for child in children) != bucket.size:
                    raise DataError("the rows changed between two passes over them")
                buckets[group, rank] = _find_bucket_by_rank(children, rank)
        return {key: bucket.value_at(key[1]) for key, bucket in buckets.items()}


class QuantileBounds(NamedTuple):
    """The two values that bracket a quantile, and the interpolation weight between them."""

    below: float
    above: float
    weight: float

    @property
    def value(self) -> float:
        return self.on_scale(float)

    def on_scale(self, transform: Callable[[float], float]) -> float:
        """Interpolate the quantile after applying a monotonically increasing `transform`."""
        low = transform(self.below)
        high = transform(self.above)
        return min(low + (high - low) * self.weight, high)


class Distribution(NamedTuple):
    n_values: int
    quantiles: list[QuantileBounds]


def exact_quantiles_by(
    df: DataFrame, column: str, shares: Sequence[Proportion], by: Sequence[str]
) -> dict[GroupKey, Distribution]:
    """Compute exact quantiles at zero-based positions (n - 1) * share for each non-empty group."""
    order_stats = OrderStatistics(df, number(column), by)
    positions = {
        group: [(count - 1) * as_fraction(share) for share in shares]
        for group, count in order_stats.counts.items()
    }
    values = order_stats.at(
        {
            group: {*map(math.floor, ranks), *map(math.ceil, ranks)}
            for group, ranks in positions.items()
        }
    )

    def get_bounds(group: GroupKey, position: Fraction) -> QuantileBounds:
        below = values[group, math.floor(position)]
        above = values[group, math.ceil(position)]
        return QuantileBounds(below, above, float(position % 1))

    return {
        group: Distribution(
            order_stats.counts[group], [get_bounds(group, rank) for rank in ranks]
        )
        for group, ranks in positions.items()
    }


def approx_quantiles_by(
    df: DataFrame, column: str, shares: Sequence[Proportion], by: Sequence[str]
) -> dict[GroupKey, Distribution]:
    """Approximate `exact_quantiles_by` in one pass. Each estimate is a value from the column.

    Each group of partitions is summarised by evenly spaced quantiles, each representing an equal
    fraction of its rows. These sketches are then merged. Each step uses half the error budget.
    """
    midpoints = [(i + 0.5) / SKETCH_ACCURACY for i in range(SKETCH_ACCURACY)]
    value = number(column)
    probabilities = collection_literal(midpoints, "array<double>")
    sketches = (
        with_sketch_group(df)
        .groupBy(*by, SKETCH_GROUP)
        .agg(
            F.count(value).alias("_n"),
            percentile_approx(value, probabilities, 2 * SKETCH_ACCURACY).alias(
                "_points"
            ),
        )
    )
    window = Window.partitionBy(*by or [lit(0)])
    points = sketches.select(*by, "_n", explode("_points").alias("_point")).withColumn(
        "_share", F.sum("_n").over(window.orderBy("_point")) / F.sum("_n").over(window)
    )
    estimates = [F.min(when(col("_share") >= float(p), col("_point"))) for p in shares]
    n_values = expr(f"sum(_n) div {SKETCH_ACCURACY}")
    merged = points.groupBy(*by).agg(n_values, array(*estimates))
    return {
        tuple(group): Distribution(
            count, [QuantileBounds(value, value, 0.0) for value in values]
        )
        for *group, count, values in collect_bounded(merged, MAX_BUCKETS, "groups")
        if count
    }


def quantiles(
    df: DataFrame, column: str, shares: Sequence[Proportion], exact: bool = True
) -> list[QuantileBounds]:
    """Return the column's quantiles, ignoring null and NaN, or an empty list if no values remain."""
    distributions = (exact_quantiles_by if exact else approx_quantiles_by)(
        df, column, shares, by=()
    )
    return distributions[()].quantiles if distributions else []
