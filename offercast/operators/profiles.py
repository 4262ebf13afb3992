"""Compute exact modes and moments without shuffling every distinct numeric value.

Numeric values are hashed into a fixed set of buckets (cells), which are counted in one scan. A
bucket's row count is an upper bound on the frequency of its values, so the largest buckets supply
the mode candidates. These are recounted exactly, and the best is confirmed once no other bucket is
large enough to beat it. Single-value buckets need no recount, so the first scan is often enough.

The remaining buckets are counted by value only when the bound cannot prune them, as in a column
with no frequent value. String columns are categorical and are counted exactly in the first scan.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_get,
    col,
    count,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    var_pop,
    when,
    xxhash64,
)

from offercast.functions.scalars import collection_literal
from offercast.operators.statistics import Moments, unpivot_columns

NUM_BUCKETS = 2**13
# The first recount takes at least CANDIDATE_CELLS buckets, and more if they fit the row budget.
CANDIDATE_CELLS, CANDIDATE_ROWS = 16, 500_000

_MISSING, _TEXT = -1, -2

# Sort key of (-count, value), so the mode sorts first.
type _Rank = tuple[int, float]


class ColumnProfiles(NamedTuple):
    """Per-column mode, mode frequency, non-missing and missing counts, and numeric moments."""

    modes: dict[str, str | float | None]
    mode_counts: dict[str, int]
    n_filled: dict[str, int]
    n_missing: dict[str, int]
    moments: dict[str, Moments]


class _BucketStats(NamedTuple):
    number: int
    n: int
    low: float
    high: float
    mean: float
    variance: float


@dataclass
class _ModeSearch:
    """Track a column's best mode candidate and the buckets not yet counted exactly."""

    best: _Rank = (0, math.inf)
    mixed: list[_BucketStats] = field(default_factory=list)

    def enter(self, bucket: _BucketStats) -> None:
        if bucket.low == bucket.high:
            self.best = min(self.best, (-bucket.n, bucket.low))
        else:
            self.mixed.append(bucket)

    def take_contenders(self, row_budget: float) -> list[int]:
        """Pop the largest buckets that could still hold a better candidate and return their IDs."""
        # In a multi-value bucket, a value occurs at most n - 1 times and is no less than `low`.
        candidates = [
            bucket for bucket in self.mixed if (1 - bucket.n, bucket.low) < self.best
        ]
        candidates.sort(key=lambda bucket: -bucket.n)
        n_within_budget = int(
            np.searchsorted(np.cumsum([bucket.n for bucket in candidates]), row_budget)
        )
        n_selected = max(CANDIDATE_CELLS, n_within_budget)
        self.mixed = candidates[n_selected:]
        return [bucket.number for bucket in candidates[:n_selected]]


def _numeric_hash_bucket() -> Column:
    return pmod(xxhash64("number"), lit(NUM_BUCKETS)).cast("int")


def tally(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count `n` and numeric stats by column index (`place`), `text` and bucket."""
    bucket = when(isnotnull("number"), _numeric_hash_bucket()).when(
        isnotnull("text"), _TEXT
    )
    return (
        unpivot_columns(df, columns)
        .groupBy("place", "text", bucket.otherwise(_MISSING).alias("cell"))
        .agg(
            count("*").alias("n"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
            avg("number").alias("mean"),
            var_pop("number").alias("variance"),
        )
    )


def profile_columns(
    df: DataFrame, columns: Sequence[str], tallied: DataFrame | None = None
) -> ColumnProfiles:
    """Profile all columns together. Pass a materialized `tally` result to skip the first scan.

    Null and NaN count as missing. The mode is the most frequent value, or None if there are no
    values. Ties go to the smallest, comparing numbers by value and strings by code point.
    """
    summary_df = (
        (tally(df, columns) if tallied is None else tallied)
        .groupBy("place", "cell")
        .agg(
            *[F.max(name).alias(name) for name in _BucketStats._fields[1:]],
            F.min(struct(-col("n"), "text"))["text"].alias("text"),
            F.sum("n").alias("n_rows"),
        )
    )
    mode_ranks, n_missing = dict.fromkeys(columns, (0, None)), dict.fromkeys(columns, 0)
    buckets = {name: [] for name in columns}
    n_filled = dict.fromkeys(columns, 0)
    for column_index, *values, text, n_rows in zip(
        *summary_df.toArrow().to_pydict().values()
    ):
        name, bucket = columns[column_index], _BucketStats(*values)
        n_filled[name] += n_rows * (bucket.number != _MISSING)
        if bucket.number == _MISSING:
            n_missing[name] = bucket.n
        elif bucket.number == _TEXT:
            mode_ranks[name] = -bucket.n, text
        else:
            buckets[name].append(bucket)
    mode_ranks |= _find_exact_modes(
        df, {name: stats for name, stats in buckets.items() if stats}
    )
    return ColumnProfiles(
        {name: value for name, (_, value) in mode_ranks.items()},
        {name: -negated_count for name, (negated_count, _) in mode_ranks.items()},
        n_filled,
        n_missing,
        {name: _pool_moments(buckets[name], n_missing[name]) for name in columns},
    )


def compute_column_modes(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, str | float | None]:
    """Return the mode of each column, as defined by `profile_columns`."""
    return profile_columns(df, columns).modes


def _pool_moments(cells: Sequence[_BucketStats], n_missing: int) -> Moments:
    """Combine bucket moments, pooling variances to avoid the precision loss of sums of squares."""
    if not (n := sum(bucket.n for bucket in cells)):
        return Moments(n_null=n_missing)
    mean = math.fsum(bucket.n / n * bucket.mean for bucket in cells)
    variance = math.fsum(
        b.n / n * (b.variance + (b.mean - mean) * (b.mean - mean)) for b in cells
    )
    low = min(bucket.low for bucket in cells)
    high = max(bucket.high for bucket in cells)
    return Moments(n, n_missing, low, high, mean, variance)


def _find_exact_modes(
    df: DataFrame, cells: Mapping[str, Sequence[_BucketStats]]
) -> dict[str, _Rank]:
    searches = {name: _ModeSearch() for name in cells}
    for name, search in searches.items():
        for bucket in cells[name]:
            search.enter(bucket)
    for row_budget in (CANDIDATE_ROWS, math.inf):
        candidates = {
            name: search.take_contenders(row_budget)
            for name, search in searches.items()
        }
        if to_recount := {
            name: bucket_ids for name, bucket_ids in candidates.items() if bucket_ids
        }:
            for name, rank in _recount(df, to_recount).items():
                searches[name].best = min(searches[name].best, rank)
    return {name: search.best for name, search in searches.items()}


def _recount(df: DataFrame, cells: Mapping[str, Sequence[int]]) -> dict[str, _Rank]:
    """Find each column's mode within the buckets in `cells`. No other values are shuffled."""
    columns = list(cells)
    bucket_mask = np.zeros((len(cells), NUM_BUCKETS), bool)
    for column_index, bucket_ids in enumerate(cells.values()):
        bucket_mask[column_index, bucket_ids] = True
    bitmap = collection_literal(
        np.packbits(bucket_mask, bitorder="little").view("<i8").tolist(),
        "array<bigint>",
    )
    bit = col("place") * NUM_BUCKETS + _numeric_hash_bucket()
    is_candidate = isnotnull("number") & (
        bit_get(bitmap[shiftright(bit, 6)], bit % 64) == 1
    )
    counts_df = (
        unpivot_columns(df, columns)
        .filter(is_candidate)
        .groupBy("place", "number")
        .count()
    )
    modes_df = counts_df.groupBy("place").agg(F.min(struct(-col("count"), "number")))
    return {
        columns[column_index]: tuple(rank) for column_index, rank in modes_df.collect()
    }
