"""Stratified splits, folds and class weights, without shuffling the rows.

Rows are ordered by a seeded hash of their unique BIGINT key. Each split is a contiguous range of
that order within a stratum, so a few hash thresholds per stratum define all splits.
`OrderStatistics` finds the exact thresholds, and each row is assigned by comparing its hash to
them. The result depends only on the keys and the seed, not on how the rows are partitioned.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, least, lit, when, xxhash64

from offercast.errors import DataError
from offercast.operators.ordering import add_running_sums
from offercast.operators.quantiles import (
    GroupKey,
    OrderStatistics,
    Proportion,
    as_fraction,
    integer_grid,
)
from offercast.operators.skew import salted_join
from offercast.operators.statistics import MAX_CLASSES
from offercast.runtime import collect_bounded, create_small_dataframe, stage

SPLIT, FOLD = "split", "fold"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
MAX_BROADCAST_STRATA = 10_000

StratumSizes = Mapping[GroupKey, int]


def apportion(sizes: StratumSizes, fraction: Proportion) -> dict[GroupKey, int]:
    """Allocate `fraction` of all rows, rounded up, across strata by the largest remainder method.

    Ties are broken in ascending stratum order.
    """
    total = sum(sizes.values())
    sample_size = math.ceil(total * as_fraction(fraction))
    quotas = {stratum: size * sample_size // total for stratum, size in sizes.items()}
    sorted_strata = sorted(
        sizes, key=lambda stratum: [(value is None, value) for value in stratum]
    )
    by_remainder = sorted(
        sorted_strata, key=lambda stratum: -(sizes[stratum] * sample_size % total)
    )
    for stratum in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[stratum] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    fractions: Mapping[str, Proportion],
    seed: int = 42,
) -> DataFrame:
    """Add `split`, applying each fraction in turn to the remaining rows. The rest are 'train'."""

    def compute_split_sizes(sizes: StratumSizes) -> list[StratumSizes]:
        for stratum, size in sizes.items():
            if size == 1:
                raise DataError(
                    f"the stratum {dict(zip(strata, stratum))} has only one row"
                )
        split_sizes = []
        for fraction in fractions.values():
            split_sizes.append(apportion(sizes, fraction))
            sizes = {
                stratum: size - split_sizes[-1][stratum]
                for stratum, size in sizes.items()
            }
        return split_sizes

    assigned = _assign_splits(df, strata, key, seed, SPLIT, compute_split_sizes)
    return assigned.withColumn(SPLIT, lit([*fractions, TRAIN])[col(SPLIT)])


def train_val_test_split(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    test_fraction: Proportion = 0.2,
    validation_fraction: Proportion = 0.25,
    seed: int = 42,
) -> DataFrame:
    """Hold out the test rows, then `validation_fraction` of the rest: 60/20/20 by default."""
    return stratified_split(
        df, strata, key, {TEST: test_fraction, VALIDATION: validation_fraction}, seed
    )


def grouped_split(
    df: DataFrame,
    group: str,
    fraction: Proportion = 0.2,
    large_fraction: Proportion = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Add `is_large` and `split`, keeping rows with the same non-null `group` in the same split.

    Groups with more than `large_fraction` of the rows are marked large and assigned to train. The
    rest are ordered by a seeded hash. Test and then validation each take `fraction` of all rows,
    capped at half of the eligible rows. Each group is assigned by the midpoint of its row range.
    """
    sizes = stage(df.groupBy(group).agg(F.count("*").alias("size")), "sizes")
    n_rows = sizes.agg(F.sum("size")).first()[0] or 0
    is_large = col("size") > math.floor(n_rows * as_fraction(large_fraction))
    hashed_groups = sizes.select(
        group,
        is_large.alias("is_large"),
        when(is_large, 0).otherwise(col("size")).alias("rows"),
        xxhash64(lit(f"{SPLIT}:{seed}"), group).alias("draw"),
    )
    target_size = least(
        lit(float(n_rows * as_fraction(fraction))), col("rows_total") / 2
    )
    midpoint = col("rows_so_far") - col("rows") / 2
    split = when(col("is_large") | (midpoint >= 2 * target_size), TRAIN).when(
        midpoint < target_size, TEST
    )
    cumulative = add_running_sums(hashed_groups, [], ["draw", group], ["rows"])
    splits = cumulative.select(
        group, "is_large", split.otherwise(VALIDATION).alias(SPLIT)
    )
    return salted_join(df, splits, [group], "inner").select(
        *df.columns, "is_large", SPLIT
    )


def stratified_folds(
    df: DataFrame, label: str, key: str, k: int = 3, seed: int = 42
) -> DataFrame:
    """Add `fold`, from 0 to k - 1. Within a class, fold sizes differ by at most one."""
    if k < 2:
        raise ValueError("cross-validation needs at least two folds")

    def compute_fold_sizes(sizes: StratumSizes) -> list[StratumSizes]:
        return [
            {stratum: (size + k - 1 - fold) // k for stratum, size in sizes.items()}
            for fold in range(k - 1)
        ]

    return _assign_splits(df, [label], key, seed, FOLD, compute_fold_sizes)


def _assign_splits(
    df: DataFrame,
    strata: Sequence[str],
    key: str,
    seed: int,
    output_col: str,
    compute_sizes: Callable[[StratumSizes], list[StratumSizes]],
) -> DataFrame:
    """Add each row's split index as `output_col`. `compute_sizes` sizes all but the last split."""
    # xxHash64 maps distinct BIGINT keys to distinct values, so the order has no ties. The output
    # column name is part of the seed, which makes folds independent of an earlier split.
    row_hash = xxhash64(lit(f"{output_col}:{seed}"), key)
    order_stats = OrderStatistics(df, row_hash, strata, integer_grid)
    split_sizes = compute_sizes(order_stats.counts)
    split_ends = {
        stratum: list(accumulate(sizes[stratum] for sizes in split_sizes))
        for stratum in order_stats.counts
    }
    boundary_hashes = order_stats.at(
        {
            stratum: [end - 1 for end in ends if end]
            for stratum, ends in split_ends.items()
        }
    )

    dtypes = dict(df.dtypes)
    thresholds = create_small_dataframe(
        df.sparkSession,
        [
            (*stratum, [boundary_hashes.get((stratum, end - 1)) for end in ends])
            for stratum, ends in split_ends.items()
        ],
        {
            **{f"_of_{column}": dtypes[column] for column in strata},
            "_last": "array<bigint>",
        },
    )
    if len(split_ends) <= MAX_BROADCAST_STRATA:
        thresholds = broadcast(thresholds)
    join_condition = [col(column).eqNullSafe(col(f"_of_{column}")) for column in strata]
    exceeds_threshold = [
        when(row_hash <= col("_last")[i], 0).otherwise(1)
        for i in range(len(split_sizes))
    ]
    split_idx = sum(exceeds_threshold, lit(0)).cast("bigint")
    return df.join(thresholds, join_condition).select(
        *df.columns, split_idx.alias(output_col)
    )


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    return dict(
        collect_bounded(df.groupBy(label).count(), MAX_CLASSES, f"classes in {label}")
    )


def compute_balanced_weights(counts: Mapping[int, int]) -> dict[int, float]:
    """Compute class weights that give each class equal total weight and sum to the row count."""
    return {
        class_id: sum(counts.values()) / (len(counts) * count)
        for class_id, count in counts.items()
    }


def class_weight(label: str, weights: Mapping[int, float]) -> Column:
    """Return the weight for each row's class, defaulting to 1 for classes not in `weights`."""
    cases = [
        when(col(label) == class_id, float(weight))
        for class_id, weight in weights.items()
    ]
    return coalesce(*cases, lit(1.0))
