from collections import Counter
from statistics import fmean

import pytest

from offercast.errors import DataError
from offercast.operators import sampling
from tests.support import column, make_df, rows


def make_strata_df(spark, sizes):
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    return make_df(spark, "key bigint, stratum bigint", enumerate(strata))


def test_apportion_uses_largest_remainder_and_breaks_ties_by_lowest_stratum():
    assert sampling.apportion({(10,): 3, (9,): 3, (1,): 2, (2,): 4}, 0.2) == {
        (2,): 1,
        (9,): 1,
        (10,): 1,
        (1,): 0,
    }
    assert sampling.apportion({(10,): 2, (9,): 2}, 0.2) == {(9,): 1, (10,): 0}


def test_apportion_does_not_round_up_exact_quota():
    assert sampling.apportion({(): 15}, 0.2) == {(): 3}


def test_train_val_test_split_preserves_stratum_proportions(spark):
    df = make_strata_df(spark, dict.fromkeys([*range(9), None], 100))
    split_df = sampling.train_val_test_split(df, ["stratum"], "key")
    sizes = Counter(row[1:] for row in rows(split_df))
    assert len(sizes) == 30
    assert {(name, n) for (_, name), n in sizes.items()} == {
        ("train", 60),
        ("validation", 20),
        ("test", 20),
    }


def test_small_strata_may_be_missing_from_a_holdout_split(spark):
    split_df = sampling.train_val_test_split(
        make_strata_df(spark, {1: 2, 2: 2}), ["stratum"], "key"
    )
    assert sorted(row[1:] for row in rows(split_df)) == [
        (1, "test"),
        (1, "train"),
        (2, "train"),
        (2, "validation"),
    ]


def test_stratified_split_is_exact_random_and_independent_of_partitioning(spark):
    strata_df = make_strata_df(spark, {1: 30_001, 2: 7})

    def get_holdout_keys(df, seed=42):
        split_df = sampling.stratified_split(
            df, ["stratum"], "key", {"test": 0.2}, seed
        )
        return set(column(split_df.filter("split = 'test'"), "key"))

    keys = get_holdout_keys(strata_df)
    assert len(keys) == 6002
    assert fmean(keys) == pytest.approx(15_000, rel=0.03)
    assert keys == get_holdout_keys(
        strata_df.repartition(5).sortWithinPartitions("key", ascending=False)
    )
    assert len(keys & get_holdout_keys(strata_df, seed=1)) == pytest.approx(
        1200, rel=0.15
    )


def test_stratified_split_handles_strata_above_broadcast_limit(spark, at_scale):
    n_strata = sampling.MAX_BROADCAST_STRATA + 1
    df = spark.range(5 * n_strata).selectExpr("id", "id div 5 AS stratum")
    split_df = sampling.stratified_split(df, ["stratum"], "id", {"test": 0.2})
    assert sorted(column(split_df.filter("split = 'test'"), "stratum")) == list(
        range(n_strata)
    )


def test_split_rejects_single_row_stratum(spark):
    with pytest.raises(DataError, match="only one row"):
        sampling.train_val_test_split(
            make_strata_df(spark, {1: 9, 2: 1}), ["stratum"], "key"
        )


def test_folds_differ_by_at_most_one_row_per_class(spark):
    folds_df = sampling.stratified_folds(
        make_strata_df(spark, {0: 1001, 1: 1}), "stratum", "key"
    )
    sizes = Counter(row[1:] for row in rows(folds_df))
    assert sizes == {(0, 0): 334, (0, 1): 334, (0, 2): 333, (1, 0): 1}


def test_balanced_weights(spark):
    counts = sampling.class_counts(make_strata_df(spark, {0: 8, 1: 2}), "stratum")
    assert sampling.compute_balanced_weights(counts) == {0: 0.625, 1: 2.5}
    assert sampling.compute_balanced_weights({1: 4}) == {1: 1}
