"""Tests that the bitmap filter has no false negatives and a bounded size."""

import pytest

from offercast.operators.sieve import MAX_WORDS, Sieve
from tests.support import make_df, get_physical_plan, rows


def test_filter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    filtered_df = Sieve.of(spark.range(0, 100_000, 100), "id").sift(
        spark.range(100_000)
    )
    actual_ids = {value for (value,) in filtered_df.collect()}
    assert actual_ids >= set(range(0, 100_000, 100)) and len(actual_ids) < 1020
    assert "hashpartitioning" not in get_physical_plan(filtered_df)


def test_saturated_filter_keeps_its_size_and_does_not_duplicate_rows(spark):
    bitmap_filter = Sieve.of(spark.range(10_000), "id", n_words=2)
    assert bitmap_filter.words.count() == 2
    assert bitmap_filter.sift(spark.range(20_000)).count() == 20_000


def test_filter_handles_nulls_duplicates_and_empty_key_set(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("a", 1), (None, 2), ("b", 3)])
    keys_df = make_df(spark, "key string", ["a", "a", None])
    assert rows(Sieve.of(keys_df, "key").sift(df).select("n")) == [(1,), (1,), (2,)]
    assert Sieve.of(keys_df.limit(0), "key").sift(df).isEmpty()
    with pytest.raises(ValueError):
        Sieve.of(keys_df, "key", MAX_WORDS + 1)
