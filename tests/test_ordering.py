import random

import pytest
from pyspark.sql.functions import col

from offercast.operators import ordering
from offercast.operators.as_of import join_as_of
from tests.support import column, make_df, get_physical_plan, rows, settings


def test_latest_per_key_keeps_entire_row_and_breaks_ties_by_first_line(spark):
    records = [(1, 2023, 9, 1, "old"), (1, 2023, 10, 3, "tie"), (1, 2023, 10, 2, None)]
    records += [(2, -(2**63), 1, 4, "oldest"), (2, 0, 1, 5, "newer")]
    df = make_df(
        spark, "key int, year bigint, month bigint, line int, x string", records
    )
    latest_df = ordering.latest_per_key(df, ["key"], ["year", "month"], ["line"])
    assert rows(latest_df) == [records[2], records[4]]


@pytest.mark.parametrize("n", [1, ordering.MAX_PARTIAL_RANK])
def test_first_per_key_applies_partial_limit_before_shuffle(spark, n):
    df = spark.range(10**6).selectExpr("id", "id % 3 AS key")
    top_n_df = ordering.first_per_key(df, ["key"], ["id"], n)
    before_shuffle = get_physical_plan(top_n_df).split("Exchange")[1]
    assert "WindowGroupLimit" in before_shuffle and "Partial" in before_shuffle


def test_rows_are_numbered_across_range_partitions_with_nulls_last(spark):
    values = [*range(500), None]
    unsorted_df = make_df(spark, "x int", random.Random(3).sample(values, len(values)))
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 7}
    ):
        numbered_df = ordering.number_rows(unsorted_df, ["x"], "n", start=1)
        assert numbered_df.rdd.getNumPartitions() == 7
        assert numbered_df.collect() == [(x, n) for n, x in enumerate(values, start=1)]
    assert ordering.number_rows(unsorted_df.limit(0), ["x"], "n").isEmpty()


@pytest.mark.parametrize("extra", [0, ordering.MAX_LISTED_PERIODS])
def test_period_index_is_contiguous(spark, extra):
    df = make_df(
        spark, "month bigint", [202310, 202308, 202310, *range(300000, 300000 + extra)]
    )
    indexed_df, n_periods = ordering.add_period_index(df, "month", "n")
    assert n_periods == extra + 2
    assert [n for _, n in rows(indexed_df)] == [0, 1, 1, *range(2, n_periods)]


def test_explicit_periods_keep_their_index_when_one_is_missing(spark):
    df = make_df(spark, "month bigint", [202308, 202310, 202401])
    indexed_df, _ = ordering.add_period_index(
        df, "month", "n", [202308, 202309, 202310]
    )
    assert column(indexed_df, "n") == [0, 2]


def test_as_of_join_matches_reference_implementation(spark, either_path):
    rng = random.Random(4)
    records = [(rng.choice([1, 1, 2, None]), rng.randrange(3, 9), n) for n in range(60)]
    facts = [(rng.choice([1, 1, 2, 3, None]), rng.randrange(1, 11)) for _ in range(120)]
    joined_df = join_as_of(
        make_df(spark, "key int, month int", facts),
        make_df(spark, "key int, dated int, line int", records),
        "key",
        "month",
        record_period=col("dated"),
        preference=ordering.newest_first(["dated"], ["line"]),
        columns=["line"],
    )
    assert len(rows(joined_df)) == len(facts)
    for key, month, line in rows(joined_df):
        candidates = [
            (-period, n)
            for k, period, n in records
            if key and k == key and period < month
        ]
        assert line == min(candidates, default=(0, None))[1]
