"""Tests for results merged across partitions: running sums, grouped splits and sketches."""

from collections import Counter

import pytest

from offercast import runtime
from offercast.operators.ordering import add_running_sums
from offercast.operators.quantiles import SKETCH_ACCURACY, quantiles
from offercast.operators.sampling import grouped_split
from offercast.operators.statistics import find_frequent_values
from tests.support import make_df, rows, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def test_running_sums_carry_across_range_partitions(spark):
    df = spark.range(60).selectExpr("id < 50 AS early", "id", "2 AS n")
    sums_df = add_running_sums(df, ["early"], ["id"], ["n"]).select(
        "id", "n_so_far", "n_total"
    )
    assert rows(sums_df) == [
        (n, 2 * (n % 50 + 1), 100 if n < 50 else 20) for n in range(60)
    ]


@pytest.mark.parametrize("n_large, aim", [(20, 20), (80, 10)])
def test_grouped_split_assigns_each_customer_to_one_split(spark, n_large, aim):
    customer_ids = [0] * n_large + [1] * 5 + list(range(2, 97 - n_large))
    customers_df = make_df(spark, "customer bigint", customer_ids)
    assignments = rows(grouped_split(customers_df, "customer"))
    assert len(assignments) == 100 and len(set(assignments)) == len(set(customer_ids))
    assert {row for row in assignments if row[1]} == {(0, True, "train")}
    split_sizes = Counter(name for *_, name in assignments)
    assert (
        abs(split_sizes["test"] - aim) <= 5
        and abs(split_sizes["validation"] - aim) <= 5
    )
    assert rows(grouped_split(customers_df.repartition(7), "customer")) == assignments


def test_sketches_merge_in_two_levels(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SKETCHES_PER_MERGE", 2)
    skewed_df = spark.range(0, 90_000, 1, 2).union(spark.range(90_000, 100_000, 1, 5))
    actual = [
        quantile.value
        for quantile in quantiles(skewed_df, "id", [0.5, 0.95], exact=False)
    ]
    assert actual == pytest.approx([50_000, 95_000], abs=100_000 / SKETCH_ACCURACY + 1)
    heavy_hitter_df = skewed_df.selectExpr("IF(id % 10 = 0, 0, id) AS x")
    frequent_df = find_frequent_values(heavy_hitter_df, "x", [], 0.05)
    assert rows(frequent_df) == [(0, 100_000, pytest.approx(10_000, 0.1))]
    assert (
        rows(find_frequent_values(heavy_hitter_df.filter("x < 0"), "x", [], 0.05)) == []
    )
