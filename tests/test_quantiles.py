import math
import random
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from offercast.operators.quantiles import (
    OrderStatistics,
    exact_quantiles_by,
    integer_grid,
    quantiles,
)
from tests.support import NAN, make_df


def test_quantile_interpolates_and_ignores_missing_values(spark):
    [p20] = quantiles(
        make_df(spark, "x double", [1.0, 2.0, 4.0, 8.0, None, NAN]), "x", [0.2]
    )
    assert (p20.below, p20.above, p20.value) == (1, 2, pytest.approx(1.6))


def test_integer_rank_returns_exact_value(spark):
    # In double precision, 100 * 0.07 is slightly greater than 7.
    [quantile] = quantiles(spark.range(101), "id", [0.07])
    assert quantile.below == quantile.above == quantile.value == 7


@pytest.mark.parametrize("exact", [True, False])
def test_all_missing_column_has_no_quantiles(spark, exact):
    assert quantiles(make_df(spark, "x double", [None, NAN]), "x", [0.5], exact) == []


@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=80)
)
@example([1 + n * 2**-52 for n in range(40)])
@example([sign * n * 5e-324 for n in range(9) for sign in (1, -1)])
@example(
    [math.nextafter(2.0**1023, 0, steps=n) for n in range(9)] + [1.7e308, -1.7e308]
)
@example(
    [
        math.nextafter(-1024.0, toward, steps=n)
        for n in range(9)
        for toward in (0, -2000)
    ]
)
def test_order_statistics_match_sorted_values(spark, values):
    order_stats = OrderStatistics(make_df(spark, "x double", values), col("x"))
    actual = order_stats.at({(): range(len(values))})
    assert [actual[(), rank] for rank in range(len(values))] == sorted(values)


def test_order_statistics_distinguish_adjacent_bigints(spark):
    values = [base + n for base in (-(2**63), -3, 2**63 - 8) for n in range(8)]
    order_stats = OrderStatistics(
        make_df(spark, "x bigint", values), col("x"), grid=integer_grid
    )
    assert list(order_stats.at({(): range(24)}).values()) == values


def test_grouped_quantiles_handle_heavy_ties_and_null_keys(spark):
    rng = random.Random(1)
    groups = {
        group: [rng.choice([0.0, 100.0, rng.lognormvariate(5, 1)]) for _ in range(5001)]
        for group in [(None, 1), (1, None), (1, 1)]
    }
    rows = [(*group, value) for group, values in groups.items() for value in values]
    probs = [Fraction(n, 10) for n in range(11)]
    actual = exact_quantiles_by(
        make_df(spark, "a int, b int, x double", rows), "x", probs, "ab"
    )
    for group, values in groups.items():
        assert actual[group].n_values == 5001
        assert [quantile.value for quantile in actual[group].quantiles] == sorted(
            values
        )[::500]
