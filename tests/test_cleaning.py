import math

import pytest

from offercast.errors import DataError
from offercast.operators import cleaning
from offercast.operators.cleaning import LogTrim, QuantileBins
from tests.support import NAN, column, make_df, rows


def test_imputes_out_of_range_and_missing_values_with_overall_mean(spark):
    ages_df = make_df(spark, "age double", [10.0, 18.0, 90.0, 122.0, None, NAN])
    imputed_df = ages_df.select(
        cleaning.repaired_range(ages_df, "age", 18, 90).alias("age")
    )
    assert column(imputed_df, "age") == [60, 18, 90, 60, 60, 60]


@pytest.mark.parametrize(
    "values, mode", [(["b", "a", "b", "a", None, None, None], "a"), ([None], None)]
)
def test_imputes_nulls_with_smallest_mode(spark, values, mode):
    df = make_df(spark, "x string", values)
    assert (
        column(df.select(cleaning.filled_with_mode(df, "x").alias("x")), "x")[-1]
        == mode
    )


@pytest.mark.parametrize("unused_rules", [0, cleaning.MAX_LISTED_RULES])
def test_recode_rules_apply_once_to_exact_matches_in_target_column(
    spark, either_path, unused_rules
):
    rules = [("x", "a", "b"), ("x", "b", "c"), ("x", "é'\\", ""), ("y", "z", "other")]
    rules += [("x", f"unused {n}", "?") for n in range(unused_rules)]
    rules_df = make_df(
        spark, "column_name string, raw_value string, clean_value string", rules
    )
    raw = ["b", "z", None, "A", "a ", "é'\\", "é'\\", *["a"] * 9]
    recoded_df = cleaning.recode_values(
        make_df(spark, "n int, x string", enumerate(raw)), rules_df, ["x"]
    )
    assert [x for _, x in rows(recoded_df)] == [
        "c",
        "z",
        None,
        "A",
        "a ",
        "",
        raw[6],
        *["b"] * 9,
    ]


@pytest.mark.parametrize(
    "alpha, first, last", [(0.01, 2, 99), (0.02, 3, 98), (0, 1, 100)]
)
def test_trimming_removes_both_tails(spark, alpha, first, last):
    amounts_df = make_df(spark, "x double", [*map(float, range(1, 101)), None, NAN])
    assert column(cleaning.trim_log_outliers(amounts_df, "x", alpha), "x") == [
        *range(first, last + 1)
    ]


def test_trimming_keeps_ties_at_boundary(spark):
    amounts_df = make_df(spark, "x double", [5.0] * 50 + [*map(float, range(6, 56))])
    assert column(cleaning.trim_log_outliers(amounts_df, "x"), "x").count(5) == 50


def test_bounds_are_interpolated_on_log_scale(spark):
    amounts_df = make_df(spark, "x double", [9.0, 999.0])
    trim = LogTrim.fit(amounts_df, "x", 0.25)
    assert (trim.log_low, trim.log_high) == pytest.approx(
        (1.5 * math.log(10), 2.5 * math.log(10))
    )
    assert amounts_df.filter(trim.keeps()).isEmpty()


def test_bins_are_closed_on_the_right(spark):
    df = make_df(spark, "x double", [*map(float, range(1, 12)), None, NAN])
    bins = QuantileBins.fit(df, "x").require_distinct_edges()
    binned = df.select(bins.label(), bins.low_edge(), bins.high_edge()).collect()
    assert bins.edges == [1, 3, 5, 7, 9, 11]
    assert [row[0] for row in binned[:11]] == [f"Q{n}" for n in "11122334455"]
    assert [binned[2], *binned[11:]] == [("Q1", 1, 3), *[(None, None, None)] * 2]


def test_rejects_duplicate_bin_edges(spark):
    with pytest.raises(DataError, match="edges"):
        QuantileBins.fit(
            make_df(spark, "x int", [0, 0, 0, 0, 1]), "x"
        ).require_distinct_edges()
