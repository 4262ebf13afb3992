import random
from collections import Counter

import numpy as np
import pytest

from offercast.operators import statistics
from tests.support import NAN, assert_same_rows, make_df, rows


def test_statistics_for_mixed_type_and_all_missing_columns(spark):
    # The fullwidth tilde sorts before the emoji by code point, but after it by UTF-16 code unit.
    values = [
        ("\U0001f600", 2.0, None),
        ("～", -0.0, NAN),
        (None, 0.0, None),
        (None, 2.0, NAN),
    ]
    df = make_df(spark, "a string, b double, c double", values)
    stats_df = statistics.compute_column_statistics(df, df.columns)
    stat_cols = [
        "n_filled",
        "n_null",
        "n_distinct",
        "mode_text",
        "mode_number",
        "mode_count",
    ]
    assert_same_rows(
        stats_df.select("column_name", *stat_cols, "mean_value"),
        [
            ("a", 2, 2, 2, "～", None, 1, None),
            ("b", 4, 0, 2, None, 0.0, 2, 1.0),
            ("c", 0, 4, 0, None, None, 0, None),
        ],
    )


def test_statistics_for_empty_table_have_one_row_per_column(spark):
    stats_df = statistics.compute_column_statistics(
        make_df(spark, "a string, b double", []), ["a", "b"]
    )
    assert rows(stats_df.select("column_name", "n_filled", "n_null")) == [
        ("a", 0, 0),
        ("b", 0, 0),
    ]


def test_moments_after_imputation_are_derived_from_counts(spark):
    values = [1e9 + 1, 1e9 + 1, 1e9 + 7, None, NAN]
    moments = statistics.compute_column_moments(
        make_df(spark, "x double", values), ["x"]
    )["x"]
    imputed = moments.filled_with(1e9 + 1)
    assert (imputed.mean - 1e9, imputed.variance) == pytest.approx(
        (2.2, np.var([1, 1, 1, 1, 7]))
    )


def test_histograms_match_numpy_including_values_on_bin_edges(spark):
    values_by_class = {
        0: [n / 10 for n in range(31)] * 2,
        1: [3.0, 3.0],
        2: [-1.0, 0.25, 8.0],
    }
    values = [
        (label, x) for label, xs in values_by_class.items() for x in [*xs, None, NAN]
    ] + [(3, None)]
    expected = []
    for label, xs in values_by_class.items():
        counts, edges = (array.tolist() for array in np.histogram(xs, 30))
        expected += [(label, i, edges[i], edges[i + 1], counts[i]) for i in range(30)]
    actual_df = statistics.class_histogram(
        make_df(spark, "label bigint, x double", values), "x", "label"
    )
    assert_same_rows(actual_df, expected)


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(2)
    values = [rng.random() for _ in range(60_000)] + [0.0, -0.0] * 19_000
    values += [7.0] * 1000 + [8.0] * 490 + [9.0] * 510
    rng.shuffle(values)
    df = make_df(spark, "x double", [*values, NAN, None])
    actual = rows(statistics.find_frequent_values(df, "x", [], 0.01))
    assert [(x, n) for x, n, _ in actual] == [(0, 100_000), (7, 100_000)]
    assert all(abs(estimate - Counter(values)[x]) <= 250 for x, _, estimate in actual)
