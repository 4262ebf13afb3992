import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from offercast.errors import DataError
from offercast.operators import panel
from offercast.operators.skew import HOT_KEY_ROWS_CONF
from tests.support import assert_same_rows, make_df, max_partition_rows, rows, settings

SCHEMA = "line bigint, key bigint, month bigint, x double"
MONTHS = [1, 2, 3, 5, 8]

LINES = st.lists(
    st.tuples(
        st.sampled_from([1, 1, 1, 2, 3, None]),
        st.sampled_from([*MONTHS, 4, None]),
        st.none() | st.integers(0, 99).map(float),
    ),
    min_size=8,
    max_size=40,
)


def reference_windows(records, size):
    for key in {
        key for _, key, month, _ in records if key is not None and month in MONTHS
    }:
        series = []
        for month in MONTHS:
            series += [
                x for _, k, m, x in sorted(records) if (k, m) == (key, month)
            ] or [None]
        for start in range(len(series) - size + 1):
            yield (key, start, *series[start : start + size])


def build_windows(df, **options):
    return panel.build_calendar_windows(
        df, ["key"], "month", MONTHS, tiebreak="line", measures=["x"], **options
    )


@given(LINES, st.integers(1, 6), st.none() | st.integers(0, 4))
@example([(1, 8, 1.0), (2, 1, 2.0), (3, 4, 3.0)], 3, None)
@example([(1, 3, float(n)) for n in range(9)], 3, 2)
@example([], 3, None)
def test_windows_match_reference_implementation(
    spark, either_path, values, size, last_window
):
    records = [(-n, *record) for n, record in enumerate(values)]
    expected = [
        row
        for row in reference_windows(records, size)
        if last_window is None or row[1] <= last_window
    ]
    assert_same_rows(
        build_windows(
            make_df(spark, SCHEMA, records), size=size, last_window=last_window
        ),
        expected,
    )


def test_densify_then_lag_matches_reference_implementation(spark, either_path):
    records = [(n, n % 7 // 5, MONTHS[n * n % 5], float(n)) for n in range(20)] + [
        (20, 9, 3, 1.0)
    ]
    dense_df = panel.densify_periods(
        make_df(spark, SCHEMA, records), ["key"], "month", MONTHS
    )
    windows_df = panel.build_lag_windows(dense_df, ["key"], ["month", "line"], ["x"])
    assert_same_rows(windows_df, reference_windows(records, 3))


def test_entity_with_too_few_rows_has_no_window(spark):
    df = make_df(
        spark, SCHEMA, [(1, 1, 1, 1.0), (2, 1, 2, 2.0), *[(3, None, 1, 1.0)] * 3]
    )
    assert panel.build_lag_windows(df, ["key"], ["line"], ["x"]).isEmpty()


def test_duplicate_entities_do_not_duplicate_windows(spark, either_path):
    records = [(n, n % 2, 3, float(n)) for n in range(20)]
    windows_df = build_windows(
        make_df(spark, SCHEMA, records),
        entities=make_df(spark, "key bigint", [1, 1, None]),
    )
    assert_same_rows(
        windows_df, [row for row in reference_windows(records, 3) if row[0] == 1]
    )


def test_densify_fills_gaps_with_nulls_and_drops_unlisted_periods(spark):
    records = [(1, 7, 1, 10.0), (2, 7, 1, 10.0), (3, 7, 9, 1.0), (4, 8, 9, 1.0)]
    df = make_df(spark, SCHEMA, records)
    dense_df = panel.densify_periods(df, ["key"], "month", [1, 2])
    assert rows(dense_df) == [(None, 7, 2, None), (1, 7, 1, 10), (2, 7, 1, 10)]
    with pytest.raises(DataError, match="more than once"):
        panel.require_one_row_per_period(df, ["key"], "month")


def test_densify_supports_many_periods(spark):
    df = make_df(spark, "key int, day int", [(1, day) for day in (0, 63, 64, 129)])
    assert rows(panel.densify_periods(df, ["key"], "day", range(130))) == [
        (1, day) for day in range(130)
    ]


def test_hot_key_is_spread_across_partitions(spark):
    columns = ["id AS line", "id * 0 AS key", "3L AS month", "double(id) AS x"]
    skewed_df = spark.range(20_000).selectExpr(*columns)
    with settings(
        spark, {HOT_KEY_ROWS_CONF: 1000, "spark.sql.adaptive.enabled": False}
    ):
        windows_df = build_windows(skewed_df)
        assert max_partition_rows(windows_df) < 6000
        assert (
            windows_df.filter(
                "x_0 = window_idx AND x_1 = x_0 - 1 AND x_2 = x_0 - 2"
            ).count()
            == 19_998
        )
