import pytest
from pyspark.sql.functions import col, size

from offercast.config import Calendar
from offercast.functions import csv_text, dates, scalars
from tests.support import NAN, column, make_df


def evaluate(spark, schema, values, expression):
    return column(
        make_df(spark, schema, values).select(expression.alias("result")), "result"
    )


def test_positive_flag_is_set_only_above_zero(spark):
    flags = evaluate(
        spark, "x double", [2.0, 0.0, -1.0, None, NAN], scalars.positive_flag("x")
    )
    assert flags == [1, 0, 0, 0, 0]


def test_null_safe_not_in_keeps_nulls(spark):
    filtered_df = make_df(spark, "x string", ["a", "b", None]).filter(
        scalars.null_safe_not_in("x", ["b"])
    )
    assert column(filtered_df, "x") == ["a", None]


def test_composite_key_is_null_if_any_part_is_null(spark):
    key = scalars.composite_key(["a", "b"], "#")
    assert evaluate(spark, "a bigint, b bigint", [(2**40, -7), (1, None)], key) == [
        "1099511627776#-7",
        None,
    ]


def test_log1p_defaults_to_zero_when_undefined(spark):
    logs = evaluate(
        spark, "x double", [-5.0, -1.0, -0.5, 0.0], scalars.log1p_or_zero("x")
    )
    assert logs == pytest.approx([0, 0, -0.693147, 0])


def test_date_keys_are_zero_padded_without_truncation(spark):
    date_parts = [(2023, 5, 7), (23, 123, 1), (2023, None, 1)]
    key = dates.make_date_key(*map(col, "ymd"))
    assert evaluate(spark, "y bigint, m bigint, d bigint", date_parts, key) == [
        "20230507",
        "002312301",
        None,
    ]


@pytest.mark.parametrize(
    "count, expected",
    [(1, [202312, 202402]), (3, [202310, 202312]), (14, [202211, 202301])],
)
def test_subtract_months_crosses_year_boundaries(spark, count, expected):
    months = [202401, 202403, 202313, 202300, None]
    actual = evaluate(spark, "m bigint", months, dates.subtract_months(col("m"), count))
    assert actual == [*expected, None, None, None]


def test_is_valid_day_accepts_only_calendar_dates(spark):
    date_keys = [
        20240229,
        20000229,
        19000229,
        20230931,
        202308,
        99991231,
        0,
        -20230101,
        2**62,
        None,
    ]
    is_valid = evaluate(spark, "d bigint", date_keys, dates.is_valid_day(col("d")))
    assert is_valid == [True, True] + [False] * 8


def test_calendar_shifts_across_year_boundary():
    shifted_calendar = Calendar().moved_to(202401)
    assert shifted_calendar.months == [*range(202306, 202313), 202401]
    assert shifted_calendar.scoring_window == 5


@pytest.mark.parametrize(
    "arguments", [(202305, 202313), (202305, 202306), (202305, 202312, 0)]
)
def test_calendar_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        Calendar(*arguments)


def test_fields_are_split_strictly(spark):
    # The malformed lines are synthetic.
    expected_by_line = {
        "a, b,": ["a", " b", ""],
        '"a,""b""",,""': ['a,"b"', "", ""],
        'a"b,c': None,
        '"a"b,c': None,
        '"a,b': None,
        ' "a",b': None,
    }
    fields = evaluate(
        spark, "line string", expected_by_line, csv_text.split_fields(col("line"))
    )
    assert fields == list(expected_by_line.values())


def test_long_lines_do_not_cause_regex_stack_overflow(spark):
    line = '"' + 'x,""' * 100_000 + '"' + ",y" * 100_000
    field_counts = evaluate(
        spark, "line string", [line], size(csv_text.split_fields(col("line")))
    )
    assert field_counts == [100_001]


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "bigint",
            {"+007": 7, str(-(2**63)): -(2**63)},
            [str(2**63), "1.0", " 1", "1\n", "٣"],
        ),
        (
            "double",
            {".5": 0.5, "5.": 5, "-2.5E-1": -0.25},
            ["1e999", "inf", "1d", "0x1p3", "."],
        ),
    ],
)
def test_numbers_are_parsed_strictly(spark, kind, readable, unreadable):
    values = evaluate(
        spark, "x string", [*readable, *unreadable], csv_text.parse(col("x"), kind)
    )
    assert values == [*readable.values()] + [None] * len(unreadable)
