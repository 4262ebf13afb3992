"""Expressions for integer-encoded dates: yyyyMM for months and yyyyMMdd for days."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    dayofmonth,
    format_string,
    last_day,
    lit,
    make_date,
    signum,
    try_add,
    try_multiply,
    when,
)

FIRST_YEAR, LAST_YEAR = 1900, 2099
_MAX_BIGINT = 2**63 - 1


def _div_100(value: Column) -> Column:
    return call_function("div", value, lit(100))


def year_month(date_col: Column, is_date: bool = False) -> Column:
    """Extract yyyyMM from an unvalidated yyyyMMdd integer, or from a DATE if `is_date` is set."""
    return (
        make_year_month(F.year(date_col), F.month(date_col))
        if is_date
        else _div_100(date_col)
    )


def make_year_month(year: Column, month: Column) -> Column:
    """Build yyyyMM from a year and month. Extreme years saturate instead of overflowing."""
    month_key = try_add(try_multiply(year, lit(100)), month)
    return coalesce(month_key, signum(year).cast("bigint") * _MAX_BIGINT)


def make_date_key(year: Column, month: Column, day: Column) -> Column:
    """Format a date key, zero-padded to at least 4, 2 and 2 digits; null if any part is null."""
    is_complete = year.isNotNull() & month.isNotNull() & day.isNotNull()
    return when(is_complete, format_string("%04d%02d%02d", year, month, day))


def subtract_months(month: Column, n_months: int) -> Column:
    """Subtract `n_months` from a yyyyMM value. Return null unless its month part is 01 to 12."""
    years, months = divmod(n_months, 12)
    month_of_year = month % 100
    offset = when(month_of_year > months, months).otherwise(100 - 12 + months)
    return when(month_of_year.between(1, 12), month - 100 * years - offset)


def is_valid_date(year: Column, month: Column, day: Column) -> Column:
    """Return whether the parts form a valid date from `FIRST_YEAR` to `LAST_YEAR`. Never null."""
    month_in_range = year.between(FIRST_YEAR, LAST_YEAR) & month.between(1, 12)
    days_in_month = dayofmonth(last_day(make_date(year, month, lit(1))))
    return coalesce(when(month_in_range, day.between(1, days_in_month)), lit(False))


def is_valid_month(month: Column) -> Column:
    return is_valid_date(_div_100(month), month % 100, lit(1))


def is_valid_day(date_col: Column) -> Column:
    month = year_month(date_col)
    return is_valid_date(_div_100(month), month % 100, date_col % 100)
