"""Scalar expressions for null handling, flags and keys."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnan,
    lit,
    log1p,
    try_divide,
    when,
)


def collection_literal(values: list | dict, data_type: str) -> Column:
    """Build an array or map literal of `data_type`, avoiding the per-element JVM calls of `lit`."""
    return from_json(lit(json.dumps(values, default=str)), data_type)


def number(name: str) -> Column:
    """Cast the column to double and replace NaN with null, as Spark sorts NaN above all numbers."""
    return expr(f"nanvl(CAST(`{name}` AS DOUBLE), NULL)")


def is_positive(name: str) -> Column:
    """Return whether the value is greater than zero. Null and NaN do not count as positive."""
    return (col(name) > 0) & ~isnan(name)


def positive_flag(name: str) -> Column:
    """Return 1 for positive values and 0 otherwise, including for null and NaN."""
    return when(is_positive(name), 1).otherwise(0).cast("bigint")


def null_safe_not_in(name: str, values: Iterable) -> Column:
    """Return whether the value is not in `values`. Unlike SQL's NOT IN, this is true for null."""
    return col(name).isNull() | ~col(name).isin(list(values))


def composite_key(key_cols: Iterable[str], separator: str) -> Column:
    """Concatenate the columns as strings with `separator`. Return null if any column is null."""
    parts = [
        part for name in key_cols for part in (lit(separator), col(name).cast("string"))
    ]
    return concat(*parts[1:])


def log1p_or_zero(name: str) -> Column:
    """Return ln(1 + x), or 0 where it is undefined, e.g. for a reversed payment."""
    return when(col(name) <= -1, 0.0).otherwise(log1p(name))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
