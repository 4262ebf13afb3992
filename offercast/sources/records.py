"""CSV record parsing and validation, shared by file and delivery sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    get,
    inline,
    isnull,
    struct,
    transform,
    when,
)

from offercast.functions.csv_text import (
    has_only_numbers,
    null_if_spelled,
    parse,
    split_fields,
)
from offercast.schemas import Schema

# Schemas up to this width use one expression per column. For wider ones, an array loop is faster.
_FEW_COLUMNS = 10


def with_columns_evaluated_once(
    df: DataFrame, keep_columns: Sequence[str], **columns: Column
) -> DataFrame:
    """Add columns through a generator so their expressions are not inlined into later filters."""
    row = struct(*[value.alias(name) for name, value in columns.items()])
    return df.select(*keep_columns, inline(array(row)))


def parse_header(line: Column) -> Column:
    """Parse a header into column names. An empty or malformed header gives an empty array."""
    return coalesce(when(line != "", split_fields(line)), array())


def header_positions(names: Column) -> Column:
    """Return the first zero-based index of each name in the `header` column, or -1 if absent."""
    return transform(names, lambda name: array_position("header", name).cast("int") - 1)


def with_fields(df: DataFrame) -> DataFrame:
    """Split `raw_line` into `fields`, which is null unless there are `width` well-formed fields."""
    split_df = df.withColumn("fields", split_fields(col("raw_line")))
    return split_df.withColumn(
        "fields", F.expr("IF(array_size(fields) = width, fields, NULL)")
    )


def with_text_values(df: DataFrame) -> DataFrame:
    """Apply `with_fields` and add `texts`: the fields at `places`, with missing values as null."""
    text_values = transform(
        "places", lambda index: null_if_spelled(get("fields", index))
    )
    return with_fields(df).withColumn("texts", text_values)


def rejection_reason(has_bad_number: Column) -> Column:
    """Return the rejection reason for a record from `with_text_values`, or null if it is valid.

    In order of precedence, the reasons are 'missing_column' (the header lacks a required column),
    'bad_shape' (malformed quoting or the wrong number of fields) and 'bad_number'.
    """
    return (
        when(array_contains("places", -1), "missing_column")
        .when(isnull("fields"), "bad_shape")
        .when(has_bad_number, "bad_number")
    )


def parse_typed_records(
    df: DataFrame, schema: Schema, keep_columns: Sequence[str]
) -> DataFrame:
    """Return `keep_columns`, the fields at `places` parsed to `schema`, and any rejection `reason`."""
    if len(schema) <= _FEW_COLUMNS:
        text_exprs, is_numeric_line = [f"_text_{n}" for n in range(len(schema))], col(
            "_only_numbers"
        )
        fields = [F.expr(f"get(fields, places[{n}])") for n in range(len(schema))]
        split_df = with_fields(df).withColumns(
            dict(zip(text_exprs, map(null_if_spelled, fields)))
        )
        split_df = split_df.withColumn(
            "_only_numbers", has_only_numbers(col("raw_line"))
        )
    else:
        text_exprs, is_numeric_line = [f"texts[{n}]" for n in range(len(schema))], None
        split_df = with_text_values(df)
    typed_columns = {
        name: parse(F.expr(expr), schema[name], is_numeric_line)
        for name, expr in zip(schema, text_exprs)
    }
    parse_failures = [
        f"`{name}` IS NULL AND {expr} IS NOT NULL"
        for name, expr in zip(schema, text_exprs)
    ]
    reason = rejection_reason(F.expr(" OR ".join(parse_failures)))
    return with_columns_evaluated_once(
        split_df.withColumns(typed_columns), [*keep_columns, *schema], reason=reason
    )
