"""Strict parsing of CSV text stored in a column.

Spark's `from_csv` requires one schema for all rows and tolerates malformed quoting. Each delivered
file has its own header and malformed lines must be detected, so these expressions split the text
instead. The regexes use possessive quantifiers to keep matching linear on long fields.
"""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from offercast.functions.scalars import collection_literal

# Strings that represent null in CSV files.
NULL_MARKERS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None"]

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DECIMAL_PATTERN = rf"\A{_NUMBER_PATTERN}\z"
_NUMERIC_RECORD_PATTERN = rf"\A,*+(?:{_NUMBER_PATTERN}(?:,++|\z))*+\z"


def split_lines(content: Column, limit: int = -1) -> Column:
    """Split text on LF or CRLF. Normalizing to a single-character delimiter avoids a regex."""
    return split(replace(content, lit("\r\n"), lit("\n")), "\n", limit)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(line.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote))


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def null_if_spelled(field: Column) -> Column:
    """Return the field, or null if it is one of `NULL_MARKERS`."""
    return when(
        ~array_contains(collection_literal(NULL_MARKERS, "array<string>"), field), field
    )


def has_only_numbers(line: Column) -> Column:
    """Return whether every field in the line is empty or an unquoted decimal number."""
    return line.rlike(_NUMERIC_RECORD_PATTERN)


def parse(text: Column, kind: str, among_numbers: Column | None = None) -> Column:
    """Parse `text` as the data type `kind`, returning null for invalid values.

    A bigint is an optionally signed integer that fits in 64 bits. A double is a finite decimal
    number with an optional exponent. Whitespace is not trimmed. `among_numbers` flags fields whose
    line passed `has_only_numbers`, so they can skip the per-field regex match.
    """

    def null_unless_matches(pattern: str) -> Column:
        matches = text.rlike(pattern)
        return when(matches if among_numbers is None else among_numbers | matches, text)

    if kind == "string":
        return text
    # A failed cast throws internally, which is expensive, so check the format before casting.
    if kind == "bigint":
        return null_unless_matches(_INTEGER_PATTERN).try_cast("bigint")
    if kind == "double":
        value = null_unless_matches(_DECIMAL_PATTERN).try_cast("double")
        return when(F.abs(value) <= sys.float_info.max, value)
    raise ValueError(f"CSV columns are string, bigint or double, not {kind}")


def inferred_type(text: Column) -> Column:
    """Return an aggregate expression that infers a column's data type from all its values.

    The result is 'string' if there are no rows or any value is non-numeric, 'bigint' if every
    value is an integer, and 'double' otherwise, including for integers mixed with nulls.
    """
    type_rank = (
        when(parse(text, "bigint").isNotNull(), 0)
        .when(text.isNull() | parse(text, "double").isNotNull(), 1)
        .otherwise(2)
    )
    max_rank = F.max(type_rank)
    return (
        when(max_rank == 0, "bigint").when(max_rank == 1, "double").otherwise("string")
    )
