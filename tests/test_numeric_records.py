"""Tests for parsing all-numeric records. The malformed fields are synthetic."""

from itertools import product

from offercast.sources import records
from tests.support import make_df, get_physical_plan

FIELDS = [
    "",
    "7",
    "+7",
    "-0",
    "007",
    "7.",
    "7.0",
    ".5",
    "7e1",
    "1e999",
    "9" * 19,
    "-",
    ".",
    "e",
]
FIELDS += [
    " 7",
    "7 ",
    "7d",
    "0x7",
    "7-7",
    "1.2.3",
    "NaN",
    "Infinity",
    "NA",
    '"7"',
    '"7',
    "7,7",
]


def test_per_line_parsing_matches_per_field_parsing(spark, monkeypatch):
    raw_rows = [(f"{n},{x},{n}", 3, [1, 0, 2]) for n, x in product(FIELDS, repeat=2)]
    raw_df = make_df(
        spark, "raw_line string, width int, places array<int>", raw_rows
    ).repartition(2)
    schema = {"x": "double", "n": "bigint", "word": "string"}
    by_line = records.parse_typed_records(raw_df, schema, ["raw_line"])
    monkeypatch.setattr(records, "_FEW_COLUMNS", 0, raising=False)
    by_field = records.parse_typed_records(raw_df, schema, ["raw_line"])
    assert "transform(places" not in get_physical_plan(
        by_line
    ) and "transform(places" in get_physical_plan(by_field)
    actual, expected = (
        {row[0]: row[1:] for row in df.collect()} for df in (by_line, by_field)
    )
    assert actual == expected
    assert actual["007,7e1,007"] == (70.0, 7, "007", None)
    assert actual["7.0,,7.0"] == (None, None, "7.0", "bad_number")
