"""Tests for loading extracts in different charsets. All file contents are synthetic."""

import pytest

from offercast import schemas as s
from offercast.errors import DataError
from offercast.jobs.extracts import Extract, get_extract_table, load_customer_extracts
from offercast.sources.book import Book
from tests.support import rows, table

REGION = "DIRECCIÓN GENERAL"


def write_extract(path, line_no, charset):
    values = {s.LINE_NO: str(line_no), "region_of": REGION}
    columns = sorted(s.TABLE_SCHEMAS[s.SNAPSHOTS])
    record = ",".join(values.get(name, "") for name in columns)
    path.write_bytes(f"{','.join(columns)}\n{record}\n".encode(charset))
    return Extract(path.stem, str(path))


def test_rejected_extract_loads_after_charset_is_declared(spark, tmp_path):
    rule = {
        "column_name": "region_of",
        "raw_value": REGION,
        "clean_value": "HEAD OFFICE",
    }
    rules_df = table(spark, s.RECODE_RULES, [rule])
    store_path = f"{tmp_path}/store"
    bom_extract = write_extract(tmp_path / "marked.csv", 1, "utf-8-sig")
    latin1_extract = write_extract(tmp_path / "latin.csv", 2, "latin-1")

    def read_stored_rows():
        snapshots_df = get_extract_table(spark, store_path, s.SNAPSHOTS).read()
        return rows(
            snapshots_df.select(
                s.LINE_NO, "extract", "reloaded", "region_of", "clean_region"
            )
        )

    [rejection] = load_customer_extracts(
        [bom_extract, latin1_extract], rules_df, store_path
    )
    assert rejection.extract == "latin" and rejection.file.endswith("/latin.csv")
    assert read_stored_rows() == [(1, "marked", False, REGION, "HEAD OFFICE")]

    valid_extracts = [bom_extract, latin1_extract._replace(charset="ISO-8859-1")]
    malformed_extract = write_extract(tmp_path / "broken.csv", "three", "utf-8")
    with pytest.raises(DataError, match="broken.csv"):
        load_customer_extracts(
            [*valid_extracts, malformed_extract], rules_df, store_path
        )
    assert len(read_stored_rows()) == 1
    for _ in range(2):
        assert load_customer_extracts(valid_extracts, rules_df, store_path) == []
        assert read_stored_rows()[1:] == [(2, "latin", True, REGION, "HEAD OFFICE")]


def test_book_reads_table_with_declared_charset(spark, tmp_path):
    write_extract(tmp_path / f"{s.SNAPSHOTS}.csv", 1, "cp850")
    book = Book(spark, str(tmp_path), charsets={s.SNAPSHOTS: "cp850"}).replacing({})
    assert book[s.SNAPSHOTS].first().region_of == REGION
