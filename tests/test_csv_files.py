"""Tests for CSV reading and writing. All file contents, including malformed ones, are synthetic."""

import gzip

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter

from offercast import schemas as s
from offercast.errors import DataError, EncodingError, InputError
from offercast.functions.csv_text import NULL_MARKERS
from offercast.sources import csv_files
from offercast.sources.book import Book
from offercast.sources.csv_files import read_csv, write_csv
from offercast.sources.files import TemporaryFolder
from tests.support import make_df, get_physical_plan, rows, settings

SCHEMA = {"id": "bigint", "code": "string"}

RECORDS = st.tuples(
    st.none() | st.text() | st.text(' ,"\r\n\t\\#\0\ufeffa'),
    st.none() | st.floats(allow_nan=False, allow_infinity=False),
    st.none() | st.integers(-(2**63), 2**63 - 1),
)


@given(st.lists(RECORDS, min_size=30, max_size=60))
@example(
    [
        (text, 0.1 + 0.2, 2**63 - 1)
        for text in [*NULL_MARKERS, "03", " NA", '"', "\r", "\\"]
    ]
)
@example([])
def test_round_trip_preserves_values_except_null_markers(
    spark, tmp_path_factory, records
):
    schema = "first string, n bigint, x double, id bigint, last string"
    df = make_df(
        spark, schema, [(text, n, x, i, text) for n, (text, x, i) in enumerate(records)]
    )
    path = str(tmp_path_factory.mktemp("trip") / "files")
    write_csv(df, path)
    actual = sorted(
        read_csv(spark, path, dict(df.dtypes)).collect(), key=lambda row: row.n
    )
    assert actual == df.replace(NULL_MARKERS, None).collect()


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'\xef\xbb\xbfid,code\r\n1,03\r\n\r\n2,"a ""b"""')
    (tmp_path / "b [1].csv").write_bytes(b'code,extra,id,id\nNA,x,3,9\n"N/A",x,nan,9\n')
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"code,id\nD,4\n"))
    assert rows(read_csv(spark, str(tmp_path), SCHEMA)) == [
        (None, None),
        (1, "03"),
        (2, 'a "b"'),
        (3, None),
        (4, "D"),
    ]


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text("whole,gap,code,none\n1,1,3,\n2,NA,D,\n")
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path / "a.csv")).dtypes]
    assert dtypes == ["bigint", "double", "string", "double"]


@pytest.mark.parametrize("ansi", [True, False])
def test_number_parse_error_reports_column_and_value(spark, tmp_path, ansi):
    (tmp_path / "a.csv").write_text("amount\n1\nsin dato\n")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        Exception
    ) as exc_info:
        read_csv(spark, str(tmp_path), {"amount": "double"}).collect()
    assert "amount" in str(exc_info.value) and "sin dato" in str(exc_info.value)


@pytest.mark.parametrize("code", ['a ""b""\r', "a\nb", '\r\n\n"",\n'])
def test_large_file_with_multiline_fields_is_split_into_partitions(
    spark, tmp_path, code
):
    (tmp_path / "a.csv").write_text(
        "id,code\n" + "".join(f'{n},"{code}"\n' for n in range(900))
    )
    (tmp_path / "b.csv").write_text("id,code\n900,plain\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        df = read_csv(spark, str(tmp_path), SCHEMA)
        assert (
            csv_files._read_lines(spark, str(tmp_path))
            .select("block")
            .distinct()
            .count()
            > 4
        )
    assert rows(df) == [
        *[(n, code.replace('""', '"')) for n in range(900)],
        (900, "plain"),
    ]


@pytest.mark.parametrize(
    "record, reason",
    [
        ("1,1,234.50,x", "bad_shape"),
        ("1,2", "bad_shape"),
        ("   ", "bad_shape"),
        ('1,2,"never closed', "bad_shape"),
        ('1,2,"a"b', "bad_shape"),
        ('1,2,stray"\n1,2,again"', "bad_shape"),
        ("1,Infinity,x", "bad_number"),
        ("1,1e999,x", "bad_number"),
        ("1,12d,x", "bad_number"),
    ],
)
def test_malformed_record_error_reports_file_regardless_of_size(
    spark, tmp_path, record, reason
):
    base_schema = {"id": "bigint", "amount": "double"}
    for name, n_valid, schema in [
        ("small", 1, base_schema | {"note": "string"}),
        ("large", 900, base_schema),
    ]:
        valid_lines = "1,2.5,x\n" * n_valid
        (tmp_path / f"{name} +.csv").write_text(
            f"id,amount,note\n{valid_lines}{record}\n{valid_lines}"
        )
        with (
            settings(spark, {"spark.sql.files.maxPartitionBytes": 6000}),
            pytest.raises(
                DataError, match=rf"{name} \+.csv has a record with {reason}"
            ),
        ):
            read_csv(spark, f"{tmp_path}/{name} +.csv", schema)


def test_reads_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'id,"un\nused",code\n1,,D\r\n2,,NA\r\n\r\n3,,"x\r\ny"\n4,,z'
    )
    df = read_csv(spark, str(tmp_path), {s.LINE_NO: "bigint", **SCHEMA})
    assert rows(df) == [(1, 1, "D"), (2, 2, None), (3, 3, "x\r\ny"), (4, 4, "z")]


def test_reads_thousands_of_files(spark, tmp_path):
    for n in range(2000):
        (tmp_path / f"{n:04}.csv").write_text(
            f"id,x{n}\n{n},\n" if n % 2 else f"x,id\n,{n}"
        )
    df = read_csv(spark, str(tmp_path), {s.LINE_NO: "bigint", "id": "bigint"})
    assert rows(df) == [(n + 1, n) for n in range(2000)]


def test_records_are_numbered_in_file_order(spark, tmp_path):
    for name, ids in {"a.csv": range(100), "b.csv": range(100, 3000)}.items():
        (tmp_path / name).write_text("id\n" + "".join(f"{n}\n" for n in ids))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        df = read_csv(spark, str(tmp_path), {s.LINE_NO: "bigint", "id": "bigint"})
    assert rows(df) == [(n + 1, n) for n in range(3000)]


def test_book_reports_missing_inputs_and_type_mismatches(spark, tmp_path):
    (tmp_path / f"{s.PAYMENTS}.csv").write_text(",".join([*s.PAIR_COLUMNS, s.CUT_OFF]))
    make_df(spark, f"{s.CUSTOMER} string", ["1"]).write.parquet(
        f"{tmp_path}/{s.DENYLIST}.parquet"
    )
    book = Book(
        spark, str(tmp_path), locations={s.TARGETS: f"{tmp_path}/{s.DENYLIST}.parquet"}
    )
    for name, message in {
        s.PAYMENTS: "lacks .* pago_total",
        s.TARGETS: "lacks .* fecha_var_rpta_alt",
        s.DENYLIST: "nit_enmascarado is string, not bigint",
        s.SCORES: "score_history.csv",
    }.items():
        with pytest.raises(InputError, match=message):
            book.open(name)


def test_well_formed_files_are_staged_once(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("id,code\n" + '1,"x"\n\n' * 3000)
    paths = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: paths.append(path) or original_write(writer, path),
    )
    monkeypatch.setattr(TemporaryFolder, "remove", lambda folder: None)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1500}):
        df = read_csv(spark, str(tmp_path), {s.LINE_NO: "bigint", **SCHEMA})
    row_counts = sorted(spark.read.parquet(path).count() for path in paths)
    assert row_counts[-1] == 3000 and row_counts[-2] < 20
    assert rows(df) == [
        (n + 1, 1, "x") for n in range(3000)
    ] and "Join" not in get_physical_plan(df)


def test_line_numbers_are_stable_when_partitioning_changes_between_scans(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "a.csv").write_text("id\n" + "".join(f"{n}\n" for n in range(2000)))
    (tmp_path / "b.csv").write_text("id\n2000\n")
    original_summary = csv_files._summary
    partition_bytes_key = "spark.sql.files.maxPartitionBytes"

    def resize_and_summarize(*args):
        spark.conf.set(partition_bytes_key, 1100)
        return original_summary(*args)

    monkeypatch.setattr(csv_files, "_summary", resize_and_summarize)
    with settings(spark, {partition_bytes_key: 3000}):
        df = read_csv(spark, str(tmp_path), {s.LINE_NO: "bigint", "id": "bigint"})
    assert rows(df) == [(n + 1, n) for n in range(2001)]


@pytest.mark.parametrize(
    "charset, text",
    [
        ("UTF8", "DIRECCIÓN 😀\ufffd"),
        ("ISO-8859-1", "DIRECCIÓN\x85ÿ"),
        ("windows-1252", "€ “Ó”\nÑ"),
    ],
)
def test_decodes_declared_charset(spark, tmp_path, charset, text):
    (tmp_path / "a.csv").write_bytes(f'año,code\r\n1,"{text}"\r\n'.encode(charset))
    df = read_csv(spark, str(tmp_path), {"año": "bigint", "code": "string"}, charset)
    assert rows(df) == [(1, text)]


@pytest.mark.parametrize(
    "charset, content",
    [
        ("utf-8", b"id,code,unused\n1,a,DIRECCI\xd3N\n"),
        ("utf-8", b"id,code,a\xf1o\n"),
        ("utf-8", b"id,code\n1,\xed\xa0\x80\n"),
        ("utf-8", b'id,code\n1,"cut\n\xc3'),
        ("cp1252", b"id,code\n1,\x81\n"),
        ("ascii", b"id,code\n1,\xc3\xb1\n"),
    ],
)
def test_encoding_error_reports_file(spark, tmp_path, charset, content):
    (tmp_path / "a.csv").write_bytes(b"id,code\n1,a\n")
    (tmp_path / "b.csv").write_bytes(content)
    with pytest.raises(EncodingError, match=f"b.csv is not valid {charset}"):
        read_csv(spark, str(tmp_path), SCHEMA, charset)


@pytest.mark.parametrize(
    "charset", ["utf-16", "shift_jis", "cp500", "base64", "no such"]
)
def test_rejects_charsets_incompatible_with_line_splitting(spark, tmp_path, charset):
    with pytest.raises(InputError, match=charset):
        read_csv(spark, str(tmp_path), SCHEMA, charset)


def test_parsed_data_is_staged_as_zstd_parquet(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("id,code\n1,a\n")
    [staged_file] = read_csv(spark, f"{tmp_path}/codes.csv", SCHEMA).inputFiles()
    assert staged_file.endswith(".zstd.parquet")
