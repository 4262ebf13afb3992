"""CSV files with headers, with columns resolved by name and strict encoding and record validation.

Spark's CSV source tolerates malformed quoting and invalid bytes, and cannot split files that may
contain multiline records. Files are therefore read as text lines, which are always splittable.
The first pass writes only one metadata row per split: its header, record count, and encoding and
quote checks. The second pass parses and numbers the records within each split and writes them once.

Only files with line breaks inside quotes are staged first, to reassemble their records.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    bool_or,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    expr,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    url_decode,
    when,
)

from offercast.errors import DataError, EncodingError, InputError, require_columns
from offercast.functions.charsets import UTF_8, Charset
from offercast.functions.csv_text import inferred_type, parse
from offercast.functions.scalars import collection_literal
from offercast.operators.ordering import add_running_sums
from offercast.runtime import create_scratch_folder, scratch_scope, stage, written
from offercast.schemas import LINE_NO, Schema, uniform_schema
from offercast.sources import files
from offercast.sources.records import (
    parse_header,
    header_positions,
    parse_typed_records,
)

# Size limit for a multiline record. It must fit in one task, and a stray quote can span a file.
MAX_RECORD_BYTES = 2**28
# Split layouts are broadcast up to this size. Above it, the join shuffles the records.
MAX_BROADCAST_BYTES = 2**28

# A quote is escaped by doubling it, and no other character has a special meaning.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
# An input split is identified by its file and starting byte offset (`block`).
_SPLIT_KEY = ["file", "block"]
_BYTES_PER_LAYOUT = 128
_SPLITS_CHANGED = "moved"


class _SplitsChangedError(Exception):
    """Input splits changed between passes, which can happen when executors are added or removed."""


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV with headers to a new folder, preserving text and writing nulls as empty fields.

    `single_file` writes all rows from one task, so use it only for small results.
    """
    (df.repartition(1) if single_file else df).write.csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_CSV_OPTIONS,
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema | None = None, charset: str = UTF_8
) -> DataFrame:
    """Parse the columns of `schema` from a file or folder into a scratch table.

    Columns are resolved from each file's own header. LF and CRLF end a record, except inside
    quotes. Empty lines and a UTF-8 byte-order mark are skipped. Fails fast, naming the file, on
    bytes that are invalid in `charset`, a missing column, malformed quoting, a wrong field count
    or a numeric field that is not a finite decimal.

    If the schema has `line_no` and no file does, the records are numbered from 1 in file order.
    Without a schema, the first file's columns are read and their types are inferred.
    """
    if not files.exists(spark, path):
        raise InputError(f"there is no CSV file at {path}")
    lines = _read_lines(spark, path, charset)
    folder = create_scratch_folder(spark, "csv")
    with scratch_scope():
        records = _with_line_ids(lines.filter(_is_non_empty_line()))
        splits = _summarize_splits(records)
        summary = _summary(splits, schema)
        if summary.first is None:
            raise InputError(f"there is no CSV file at {path}")
        if summary.unreadable:
            raise EncodingError(summary.unreadable, charset)
        if summary.n_odd:
            multiline_files = splits.filter("n_odd > 0").select("file")
            staged_lines = stage(
                _with_line_ids(lines).join(multiline_files, "file", "left_semi"),
                "lines",
            )
            merged_records = stage(_merge_multiline_records(staged_lines), "records")
            records = records.join(multiline_files, "file", "left_anti").unionByName(
                merged_records
            )
            splits = _summarize_splits(records)
            summary = _summary(splits, schema)
        build_table = partial(_build_table, summary=summary, schema=schema)
        try:
            return build_table(records, splits, f"{folder}/rows")
        except _SplitsChangedError:
            records = stage(records, "records")
            return build_table(
                records, _summarize_splits(records), f"{folder}/rows-again"
            )


def _read_lines(spark: SparkSession, path: str, charset: str = UTF_8) -> DataFrame:
    """Read all lines, keeping any trailing CR, and flag the correctly encoded ones as `valid`."""
    encoding = Charset.named(charset)
    raw_line = col("value")
    lines = spark.read.text(
        files.literally(path), lineSep="\n", recursiveFileLookup=True
    )
    return lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        encoding.decoded(raw_line).alias("line"),
        encoding.is_valid(raw_line).alias("valid"),
    )


def _with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a line `id` that is consecutive within each split."""
    return lines.withColumn("id", monotonically_increasing_id())


def _is_non_empty_line() -> Column:
    return ~col("line").isin("", "\r")


def _quote_parity() -> Column:
    """Return 1 for a line with an odd quote count, which opens or closes a multiline record."""
    return (octet_length("line") - octet_length(replace("line", lit('"')))) % 2


def _strip_trailing_cr(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's ID range and odd-quote line counts, with its file `name` and `header`.

    `opens` is 1 for the first split of a file.
    """
    splits = lines.groupBy(_SPLIT_KEY).agg(
        F.min(struct("id", "line")).alias("head"),
        F.max("id").alias("last_id"),
        F.sum(_quote_parity()).alias("odd"),
        # Including a collection aggregate makes Spark use hash aggregation instead of sorting.
        array_min(collect_set("valid")).alias("valid"),
    )
    file_window = Window.partitionBy("file")
    split_stats = splits.select(
        *_SPLIT_KEY,
        "valid",
        "last_id",
        col("head.id").alias("first_id"),
        (col("block") == F.min("block").over(file_window)).cast("int").alias("opens"),
        min_by("head.line", "block").over(file_window).alias("header"),
        F.sum("odd").over(file_window).alias("n_odd"),
        (F.sum("odd").over(file_window.orderBy("block")) - col("odd")).alias(
            "odd_before"
        ),
    )
    decoded_columns = {
        "name": url_decode(replace("file", lit("+"), lit("%2B"))),
        "header": parse_header(_strip_trailing_cr(make_valid_utf8("header"))),
    }
    return stage(split_stats.withColumns(decoded_columns), "splits")


def _summary(splits: DataFrame, schema: Schema | None) -> Row:
    """Aggregate the split metadata into a single row.

    `first` is the first file by name, and `poorest` is the file with the fewest `schema` columns.
    """
    n_matching_columns = size(
        array_intersect(
            "header", collection_literal(list(schema or ()), "array<string>")
        )
    )
    return splits.agg(
        F.max("n_odd").alias("n_odd"),
        F.min(when(~col("valid"), col("name"))).alias("unreadable"),
        bool_or(array_contains("header", LINE_NO)).alias("any_line_no"),
        F.min(struct("name", "header")).alias("first"),
        F.min(struct(n_matching_columns, "name", "header")).alias("poorest"),
        F.sum(octet_length("file") + 4 * size("header") + _BYTES_PER_LAYOUT).alias(
            "n_bytes"
        ),
    ).first()


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records using quote parity, then renumber the records in each split."""
    splits = _summarize_splits(lines).select(*_SPLIT_KEY, "name", "odd_before")
    split_window = Window.partitionBy(_SPLIT_KEY).orderBy("id")
    n_odd_before = col("odd_before") + F.sum("odd").over(split_window) - col("odd")
    lines_with_parity = (
        lines.join(splits, _SPLIT_KEY)
        .withColumn("odd", _quote_parity())
        .withColumn("before", n_odd_before)
    )
    is_multiline = expr("odd = 1 OR before % 2 = 1")
    record_groups = lines_with_parity.filter(is_multiline).groupBy(
        "file", "name", expr("before div 2")
    )

    record_sizes = record_groups.agg(
        F.sum("odd").alias("ends"), F.sum(octet_length("line") + 1).alias("size")
    )
    if bad_record := record_sizes.filter(
        f"ends < 2 OR size > {MAX_RECORD_BYTES}"
    ).first():
        detail = (
            "is never closed"
            if bad_record.ends < 2
            else f"stays open for {bad_record.size:,} bytes"
        )
        raise DataError(
            f"{bad_record.name} has a record with bad_shape: a quote {detail}"
        )
    record_parts = record_groups.agg(
        sort_array(collect_list(struct("block", "id", "line"))).alias("parts")
    )
    first_part = col("parts")[0]
    merged_records = record_parts.select(
        "file", first_part["block"], first_part["id"], concat_ws("\n", "parts.line")
    )
    single_line_records = lines_with_parity.filter(
        ~is_multiline & _is_non_empty_line()
    ).select(*_SPLIT_KEY, "id", "line")
    updated_columns = {
        "id": row_number().over(split_window).cast("bigint"),
        "valid": lit(True),
    }
    return single_line_records.union(merged_records).withColumns(updated_columns)


def _build_table(
    records: DataFrame,
    splits: DataFrame,
    path: str,
    summary: Row,
    schema: Schema | None,
) -> DataFrame:
    parse_with_schema = partial(
        _parse_records, records, splits, path, summary.n_bytes <= MAX_BROADCAST_BYTES
    )
    if schema is None:
        raw_df = parse_with_schema(
            uniform_schema("string", summary.first.header or [""]), numbered=False
        )
        columns = [raw_df[index] for index in range(len(raw_df.columns))]
        dtypes = raw_df.agg(*map(inferred_type, columns)).first()
        return raw_df.select(*map(parse, columns, dtypes)).toDF(*raw_df.columns)
    numbered = LINE_NO in schema and not summary.any_line_no
    file_schema = {
        name: dtype
        for name, dtype in schema.items()
        if not (numbered and name == LINE_NO)
    }
    require_columns(summary.poorest.header, file_schema, summary.poorest.name)
    return parse_with_schema(file_schema, numbered).select(
        *[f"`{name}`" for name in schema]
    )


def _build_split_layouts(
    splits: DataFrame, schema: Schema, numbered: bool
) -> DataFrame:
    """Build the metadata needed to parse each split. A record's line number is `id + shift`."""
    offset_expr = "0"
    if numbered:
        splits_with_counts = splits.withColumn(
            "n", expr("last_id - first_id + 1 - opens")
        )
        splits = add_running_sums(splits_with_counts, [], ["name", "block"], ["n"])
        offset_expr = "n_so_far - last_id"
    return splits.select(
        *_SPLIT_KEY,
        "first_id",
        "last_id",
        "opens",
        header_positions(collection_literal(list(schema), "array<string>")).alias(
            "places"
        ),
        size("header").alias("width"),
        expr(offset_expr).alias("shift"),
    )


def _parse_records(
    records: DataFrame,
    splits: DataFrame,
    path: str,
    few: bool,
    schema: Schema,
    numbered: bool,
) -> DataFrame:
    layouts = _build_split_layouts(splits, schema, numbered)
    records_with_layout = records.join(
        broadcast(layouts) if few else layouts, _SPLIT_KEY, "left"
    ).withColumns(
        {
            "raw_line": _strip_trailing_cr(col("line")),
            "in_place": expr("nvl(id BETWEEN first_id AND last_id, false)"),
            LINE_NO: expr("id + shift"),
        }
    )
    data_records = records_with_layout.filter(
        "NOT (in_place AND opens = 1 AND id = first_id)"
    )
    # Use positional column names until the end, so that any source column name is supported.
    positional_schema = {
        f"_{index}": dtype for index, dtype in enumerate(schema.values())
    }
    parsed_df = parse_typed_records(
        data_records, positional_schema, [*_SPLIT_KEY, LINE_NO, "in_place", "raw_line"]
    )
    reason = (
        when(col("in_place"), col("reason")).otherwise(_SPLITS_CHANGED).alias("reason")
    )
    error_column = when(reason.isNotNull(), struct("file", reason, "raw_line")).alias(
        "fault"
    )
    line_no_columns = [LINE_NO] if numbered else []
    staged_df = written(
        parsed_df.select(*line_no_columns, *positional_schema, error_column),
        path,
        "zstd",
    )
    # Check for changed splits first, since they can cause a header to be parsed as a record.
    errors_df = staged_df.filter("fault.reason IS NOT NULL").select("fault.*")
    if error := errors_df.orderBy(col("reason") != _SPLITS_CHANGED).first():
        if error.reason == _SPLITS_CHANGED:
            raise _SplitsChangedError
        split = splits.filter(col("file") == error.file).first()
        excerpt = f"{error.raw_line[:200]!r} under {','.join(split.header)[:200]!r}"
        raise DataError(f"{split.name} has a record with {error.reason}: {excerpt}")
    return staged_df.drop("fault").toDF(*line_no_columns, *schema)
