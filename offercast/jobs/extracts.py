"""Ingest extracts from multiple sources, each with its own character encoding.

Loads are atomic and idempotent, keyed by extract name. An extract containing bytes that are invalid
in its charset is rejected, since guessing could corrupt accented characters and break recode rules.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offercast import schemas as s
from offercast.errors import EncodingError, InputError
from offercast.functions.charsets import UTF_8
from offercast.operators.cleaning import recode_values
from offercast.runtime import run_in_parallel, scratch_scope, create_small_dataframe
from offercast.sources.csv_files import read_csv
from offercast.sources.outputs import StoredTable

EXTRACT_COL = "extract"
_REGION = "region_of"


class Extract(NamedTuple):
    """A CSV file with a header, or a directory of them. `name` is its unique key in the store."""

    name: str
    path: str
    charset: str = UTF_8


class RejectedExtract(NamedTuple):
    """An extract that could not be decoded as `charset`, with one offending `file`."""

    extract: str
    charset: str
    file: str


def get_extract_table(spark: SparkSession, store: str, table: str) -> StoredTable:
    """Return the table of loaded rows, tagged with `extract` and `reloaded` (previously rejected)."""
    return StoredTable(spark, f"{store}/{table}", ledger=EXTRACT_COL)


def get_rejection_table(spark: SparkSession, store: str, table: str) -> StoredTable:
    """Return the table that records every `RejectedExtract`."""
    return StoredTable(spark, f"{store}/{table}_refusals", ledger=EXTRACT_COL)


@scratch_scope()
def load_extracts(
    spark: SparkSession,
    extracts: Sequence[Extract],
    table: str,
    store: str,
    shape: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> list[RejectedExtract]:
    """Append the extracts not yet loaded into the input `table`, and return any that are rejected.

    Any file error other than an encoding error fails the call before anything is stored.
    """
    names = [extract.name for extract in extracts]
    if len(set(names)) < len(names):
        raise InputError("every extract needs a name of its own")
    extract_table = get_extract_table(spark, store, table)
    rejection_table = get_rejection_table(spark, store, table)

    def get_recorded_names(stored_table: StoredTable) -> set[str]:
        if not stored_table.exists():
            return set()
        recorded_df = (
            stored_table.read_ledger().filter(col(EXTRACT_COL).isin(names)).distinct()
        )
        return {name for (name,) in recorded_df.collect()}

    already_loaded = get_recorded_names(extract_table)
    previously_rejected = get_recorded_names(rejection_table)

    def read_extract(extract: Extract) -> DataFrame | RejectedExtract:
        try:
            df = read_csv(spark, extract.path, s.TABLE_SCHEMAS[table], extract.charset)
        except EncodingError as error:
            return RejectedExtract(extract.name, extract.charset, error.file)
        lineage_cols = {
            EXTRACT_COL: lit(extract.name),
            "reloaded": lit(extract.name in previously_rejected),
        }
        return df.withColumns(lineage_cols)

    read_tasks = [
        partial(read_extract, extract)
        for extract in extracts
        if extract.name not in already_loaded
    ]
    results = run_in_parallel(spark, *read_tasks)
    if rejected := [
        result for result in results if isinstance(result, RejectedExtract)
    ]:
        rejection_table.append(
            create_small_dataframe(
                spark, rejected, s.uniform_schema("string", RejectedExtract._fields)
            )
        )
    if accepted := [result for result in results if isinstance(result, DataFrame)]:
        extract_table.append(shape(reduce(DataFrame.union, accepted)))
    return rejected


def load_customer_extracts(
    extracts: Sequence[Extract], rules: DataFrame, store: str
) -> list[RejectedExtract]:
    """Load customer snapshots with `load_extracts`, adding a recoded `clean_region` column."""

    def with_clean_region(df: DataFrame) -> DataFrame:
        recoded_df = recode_values(
            df.withColumn("_raw", col(_REGION)), rules, [_REGION]
        )
        region_cols = {_REGION: col("_raw"), "clean_region": col(_REGION)}
        return recoded_df.withColumns(region_cols).drop("_raw")

    return load_extracts(
        rules.sparkSession, extracts, s.SNAPSHOTS, store, with_clean_region
    )
