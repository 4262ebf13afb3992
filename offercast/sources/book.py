"""Input tables of a loan book, validated against their declared schemas.

A file or folder whose name ends in `.csv` is treated as CSV with a header row. Any other path is
treated as Parquet, either plain or as a `StoredTable`.
"""

from collections.abc import Collection, Mapping
from copy import copy
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offercast.errors import InputError, require_columns
from offercast.functions.charsets import UTF_8
from offercast.runtime import (
    ensure_min_partitions,
    run_in_parallel,
    create_small_dataframe,
)
from offercast.schemas import DELIVERED_FILES, FILE, TABLE_SCHEMAS, Schema
from offercast.sources import files
from offercast.sources.csv_files import read_csv, write_csv
from offercast.sources.outputs import StoredTable, resolve_latest_path

FORMATS = ("parquet", "csv")


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def conform_to_schema(df: DataFrame, schema: Schema, source_name: str) -> DataFrame:
    """Select the `schema` columns in order. Raise an error naming any missing or mistyped ones."""
    require_columns(df.columns, schema, source_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise InputError(f"in {source_name}, {'; '.join(mismatches)}")
    return df if df.columns == list(schema) else df.select(*schema)


def read_table(
    spark: SparkSession, path: str, schema: Schema, charset: str = UTF_8
) -> DataFrame:
    path = resolve_latest_path(spark, path)
    if _is_csv(path):
        return read_csv(spark, path, schema, charset)
    if not files.exists(spark, path):
        raise InputError(f"there is no table at {path}")
    stored_table = StoredTable(spark, path)
    return conform_to_schema(
        stored_table.read() if stored_table.exists() else spark.read.parquet(path),
        schema,
        path,
    )


def write_table(df: DataFrame, path: str) -> None:
    """Write a new folder. One that exists already is an error."""
    if _is_csv(path):
        write_csv(df, path)
    else:
        df.write.parquet(path)


class Book:
    """Input tables keyed by name and loaded lazily on first access.

    A table is taken from `tables` if present, otherwise read from its entry in `locations`,
    falling back to `<folder>/<table>.parquet` or `<folder>/<table>.csv`. Tables listed in `empty`
    have no rows and need no file, which lets callers declare empty recode rules or an empty
    denylist. `charsets` specifies the encoding of CSV tables that are not UTF-8.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        locations: Mapping[str, str] | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        empty: Collection[str] = (),
        charsets: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._folder = folder
        self._locations = dict(locations or {})
        self._charsets = dict(charsets or {})
        self._tables = {
            table: create_small_dataframe(spark, [], TABLE_SCHEMAS[table])
            for table in empty
        }
        self._tables.update(tables or {})

    def path(self, table: str) -> str:
        if table in self._locations:
            return resolve_latest_path(self.spark, self._locations[table])
        for extension in FORMATS if self._folder else ():
            if files.exists(
                self.spark, path := f"{self._folder.rstrip('/')}/{table}.{extension}"
            ):
                return path
        raise InputError(
            f"there is neither {table}.parquet nor {table}.csv in {self._folder}"
        )

    def charset(self, table: str) -> str:
        return self._charsets.get(table, UTF_8)

    def open(self, *tables: str) -> list[DataFrame]:
        """Load tables concurrently. Fail fast on a missing file or column, or a bad CSV record."""
        paths = {
            table: self.path(table) for table in tables if table not in self._tables
        }
        loaders = [
            partial(
                read_table, self.spark, path, TABLE_SCHEMAS[table], self.charset(table)
            )
            for table, path in paths.items()
        ]
        self._tables.update(zip(paths, run_in_parallel(self.spark, *loaders)))
        return [self._tables[table] for table in tables]

    def __getitem__(self, table: str) -> DataFrame:
        return self.open(table)[0]

    def delivery(self) -> DataFrame:
        """Return the delivered files, partitioned across cores as each row is a file to parse."""
        return ensure_min_partitions(self[DELIVERED_FILES], FILE)

    def replacing(self, tables: Mapping[str, DataFrame]) -> "Book":
        """Return a copy of this book with the given tables replaced."""
        new_book = copy(self)
        new_book._tables = {**self._tables, **tables}
        return new_book
