"""A book bucketed and sorted by pair key, so features can be built without shuffling on that key.

Targets, scores, payments and labels are shuffled once, at write time. Each pair then has the same
bucket in every table, for any calendar and any number of builds.

Each bucket is read by a single task, so hot pairs are excluded from the buckets. They are stored
alongside in unbucketed tables, where the usual operators handle the skew.
"""

import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.errors import InputError
from offercast.operators.skew import find_hot_keys
from offercast.runtime import run_in_parallel
from offercast.sources import files
from offercast.sources.book import Book, write_table
from offercast.sources.outputs import Output

PAIR_KEYED_TABLES = (s.TARGETS, s.SCORES, s.PAYMENTS, s.LABELLED)
ROWS_PER_BUCKET, MAX_BUCKETS = 4_000_000, 100_000

_UNBUCKETED_TABLES = (s.SNAPSHOTS, s.RECODE_RULES, s.DENYLIST)


@dataclass(frozen=True)
class BucketedBook:
    """A book split into `parts` with disjoint pairs: the bucketed part, then any hot-pair part."""

    parts: list[Book]

    @classmethod
    def store(
        cls, book: Book, output: str, n_buckets: int | None = None
    ) -> "BucketedBook":
        """Publish a bucketed copy of the book. By default, its largest table sets `n_buckets`."""
        spark = book.spark
        tables = book.open(*PAIR_KEYED_TABLES)
        pairs_df = reduce(
            DataFrame.union, [table.select(*s.PAIR_COLUMNS) for table in tables]
        )
        count_fns = [table.count for table in tables]
        hot_keys, *row_counts = run_in_parallel(
            spark, partial(find_hot_keys, pairs_df, s.PAIR_COLUMNS), *count_fns
        )
        target_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(max(row_counts) / ROWS_PER_BUCKET),
        )
        n_buckets = n_buckets or min(target_buckets, MAX_BUCKETS)

        def store_table(name: str, folder: str) -> None:
            if name in _UNBUCKETED_TABLES:
                write_table(book[name], f"{folder}/{name}.parquet")
                return
            regular_df, hot_df = hot_keys.split(book[name])
            if hot_keys:
                write_table(hot_df, f"{folder}/{name}.parquet")
            writer = regular_df.repartition(n_buckets, *s.PAIR_KEY).write.format(
                "parquet"
            )
            writer = writer.bucketBy(n_buckets, *s.PAIR_KEY).sortBy(*s.PAIR_KEY)
            with _temporary_catalog_table(spark) as temp_table:
                writer.saveAsTable(temp_table, path=_bucket_folder(spark, folder, name))

        with Output(spark, output).publish(
            n_buckets=n_buckets, hot_pairs=bool(hot_keys)
        ) as version:
            write_fns = [
                partial(store_table, name, version.path)
                for name in (*PAIR_KEYED_TABLES, *_UNBUCKETED_TABLES)
            ]
            run_in_parallel(spark, *write_fns)
        return cls.open(spark, output)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "BucketedBook":
        """Open the latest book stored at `location`, whichever session wrote it."""
        version = Output(spark, location).current()
        if not version or "n_buckets" not in version.notes:
            raise InputError(f"there is no bucketed book at {location}")
        bucket_key = ", ".join(s.PAIR_KEY)
        n_buckets = version.notes["n_buckets"]

        def read_bucketed_table(name: str) -> DataFrame:
            escaped_path = re.sub(
                r"['\\]", r"\\\g<0>", _bucket_folder(spark, version.path, name)
            )
            with _temporary_catalog_table(spark) as temp_table:
                spark.sql(
                    f"CREATE TABLE {temp_table} ({s.to_ddl(s.TABLE_SCHEMAS[name])}) USING parquet"
                    f" CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {n_buckets} BUCKETS"
                    f" LOCATION '{escaped_path}'"
                )
                return spark.table(temp_table)

        unbucketed = Book(spark, version.path)
        bucketed = unbucketed.replacing(
            {name: read_bucketed_table(name) for name in PAIR_KEYED_TABLES}
        )
        return cls([bucketed, unbucketed] if version.notes["hot_pairs"] else [bucketed])

    def whole(self) -> Book:
        unioned = {
            n: reduce(DataFrame.union, [part[n] for part in self.parts])
            for n in PAIR_KEYED_TABLES
        }
        return self.parts[0].replacing(unioned)


def _bucket_folder(spark: SparkSession, folder: str, table: str) -> str:
    return files.qualify_path(spark, f"{folder}/{table}.buckets")


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    name = f"offercast_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
