"""Tables partitioned by the hash of a key, so a batch reads only the buckets it needs.

The bucket count grows with the table while the bucket size stays roughly constant. A batch
therefore reads at most one bucket per key, regardless of table size.
"""

import math
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from offercast.runtime import create_scratch_folder, stage
from offercast.schemas import OBLIGATION, PAIR_KEY, to_ddl

BUCKET_ROWS_KEY = "spark.offercast.bucketRows"
DEFAULT_BUCKET_ROWS = 250_000
MAX_BUCKETS = 2**18
BUCKET_COLUMN = "bucket_no"

# Up to this many obligation IDs are also pushed down to the scan, to skip pages within a bucket.
MAX_LISTED_OBLIGATIONS = 512


def hash_bucket(column: str, n_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(n_buckets)).cast("int")


@dataclass(frozen=True)
class BucketFolders:
    """A Parquet table with one partition per hash bucket of `column`, each sorted by `column`."""

    partitioned: DataFrame
    column: str
    n_buckets: int

    @classmethod
    def write(
        cls, df: DataFrame, path: str, column: str, max_rows: int | None = None
    ) -> "BucketFolders":
        """Write `df` partitioned by hash bucket.

        Runs a count to choose the number of buckets, unless `max_rows` provides an upper bound.
        The rebalance hint lets multiple tasks write the bucket of a skewed key.
        """
        spark = df.sparkSession
        n_rows = df.count() if max_rows is None else max_rows
        required_buckets = math.ceil(
            n_rows / int(spark.conf.get(BUCKET_ROWS_KEY, str(DEFAULT_BUCKET_ROWS)))
        )
        n_buckets = min(MAX_BUCKETS, 2 ** max(required_buckets - 1, 0).bit_length())
        bucketed_df = df.withColumn(BUCKET_COLUMN, hash_bucket(column, n_buckets)).hint(
            "rebalance", BUCKET_COLUMN
        )
        sorted_df = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, column)
        sorted_df.write.partitionBy(BUCKET_COLUMN).parquet(path, compression="zstd")
        return cls.open(spark, path, to_ddl(dict(df.dtypes)), column, n_buckets)

    @classmethod
    def scratch(
        cls, df: DataFrame, name: str, column: str = OBLIGATION
    ) -> "BucketFolders":
        """Write a bucketed scratch copy of a static table for lookups from each micro-batch."""
        return cls.write(
            df, f"{create_scratch_folder(df.sparkSession, name)}/rows", column
        )

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, schema: str, column: str, n_buckets: int
    ) -> "BucketFolders":
        return cls(
            spark.read.schema(f"{schema}, {BUCKET_COLUMN} int").parquet(path),
            column,
            n_buckets,
        )

    def read(self, near: "TouchedPairs | None" = None) -> DataFrame:
        """Read the table, pruned to the buckets of the pairs in `near` if given."""
        df = self.partitioned
        if near and self.n_buckets > 1:
            bucket_ids = near.buckets(self.column, self.n_buckets)
            if len(bucket_ids) < self.n_buckets:
                df = df.filter(
                    f"{BUCKET_COLUMN} IN ({', '.join(map(str, [-1, *bucket_ids]))})"
                )
        return df.drop(BUCKET_COLUMN)


class PrunableTable(Protocol):
    def read(self, near: "TouchedPairs | None" = None) -> DataFrame: ...


@dataclass(frozen=True)
class TouchedPairs:
    """A batch's distinct obligation-customer `pairs`, with a `condition` for predicate pushdown."""

    pairs: DataFrame
    condition: str
    _buckets: dict[tuple[str, int], list[int]] = field(default_factory=dict, repr=False)

    @classmethod
    def of(cls, batch_df: DataFrame) -> "TouchedPairs":
        pairs = stage(batch_df.select(*PAIR_KEY).dropna().distinct(), "touched")
        obligation_rows = pairs.select(OBLIGATION).head(MAX_LISTED_OBLIGATIONS + 1)
        if len(obligation_rows) > MAX_LISTED_OBLIGATIONS:
            return cls(pairs, "true")
        # Use OR: for a long IN list, Parquet checks only its min and max against the statistics.
        return cls(
            pairs,
            " OR ".join(
                [
                    "false",
                    *[
                        f"{OBLIGATION} = {obligation_id}L"
                        for (obligation_id,) in obligation_rows
                    ],
                ]
            ),
        )

    def buckets(self, column: str, n_buckets: int) -> list[int]:
        """Return the sorted bucket IDs of the pairs. Only the IDs are collected to the driver."""
        if (column, n_buckets) not in self._buckets:
            bucket_rows = (
                self.pairs.select(hash_bucket(column, n_buckets)).distinct().collect()
            )
            self._buckets[column, n_buckets] = sorted(
                bucket_id for (bucket_id,) in bucket_rows
            )
        return self._buckets[column, n_buckets]

    def among(self, pairs: DataFrame | PrunableTable) -> "TouchedPairs":
        """Return the intersection with `pairs`, which must have one row per pair."""
        return TouchedPairs(stage(self.rows_in(pairs), "touched"), self.condition)

    def rows_near(self, table: DataFrame | PrunableTable) -> DataFrame:
        """Return a pruned scan of `table`: all rows for these pairs, and possibly others."""
        df = table if isinstance(table, DataFrame) else table.read(near=self)
        return df.filter(self.condition)

    def rows_in(self, table: DataFrame | PrunableTable) -> DataFrame:
        return self.rows_near(table).join(self.pairs, [*PAIR_KEY], "left_semi")
