"""Hot key detection and salted joins for skewed data.

Keys are hashed into a fixed number of buckets and rows are counted per bucket. That pass reads
only the key columns, and its shuffle and result sizes are bounded by the number of buckets.
A bucket far above the median size contains a hot key. Operators route such buckets through a
skew-aware path that splits them. Both paths return the same rows, so only performance differs.
"""

import math
import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

HOT_KEY_ROWS_CONF = "spark.offercast.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
NUM_HASH_BUCKETS = 2**15

# In very large tables, random variation in bucket size can exceed the row threshold, but not this fraction.
_CHANCE_SHARE = 0.01
_SALT = "_salt"


def _hash_bucket(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(NUM_HASH_BUCKETS))


@dataclass(frozen=True)
class HotKeys:
    """Hash buckets that contain a hot key, grouped by the number of splits they need."""

    keys: tuple[str, ...]
    slots_by_pieces: Mapping[int, list[int]]

    def __bool__(self) -> bool:
        return bool(self.slots_by_pieces)

    def pieces(self) -> Column:
        """Return the number of splits for each row's key, or 1 if the key is not hot."""
        cases = [
            when(_hash_bucket(self.keys).isin(buckets), n_splits)
            for n_splits, buckets in self.slots_by_pieces.items()
        ]
        return coalesce(*cases, lit(1))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into non-skewed rows and hot-key rows."""
        return df.filter(self.pieces() == 1), df.filter(self.pieces() > 1)


NO_HOT_KEYS = HotKeys((), {})


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find hash buckets whose row count exceeds the median by over `spark.offercast.hotKeyRows`."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    counts = df.groupBy(_hash_bucket(keys).alias("slot")).count()
    coalesced_counts = counts.coalesce(df.sparkSession.sparkContext.defaultParallelism)
    bucket_sizes = dict(
        coalesced_counts.filter(col("count") > threshold // 2).collect()
    )
    median_size = statistics.median(
        [*bucket_sizes.values(), *[0] * (NUM_HASH_BUCKETS - len(bucket_sizes))]
    )
    buckets_by_split_count = defaultdict(list)
    for bucket, size in sorted(bucket_sizes.items()):
        if size - median_size > max(threshold, median_size * _CHANCE_SHARE):
            n_splits = 2 ** math.ceil(math.log2(size / max(threshold, median_size)))
            buckets_by_split_count[min(n_splits, NUM_HASH_BUCKETS)].append(bucket)
    return HotKeys(tuple(keys), dict(buckets_by_split_count))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `fact_df` to a lookup table with few rows per key, salting the hot keys of `fact_df`.

    Only lookup rows in hot buckets are replicated, and without hot keys this is a plain join.
    Spark still chooses the join strategy and may broadcast a small side.
    Pass `hot` if skew in the join keys, or a subset of them, was measured on a cheaper table.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    hot = find_hot_keys(fact_df, join_keys) if hot is None else hot
    if not hot:
        return fact_df.join(lookup_df, list(join_keys), how)
    if fact_df.select(*hot.keys).dtypes != lookup_df.select(*hot.keys).dtypes:
        raise ValueError(
            f"{', '.join(hot.keys)} must have the same types on both sides"
        )
    # The salt depends on row values and partition ID, not row order, so it is deterministic
    # across task retries. Including the partition ID also spreads out exact duplicates.
    salt = pmod(F.hash(spark_partition_id(), *fact_df.columns), hot.pieces())
    replicated_df = lookup_df.withColumn(
        _SALT, explode(sequence(lit(0), hot.pieces() - 1))
    )
    return (
        fact_df.withColumn(_SALT, salt)
        .join(replicated_df, [*join_keys, _SALT], how)
        .drop(_SALT)
    )


def restrict_to_keys(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows of `df` whose key is in `keys_df`. Duplicate keys cause no fan-out."""
    return salted_join(
        df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi", hot
    )
