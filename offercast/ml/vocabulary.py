"""One-hot encoding backed by an indexed vocabulary table of any size.

The table is aggregated, indexed, stored and joined on the executors. The driver holds only each
column's cardinality, and collects the categories only if the vocabulary is very small.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    bit_xor,
    broadcast,
    col,
    concat,
    count,
    expr,
    get,
    lit,
    nvl,
    octet_length,
    xxhash64,
)

from offercast.functions.scalars import collection_literal
from offercast.operators.ordering import number_rows, index_in
from offercast.operators.profiles import tally
from offercast.operators.skew import NO_HOT_KEYS, find_hot_keys, salted_join
from offercast.runtime import create_small_dataframe
from offercast.sources import files

# Vocabularies up to this size use a broadcast join; larger ones use a shuffle join.
MAX_BROADCAST_BYTES = 2**25
# Up to this size, searching an array literal in the plan is faster than one join per column.
MAX_LISTED_BYTES = 2**14

VOCABULARY_SCHEMA = {
    "slot_no": "bigint",
    "predictor": "string",
    "category": "string",
    "n_rows": "bigint",
}

_BYTES_PER_ENTRY = 64


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder with one 0/1 slot per fitted category, ordered by column and code point.

    Unseen values and nulls encode as all zeros. `table` follows `VOCABULARY_SCHEMA`. Encoders are
    equal if they map the same categories to the same slots.
    """

    sizes: Mapping[str, int]
    n_bytes: int
    checksums: Mapping[str, int]
    table: DataFrame = field(compare=False, repr=False)

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        if not columns:
            return cls.of_table(
                create_small_dataframe(df.sparkSession, [], VOCABULARY_SCHEMA), []
            )
        return cls.from_tally(tally(df, columns), columns)

    @classmethod
    def from_tally(cls, counts_df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Index the categories in a `tally` result. `columns` must be the first ones counted."""
        categories_df = counts_df.filter(f"text IS NOT NULL AND place < {len(columns)}")
        indexed_df = number_rows(
            categories_df.select("place", "text", "n"), ["place", "text"], "slot_no"
        )
        predictor = get(collection_literal(list(columns), "array<string>"), "place")
        table = indexed_df.select("slot_no", predictor, "text", "n").toDF(
            *VOCABULARY_SCHEMA
        )
        return cls.of_table(table, columns)

    @classmethod
    def of_table(cls, table: DataFrame, columns: Sequence[str]) -> "OneHot":
        stats_df = table.groupBy("predictor").agg(
            count("*").alias("size"),
            F.sum(octet_length("category") + _BYTES_PER_ENTRY).alias("n_bytes"),
            bit_xor(xxhash64("slot_no", "category")).alias("checksum"),
        )
        stats = stats_df.collect()
        sizes = dict.fromkeys(columns, 0) | {row.predictor: row.size for row in stats}
        checksums = {row.predictor: row.checksum for row in stats}
        return cls(sizes, sum(row.n_bytes for row in stats), checksums, table)

    def save(self, spark: SparkSession, folder: str) -> None:
        self.table.write.parquet(f"{folder}/vocabulary.parquet")
        files.write_json(spark, f"{folder}/columns.json", list(self.sizes))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "OneHot":
        columns = files.read_json(spark, f"{folder}/columns.json")
        return cls.of_table(spark.read.parquet(f"{folder}/vocabulary.parquet"), columns)

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    @property
    def slot_columns(self) -> list[str]:
        return [f"_slot_{index}" for index in range(len(self.sizes))]

    def indexed(self, df: DataFrame) -> DataFrame:
        """Add `slot_columns` with each value's slot index, or null if it is out of vocabulary."""
        if self.n_bytes <= min(MAX_LISTED_BYTES, MAX_BROADCAST_BYTES):
            return df.select("*", *self._listed_slots)
        columns, indexed_df = list(self.sizes), df
        # Prefix the join key with the column index so all joins reuse one broadcast table.
        join_key = concat(
            index_in(columns, self.table, "predictor"), lit(":"), "category"
        )
        lookup_df = self.table.select(join_key, "slot_no")
        for index, (name, slot_col) in enumerate(zip(columns, self.slot_columns)):
            if self.n_bytes <= MAX_BROADCAST_BYTES:
                indexed_df = indexed_df.withColumn(
                    "_category", concat(lit(f"{index}:"), name)
                )
                indexed_df = indexed_df.join(
                    broadcast(lookup_df.toDF("_category", slot_col)),
                    "_category",
                    "left",
                )
            else:
                column_vocab_df = self.table.filter(col("predictor") == name).select(
                    "category", "slot_no"
                )
                hot_keys = NO_HOT_KEYS if df.isStreaming else find_hot_keys(df, [name])
                indexed_df = salted_join(
                    indexed_df,
                    column_vocab_df.toDF(name, slot_col),
                    [name],
                    hot=hot_keys,
                )
        return indexed_df.select(*df.columns, *self.slot_columns)

    @cached_property
    def _listed_slots(self) -> list[Column]:
        """Join-free expressions for `slot_columns`. Hex literals preserve each category's bytes."""
        entries = self.table.selectExpr(
            "predictor", "slot_no", "hex(category) AS hex"
        ).collect()

        def lookup_slot(name: str) -> Column:
            column_entries = [entry for entry in entries if entry.predictor == name]
            literals = ", ".join(f"string(X'{entry.hex}')" for entry in column_entries)
            categories = expr(f"array({literals})").cast("array<string>")
            index = array_position(categories, col(name).cast("string")).cast("int") - 1
            return get(
                collection_literal(
                    [entry.slot_no for entry in column_entries], "array<bigint>"
                ),
                index,
            )

        return [
            lookup_slot(name).alias(slot_col)
            for name, slot_col in zip(self.sizes, self.slot_columns)
        ]

    def slots(self, kind: str = "int") -> Column:
        """Build the full one-hot array from the slot columns added by `indexed`."""
        zero = lit(0).cast(kind)
        one = lit(1).cast(kind)

        def encode_column(slot_col: str, offset: int, size: int) -> Column:
            index = nvl(col(slot_col) - offset, lit(size)).cast("int")
            parts = (
                array_repeat(zero, index),
                array(one),
                array_repeat(zero, size - index),
            )
            return F.slice(concat(*parts), 1, size)

        sizes = self.sizes.values()
        encoded_cols = map(
            encode_column, self.slot_columns, accumulate(sizes, initial=0), sizes
        )
        return concat(collection_literal([], f"array<{kind}>"), *encoded_cols)

    def transform(self, df: DataFrame, output: str = "encoded") -> DataFrame:
        return self.indexed(df).select(*df.columns, self.slots().alias(output))
