"""A fixed-size Bloom filter that prunes a large table before it is shuffled or processed."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from offercast.runtime import stage

# Maximum number of 64-bit words (one per row) in the bitmap, which bounds the broadcast size.
MAX_WORDS = 2**20

_WORD, _BITS = "_sieve_word", "_sieve_bits"


@dataclass(frozen=True)
class Sieve:
    """A single-hash Bloom filter over a set of values of `column`.

    There are no false negatives, and null is treated like any other value. The false positive
    rate equals the fraction of set bits: at maximum size, 1.5% with a million values and 50% with
    47 million. Downstream logic must therefore tolerate false positives.
    """

    words: DataFrame
    column: str
    n_words: int

    @classmethod
    def of(cls, values_df: DataFrame, column: str, n_words: int = MAX_WORDS) -> "Sieve":
        """Build the filter. Bits are aggregated map-side, so frequent values add no shuffle cost."""
        if not 1 <= n_words <= MAX_WORDS:
            raise ValueError(f"a sieve has 1 to {MAX_WORDS:,} words")
        word_index, bit_mask = _place(column, n_words)
        bitmap_df = values_df.groupBy(word_index.alias(_WORD)).agg(
            bit_or(bit_mask).alias(_BITS)
        )
        return cls(stage(bitmap_df, "sieve"), column, n_words)

    def sift(self, df: DataFrame) -> DataFrame:
        """Filter `df` without a shuffle. The column type must match the one used to build the filter."""
        word_index, bit_mask = _place(self.column, self.n_words)
        is_set = (word_index == col(_WORD)) & (bit_mask.bitwiseAND(col(_BITS)) != 0)
        return df.join(broadcast(self.words), is_set, "left_semi")


def _place(column: str, n_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask that each value hashes to."""
    hashed = xxhash64(column)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), hashed.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(hashed, 6), lit(n_words)), bit_mask
