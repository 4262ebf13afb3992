"""Exact token counts for every text prefix, and truncation to token budgets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, get, least, lit, size, transform, when

from offercast.llm.arrays import Ragged, decode_strings, to_utf8_bytes
from offercast.llm.byte_pairs import BLOCK_BYTES, encoder_of, broadcast_tokenizer
from offercast.llm.tasks import Columns, select_id_and_text, map_blocks, spread

_SCHEMA = (
    "doc_id bigint, n_bytes bigint, n_tokens bigint,"
    " truncations array<struct<budget: bigint, n_chars: bigint, n_tokens: bigint>>"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, `n_tokens` and one `truncations` entry per budget.

    A truncation is the longest prefix that encodes to at most `budget` tokens. Counts are not
    monotonic in prefix length, so it may be longer than the first prefix to exceed the budget.
    `keep_table` adds `prefix_counts`, where entry n is the token count of the first n characters.
    Persist it to use `count_prefix_tokens` and `max_prefix_length` later without a tokenizer.

    No special tokens are added, and one already in the text counts as a single token. Null or empty
    texts have zero tokens. Duplicate rows are counted separately. No shuffle is required.
    """
    if min(budgets, default=0) < 0:
        raise ValueError("a token budget cannot be negative")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_prefixes(block: pa.RecordBatch) -> Columns:
        prefix_counts = encoder_of(tokenizer.value).prefix_counts(
            decode_strings(block["text"])
        )
        truncations = [
            [_find_truncation(counts, budget) for budget in budgets]
            for counts in prefix_counts
        ]
        totals = [counts.item(-1) for counts in prefix_counts]
        columns = [
            block["doc_id"],
            to_utf8_bytes(block["text"]).sizes,
            totals,
            truncations,
        ]
        if keep_table:
            columns.append(
                Ragged.of_sizes(
                    np.concatenate(prefix_counts), [*map(len, prefix_counts)]
                ).to_lists()
            )
        return columns

    schema = f"{_SCHEMA}, prefix_counts array<int>" if keep_table else _SCHEMA
    return map_blocks(
        spread(select_id_and_text(docs)), count_prefixes, schema, BLOCK_BYTES
    )


def truncate_texts(docs: DataFrame, tokenizer_path: str, budget: int) -> DataFrame:
    """Truncate each text to its longest prefix that encodes to at most `budget` tokens.

    Returns, per row, `doc_id`, the resulting `text`, its `n_tokens` and a `truncated` flag.
    Truncation never splits a character. Null or empty texts are returned as empty strings, and
    duplicate rows are truncated separately. No shuffle is required.
    """
    if budget < 0:
        raise ValueError("a token budget cannot be negative")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def truncate_to_budget(block: pa.RecordBatch) -> Columns:
        texts, rows = decode_strings(block["text"]), []
        for text, counts in zip(
            texts, encoder_of(tokenizer.value).prefix_counts(texts)
        ):
            _, n_chars, n_tokens = _find_truncation(counts, budget)
            rows.append((text[:n_chars], n_tokens, n_chars < len(text)))
        return block["doc_id"], *zip(*rows)

    schema = "doc_id bigint, text string, n_tokens bigint, truncated boolean"
    return map_blocks(
        spread(select_id_and_text(docs)), truncate_to_budget, schema, BLOCK_BYTES
    )


def _find_truncation(prefix_counts: np.ndarray, budget: int) -> tuple[int, int, int]:
    n_chars = np.flatnonzero(prefix_counts <= budget).item(-1)
    return budget, n_chars, prefix_counts.item(n_chars)


def count_prefix_tokens(prefix_counts: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if shorter."""
    return get(prefix_counts, least(lit(n_chars), size(prefix_counts) - 1).cast("int"))


def max_prefix_length(prefix_counts: Column | str, budget: Column | int) -> Column:
    """Return the length in characters of the longest prefix that fits in `budget` tokens."""
    valid_lengths = transform(
        prefix_counts, lambda count, n_chars: when(count <= budget, n_chars)
    )
    return array_max(valid_lengths)
