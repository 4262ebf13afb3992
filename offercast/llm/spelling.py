"""Group the spelling variants in a corpus by canonical form.

Two words at edit distance 1 match exactly on the half that does not contain the edit. This drives
both the FM-index search and the partitioning, so no task needs the full vocabulary:

1. A *cell* is a bucket of words of a given length, or one character shorter, that match outside
   positions `low` to `high`. Each word is assigned to four cells: two halves at two lengths.
2. Single-word cells are dropped. Oversized cells are bisected again using the same property.
3. Each block of cells is indexed and searched for matches with one edit inside the cell's position
   range. A task emits only each word's neighbour count and most frequent neighbour.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from offercast.errors import require_columns
from offercast.llm.fm_index import WordIndex
from offercast.llm.tasks import (
    Batches,
    Columns,
    iter_grouped_blocks,
    select_id_and_text,
    map_partitions,
    spread,
    stored,
)
from offercast.operators.skew import salted_join
from offercast.runtime import stage

LATIN_1_LETTERS = r"A-Za-zÀ-ÿ"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Longer texts are first split at word boundaries, so no single array holds all of their words.
_PASSAGE_CHARS = 2**18


def extract_word_occurrences(
    docs: DataFrame, letters: str = LATIN_1_LETTERS
) -> DataFrame:
    """Return `doc_id` and `word` for each maximal sequence of `letters`, lowercasing only A-Z.

    Null or empty text produces no rows. Duplicate input rows are not deduplicated.
    """
    text, token = col("text"), col("run")
    pattern = lit(f"(?s).{{1,{_PASSAGE_CHARS}}}+[{letters}]*+")
    chunks = when(
        octet_length(text) > _PASSAGE_CHARS, regexp_extract_all(text, pattern, 0)
    )
    passages_df = spread(select_id_and_text(docs)).withColumn(
        "text", explode(chunks.otherwise(array(text)))
    )
    tokens = explode(regexp_extract_all(text, lit(f"[{letters}]+"), 0))
    return passages_df.withColumn("run", tokens).select(
        "doc_id", _ascii_lower(token).alias("word")
    )


def _ascii_lower(run: Column) -> Column:
    """Lowercase only A-Z. `lower` is much faster than `translate`, but only safe on ASCII input."""
    fast_path = when(octet_length(run) == length(run), lower(run))
    return fast_path.otherwise(
        translate(run, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    )


def spelling_variants(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    cell_chars: int = 2**15,
) -> DataFrame:
    """Group variants of `word` with at least `min_length` code points and `min_count` occurrences.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    `form` is its most frequent neighbour, provided it is at least `dominance` times as frequent.
    Ties are broken in code point order. Its `root` is the last word in the chain of `form` links.

    Returns `word`, `form`, `root`, the word count `n`, the neighbour count `n_near`, and `form_n`.
    A word without a form is its own root. Null words and other columns are ignored, and empty input
    gives empty output. `cell_chars` limits the cell size and does not affect the result.
    """
    require_columns(occurrences.columns, ["word"], "the table of occurrences")
    if min_length < 1 or dominance <= 1:
        raise ValueError("min_length must be positive, and dominance above 1")
    words = _vocabulary(occurrences, min_length, min_count)
    neighbours_df = words.join(_neighbours(words, cell_chars), "word", "left")
    is_variant = col("best_n") >= dominance * col("n")
    forms_df = neighbours_df.select(
        "word",
        when(is_variant, col("best")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(is_variant, col("best_n")).alias("form_n"),
    )
    forms_df = stage(forms_df, "forms")
    roots_df = forms_df.join(_resolve_roots(forms_df), "word", "left")
    return roots_df.selectExpr(
        "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
    )


@stored
def _vocabulary(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    counts_df = occurrences.filter(length("word") >= min_length).groupBy("word").count()
    return counts_df.filter(col("count") >= min_count).toDF("word", "n")


def _bisect_cells(cells: DataFrame) -> DataFrame:
    """Split each cell's position range in half and assign its words to both child cells."""
    midpoint = "int((low + high) div 2)"
    halves_df = cells.selectExpr(
        "text",
        "n",
        "length",
        f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)",
    )
    cell_key = (
        "xxhash64(length, low, high, left(text, low), right(text, length - high))"
    )
    return halves_df.filter("low < high").withColumn("cell", expr(cell_key))


def _build_bounded_cells(words: DataFrame, cell_chars: int) -> DataFrame:
    """Assign words to cells, repeatedly bisecting any cell larger than `cell_chars`.

    A single-position cell cannot be split, but holds at most one word per letter of the alphabet.
    """
    lengths = explode(array(length("word"), length("word") + 1))
    pending_df = words.withColumn("length", lengths)
    pending_df = pending_df.selectExpr(
        "word AS text", "n", "length", "0 AS low", "length AS high"
    )
    needs_split = expr(f"size > {cell_chars} AND high - low > 1")
    bounded_dfs = []
    while not bounded_dfs or not pending_df.isEmpty():
        members_df = _bisect_cells(pending_df)
        sizes_df = members_df.groupBy("cell").agg(
            F.sum(length("text")).alias("size"),
            expr("count(*) > 1 AND any(length(text) = length)").alias("has_pairs"),
        )
        sizes_df = stage(sizes_df.filter("has_pairs").drop("has_pairs"), "sizes")
        members_df = stage(
            salted_join(members_df, sizes_df, ["cell"], "inner"), "cells"
        )
        bounded_dfs.append(members_df.filter(~needs_split))
        pending_df = members_df.filter(needs_split)
    return reduce(DataFrame.union, bounded_dfs)


@stored
def _neighbours(words: DataFrame, cell_chars: int) -> DataFrame:
    """Return one row for each `word` that has neighbours at edit distance 1.

    `n_near` is the neighbour count, `best` the most frequent neighbour, and `best_n` its frequency.
    """

    def search_cells(batches: Batches) -> Iterator[Columns]:
        for block in iter_grouped_blocks(batches, "cell"):
            block = block.sort_by([("n", "descending"), ("text", "ascending")])
            # Word IDs follow this sort order, so the best neighbour has the lowest ID.
            encoded = block["text"].dictionary_encode()
            texts = encoded.dictionary
            word_ids = encoded.indices.to_numpy()
            counts = block["n"].take(np.unique(word_ids, return_index=True)[1])
            is_query = block["asks"].to_numpy(zero_copy_only=False)
            queries = (
                word_ids[is_query],
                block["low"].to_numpy()[is_query],
                block["high"].to_numpy()[is_query],
            )
            n_near = np.zeros(len(texts), np.int64)
            best_ids = np.full(len(texts), len(texts))
            for pair in WordIndex(texts.to_pylist()).near_pairs(*queries):
                for source_ids, neighbour_ids in (pair, pair[::-1]):
                    np.add.at(n_near, source_ids, 1)
                    np.minimum.at(best_ids, source_ids, neighbour_ids)
            matched_ids = np.flatnonzero(n_near)
            best_ids = best_ids[n_near > 0]
            yield texts.take(matched_ids), n_near[matched_ids], texts.take(
                best_ids
            ), counts.take(best_ids)

    cells = _build_bounded_cells(words, cell_chars)
    cells = cells.selectExpr(
        "cell", "text", "n", "low", "high", "length(text) = length AS asks"
    )
    sorted_df = cells.repartition("cell").sortWithinPartitions("cell")
    schema = "word string, n_near bigint, best string, best_n bigint"
    return (
        map_partitions(sorted_df, search_cells, schema)
        .groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(struct(-col("best_n"), "best"))["best"].alias("best"),
            F.max("best_n").alias("best_n"),
        )
    )


def _resolve_roots(forms_df: DataFrame) -> DataFrame:
    """Resolve each variant's root by pointer jumping.

    Word counts grow geometrically along a chain, so chains are short and need few iterations.
    """
    links_df = forms_df.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not links_df.filter("moved").isEmpty():
        joined_df = salted_join(
            links_df, links_df.selectExpr("word AS root", "root AS next"), ["root"]
        )
        updated_df = joined_df.selectExpr(
            "word", "nvl(next, root) AS root", "next IS NOT NULL AS moved"
        )
        links_df = stage(updated_df, "roots")
    return links_df.drop("moved")
