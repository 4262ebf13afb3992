"""Detect benchmark items in documents, allowing word substitutions, insertions and deletions.

An item that allows k errors is split into k + 1 pieces. Any match contains at least one piece
unchanged, so only the windows around exact piece hits need verification. Split points are chosen
to keep pieces rare, even when thousands of items share a phrase. Candidates with too few of the
item's words nearby are filtered out, and the rest are verified with Myers' bit-parallel edit
distance ("A fast bit-vector algorithm for approximate string matching", 1999).

A benchmark too large to broadcast is sharded. One scan joins the documents to the shards on piece
hashes, and each document is then shuffled only to the shards where it has a hit.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from offercast.errors import require_columns
from offercast.llm.arrays import PlainWords, find_run_starts, decode_strings
from offercast.llm.pieces import PieceIndex, iter_ngram_hashes
from offercast.llm.tasks import (
    Batches,
    Columns,
    iter_blocks,
    select_id_and_text,
    map_partitions,
    spread,
    stored,
)
from offercast.operators.skew import salted_join
from offercast.runtime import stage

# An item with fewer words, such as "True or false", occurs in many texts by chance.
MIN_ITEM_WORDS = 5

_SCHEMA = "doc_id bigint, item_id bigint, distance int, item_words int, start bigint, end bigint"
_DOCUMENTS_PER_TILE = 2**15
# Maximum number of 64-bit cells (32 MiB) in the Bloom filter of a sharded benchmark's pieces.
_MAX_CELLS = 2**22

type Indexer = Callable[[Sequence[int], Sequence[str]], PieceIndex]


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    min_words: int = MIN_ITEM_WORDS,
    error_rate: float = 0.2,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, matched `items` and minimum `edit_distance`.

    Only `benchmark_matches` of at least `min_words` words count as contamination. Shorter items
    are still matched, but only reported in `short_items`. Rows with the same id get the same
    result.
    """
    meets_min_words = col("item_words") >= min_words
    matches_by_doc = (
        benchmark_matches(docs, items, error_rate)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(when(meets_min_words, col("item_id")))).alias(
                "items"
            ),
            F.min(when(meets_min_words, col("distance"))).alias("edit_distance"),
            sort_array(collect_set(when(~meets_min_words, col("item_id")))).alias(
                "short_items"
            ),
        )
    )
    return (
        select_id_and_text(docs)
        .join(matches_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("edit_distance").isNotNull().alias("contaminated"),
            coalesce("items", array()).alias("items"),
            "edit_distance",
            coalesce("short_items", array()).alias("short_items"),
        )
    )


@stored
def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    block_chars: int = 2**23,
    excerpt_words: int | None = None,
) -> DataFrame:
    """Return one row per document and matching benchmark item from `items` (`item_id`, `text`).

    Texts are compared as lower-case words without punctuation. An item matches if some passage is
    within a word-level edit distance of `floor(error_rate * item_words)`. Each row has the minimum
    `distance` and the zero-based character offsets `start` and `end` of the first passage with
    that distance.

    If `excerpt_words` is set, longer items are split into excerpts of that many words, with one
    row per matching excerpt. Excerpts overlap by half, so any quotation 1.5 times the excerpt
    length contains a full one.

    If the items total at most `block_chars` characters, they are broadcast and no text is shuffled.
    Otherwise they are split into shards of about that size, with identical results. Texts and items
    with no words, and items with a null id, never match. Duplicate input rows add no output rows.
    """
    require_columns(items.columns, ["item_id", "text"], "the table of benchmark items")
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    if excerpt_words is not None and excerpt_words < 2:
        raise ValueError("an excerpt needs at least two words")
    texts = spread(select_id_and_text(docs))
    valid_items = items.selectExpr("CAST(item_id AS bigint) AS id", "text").dropna()
    indexer = partial(PieceIndex, error_rate=error_rate, excerpt=excerpt_words)
    n_chars = valid_items.agg(F.sum(length("text") + 1)).first()[0] or 0
    if n_chars > block_chars:
        shard = pmod(xxhash64("id", "text"), lit(math.ceil(n_chars / block_chars)))
        shards = stage(valid_items.distinct().withColumn("shard", shard), "shards")
        return _match_by_shard(texts, shards, indexer).distinct()

    item_table = valid_items.toArrow()
    index = indexer(item_table["id"].to_pylist(), decode_strings(item_table["text"]))
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def match_items(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            yield from _match_block(
                broadcast_index.value, block["doc_id"], block["text"]
            )

    return map_partitions(texts, match_items, _SCHEMA).distinct()


def _match_block(
    index: PieceIndex, doc_ids: pa.Array, texts: pa.Array
) -> Iterator[Columns]:
    if rows := list(index.matches(decode_strings(texts))):
        doc_indices, *match_columns = zip(*rows)
        yield doc_ids.take(doc_indices), *match_columns


def _match_by_shard(texts: DataFrame, shards: DataFrame, indexer: Indexer) -> DataFrame:
    """Match in tiles, each with one shard's items and a bounded subset of its candidate docs."""
    routes = _routes(texts, shards, indexer)
    n_tiles = ceil(count("*") / _DOCUMENTS_PER_TILE).alias("n_tiles")
    tile_counts = stage(routes.groupBy("shard").agg(n_tiles), "sizes")
    routed_docs = salted_join(routes, tile_counts, ["shard"], "inner").join(
        texts, "doc_id"
    )
    salt_expr = "pmod(xxhash64(doc_id, text), n_tiles) AS number"
    routed_docs = routed_docs.selectExpr(
        "shard", salt_expr, "1 AS is_text", "doc_id AS id", "text"
    )
    all_salts_expr = "explode(sequence(0L, n_tiles - 1))"
    replicated_items = shards.join(tile_counts, "shard").selectExpr(
        "shard", all_salts_expr, "0", "id", "text"
    )
    tiles = routed_docs.union(replicated_items).withColumn(
        "tile", xxhash64("shard", "number")
    )

    def match_tiles(batches: Batches) -> Iterator[Columns]:
        for (_, is_text), blocks in _group_batches_by_key(batches, "tile", "is_text"):
            if not is_text:
                index = _build_index(blocks, indexer)
            for block in blocks:
                yield from _match_block(index, block["id"], block["text"])

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "is_text")
    return map_partitions(sorted_tiles, match_tiles, _SCHEMA)


@stored
def _routes(texts: DataFrame, shards: DataFrame, indexer: Indexer) -> DataFrame:
    """Return the (`doc_id`, `shard`) pairs where the document contains a piece from the shard."""

    def list_pieces(batches: Batches) -> Iterator[Columns]:
        for (shard,), blocks in _group_batches_by_key(batches, "shard"):
            index = _build_index(blocks, indexer)
            pieces = np.unique(index.pieces).view(np.int64)
            yield pieces, [shard] * len(pieces), [index.lengths] * len(pieces)

    sorted_shards = shards.repartition("shard").sortWithinPartitions(
        "shard", "id", "text"
    )
    schema = "piece bigint, shard bigint, lengths array<int>"
    pieces = stage(map_partitions(sorted_shards, list_pieces, schema), "pieces")
    lengths = [n for (n,) in pieces.select(explode("lengths")).distinct().collect()]
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(pieces)
    )

    def probe_texts(batches: Batches) -> Iterator[Columns]:
        for block in iter_blocks(batches):
            word_hashes = PlainWords.of(decode_strings(block["text"])).hashes
            for offset, ngrams in iter_ngram_hashes(word_hashes, lengths):
                cells = broadcast_filter.value[
                    (ngrams >> 12) % len(broadcast_filter.value)
                ]
                positions = np.flatnonzero(
                    cells >> (ngrams & 63) & cells >> (ngrams >> 6 & 63) & 1
                )
                doc_ids = block["doc_id"].take(word_hashes.owner_of(positions + offset))
                yield doc_ids, ngrams[positions].view(np.int64)

    hits = stage(
        map_partitions(texts, probe_texts, "doc_id bigint, piece bigint"), "hits"
    )
    return (
        salted_join(hits, pieces.drop("lengths"), ["piece"], "inner")
        .drop("piece")
        .distinct()
    )


def _build_bloom_filter(pieces: DataFrame) -> np.ndarray:
    """Set two bits in one filter cell per piece. A false positive only adds a row to the join."""
    cells = np.zeros(min(_MAX_CELLS, pieces.count() + 1), np.int64)
    cell_index = expr(f"shiftrightunsigned(piece, 12) % {len(cells)}").alias("cell")
    mask_expr = (
        "shiftleft(1L, int(piece & 63)) | shiftleft(1L, int(shiftright(piece, 6) & 63))"
    )
    cell_masks = (
        pieces.groupBy(cell_index).agg(expr(f"bit_or({mask_expr}) AS bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells.view(np.uint64)


def _build_index(batches: Batches, indexer: Indexer) -> PieceIndex:
    items = pa.Table.from_batches(batches)
    return indexer(items["id"].to_pylist(), decode_strings(items["text"]))


def _group_batches_by_key(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple, Batches]]:
    """Group consecutive rows by `keys`, yielding each group's key values and blocks."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for block in iter_blocks(batches):
            columns = [block[key].to_numpy() for key in keys]
            for start, end in pairwise(
                [*find_run_starts(*columns).tolist(), len(block)]
            ):
                yield tuple(column.item(start) for column in columns), block[start:end]

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
