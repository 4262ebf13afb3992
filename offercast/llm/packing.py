"""Sequence packing for tokenised documents, using Karmarkar-Karp multiway differencing."""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from offercast.llm.arrays import decode_strings
from offercast.llm.byte_pairs import BLOCK_BYTES, encoder_of, broadcast_tokenizer
from offercast.llm.tasks import (
    Batches,
    Columns,
    iter_blocks,
    select_id_and_text,
    map_partitions,
)

_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)
# A sequence id has the group id in its high bits and a per-group counter in this many low bits.
_COUNTER_BITS = 33
_TOKENS_PER_BATCH = 2**20

type Window = tuple[int, list[int]]


class Piece(NamedTuple):
    doc_id: int
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, max_length: int) -> Iterator["Piece"]:
        for i in range(0, len(self.ids), max_length):
            yield Piece(
                self.doc_id,
                self.doc_tokens,
                self.start + i,
                self.ids[i : i + max_length],
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    separator_id: int = 0,
    max_padding: float = 0.02,
    group_size: int = 2048,
) -> DataFrame:
    """Tokenise each row, append `separator_id` and pack into sequences of up to `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `sequence_id`, the `offset` in that sequence, and `ids` as little-endian 32-bit integers.

    Each document first fills as many full sequences as it can. The remainders are packed in groups
    of about `group_size` documents, and split further only if the padding fraction would exceed
    `max_padding`. Groups are assigned by a hash of id and text, so the result does not depend on
    partitioning or the cluster. Texts are shuffled once. Sequence ids are not consecutive.

    A null or empty text produces only the separator. Duplicate rows are packed separately.
    """
    if capacity < 1 or group_size < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "capacity and group_size must be positive, and max_padding below 1"
        )
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_documents(batches: Batches) -> Iterator[tuple[int, Piece]]:
        encoder = encoder_of(tokenizer.value)
        for block in iter_blocks(batches, BLOCK_BYTES):
            keys = zip(block["group"].to_pylist(), block["doc_id"].to_pylist())
            for (group_id, doc_id), token_ids in zip(
                keys, encoder.encode(decode_strings(block["text"]))
            ):
                ids = np.append(token_ids, separator_id).astype("<u4")
                yield group_id, Piece(doc_id, len(ids), 0, ids)

    def iter_sequences(
        group_docs: Iterable[tuple[int, Piece]],
    ) -> Iterator[list[Piece]]:
        remainders = []
        for _, doc in group_docs:
            pieces = list(doc.cut(capacity))
            if doc.doc_tokens % capacity:
                remainders.append(pieces.pop())
            yield from ([piece] for piece in pieces)
            # Only duplicate rows can skew a group this much. Flush part of the buffer and keep
            # enough pieces to balance the remaining sequences.
            if len(remainders) >= 2 * group_size:
                yield from _pack_group(remainders[:group_size], capacity, max_padding)
                del remainders[:group_size]
        yield from _pack_group(remainders, capacity, max_padding)

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        for group_id, group_docs in groupby(encode_documents(batches), itemgetter(0)):
            rows = _iter_piece_rows(
                iter_sequences(group_docs), group_id << _COUNTER_BITS
            )
            for row_batch in batched(rows, math.ceil(_TOKENS_PER_BATCH / capacity)):
                yield list(zip(*row_batch))

    texts = select_id_and_text(docs)
    n_groups = max(1, math.ceil(texts.count() / group_size))
    group_col = pmod(xxhash64("doc_id", "text"), lit(n_groups)).cast("int")
    # Groups are few and large, so assign them round-robin; hash partitioning would cause skew.
    n_partitions = min(
        n_groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = texts.withColumn("group", group_col).repartitionById(
        n_partitions, col("group")
    )
    return map_partitions(
        partitioned.sortWithinPartitions("group", "doc_id", "text"),
        pack_partition,
        _SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into one row of unpadded `ids` per sequence."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), concatenated.alias("ids")
    )


def assemble_padded_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble sequences for training, right-padded to `capacity` with `pad_id`.

    `length` excludes padding. A sequence whose length is a power of two can be batched as is, so
    it is not padded. Sequences are never truncated.
    """
    length = col("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(
        greatest(length, lit(capacity))
    )
    padded_ids = rpad(
        "ids", (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    return assemble_sequences(pieces).withColumn("ids", padded_ids)


def partition_by_differencing(sizes: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into `n_windows` of nearly equal load, returning (load, items) per window.

    Each item starts as its own partial partition. The two most imbalanced partitions are merged
    repeatedly, pairing the heaviest window of one with the lightest of the other so that their
    imbalances cancel. A partition is stored as a heap of its non-empty windows.

    Ties in imbalance are broken by the index of the partition's initial item. Ties in load are
    broken by comparing the windows' item lists.
    """
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        _, tie_breaker, max_load, windows = heapq.heappop(partials)
        _, _, other_max_load, other_windows = heapq.heappop(partials)
        if len(windows) < len(other_windows):
            windows, other_windows = other_windows, windows
        other_windows.sort(reverse=True)
        n_empty = n_windows - len(windows)
        merged = other_windows[:n_empty]
        for load, items in other_windows[n_empty:]:
            lightest_load, lightest_items = heapq.heappop(windows)
            merged.append((lightest_load + load, lightest_items + items))
        for window in merged:
            heapq.heappush(windows, window)
        max_load = max(max_load, other_max_load, max(merged)[0])
        min_load = windows[0][0] if len(windows) == n_windows else 0
        heapq.heappush(partials, (min_load - max_load, tie_breaker, max_load, windows))
    return partials[0][3] if partials else []


def pack_into_windows(
    sizes: Sequence[int], capacity: int, max_windows: int
) -> list[Window] | None:
    """Pack items, raising the window count from its lower bound until none exceeds `capacity`.

    Returns None if the count exceeds `max_windows`.
    """
    n_windows = math.ceil(sum(sizes) / capacity)
    while n_windows <= max_windows:
        windows = partition_by_differencing(sizes, n_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return windows
        n_windows += math.ceil(overflow / capacity)
    return None


def _pack_group(
    pieces: list[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Pack pieces into sequences, halving the maximum piece length until `max_padding` is met."""
    max_windows = math.ceil(
        sum(len(p.ids) for p in pieces) / (capacity * (1 - max_padding))
    )
    max_length = capacity
    while (
        windows := pack_into_windows(
            [len(p.ids) for p in pieces], capacity, max_windows
        )
    ) is None:
        max_length = math.ceil(max_length / 2)
        pieces = [part for piece in pieces for part in piece.cut(max_length)]
    return [[pieces[item] for item in sorted(items)] for _, items in windows]


def _iter_piece_rows(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
