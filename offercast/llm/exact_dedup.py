"""Exact deduplication using content-defined chunking.

Chunk boundaries depend only on content, so identical texts produce identical chunks. One pass
computes each text's chunk fingerprints. A fingerprint that occurs once identifies a single chunk.
Chunks with repeated fingerprints are fetched and deduplicated byte for byte to detect hash
collisions. Each text is then represented by its recipe, the ordered list of its chunk identifiers,
which is about 1% of its size. Equal recipes imply equal texts. Documents are never shuffled; a
fetched chunk is shuffled once per partition that contains it.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from offercast.llm.arrays import (
    Ragged,
    fingerprints,
    ranges,
    to_utf8_bytes,
    hash_byte_windows,
)
from offercast.llm.tasks import (
    ROW_KEY,
    Columns,
    deduplicate_rows,
    select_id_and_text,
    map_blocks,
    spread,
    stored,
    text_version_hash,
    with_version,
)
from offercast.operators.sieve import Sieve
from offercast.operators.skew import salted_join
from offercast.runtime import stage

# Hash window size: the number of preceding bytes that determine a chunk boundary.
_CONTEXT = 16
_VARIANTS_TYPE = "array<struct<place: int, chunk: binary>>"


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = 1024,
    fingerprint_bits: int = 64,
    carry: Column | None = None,
) -> DataFrame:
    """Return each document's `doc_id`, its group's `keep_id` and `group_size`, and a `kept` flag.

    Documents with identical text form a group, and the largest id is kept. Null and empty texts
    form one group. Duplicate rows count once and produce one row; different texts with the same
    id produce one row each. `chunk_bytes` is the target chunk size. Neither it nor
    `fingerprint_bits` affects the result. `carry`, an expression over `doc_id` and `text` such
    as a digest, is passed through as `carried`.
    """
    grouped = _with_duplicate_groups(
        chunk_recipes(docs, chunk_bytes, fingerprint_bits, carry)
    )
    columns = ["doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept"]
    return grouped.selectExpr(*columns, *([] if carry is None else ["carried"]))


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = 1024) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all columns unchanged.

    Rows with the same id and text are deduplicated. Rows with a null id are dropped.
    """
    grouped = _with_duplicate_groups(chunk_recipes(docs, chunk_bytes))
    duplicates = stage(grouped.filter("doc_id != keep_id").select(*ROW_KEY), "copies")
    rows = deduplicate_rows(docs.filter(col("doc_id").isNotNull()))
    is_duplicate = [
        rows["doc_id"] == duplicates["doc_id"],
        text_version_hash(rows["text"]) == duplicates["version"],
    ]
    return rows.join(duplicates, is_duplicate, "left_anti")


def _with_duplicate_groups(recipes: DataFrame) -> DataFrame:
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return salted_join(recipes, stage(groups, "groups"), ["recipe"], "inner")


@stored
def chunk_recipes(
    docs: DataFrame,
    chunk_bytes: int = 1024,
    fingerprint_bits: int = 64,
    carry: Column | None = None,
) -> DataFrame:
    """Return each `ROW_KEY` with its `recipe`, the ordered list of verified chunk identifiers.

    A chunk is identified by its fingerprint. On a fingerprint collision, the recipe also stores
    the chunk itself in `variants`. `carry` is passed through as `carried`.
    """
    chunker = _ContentDefinedChunker(chunk_bytes, fingerprint_bits)
    texts = spread(select_id_and_text(docs))
    texts_with_carry = texts if carry is None else texts.withColumn("carried", carry)
    doc_fingerprints = stage(chunker.outlines(texts_with_carry).distinct(), "outlines")
    occurrences = doc_fingerprints.select(
        "doc_id", explode("fingerprints").alias("fingerprint")
    )

    def fetch_chunks(target_fingerprints: DataFrame) -> DataFrame:
        """Return all chunks matching `target_fingerprints`, possibly with false positives."""
        fingerprint_filter = Sieve.of(target_fingerprints, "fingerprint")
        doc_filter = Sieve.of(fingerprint_filter.sift(occurrences), "doc_id")
        return fingerprint_filter.sift(chunker.chunks(doc_filter.sift(texts)))

    distinct_chunks = (
        fetch_chunks(_find_duplicate_fingerprints(occurrences))
        .select("fingerprint", "chunk")
        .distinct()
    )
    collisions = stage(_find_duplicate_fingerprints(distinct_chunks), "clashes")
    if collisions.isEmpty():
        verified = doc_fingerprints.withColumn(
            "variants", lit(None).cast(_VARIANTS_TYPE)
        )
    else:
        variants = sort_array(collect_set(struct("place", "chunk"))).alias("variants")
        colliding_chunks = fetch_chunks(collisions).join(
            collisions, "fingerprint", "left_semi"
        )
        verified = doc_fingerprints.join(
            colliding_chunks.groupBy(ROW_KEY).agg(variants), ROW_KEY, "left"
        )
    recipe_columns = ["fingerprints", "variants"]
    return verified.withColumn("recipe", struct(*recipe_columns)).drop(*recipe_columns)


def _find_duplicate_fingerprints(chunks: DataFrame) -> DataFrame:
    return (
        chunks.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )


def chunk_documents(
    docs: DataFrame, chunk_bytes: int = 1024, fingerprint_bits: int = 64
) -> DataFrame:
    """Return each `chunk` with its index (`place`) and `fingerprint`. Empty texts get one chunk."""
    return _ContentDefinedChunker(chunk_bytes, fingerprint_bits).chunks(
        spread(select_id_and_text(docs))
    )


@dataclass(frozen=True)
class _ContentDefinedChunker:
    chunk_bytes: int
    fingerprint_bits: int

    def __post_init__(self) -> None:
        if self.chunk_bytes < _CONTEXT or not 1 <= self.fingerprint_bits <= 64:
            raise ValueError(
                f"chunks need at least {_CONTEXT} bytes, and fingerprints 1 to 64 bits"
            )

    def outlines(self, texts: DataFrame) -> DataFrame:
        """Replace each row's `text` with its `version` and chunk `fingerprints`."""
        rows = with_version(texts)
        passthrough_schema = rows.drop("text").schema

        def list_fingerprints(block: pa.RecordBatch) -> Columns:
            _, hashes = self._cut(block)
            return (
                *[block[name] for name in passthrough_schema.names],
                hashes.to_lists(),
            )

        return map_blocks(
            rows,
            list_fingerprints,
            f"{passthrough_schema.toDDL()}, fingerprints array<bigint>",
        )

    def chunks(self, texts: DataFrame) -> DataFrame:
        def split_into_chunks(block: pa.RecordBatch) -> Columns:
            chunks, hashes = self._cut(block)
            keys = [block[name].take(hashes.owners()) for name in ROW_KEY]
            return *keys, ranges(0, hashes.sizes), hashes.values, chunks.to_binary()

        schema = (
            "doc_id bigint, version bigint, place int, fingerprint bigint, chunk binary"
        )
        return map_blocks(with_version(texts), split_into_chunks, schema)

    def _cut(self, block: pa.RecordBatch) -> tuple[Ragged, Ragged]:
        """Return the bytes of each chunk and the chunk fingerprints of each text."""
        texts = to_utf8_bytes(block["text"])
        ends = _find_chunk_ends(texts, self.chunk_bytes)
        chunks = Ragged(texts.values, np.append(0, ends.values))
        hashes = fingerprints(chunks.values, chunks.bounds[:-1], chunks.bounds[1:])
        return chunks, Ragged(hashes >> 64 - self.fingerprint_bits, ends.bounds)


def _find_chunk_ends(texts: Ragged, target_size: int) -> Ragged:
    """End each chunk at the first low hash past 1/4 of `target_size`, or at 4x if there is none."""
    min_size = max(_CONTEXT, target_size // 4)
    max_size = 4 * target_size
    candidates, ends, bounds = [], [], [0]
    for offset, part in texts.slices(_CONTEXT - 1):
        below_threshold = hash_byte_windows(part.values, _CONTEXT) < np.uint64(
            2**64 * 4 // (3 * target_size)
        )
        candidates += (np.flatnonzero(below_threshold) + offset + _CONTEXT).tolist()
    candidates.append(len(texts.values) + min_size)
    for pos, end in pairwise(texts.bounds.tolist()):
        while (
            pos := min(
                candidates[bisect_left(candidates, pos + min_size)], pos + max_size
            )
        ) < end:
            ends.append(pos)
        ends.append(end)
        bounds.append(len(ends))
    return Ragged(np.array(ends), np.array(bounds))
