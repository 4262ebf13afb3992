"""Near-duplicate detection with an exact, partition-based Jaccard join of shingle sets.

Implements Deng, Li, Wen and Feng ("An efficient partition based method for exact set similarity
joins", 2015). Shingles are hash-partitioned into segments. An inverted index holds each set's
subset in every segment, plus that subset's one-deletion variants. A segment supports two probes:
the first finds sets with an identical subset, the second finds sets whose subset differs by one
shingle. Each probe that misses a set proves one more difference, so any `needed` probes find all
similar sets, and each set selects the probes with the shortest posting lists.

1. Deduplicate identical texts, keeping one representative.
2. Prune sets with at least `needed` unique subsets, since they cannot match another set.
3. Fully index the remaining candidates and select their probes.
4. Group posting lists probed by related sets into a *neighbourhood*. Verify its texts exactly, in
   bounded-size tiles that emit only enough edges to connect similar texts.
5. Split oversized neighbourhoods into random tiles first, then compare only the sets that could
   still merge two components: see `tiles`.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from offercast.llm.arrays import Ragged, find_run_starts
from offercast.llm.shingles import SignatureScheme, hashed_shingles, numbered_shingles
from offercast.llm.tasks import (
    Batches,
    Columns,
    iter_grouped_blocks,
    select_id_and_text,
    map_blocks,
    map_partitions,
    spread,
    stored,
)
from offercast.llm.tiles import assign_random_tiles, stray_tiles, required_tile_count
from offercast.operators.components import EDGES_PER_CHUNK, connected_components
from offercast.operators.ordering import first_per_key
from offercast.operators.skew import find_hot_keys, restrict_to_keys, salted_join
from offercast.runtime import stage

_POSTING_LIST_KEY = ["signature", "deleted"]
# Approximate cap on texts per tile, regardless of how short they are.
_TEXTS_PER_TILE = 512


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_bytes: int = 2**21,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its cluster.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. Each text becomes a
    set of shingles of `shingle_words` words; shorter texts form a single shingle. Clusters are
    connected components of pairs with Jaccard similarity greater than or equal to `threshold`.

    Texts without words, including null and empty ones, match nothing. Duplicate ids produce one
    row, using the text with the lowest SHA-256. `tile_bytes` bounds the memory used per comparison
    and does not affect the result.
    """
    scheme = SignatureScheme(shingle_words, threshold)
    texts = spread(select_id_and_text(docs))
    profiles = _profiles(texts, scheme)
    candidates = _texts_of(_unsettled(profiles, texts, scheme), texts)
    members = _neighbourhoods(candidates, scheme, tile_bytes)

    links = _verified_links(assign_random_tiles(members), candidates, scheme)
    components = _components(links)
    oversized = members.filter("n_tiles > 1")
    if not oversized.isEmpty():
        tiles = stray_tiles(oversized, components, candidates, scheme, tile_bytes)
        new_links = _verified_links(tiles, candidates, scheme)
        components = (
            components if new_links.isEmpty() else _components(links.union(new_links))
        )

    labels = components.selectExpr("doc_id AS original", "component")
    component_id = when(col("n_shingles") > 0, coalesce("component", "original"))
    return salted_join(profiles, labels, ["original"]).select(
        "doc_id", "n_shingles", coalesce(component_id, "doc_id").alias("component_id")
    )


def _with_digest(texts: DataFrame) -> DataFrame:
    return texts.withColumn("digest", unhex(sha2("text", 256)))


@stored
def _profiles(texts: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return each id's shingle count, `bands`, canonical id (`original`) and number of `copies`."""

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        sizes = hashed_shingles(batch["text"], scheme.shingle_words).sizes
        placements = scheme.place(sizes)
        bands = pa.StructArray.from_arrays(
            [placements.band, placements.needed], ["band", "needed"]
        )
        band_lists = Ragged.of_sizes(
            bands, np.bincount(placements.owner, minlength=len(sizes))
        ).to_lists()
        return batch["doc_id"], batch["digest"], sizes, band_lists

    bands_field = "bands array<struct<band: int, needed: int>>"
    schema = f"doc_id bigint, digest binary, n_shingles bigint, {bands_field}"
    row_profiles = map_blocks(_with_digest(texts), profile_batch, schema)
    min_by_digest = F.min(struct("digest", "n_shingles", "bands")).alias("chosen")
    profiles = row_profiles.groupBy("doc_id").agg(
        min_by_digest, count("*").alias("n_rows")
    )
    profiles = stage(profiles.select("doc_id", "n_rows", "chosen.*"), "sets")
    canonical_ids = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    return salted_join(profiles, stage(canonical_ids, "originals"), ["digest"], "inner")


@stored
def _unsettled(
    profiles: DataFrame, texts: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    """Return the canonical ids that have too few unique subsets in some band to be pruned.

    A subset is unique if only exact duplicates share it. It then has a single canonical id, so one
    aggregation by signature finds both the subset and its document.
    """

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = hashed_shingles(batch["text"], scheme.shingle_words)
        subsets = scheme.split(
            shingle_sets, placements := scheme.place(shingle_sets.sizes)
        )
        non_empty = subsets.subset_of_shingle[
            find_run_starts(subsets.subset_of_shingle)
        ]
        placement_idx = subsets.placement[non_empty]
        doc_ids = batch["doc_id"].take(placements.owner[placement_idx])
        return doc_ids, placements.band[placement_idx], subsets.signature[non_empty]

    signatures = map_blocks(
        texts, compute_signatures, "doc_id bigint, band int, signature bigint"
    )
    signature_counts = signatures.groupBy("signature", "band").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    unique_counts = signature_counts.groupBy("doc_id", "band", "copies").agg(
        count("*").alias("n_own")
    )
    doc_bands = profiles.filter("doc_id = original").select("*", inline("bands"))
    band_counts = doc_bands.join(unique_counts, ["doc_id", "band", "copies"], "left")
    # Counts for a duplicate id may mix several texts, so they are not safe to prune on.
    return (
        band_counts.filter("n_rows > 1 OR nvl(n_own, 0) < needed")
        .select("doc_id")
        .distinct()
    )


@stored
def _texts_of(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text per id in `wanted`. Using only ids minimizes that side of the join."""
    matched = _with_digest(texts.join(wanted, "doc_id", "left_semi"))
    return first_per_key(matched, ["doc_id"], ["digest"]).drop("digest")


@stored
def _postings(suspects: DataFrame, scheme: SignatureScheme) -> DataFrame:
    """Return the index entries other sets can probe, with posting list lengths per signature."""

    def build_index_entries(batch: pa.RecordBatch) -> Columns:
        shingle_sets = hashed_shingles(batch["text"], scheme.shingle_words)
        subsets = scheme.split(
            shingle_sets, placements := scheme.place(shingle_sets.sizes)
        )
        n_subsets = len(subsets.signature)
        subset_idx = np.concatenate([np.arange(n_subsets), subsets.subset_of_shingle])
        signature = subsets.signature[subset_idx]
        placement_idx = subsets.placement[subset_idx]
        signature[n_subsets:] -= subsets.shingle
        spare_probes = 2 * placements.n_segments - placements.needed
        return (
            batch["doc_id"].take(placements.owner[placement_idx]),
            placements.band[placement_idx],
            spare_probes[placement_idx],
            subsets.segment[subset_idx],
            signature,
            np.arange(len(subset_idx)) >= n_subsets,
        )

    schema = "doc_id bigint, band int, spare int, segment int, signature bigint, deleted boolean"
    index = stage(map_blocks(spread(suspects), build_index_entries, schema), "index")
    hot_keys = find_hot_keys(index, ["signature"])
    # Deletion variants never probe each other, so keep only signatures of a full subset.
    reachable = restrict_to_keys(
        index, index.filter("NOT deleted"), ["signature"], hot_keys
    )
    reachable = stage(reachable, "reachable")
    list_lengths = reachable.groupBy("signature").agg(
        count_if(~col("deleted")).alias("n_whole"),
        count_if("deleted").alias("n_deleted"),
    )
    shared_signatures = list_lengths.filter("n_whole + n_deleted > 1")
    return salted_join(reachable, shared_signatures, ["signature"], "inner", hot_keys)


@stored
def _lookups(postings: DataFrame) -> DataFrame:
    """Select the posting lists each set probes, skipping its `spare` costliest probes per band."""
    exact_cost = when(col("deleted"), 0).otherwise(col("n_whole") - 1)
    deletion_cost = when(col("deleted"), col("n_whole")).otherwise(col("n_deleted"))

    def build_probe(
        step: int, rank_cost: Column, entry_cost: Column, deleted: Column
    ) -> Column:
        list_keys = collect_list(
            when(entry_cost > 0, struct("signature", deleted.alias("deleted")))
        )
        return struct(
            lit(step).alias("step"), rank_cost.alias("price"), list_keys.alias("lists")
        )

    # The one-deletion probe requires the exact probe, so it must never rank as cheaper.
    deletion_rank_cost = greatest(F.sum(exact_cost), F.sum(deletion_cost))
    segment_probes = array(
        build_probe(1, F.sum(exact_cost), exact_cost, lit(False)),
        build_probe(2, deletion_rank_cost, deletion_cost, ~col("deleted")),
    )
    group_keys = ["doc_id", "band", "spare", "segment"]
    segments = (
        postings.repartition("doc_id")
        .groupBy(group_keys)
        .agg(segment_probes.alias("steps"))
    )
    cost_window = Window.partitionBy("doc_id", "band").orderBy(
        desc("price"), desc("step"), "segment"
    )
    probes = segments.select(*group_keys, inline("steps"))
    ranked = probes.withColumn("rank", row_number().over(cost_window))
    return ranked.filter("rank > spare").select("doc_id", inline("lists"))


@stored
def _neighbourhoods(
    suspects: DataFrame, scheme: SignatureScheme, tile_bytes: int
) -> DataFrame:
    """Return the members of each `leader`'s neighbourhood with their `reads` flag and `weight`.

    A posting list is assigned to the leader of its lowest-id reader. A reader's leader is the
    lowest id that probes any of the same lists. Similar sets find each other in both directions,
    so a set that probes no list has no match and is excluded.
    """
    postings = _postings(suspects, scheme)
    lookups = _lookups(postings)
    hot_keys = find_hot_keys(postings, ["signature"])
    first_readers = stage(
        lookups.groupBy(_POSTING_LIST_KEY).agg(F.min("doc_id").alias("first")), "lists"
    )
    readers = salted_join(lookups, first_readers, _POSTING_LIST_KEY, "inner", hot_keys)
    weight = greatest(octet_length("text"), lit(tile_bytes // _TEXTS_PER_TILE))
    weights = suspects.select("doc_id", least(weight, lit(tile_bytes)).alias("weight"))
    readers = (
        readers.groupBy("doc_id")
        .agg(F.min("first").alias("leader"))
        .join(weights, "doc_id")
    )
    readers = stage(readers, "readers")

    leaders = first_readers.join(
        readers.selectExpr("doc_id AS first", "leader"), "first"
    )
    probe_entries = lookups.select(
        "doc_id", *_POSTING_LIST_KEY, lit(True).alias("reads")
    )
    index_entries = postings.select(
        "doc_id", *_POSTING_LIST_KEY, lit(False).alias("reads")
    )
    entries = salted_join(
        probe_entries.union(index_entries),
        leaders,
        _POSTING_LIST_KEY,
        "inner",
        hot_keys,
    )
    members = entries.groupBy("leader", "doc_id").agg(F.max("reads").alias("reads"))
    members = stage(members.join(readers.drop("leader"), "doc_id"), "members")
    sizes = members.groupBy("leader").agg(
        required_tile_count(col("weight"), tile_bytes).alias("n_tiles"),
        count("*").alias("n_members"),
    )
    return salted_join(
        members, stage(sizes.filter("n_members > 1"), "sizes"), ["leader"], "inner"
    )


@stored
def _verified_links(
    tiles: DataFrame, suspects: DataFrame, scheme: SignatureScheme
) -> DataFrame:
    def verify_tiles(batches: Batches) -> Iterator[Columns]:
        for batch in iter_grouped_blocks(batches, "tile"):
            shingle_sets = numbered_shingles(batch["text"], scheme.shingle_words).rows()
            doc_ids = batch["doc_id"].to_pylist()
            links = [
                (doc_ids[start + a], doc_ids[start + b])
                for start, end in pairwise(
                    [*find_run_starts(batch["tile"].to_numpy()), len(batch)]
                )
                for a, b in scheme.spanning_links(shingle_sets[start:end])
            ]
            if links:
                yield list(zip(*links))

    tile_texts = tiles.join(suspects, "doc_id").repartition("tile")
    sorted_texts = tile_texts.sortWithinPartitions("tile", "doc_id")
    return map_partitions(sorted_texts, verify_tiles, "a bigint, b bigint")


@stored
def _components(links: DataFrame) -> DataFrame:
    """Label connected components. Edges merge locally first, so coalescing saves iterations."""
    coalesced = links.coalesce(max(1, math.ceil(links.count() / EDGES_PER_CHUNK)))
    return connected_components(coalesced, "a", "b").withColumnRenamed("node", "doc_id")
