"""Exact substring deduplication across a corpus, using suffix arrays.

A corpus-wide suffix array would not fit in one task, so equal substrings are co-located first.
A *window* is `min_length` bytes of one text. Its *anchor* (minimizer) is the minimum hash of its
shorter substrings, so equal windows have equal anchors. Adjacent windows usually share an anchor,
and a run of such windows is a *segment*.

1. Drop segments with a unique anchor, which cannot contain duplicates. This shuffles no text.
2. Group segments by anchor and 64-bit digest into distinct *forms*, so a passage is shuffled once
   however many texts contain it. A form with several copies is a duplicate in its entirety.
3. Fetch the forms, partition them by anchor and build a suffix array per block. A window is a
   duplicate if all its bytes match an adjacent entry in that array.
4. Recurse on *hot* anchors, which have too many forms for one block. Their forms become the input
   texts, with longer anchors that distinguish them better. The longest possible anchor is the
   window itself, which has exactly one form.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from offercast.llm.arrays import (
    Ragged,
    fingerprints,
    ranges,
    find_run_starts,
    to_utf8_bytes,
    hash_byte_windows,
)
from offercast.llm.suffix_arrays import build_lcp_array, build_suffix_array
from offercast.llm.tasks import (
    ROW_KEY,
    Batches,
    Columns,
    iter_grouped_blocks,
    select_id_and_text,
    map_blocks,
    map_partitions,
    spread,
    stored,
    with_version,
)
from offercast.operators.skew import salted_join
from offercast.runtime import stage

_FORM_KEY = ["anchor", "digest"]
# Each recursion on hot anchors divides the number of anchor positions per window by this factor.
_NARROWING = 4

type Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, crowd: int = 1000
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once.

    Returns, per row, `doc_id`, the original `n_bytes`, the `removed` spans as zero-based byte offsets
    `start` to `end`, and the `kept` bytes. `kept` is binary because a span may end mid-character.

    All occurrences are removed. Matches are found on the input and may overlap or lie in the same
    text, but never cross text boundaries. Null texts are treated as empty and short texts are left
    unchanged. Duplicate rows count as ordinary copies. `crowd` is the maximum number of forms per
    anchor in a block and does not affect the result.
    """
    if min_length < 1 or crowd < 1:
        raise ValueError("min_length and crowd must be positive")
    texts = with_version(spread(select_id_and_text(docs)))
    spans = _repeated_spans(texts, min_length, max(1, min_length // 4), crowd)

    def remove_spans(block: pa.RecordBatch) -> Columns:
        text_bytes = to_utf8_bytes(block["text"])
        row_indices, starts, ends = _merge_spans(
            *_flatten_span_lists(block["spans"], text_bytes)
        )
        sizes = np.diff(
            np.column_stack([starts, ends]).ravel(),
            prepend=0,
            append=text_bytes.bounds[-1],
        )
        keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        n_removed = np.bincount(row_indices, ends - starts, len(text_bytes)).astype(
            np.int64
        )
        kept_bytes = Ragged.of_sizes(
            text_bytes.values[keep_mask], text_bytes.sizes - n_removed
        )
        removed_spans = _to_span_lists(text_bytes, row_indices, starts, ends)
        return block["doc_id"], text_bytes.sizes, removed_spans, kept_bytes.to_binary()

    removed_field = "removed array<struct<start: int, end: int>>"
    schema = f"doc_id bigint, n_bytes bigint, {removed_field}, kept binary"
    return map_blocks(texts.join(spans, ROW_KEY, "left"), remove_spans, schema)


@stored
def _repeated_spans(
    texts: DataFrame, length: int, anchor_size: int, crowd: int
) -> DataFrame:
    """Return sorted `spans` covering exactly the duplicate windows, for each text that has any."""
    segments = _shared_segments(texts, length, anchor_size)
    first_occurrence = F.min(struct(*ROW_KEY, "start", "end")).alias("first")
    forms = segments.groupBy(_FORM_KEY).agg(
        count("*").alias("copies"), first_occurrence
    )
    forms = stage(forms.select(*_FORM_KEY, "copies", "first.*"), "forms")
    unresolved_forms = _fetch_open_forms(forms, texts)

    duplicate_forms = forms.filter("copies > 1").selectExpr(
        *_FORM_KEY, "0 AS start", "end - start AS end"
    )
    is_hot_anchor = (col("n_forms") > crowd) & lit(anchor_size < length)
    duplicates = duplicate_forms.union(
        _find_duplicates_in_forms(unresolved_forms.filter(~is_hot_anchor), length)
    )
    hot_forms = (
        unresolved_forms.filter(is_hot_anchor)
        .select(*_FORM_KEY, "text")
        .toDF(*ROW_KEY, "text")
    )
    if not hot_forms.isEmpty():
        next_anchor_size = (
            length + 1 - math.ceil((length + 1 - anchor_size) / _NARROWING)
        )
        hot_spans = _repeated_spans(hot_forms, length, next_anchor_size, crowd)
        duplicates = duplicates.union(hot_spans.select(*ROW_KEY, inline("spans")))

    segment_offsets = segments.select(*ROW_KEY, *_FORM_KEY, col("start").alias("base"))
    span = struct(
        *[(col("base") + col(bound)).alias(bound) for bound in ("start", "end")]
    )
    by_text = salted_join(segment_offsets, duplicates, _FORM_KEY, "inner").groupBy(
        ROW_KEY
    )
    return by_text.agg(sort_array(collect_set(span)).alias("spans"))


@stored
def _shared_segments(texts: DataFrame, length: int, anchor_size: int) -> DataFrame:
    """Return the locations of segments that share their anchor with another segment."""

    def extract_segments(block: pa.RecordBatch) -> Columns:
        text_bytes = to_utf8_bytes(block["text"])
        anchors, starts, ends = split_anchored_segments(text_bytes, length, anchor_size)
        row_indices = text_bytes.owner_of(starts)
        keys = [block[name].take(row_indices) for name in ROW_KEY]
        base = text_bytes.bounds[row_indices]
        return (
            *keys,
            starts - base,
            ends - base,
            anchors,
            fingerprints(text_bytes.values, starts, ends),
        )

    schema = "doc_id bigint, version bigint, start int, end int, anchor bigint, digest bigint"
    segments = stage(map_blocks(texts, extract_segments, schema), "segments")
    shared_anchors = (
        segments.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    return salted_join(
        segments, stage(shared_anchors, "anchors"), ["anchor"], "left_semi"
    )


def split_anchored_segments(texts: Ragged, length: int, anchor_size: int) -> Spans:
    """Return each segment's anchor, start and end. Every window belongs to exactly one segment."""
    segments = []
    for offset, text_slice in texts.slices(length - 1):
        anchors, starts, ends = _segment_slice(text_slice, length, anchor_size)
        segments.append((anchors, starts + offset, ends + offset))
    return tuple(map(np.concatenate, zip(*segments)))


def _segment_slice(texts: Ragged, length: int, anchor_size: int) -> Spans:
    hashes = hash_byte_windows(texts.values, anchor_size)
    min_hashes = hashes
    hashes_per_window = length - anchor_size + 1
    covered = 1
    while step := min(covered, hashes_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    is_boundary = np.zeros(len(min_hashes) + 1, bool)
    has_window = texts.sizes >= length
    is_boundary[1:-1] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[texts.bounds[:-1][has_window]] = is_boundary[
        texts.bounds[1:][has_window] - length + 1
    ] = True
    # A run can contain two equal windows only if its anchor leaves the window and an equal hash replaces it.
    # Splitting at the first such position prevents that anchor from being counted as unique.
    replacements = (
        np.flatnonzero(
            (hashes[: len(min_hashes)] == min_hashes)[:-1] & ~is_boundary[1:-1]
        )
        + 1
    )
    is_boundary[
        replacements[
            find_run_starts(np.searchsorted(np.flatnonzero(is_boundary), replacements))
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    within_text = (
        boundaries[:-1] + length <= texts.bounds[texts.owner_of(boundaries[:-1]) + 1]
    )
    run_starts = boundaries[:-1][within_text]
    stops = boundaries[1:][within_text]
    # The anchor never changes in periodic text, so split long runs as well.
    n_segments = -(-(stops - run_starts) // hashes_per_window)
    starts = np.repeat(run_starts, n_segments) + hashes_per_window * ranges(
        0, n_segments
    )
    stops = np.minimum(starts + hashes_per_window, np.repeat(stops, n_segments))
    return min_hashes[starts].view(np.int64), starts, stops + length - 1


@stored
def _fetch_open_forms(forms: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch the bytes, as `text`, of all `n_forms` forms of each anchor with a single-copy form."""
    anchor_stats = forms.groupBy("anchor").agg(
        count("*").alias("n_forms"), F.min("copies").alias("fewest")
    )
    unresolved = salted_join(
        forms, stage(anchor_stats.filter("fewest = 1"), "anchors"), ["anchor"], "inner"
    )
    span = struct("start", "end", *_FORM_KEY, "n_forms")
    spans_by_text = unresolved.groupBy(ROW_KEY).agg(collect_list(span).alias("spans"))

    def fetch_forms(block: pa.RecordBatch) -> Columns:
        text_bytes = to_utf8_bytes(block["text"])
        spans = block["spans"].flatten()
        buffer, (_, starts, ends) = text_bytes.values.tobytes(), _flatten_span_lists(
            block["spans"], text_bytes
        )
        form_bytes = [
            buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return *map(spans.field, [*_FORM_KEY, "n_forms"]), form_bytes

    schema = "anchor bigint, digest bigint, n_forms bigint, text binary"
    return map_blocks(texts.join(spans_by_text, ROW_KEY), fetch_forms, schema)


def _find_duplicates_in_forms(forms: DataFrame, length: int) -> DataFrame:
    def sort_suffixes(batches: Batches) -> Iterator[Columns]:
        for block in iter_grouped_blocks(batches, "anchor"):
            text_bytes = to_utf8_bytes(block["text"])
            windows = _find_duplicate_windows(text_bytes, length)
            row_indices, starts, ends = _merge_spans(
                text_bytes.owner_of(windows), windows, windows + length
            )
            keys = [block[name].take(row_indices) for name in _FORM_KEY]
            base = text_bytes.bounds[row_indices]
            yield *keys, starts - base, ends - base

    by_anchor = (
        forms.select(*_FORM_KEY, "text")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_partitions(
        by_anchor, sort_suffixes, "anchor bigint, digest bigint, start int, end int"
    )


def _find_duplicate_windows(forms: Ragged, length: int) -> np.ndarray:
    is_window, is_duplicate = np.zeros((2, len(forms.values)), bool)
    is_window[ranges(forms.bounds[:-1], forms.sizes - length + 1)] = True
    suffix_array = build_suffix_array(forms.values, length)
    suffix_array = suffix_array[is_window[suffix_array]]
    matches_next = build_lcp_array(forms.values, suffix_array, length) == length
    is_duplicate[suffix_array[:-1][matches_next]] = is_duplicate[
        suffix_array[1:][matches_next]
    ] = True
    return np.flatnonzero(is_duplicate)


def _flatten_span_lists(span_lists: pa.Array, texts: Ragged) -> Spans:
    """Flatten a column of span lists into row indices and block-relative start and end offsets."""
    spans = span_lists.flatten()
    sizes = span_lists.value_lengths().fill_null(0).to_numpy()
    row_indices = np.repeat(np.arange(len(texts)), sizes)
    base = texts.bounds[row_indices]
    return (
        row_indices,
        base + spans.field("start").to_numpy(),
        base + spans.field("end").to_numpy(),
    )


def _to_span_lists(
    texts: Ragged, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    base = texts.bounds[row_indices]
    spans = pa.StructArray.from_arrays([starts - base, ends - base], ["start", "end"])
    return Ragged.of_sizes(
        spans, np.bincount(row_indices, minlength=len(texts))
    ).to_lists()


def _merge_spans(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Spans:
    """Merge adjacent or overlapping spans within each text. Spans must be in ascending order."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > max_ends[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    return (
        row_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        max_ends[is_boundary[1:]],
    )
