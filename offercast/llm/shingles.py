"""Word shingle sets, their signatures, and exact Jaccard similarity within a block of texts."""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from offercast.llm.arrays import (
    Ragged,
    Words,
    gram_hashes,
    mix64,
    ranges,
    find_run_starts,
    extract_byte_spans,
    to_utf8_bytes,
)

_MATRIX_CELLS = 2**21


def _tokenize(column: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
    texts = to_utf8_bytes(column)
    data = np.frombuffer(texts.values.tobytes().lower(), np.uint8)
    in_token = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    return Words.split(Ragged(data, texts.bounds), in_token)


def _build_shingle_sets(
    words: Ragged, n: int, ngram_fn: Callable[[np.ndarray, int], np.ndarray]
) -> Ragged:
    """Return each text's distinct n-grams, zero-padding non-empty texts to at least `n` words."""
    padding = np.where(words.sizes > 0, np.maximum(n - words.sizes, 0), 0)
    values = np.insert(words.values, np.repeat(words.bounds[1:], padding), 0)
    padded = Ragged.of_sizes(values, words.sizes + padding)
    sizes = np.maximum(padded.sizes - n + 1, 0)
    ngrams = Ragged.of_sizes(
        ngram_fn(values, n)[ranges(padded.bounds[:-1], sizes)], sizes
    )
    for row in ngrams.rows():
        row.sort()
    run_starts = find_run_starts(ngrams.owners(), ngrams.values)
    return Ragged(ngrams.values[run_starts], np.searchsorted(run_starts, ngrams.bounds))


def hashed_shingles(column: pa.Array, n: int) -> Ragged:
    """Return each text's set of `n`-word shingles as 64-bit hashes that are stable across tasks."""
    return _build_shingle_sets(_tokenize(column).hashes(), n, gram_hashes)


def numbered_shingles(column: pa.Array, n: int) -> Ragged:
    """Return each text's shingle set as collision-free ids, comparable only within this column."""

    def dictionary_encode(values: pa.Array) -> np.ndarray:
        return values.dictionary_encode().indices.to_numpy().astype(np.int64) + 1

    def encode_ngrams(word_ids: np.ndarray, n: int) -> np.ndarray:
        ngrams = word_ids
        for shift in range(1, n):
            ngrams = dictionary_encode(pa.array(ngrams[:-1] << 32 | word_ids[shift:]))
        return ngrams

    words = _tokenize(column)
    word_ids = dictionary_encode(
        extract_byte_spans(words.texts.values, words.starts, words.ends)
    )
    return _build_shingle_sets(words.by_text(word_ids), n, encode_ngrams)


class BandAssignment(NamedTuple):
    """Assignments of sets (indexed by `owner`) to size bands.

    A similar set in the same `band` differs by fewer than `needed` shingles.
    """

    owner: np.ndarray
    band: np.ndarray
    n_segments: np.ndarray
    needed: np.ndarray


class Subsets(NamedTuple):
    """Shingle sets partitioned into one subset per band assignment and segment.

    The first three arrays have one entry per subset. The last two hold each shingle's hash and
    subset index.
    """

    placement: np.ndarray
    segment: np.ndarray
    signature: np.ndarray
    shingle: np.ndarray
    subset_of_shingle: np.ndarray


class SignatureScheme:
    """Similarity threshold and set partitioning scheme for finding pairs of similar texts.

    Two sets with a Jaccard similarity of at least t differ by at most (1 - t) / t times the size of
    the smaller. A pair is matched in the smaller set's size band, so a set is also assigned to the
    band below its own if that could hold a similar set. Each band hashes shingles into slightly
    more segments than any of its sets needs, so that segments shared by many sets can be skipped.
    The threshold is stored as the exact fraction `part` / `whole`.
    """

    def __init__(self, shingle_words: int, threshold: float):
        if shingle_words < 1 or not 0.01 <= threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie between 0.01 and 1"
            )
        self.shingle_words = shingle_words
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )
        upper_bounds = [4]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(math.ceil(upper_bounds[-1] * max(1.5, 1 / threshold)))
        self._tops = np.array(upper_bounds)

    def _needed(self, sizes: np.ndarray) -> np.ndarray:
        return (self.whole - self.part) * sizes // self.part + 1

    def place(self, sizes: np.ndarray) -> BandAssignment:
        """Assign sets of the given sizes to bands, in ascending order. Empty sets get no band."""
        min_band = np.searchsorted(self._tops, -(-sizes * self.part // self.whole))
        n_bands = np.where(
            sizes > 0, np.searchsorted(self._tops, sizes) - min_band + 1, 0
        )
        set_ids = np.repeat(np.arange(len(sizes)), n_bands)
        band = ranges(min_band, n_bands)
        n_segments = self._needed(self._tops[band]) * 11 // 10 + 3
        n_required = self._needed(np.minimum(sizes[set_ids], self._tops[band]))
        return BandAssignment(set_ids, band, n_segments, n_required)

    @staticmethod
    def split(sets: Ragged, bands: BandAssignment) -> Subsets:
        """Partition each set into segments and compute a signature for each subset.

        A signature sums the subset's hashes, so a shingle can be removed by subtraction.
        """
        assignment_ids = np.repeat(np.arange(len(bands.owner)), bands.n_segments)
        segment = ranges(0, bands.n_segments)
        sizes = sets.sizes[bands.owner]
        signature = mix64(
            (bands.band[assignment_ids] + 1 << 32 | segment).view(np.uint64)
        )
        shingle = sets.values[ranges(sets.bounds[bands.owner], sizes)]
        high_bits = (shingle >> np.uint64(34)).view(np.int64)
        subset = high_bits * np.repeat(bands.n_segments, sizes) >> 30
        subset += np.repeat(np.cumsum(bands.n_segments) - bands.n_segments, sizes)
        np.add.at(signature, subset, shingle)
        return Subsets(
            assignment_ids,
            segment,
            signature.view(np.int64),
            shingle.view(np.int64),
            subset,
        )

    def spanning_links(self, sets: Sequence[np.ndarray]) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph over `sets`."""
        sizes = np.array([len(members) for members in sets])
        overlaps = _count_intersections(sets)
        is_similar = self.whole * overlaps >= self.part * (
            sizes[:, None] + sizes - overlaps
        )
        unvisited = np.ones(len(sets), bool)
        for root in range(len(sets)):
            stack = [root] if unvisited[root] else []
            unvisited[root] = False
            while stack:
                neighbours = np.flatnonzero(
                    is_similar[node := stack.pop()] & unvisited
                ).tolist()
                unvisited[neighbours] = False
                stack += neighbours
                yield from ((node, neighbour) for neighbour in neighbours)


def _count_intersections(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying indicator matrices.

    Only the off-diagonal entries are valid.
    """
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    set_ids = set_ids[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    overlaps = np.zeros((len(sets), len(sets)))
    n_columns = np.count_nonzero(is_shared)
    chunk_size = max(1, min(n_columns, _MATRIX_CELLS // len(sets)))
    for start in range(0, n_columns, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        matrix = np.zeros((len(sets), chunk_size), np.float32)
        matrix[set_ids[in_chunk], columns[in_chunk] - start] = 1
        overlaps += matrix @ matrix.T
    return overlaps.astype(np.int64)
