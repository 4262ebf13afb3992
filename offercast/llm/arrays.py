"""Vectorized NumPy helpers that process a batch of texts without per-character Python loops."""

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

# Longer texts are processed in slices to bound the size of intermediate arrays.
SLICE = 2**20

# Odd 64-bit multipliers with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# Kana and Han characters, which are written without spaces between words.
_FIRST_UNSPACED, _LAST_UNSPACED = 0x3040, 0x9FFF
_WORD_END_PATTERN = re.compile(r"(?<=[^\W_])\s|\Z")


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored in a flat array: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: Sequence[int]) -> "Ragged":
        return cls(values, np.append(0, np.cumsum(sizes, dtype=np.int64)))

    @classmethod
    def joined(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the results of consecutive slices, each of which has an entry for every row."""
        return cls(
            np.concatenate([part.values for part in parts]),
            sum(part.bounds for part in parts),
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def owner_of(self, indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, indices, "right") - 1

    def rows(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def slices(self, overlap: int) -> Iterator[tuple[int, "Ragged"]]:
        """Yield (offset, slice) pairs; each window of `overlap` + 1 values fits in exactly one slice.

        Every slice has an entry for every row. Rows outside the slice are empty.
        """
        for start in range(0, max(1, len(self.values) - overlap), SLICE):
            values = self.values[start : start + SLICE + overlap]
            yield start, Ragged(values, (self.bounds - start).clip(0, len(values)))

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def to_utf8_bytes(column: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes in a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a column without nulls as UTF-8, replacing invalid bytes with U+FFFD."""
    return [
        raw.decode(errors="replace")
        for raw in column.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(texts: Sequence[str]) -> Ragged:
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
    return Ragged.of_sizes(codes, [len(text) for text in texts])


def iter_word_aligned_slices(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, Ragged]]:
    """Yield (offsets, code points) for slices of `texts`, split where whitespace follows a word.

    Every slice has one row per text. The offsets give the slice's start relative to each text.
    """
    joined, start, end = "".join(texts), 0, -1
    bounds = np.cumsum([0, *map(len, texts)])
    while end < len(joined):
        end = _WORD_END_PATTERN.search(joined, start + SLICE).start()
        codes = np.frombuffer(joined[start:end].encode("utf-32-le"), np.int32)
        yield start - bounds[:-1], Ragged(codes, (bounds - start).clip(0, end - start))
        start = end


class CharacterTable:
    """A lazy lookup table that calls `char_fn` once per code point. It must return an int >= 0."""

    def __init__(self, char_fn: Callable[[str], int], dtype: type = np.int32):
        self._rule = char_fn
        self._answers = np.full(sys.maxunicode + 1, -1, dtype)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        results = self._answers.take(codes)
        if results.min(initial=0) < 0:
            for code in np.unique(codes[results < 0]).tolist():
                self._answers[code] = self._rule(chr(code))
            results = self._answers.take(codes)
        return results


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every offset from 0 to `len(data)` inclusive."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of `size` bytes, indexed by start offset."""
    hashed_len = min(size, 8)
    hashes = mix64(sliding_uint64(data)[:-hashed_len] & LOW_BYTE_MASKS[hashed_len])
    while step := min(hashed_len, size - hashed_len):
        hashes, shifted = (
            hashes[:-step] * (mix64(np.uint64([hashed_len])) | np.uint64(1)),
            hashes[step:],
        )
        hashes += shifted
        hashed_len += step
    return hashes


def extract_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte spans into a binary column. The spans must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(
        np.int64, copy=False
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans_and_gaps = pa.Array.from_buffers(pa.large_binary(), 2 * len(starts), buffers)
    return spans_and_gaps.take(np.arange(0, len(spans_and_gaps), 2))


def fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit hash of each byte span. Intended for spans much longer than a word."""
    raw = data.tobytes()
    spans = map(raw.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(starts)
    ).view(np.int64)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Combine each window of `n` consecutive hashes into an n-gram hash, indexed by start position."""
    ngrams = hashes
    for shift in range(1, n):
        ngrams = mix64(ngrams[:-1])
        ngrams += hashes[shift:]
    return ngrams


class HashSet:
    """An immutable set of 64-bit hashes. A bitmap rejects most non-members before binary search."""

    _BITS = 20

    def __init__(self, hashes: Sequence[int]):
        self._sorted = np.sort(np.array(hashes, np.uint64))
        self._bitmap = np.zeros(2**self._BITS, bool)
        self._bitmap[self._slots(self._sorted)] = True

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self._BITS)).view(np.int64)

    def places_in(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the `hashes` that are in this set."""
        candidate_idx = np.flatnonzero(self._bitmap.take(self._slots(hashes)))
        insertion_idx = np.searchsorted(self._sorted, hashes[candidate_idx])
        return candidate_idx[
            self._sorted.take(insertion_idx, mode="clip") == hashes[candidate_idx]
        ]


@dataclass(frozen=True)
class Words:
    """Start and end offsets of the words in a batch of texts."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def split(
        cls, texts: Ragged, word_mask: np.ndarray, standalone_idx: Sequence[int] = ()
    ) -> "Words":
        """Tokenize each text into runs of `word_mask`, also splitting around each `standalone_idx`."""
        continues_word = np.zeros(len(word_mask) + 1, bool)
        np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
        standalone_idx = np.asarray(standalone_idx, np.int64)
        continues_word[
            np.concatenate([texts.bounds, standalone_idx, standalone_idx + 1])
        ] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        return cls(texts, starts, np.flatnonzero(word_mask & ~continues_word[1:]) + 1)

    def by_text(self, values: np.ndarray) -> Ragged:
        """Group per-word values into one row per text."""
        return Ragged(values, np.searchsorted(self.starts, self.texts.bounds))

    def spans(self, offsets: np.ndarray) -> np.ndarray:
        """Return word starts and ends as two rows, each shifted by the offset of its text."""
        shift = np.repeat(offsets, self.by_text(self.starts).sizes)
        return np.array([self.starts + shift, self.ends + shift], np.int32)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        itemsize = self.texts.values.itemsize
        blocks = sliding_uint64(self.texts.values.view(np.uint8))
        starts = self.starts * itemsize
        sizes = (self.ends - self.starts) * itemsize
        hashes = mix64(
            blocks[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip")
        ) + sizes.view(np.uint64)
        long_word_idx = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offset = 8 * ranges(1, tail_counts)
        tail_blocks = blocks[starts[word_idx] + offset] & LOW_BYTE_MASKS.take(
            sizes[word_idx] - offset, mode="clip"
        )
        np.add.at(hashes, word_idx, mix64(mix64(tail_blocks) + offset.view(np.uint64)))
        return self.by_text(mix64(hashes))


def _normalize_char(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LMN" else 0
    )


_NORMALIZED_CHARS = CharacterTable(_normalize_char)


@dataclass(frozen=True)
class PlainWords:
    """Normalized words: lowercased alphanumeric runs. Each Kana or Han character is its own word.

    `hashes` has one row per text. `starts` and `ends` are character offsets within each word's text.
    """

    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "PlainWords":
        hashes, spans = [], []
        for offsets, code_points in iter_word_aligned_slices(texts):
            normalized = _NORMALIZED_CHARS(code_points.values)
            unspaced_idx = np.flatnonzero(
                (normalized >= _FIRST_UNSPACED) & (normalized <= _LAST_UNSPACED)
            )
            words = Words.split(
                Ragged(normalized, code_points.bounds), normalized > 0, unspaced_idx
            )
            hashes.append(words.hashes())
            spans.append(words.spans(offsets))
        return cls(Ragged.joined(hashes), *np.hstack(spans))

    def span(self, start: int, stop: int) -> tuple[int, int]:
        """Return the character span covering the words from `start` to `stop` (exclusive)."""
        return self.starts.item(start), self.ends.item(stop - 1)
