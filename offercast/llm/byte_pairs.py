"""Byte-level BPE implemented with dynamic programming over prefixes.

Dropping the last token of an encoding leaves the encoding of a shorter prefix, so it is enough to
know the last token of every prefix: `count[i] = count[i - size(last[i])] + 1`. The last token
starts as the last byte and is merged leftwards while a merge rule applies, as determined by the
entries for shorter prefixes. Backtracking through `last` gives the token ids.

Merges never cross pre-tokenization word boundaries, so each distinct word in a block of texts is
encoded only once, vectorized across words.
"""

import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers.pre_tokenizers import ByteLevel

from offercast.errors import InputError
from offercast.llm.arrays import (
    CharacterTable,
    Ragged,
    to_code_points,
    ranges,
    extract_byte_spans,
    to_utf8_bytes,
)

BLOCK_BYTES = 2**20
MAX_FILE_BYTES = 2**26

_SYMBOL_BITS = 20
_CACHE_BITS = 20
# With fewer unfinished words than this, a plain loop is faster than vectorized operations.
_SMALL_BATCH_WORDS = 48
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# An apostrophe followed by one of these suffixes is split off as a separate word.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WORD_START_PATTERN = re.compile(r"(?<=\w)[ \n]")
_PRE_TOKENIZER = ByteLevel(add_prefix_space=False)


def _classify_char(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(_PRE_TOKENIZER.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _SPACE


_CHAR_CLASSES = CharacterTable(_classify_char, np.int8)


class _TextSegment(NamedTuple):
    """An independently encoded segment of a text, with its trailing special token, if any."""

    owner: int
    text: str
    special: str


class _WordBoundaries(NamedTuple):
    """Character offsets of all word `bounds`, and of positions where a prefix splits differently."""

    bounds: np.ndarray
    last_spaces: np.ndarray
    long_contractions: np.ndarray


def _pre_tokenize(texts: Ragged) -> _WordBoundaries:
    """Split like `ByteLevel`: into runs of one character class, with an optional leading space."""
    code_points = texts.values
    char_classes = _CHAR_CLASSES(texts.values)
    is_word_start, is_text_boundary = np.zeros((2, len(code_points) + 1), bool)
    is_text_boundary[texts.bounds] = True
    np.not_equal(char_classes[1:], char_classes[:-1], out=is_word_start[1:-1])
    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & is_word_start[1:] & ~is_text_boundary[1:]
    )
    is_word_start |= is_text_boundary
    split_spaces = last_spaces[~is_word_start[last_spaces]]
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    long_contractions = []
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
        if len(suffix) > 1:
            long_contractions.append(matches)
    return _WordBoundaries(
        np.flatnonzero(is_word_start), split_spaces, np.concatenate(long_contractions)
    )


def _encoded(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes, and the byte offsets of each character and the end."""
    data = np.frombuffer("".join([*texts, " "]).encode(), np.uint8)
    return data[:-1], np.flatnonzero(data & 0xC0 != 0x80)


def _bytes_to_unicode() -> list[str]:
    """Map the 256 bytes to vocabulary characters: visible ones unchanged, others from U+0100."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]


def _require_plain_bpe(tokenizer: dict) -> None:
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    added_tokens = tokenizer["added_tokens"]
    unsupported = [
        model["type"] != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        tokenizer["normalizer"] or pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        model.get("ignore_merges"),
        *(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        *(
            a is not b and a["content"] in b["content"]
            for a in added_tokens
            for b in added_tokens
        ),
        len(model.get("merges", ())) + 257 >= 2**_SYMBOL_BITS,
    ]
    if any(unsupported):
        raise InputError("the tokenizer is not a plain byte-level BPE")


class BytePairEncoder:
    """Byte-level BPE encoder that matches the `tokenizers` library and counts tokens per prefix.

    Symbols 0 to 255 are the bytes and symbol 256 + n is the result of the n-th merge, so lower
    symbols have merge priority. The highest symbol is a start-of-word sentinel that never merges.
    """

    def __init__(self, content: bytes):
        tokenizer = json.loads(content)
        _require_plain_bpe(tokenizer)
        symbols = {name: byte for byte, name in enumerate(_bytes_to_unicode())}
        self._merges: dict[int, int] = {}
        self._right_parts = [-1] * 256
        for merge in tokenizer["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise InputError(
                    "each token must come from one merge of earlier tokens"
                )
            self._merges[symbols[left] << _SYMBOL_BITS | symbols[right]] = len(symbols)
            self._right_parts.append(symbols[right])
            symbols[left + right] = len(symbols)
        self._edge = len(symbols)
        self._right_parts.append(-1)
        self._sizes = np.array([len(name) for name in symbols])
        self._ids = np.array(
            [tokenizer["model"]["vocab"][name] for name in symbols], np.uint32
        )
        self._special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, self._special_ids)) or '(?!)'})"
        )
        self._memo = np.full(2**_CACHE_BITS, -1)

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return the token ids of each text. A special token in a text maps to its single id."""
        ids_by_text: list[list[np.ndarray]] = [[] for _ in texts]
        for segment, ids in self._by_part(
            texts, lambda segments: self._ids_of([s.text for s in segments])
        ):
            ids_by_text[segment.owner].append(ids)
            if segment.special:
                ids_by_text[segment.owner].append(
                    np.array([self._special_ids[segment.special]], np.uint32)
                )
        return [np.concatenate(ids) for ids in ids_by_text]

    def prefix_counts(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Return one array per text, where entry n is the token count of `text[:n]`."""

        def count_prefix_tokens(segments: list[_TextSegment]) -> Ragged:
            return self._counts_of(
                [segment.text + segment.special for segment in segments]
            )

        counts_by_text = [[np.zeros(1, np.int32)] for _ in texts]
        for segment, counts in self._by_part(texts, count_prefix_tokens):
            if segment.special:
                counts[-1] = 1 + (counts[len(segment.text) - 1] if segment.text else 0)
            if len(counts):
                counts_by_text[segment.owner].append(
                    counts + counts_by_text[segment.owner][-1][-1]
                )
        return [np.concatenate(counts) for counts in counts_by_text]

    def _parts(self, texts: Sequence[str]) -> Iterator[_TextSegment]:
        """Split texts after special tokens, and split very long texts at word boundaries."""
        for text_index, full_text in enumerate(texts):
            splits = self._specials.split(full_text)
            for text, special in zip(splits[::2], [*splits[1::2], ""]):
                start = 0
                while boundary := _WORD_START_PATTERN.search(text, start + BLOCK_BYTES):
                    yield _TextSegment(text_index, text[start : boundary.start()], "")
                    start = boundary.start()
                yield _TextSegment(text_index, text[start:], special)

    def _by_part(
        self,
        texts: Sequence[str],
        process_batch: Callable[[list[_TextSegment]], Ragged],
    ) -> Iterator[tuple[_TextSegment, np.ndarray]]:
        batch, batch_chars = [], 0
        for segment in self._parts(texts):
            batch.append(segment)
            batch_chars += len(segment.text) + len(segment.special)
            if batch_chars >= BLOCK_BYTES:
                yield from zip(batch, process_batch(batch).rows())
                batch, batch_chars = [], 0
        yield from zip(batch, process_batch(batch).rows())

    def _ids_of(self, texts: Sequence[str]) -> Ragged:
        characters = to_code_points(texts)
        (data, byte_offsets), bounds = _encoded(texts), _pre_tokenize(characters).bounds
        word_rows, table, counts = self._solve(
            data, byte_offsets[bounds[:-1]], byte_offsets[bounds[1:]]
        )
        cells = table.bounds[1:] - 1
        tokens = Ragged.of_sizes(
            np.empty(counts[cells].sum(), np.uint32), counts[cells]
        )
        positions = tokens.bounds[1:] - 1
        while len(cells):
            symbols = table.values[cells]
            tokens.values[positions] = self._ids[symbols]
            has_more = counts[cells] > 1
            cells = (cells - self._sizes[symbols])[has_more]
            positions = positions[has_more] - 1
        sizes = tokens.sizes[word_rows]
        ids_by_word = Ragged.of_sizes(
            tokens.values[ranges(tokens.bounds[word_rows], sizes)], sizes
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.bounds[np.searchsorted(bounds, characters.bounds)],
        )

    def _counts_of(self, texts: Sequence[str]) -> Ragged:
        """Return the token count of the prefix ending at each character."""
        characters = to_code_points(texts)
        (data, byte_offsets), split = _encoded(texts), _pre_tokenize(characters)
        starts = byte_offsets[split.bounds[:-1]]
        sizes = np.diff(split.bounds)
        word_rows, table, counts = self._solve(
            data, starts, byte_offsets[split.bounds[1:]]
        )
        token_offsets = np.append(
            0, np.cumsum(counts[table.bounds[1:] - 1][word_rows])
        ).astype(np.int32)
        cells = np.repeat(table.bounds[word_rows] - starts, sizes) + byte_offsets[1:]
        totals = np.repeat(token_offsets[:-1], sizes) + counts[cells]

        # A prefix that stops inside "'re" ends in two words: the apostrophe and a letter.
        totals[split.long_contractions + 1] = totals[split.long_contractions] + 1
        # The last space of a run is split off only if a word follows, so not at the end of a prefix.
        space_runs = np.searchsorted(split.bounds, split.last_spaces) - 1
        word_rows, table, counts = self._solve(
            data, starts[space_runs], byte_offsets[split.last_spaces + 1]
        )
        totals[split.last_spaces] = (
            token_offsets[space_runs] + counts[table.bounds[1:] - 1][word_rows]
        )

        first_words = np.searchsorted(split.bounds, characters.bounds[:-1])
        return Ragged(
            totals - np.repeat(token_offsets[first_words], characters.sizes),
            characters.bounds,
        )

    def _solve(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, Ragged, np.ndarray]:
        """Fill the DP table: one row per distinct word, one cell per prefix, empty prefix first.

        Returns each input word's row index, the last symbols, and token counts in the same layout.
        """
        dict_encoded = extract_byte_spans(data, starts, ends).dictionary_encode()
        words = to_utf8_bytes(dict_encoded.dictionary)
        last = np.insert(words.values.astype(np.int64), words.bounds[:-1], self._edge)
        table = Ragged.of_sizes(last, words.sizes + 1)
        counts = np.zeros(len(last), np.int32)
        cells = table.bounds[:-1] + 1
        row_ends = table.bounds[1:]
        while len(cells) >= _SMALL_BATCH_WORDS:
            active_cells, symbols = cells, last[cells]
            while len(active_cells):
                symbols = self._swallow_all(
                    last[active_cells - self._sizes[symbols]], symbols
                )
                merged = np.flatnonzero(symbols > 0)
                active_cells = active_cells[merged]
                symbols = symbols[merged]
                last[active_cells] = symbols
            counts[cells] = counts[cells - self._sizes[last[cells]]] + 1
            unfinished = np.flatnonzero(cells + 1 < row_ends)
            cells = cells[unfinished] + 1
            row_ends = row_ends[unfinished]
        for first_cell, row_end in zip(cells.tolist(), row_ends.tolist()):
            for cell in range(first_cell, row_end):
                symbol, size = last.item(cell), 1
                while merged := self._swallow(last.item(cell - size), symbol):
                    symbol, size = merged, self._sizes.item(merged)
                last[cell], counts[cell] = symbol, counts.item(cell - size) + 1
        return dict_encoded.indices.to_numpy().astype(np.int64), table, counts

    def _swallow(self, left: int, right: int) -> int:
        """Return the symbol `right` merges into after a prefix ending in `left`, or 0 if none.

        Before `left` was formed, its right child was adjacent to `right`, and so on recursively.
        The lowest-ranked merge applies, provided its left symbol has not already been merged.
        """
        merged, rank_limit = 0, self._edge
        while left >= 0:
            if (
                symbol := self._merges.get(left << _SYMBOL_BITS | right, rank_limit)
            ) < rank_limit:
                merged = symbol
            rank_limit, left = left, self._right_parts[left]
        return merged

    def _swallow_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply `_swallow` to many pairs, using a fixed-size cache of packed pairs and results."""

        def hash_to_slots(pairs: np.ndarray) -> np.ndarray:
            return (pairs * 0x5851F42D4C957F2D >> 64 - _CACHE_BITS) & (
                2**_CACHE_BITS - 1
            )

        pairs = left << _SYMBOL_BITS | right
        entries = self._memo.take(hash_to_slots(pairs))
        if len(cache_misses := np.flatnonzero(entries >> _SYMBOL_BITS != pairs)):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            results = [
                self._swallow(*divmod(pair, 2**_SYMBOL_BITS))
                for pair in new_pairs.tolist()
            ]
            self._memo[hash_to_slots(new_pairs)] = new_entries = (
                new_pairs << _SYMBOL_BITS | results
            )
            entries[cache_misses] = new_entries[inverse]
        return entries & (2**_SYMBOL_BITS - 1)


@lru_cache(maxsize=1)
def encoder_of(content: bytes) -> BytePairEncoder:
    """Return the encoder for a tokenizer file, cached per process."""
    return BytePairEncoder(content)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate the local tokenizer file at `path` and broadcast its content for `encoder_of`."""
    with open(path, "rb") as file:
        content = file.read(MAX_FILE_BYTES + 1)
    if len(content) > MAX_FILE_BYTES or not content.lstrip().startswith(b"{"):
        raise InputError(
            f"{path} is not a JSON tokenizer of at most {MAX_FILE_BYTES:,} bytes"
        )
    encoder_of(content)
    return spark.sparkContext.broadcast(content)
