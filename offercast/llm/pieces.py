"""Approximate matching of benchmark items in a block of texts, using seed n-grams ("pieces")."""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np

from offercast.llm.arrays import (
    HashSet,
    PlainWords,
    Ragged,
    gram_hashes,
    mix64,
    ranges,
    find_run_starts,
)

_MAX_PIECE_WORDS = 8
# Items are split evenly unless a piece is shared by more than `_MOST_SHARERS` items. Pieces are
# then reselected, in segments of `_PIECES_PER_STRETCH` pieces of an item.
_MOST_SHARERS, _PIECES_PER_STRETCH = 4, 64
_WORDS_AT_ONCE = 2**18


def choose_pieces(items: Ragged, n_pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of `n_pieces` rare, non-overlapping pieces of each item."""
    item_idx = np.repeat(np.arange(len(items)), n_pieces)
    piece_idx = ranges(0, n_pieces)
    split_points = (
        items.sizes[item_idx]
        * np.array([piece_idx, piece_idx + 1])
        // n_pieces[item_idx]
    )
    starts, ends = items.bounds[item_idx] + split_points
    lengths = np.minimum(ends - starts, _MAX_PIECE_WORDS)
    is_frequent = (
        _count_occurrences(_hash_pieces(items.values, starts, lengths)) > _MOST_SHARERS
    )
    if not is_frequent.any():
        return starts, lengths

    costs = _estimate_hits(items.values)
    first_pieces = np.flatnonzero(piece_idx % _PIECES_PER_STRETCH == 0)
    counts = np.diff(first_pieces, append=len(item_idx))
    shapes = np.column_stack(
        [ends[first_pieces + counts - 1] - starts[first_pieces], counts]
    )
    shapes[~np.logical_or.reduceat(is_frequent, first_pieces)] = 0
    for size, count in np.unique(shapes[shapes[:, 0] > 0], axis=0).tolist():
        same_shape = first_pieces[(shapes == (size, count)).all(axis=1)]
        for batch in np.array_split(
            same_shape, -(-len(same_shape) * size // _WORDS_AT_ONCE)
        ):
            base = starts[batch, None]
            pieces = batch[:, None] + np.arange(count)
            offsets, lengths[pieces] = find_min_cost_pieces(
                costs[:, base + np.arange(size)], count
            )
            starts[pieces] = base + offsets
    return starts, lengths


def find_min_cost_pieces(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the starts and lengths of the `count` pieces with minimum total cost per segment.

    Segments have equal length, and `costs` is indexed by [piece length - 1, segment, start]. This
    is the optimal seed problem (Xin et al., 2016), solved by dynamic programming over the number
    of pieces.
    """
    max_length, n_segments, size = costs.shape
    min_cost = np.zeros((n_segments, size + 1))
    backpointers = []
    for _ in range(count):
        candidate_costs = np.full((max_length, n_segments, size + 1), np.inf)
        for n in range(1, min(max_length, size) + 1):
            candidate_costs[n - 1, :, n:] = (
                min_cost[:, :-n] + costs[n - 1, :, : size + 1 - n]
            )
        min_cost = np.minimum.accumulate(
            cost_by_end := candidate_costs.min(axis=0), axis=1
        )
        last_end = np.maximum.accumulate(
            (cost_by_end == min_cost) * np.arange(size + 1), axis=1
        )
        backpointers.append(
            (
                last_end.astype(np.int32),
                candidate_costs.argmin(axis=0).astype(np.int8) + 1,
            )
        )
    segments = np.arange(n_segments)
    limit = size
    pieces = []
    for last_end, lengths in reversed(backpointers):
        end = last_end[segments, limit]
        pieces.append((limit := end - lengths[segments, end], lengths[segments, end]))
    return np.array(pieces[::-1]).transpose(1, 2, 0)


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse]


def _estimate_hits(words: np.ndarray) -> np.ndarray:
    """Estimate the hit rate of each candidate piece, indexed by [length - 1, start].

    The estimate is the piece's repeat rate in the items plus its probability under a unigram model.
    """
    costs = np.full((_MAX_PIECE_WORDS, len(words)), np.inf)
    ngram_probs = word_probs = _count_occurrences(words) / len(words)
    for n, row in enumerate(costs, start=1):
        row[: len(ngram_probs)] = (_count_occurrences(gram_hashes(words, n)) - 1) / len(
            words
        ) + ngram_probs
        ngram_probs = ngram_probs[:-1] * word_probs[n:]
    return costs


def _hash_pieces(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = words[starts]
    for n in range(1, _MAX_PIECE_WORDS):
        is_longer = lengths > n
        hashes[is_longer] = mix64(hashes[is_longer]) + words[starts[is_longer] + n]
    return hashes


def iter_ngram_hashes(
    words: Ragged, lengths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (slice offset, n-gram hashes) for each slice of `words` and each n in `lengths`."""
    for offset, chunk in words.slices(_MAX_PIECE_WORDS - 1):
        ngrams = chunk.values
        for n in range(1, max(lengths, default=0) + 1):
            if n in lengths:
                yield offset, ngrams
            ngrams = mix64(ngrams[:-1]) + chunk.values[n:]


class PieceIndex:
    """Inverted index from piece hashes to benchmark items or their excerpts.

    `pieces` holds the sorted hashes and `lengths` the distinct piece lengths.
    """

    def __init__(
        self,
        ids: Sequence[int],
        texts: Sequence[str],
        error_rate: float,
        excerpt: int | None,
    ):
        excerpts = [
            _split_into_excerpts(words, excerpt)
            for words in PlainWords.of(texts).hashes.rows()
        ]
        self._ids = [item_id for item_id, parts in zip(ids, excerpts) for _ in parts]
        rows = [words for parts in excerpts for words in parts]
        self._items = items = Ragged.of_sizes(
            np.hstack([np.uint64([]), *rows]), [*map(len, rows)]
        )
        rate = Fraction(str(error_rate))
        self._sizes = items.sizes
        self._budgets = np.array([int(rate * len(words)) for words in rows], np.int64)

        starts, lengths = choose_pieces(items, self._budgets + 1)
        hashes = _hash_pieces(items.values, starts, lengths)
        self.lengths = np.unique(lengths).tolist()
        self.pieces = np.sort(hashes)
        self._piece_starts = starts[np.argsort(hashes)]
        self._known = HashSet(hashes)
        item_idx = items.owners()
        self._own_grams = {
            n: HashSet(_hash_ngrams_by_item(items.values, item_idx, n)) for n in (1, 2)
        }

    def matches(self, texts: Sequence[str]) -> Iterator[tuple]:
        """Yield the text index, item id, edit distance, item length and span of each match."""
        words, best_matches = PlainWords.of(texts), {}
        for windows in self._windows(words.hashes):
            for n in self._own_grams:
                windows = windows[
                    :, self._share_enough(words.hashes.values, windows, n)
                ]
            for item_idx, text_idx, start, stop in windows.T.tolist():
                current_best = best_matches.get(
                    (text_idx, item_idx), (self._budgets.item(item_idx) + 1, 0)
                )
                if current_best > (0, start):
                    passage = words.hashes.values[start:stop].tolist()
                    distance, end = find_best_match(self._pattern(item_idx), passage)
                    best_matches[text_idx, item_idx] = min(
                        current_best, (distance, start + end)
                    )
        for (text_idx, item_idx), (distance, end) in best_matches.items():
            pattern = self._pattern(item_idx)
            max_edits = self._budgets.item(item_idx)
            if distance <= max_edits:
                start = max(
                    words.hashes.bounds.item(text_idx), end - len(pattern) - max_edits
                )
                _, size = find_best_match(
                    pattern[::-1], words.hashes.values[start:end].tolist()[::-1]
                )
                yield text_idx, self._ids[item_idx], distance, len(
                    pattern
                ), *words.span(end - size, end)

    def _pattern(self, item_idx: int) -> list[int]:
        return self._items.values[
            slice(*self._items.bounds[item_idx : item_idx + 2])
        ].tolist()

    def _windows(self, words: Ragged) -> Iterator[np.ndarray]:
        """Yield batches of candidate windows around piece hits.

        Each column is one window: (item index, text index, start word, stop word).
        """
        positions, hits = [np.int64([])], [np.uint64([])]
        for offset, ngrams in iter_ngram_hashes(words, self.lengths):
            hit_idx = self._known.places_in(ngrams)
            positions.append(hit_idx + offset)
            hits.append(ngrams[hit_idx])
        positions = np.concatenate(positions)
        hits = np.concatenate(hits)
        first_pieces = np.searchsorted(self.pieces, hits)
        counts = np.searchsorted(self.pieces, hits, "right") - first_pieces
        for batch in _batch_by_size(counts):
            position = np.repeat(positions[batch], counts[batch])
            piece_idx = ranges(first_pieces[batch], counts[batch])
            item_idx = self._items.owner_of(self._piece_starts[piece_idx])
            text_idx = words.owner_of(position)
            aligned_start = (
                position - self._piece_starts[piece_idx] + self._items.bounds[item_idx]
            )
            max_edits = self._budgets[item_idx]
            start = np.maximum(aligned_start - max_edits, words.bounds[text_idx])
            stop = np.minimum(
                aligned_start + self._sizes[item_idx] + max_edits,
                words.bounds[text_idx + 1],
            )
            windows = np.array([item_idx, text_idx, start, stop])
            item_idx, text_idx, start, stop = windows = windows[
                :, np.lexsort(windows[::-1])
            ]
            run_starts = find_run_starts(
                item_idx, text_idx, np.cumsum(start > np.roll(stop, 1))
            )
            yield np.vstack(
                [windows[:3, run_starts], np.maximum.reduceat(stop, run_starts)]
            )

    def _share_enough(
        self, words: np.ndarray, windows: np.ndarray, n: int
    ) -> np.ndarray:
        """Return a mask of the windows that share enough n-grams with their item to match it.

        Each edit changes at most `n` of the item's n-grams, and a match must contain all the
        others (the q-gram lemma).
        """
        item_idx, _, start, stop = windows
        n_shared = np.zeros(len(item_idx), np.int64)
        for batch in _batch_by_size(stop - start):
            sizes = (stop - start)[batch]
            window_words = Ragged.of_sizes(words[ranges(start[batch], sizes)], sizes)
            ngrams = _hash_ngrams_by_item(
                window_words.values, np.repeat(item_idx[batch], sizes), n
            )
            hit_idx = self._own_grams[n].places_in(ngrams)
            n_shared[batch] = np.diff(np.searchsorted(hit_idx, window_words.bounds))
        return n_shared >= self._sizes[item_idx] + 1 - n * (self._budgets[item_idx] + 1)


def _hash_ngrams_by_item(words: np.ndarray, items: np.ndarray, n: int) -> np.ndarray:
    return gram_hashes(mix64(words + items.view(np.uint64)), n)


def _batch_by_size(sizes: np.ndarray) -> list[np.ndarray]:
    """Split the indices of `sizes` into consecutive batches of about `_WORDS_AT_ONCE` words."""
    return np.split(
        np.arange(len(sizes)), find_run_starts(np.cumsum(sizes) // _WORDS_AT_ONCE)
    )[1:]


def _split_into_excerpts(words: np.ndarray, size: int | None) -> list[np.ndarray]:
    if size is None or len(words) <= size:
        return [words] if len(words) else []
    last_start = len(words) - size
    return [
        words[start : start + size]
        for start in [*range(0, last_start, size // 2), last_start]
    ]


def find_best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    Uses Myers' bit-parallel algorithm: one column of the distance matrix is stored as two bit
    vectors, `v_pos` and `v_neg`, marking the rows with a positive or negative vertical delta.
    Python's arbitrary-precision integers allow patterns of any length.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) - 1
    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, start=1):
        match_mask = symbol_masks.get(symbol, 0)
        diagonal_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diagonal_zero | v_pos)
        h_neg = v_pos & diagonal_zero
        distance += bool(h_pos & last_bit) - bool(h_neg & last_bit)
        v_pos = (h_neg << 1 | ~(diagonal_zero | h_pos << 1)) & full_mask
        v_neg = h_pos << 1 & diagonal_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best
