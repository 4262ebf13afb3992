"""A bidirectional FM-index over delimited words, with batched search.

A pattern is represented by two suffix array intervals: its own in the text, and its reverse's in
the reversed text. Keeping them in sync allows extension in either direction (Lam et al., "High
throughput short read alignment via bi-directional BWT", 2009).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from offercast.llm.arrays import to_code_points

_END, _DELIMITER, _FIRST_LETTER = range(3)
_LEFT, _RIGHT = -1, 1
# Each search state is a column with these fields: the starts of its two intervals, their size,
# the text position of the next letter to read, and the query index.
_FORWARD, _BACKWARD, _SIZE, _PLACE, _QUERY = range(5)
_MAX_BRANCHES = 2**20


class WordIndex:
    """An FM-index of distinct, non-empty words."""

    def __init__(self, words: Sequence[str]):
        code_points = to_code_points(words)
        alphabet, symbols = np.unique(code_points.values, return_inverse=True)
        self._text = np.insert(symbols + _FIRST_LETTER, code_points.bounds, _DELIMITER)
        self._starts = code_points.bounds + np.arange(1, len(words) + 2)
        self._n_symbols = len(alphabet) + _FIRST_LETTER
        self._sides = {
            _LEFT: _BurrowsWheelerTransform(self._text),
            _RIGHT: _BurrowsWheelerTransform(self._text[::-1]),
        }

    def near_pairs(
        self, word_ids: np.ndarray, edit_starts: np.ndarray, edit_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each of `word_ids` with the words one edit away, within `[edit_start, edit_end)`.

        An edit either deletes the last letter in a run of equal letters or substitutes a greater
        letter. Two words at distance one are thus paired in only one direction, at one position.
        """
        first_pos = self._starts[word_ids] + edit_starts
        last_pos = self._starts[word_ids] + edit_ends - 1
        directions = np.where(
            edit_starts >= self._starts[word_ids + 1] - 2 - last_pos, _RIGHT, _LEFT
        )
        batch_size = max(1, _MAX_BRANCHES // self._n_symbols)
        for direction in (_LEFT, _RIGHT):
            queries = np.flatnonzero(directions == direction)
            for batch in np.split(queries, range(batch_size, len(queries), batch_size)):
                for matches in self._search(
                    first_pos[batch], last_pos[batch], direction
                ):
                    delimiters = self._sides[_LEFT].suffixes[matches[_FORWARD]]
                    yield word_ids[batch[matches[_QUERY]]], np.searchsorted(
                        self._starts, delimiters + 1
                    )

    def _search(
        self, first_pos: np.ndarray, last_pos: np.ndarray, direction: int
    ) -> Iterator[np.ndarray]:
        """Match exactly in the opposite direction first, then extend in `direction` with one edit."""
        pivots = first_pos if direction == _RIGHT else last_pos
        exact = np.zeros((5, len(pivots)), np.int64)
        exact[_SIZE], exact[_PLACE] = len(self._text) + 1, pivots - direction
        exact[_QUERY] = np.arange(len(pivots))
        exact = self._to_delimiter(exact, -direction)
        exact[_PLACE] = pivots[exact[_QUERY]]
        while exact.size:
            pos, query = exact[_PLACE], exact[_QUERY]
            editable = (first_pos[query] <= pos) & (pos <= last_pos[query])
            # An interval of size one contains only the query word itself.
            exact = exact[:, editable & (exact[_SIZE] > 1)]
            query_symbols = self._text[exact[_PLACE]]
            deletions = exact[:, query_symbols != self._text[exact[_PLACE] + 1]]
            deletions[_PLACE] += direction
            low = exact[_FORWARD if direction == _LEFT else _BACKWARD]
            state_indices, symbols = self._sides[direction].symbols_in(
                low, low + exact[_SIZE]
            )
            is_greater = symbols > query_symbols[state_indices]
            substitutions = self._extended(
                exact[:, state_indices[is_greater]], symbols[is_greater], direction
            )
            yield self._to_delimiter(np.hstack([deletions, substitutions]), direction)
            exact = self._extended(exact, query_symbols, direction)

    def _to_delimiter(self, states: np.ndarray, direction: int) -> np.ndarray:
        """Extend each state through the rest of its word and delimiter, returning the matches."""
        finished = [states[:, :0]]
        while states.size:
            symbols = self._text[states[_PLACE]]
            states = self._extended(states, symbols, direction)
            has_match = states[_SIZE] > 0
            at_end = symbols == _DELIMITER
            finished.append(states[:, has_match & at_end])
            states = states[:, has_match & ~at_end]
        return np.hstack(finished)

    def _extended(
        self, states: np.ndarray, symbols: np.ndarray, direction: int
    ) -> np.ndarray:
        primary, opposite = (
            (_FORWARD, _BACKWARD) if direction == _LEFT else (_BACKWARD, _FORWARD)
        )
        extended, low = states.copy(), states[primary]
        low, high, n_smaller = self._sides[direction].follow(
            low, low + states[_SIZE], symbols
        )
        extended[primary], extended[_SIZE] = low, high - low
        extended[opposite] += n_smaller
        extended[_PLACE] += direction
        return extended


class _BurrowsWheelerTransform:
    """The symbol preceding each sorted suffix, as a wavelet matrix with one rank array per bit."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, _END)
        self.suffixes = _build_suffix_array(text)
        symbols = text[self.suffixes - 1]
        self._levels = []
        for bit in reversed(range(int(text.max()).bit_length())):
            is_set = symbols >> bit & 1 == 1
            rank1 = np.append(0, np.cumsum(is_set)).astype(np.int32)
            self._levels.append((bit, rank1, len(text) - int(rank1[-1])))
            symbols = np.concatenate([symbols[~is_set], symbols[is_set]])
        # Equal symbols are now contiguous, but the groups are not in suffix array order.
        _, group_starts, counts = np.unique(
            symbols, return_index=True, return_counts=True
        )
        self._shifts = np.cumsum(counts) - counts - group_starts

    def follow(
        self, low: np.ndarray, high: np.ndarray, symbols: np.ndarray
    ) -> list[np.ndarray]:
        """Run one backward search step: return the new intervals and counts of smaller symbols."""
        n_smaller = np.zeros_like(low)
        for bit, rank1, n_zeros in self._levels:
            rank_low = rank1[low]
            rank_high = rank1[high]
            is_set = symbols >> bit & 1 == 1
            n_smaller += is_set * (high - low - rank_high + rank_low)
            low = np.where(is_set, n_zeros + rank_low, low - rank_low)
            high = np.where(is_set, n_zeros + rank_high, high - rank_high)
        return [low + self._shifts[symbols], high + self._shifts[symbols], n_smaller]

    def symbols_in(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return each interval's distinct BWT symbols as two rows: interval indices and symbols."""
        nodes = np.array([np.arange(len(low)), np.zeros_like(low), low, high])
        for bit, rank1, n_zeros in self._levels:
            ranks, zero_children, one_children = rank1[nodes[2:]], nodes, nodes.copy()
            zero_children[2:] -= ranks
            one_children[1] |= 1 << bit
            one_children[2:] = n_zeros + ranks
            nodes = np.hstack(
                [
                    branch[:, branch[2] < branch[3]]
                    for branch in (zero_children, one_children)
                ]
            )
        return nodes[:2]


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the unique minimum."""
    ranks, prefix_length = text, 1
    while ranks.max() < len(text) - 1:
        ranks = np.unique(
            ranks << 32 | np.roll(ranks, -prefix_length), return_inverse=True
        )[1]
        prefix_length *= 2
    return np.argsort(ranks)
