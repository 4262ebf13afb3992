"""A skip-chain conditional random field (CRF) for tagging entities in a batch of texts.

In addition to the edges between adjacent tokens, *skip edges* link each token to the next
occurrence of the same word in its text, at any distance, and to the next similar word (Sutton and
McCallum, "Collective segmentation and labeling of distant entities in information extraction",
2004). This lets one informative context label every mention. The graph has cycles, so marginals are
estimated by loopy belief propagation.

Only candidate entity tokens become nodes: those containing an uppercase letter or a digit, and
those following a colon, an equals sign or a quote. All others are non-entities used as context.

Edges only penalise differing labels, and a feature can have a positive weight for an entity type
only if it nearly always occurs with that type. Repeated mentions with no such evidence therefore
never add up to an entity.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched, product, starmap
from typing import NamedTuple

import numpy as np

from offercast.llm.arrays import (
    CharacterTable,
    Ragged,
    Words,
    mix64,
    ranges,
    iter_word_aligned_slices,
)

# Each character class is a bit flag. The shape of a token or gap combines its characters' flags.
_LOWER, _UPPER, _DIGIT, _SPACE, _NEWLINE, _OTHER, _TEXT_BORDER = (
    1 << bit for bit in range(7)
)
_PUNCTUATION_FLAGS = {
    char: 1 << bit
    for bit, chars in enumerate(
        [".", "!?", ",;", ":", "=", '"“”', "-'’", "_/+", "(", ")"], start=7
    )
    for char in chars
}
_TOKEN_CHAR_MASK = _LOWER | _UPPER | _DIGIT
_VALUE_PREFIX_MASK = (
    _PUNCTUATION_FLAGS[":"] | _PUNCTUATION_FLAGS["="] | _PUNCTUATION_FLAGS['"']
)
# Length of the prefix that similar words share, and the minimum word length for a skip edge.
_STEM, _SHORTEST_LINKED = 5, 3
# Edge types: adjacent tokens separated by a space, punctuation or both; same word; similar word.
_N_CHAINS, _N_EDGE_KINDS = 3, 5
# Number of leading feature templates that encode only shape. They always count against an entity.
_N_PLAIN_VIEWS = 2

# A message crosses one edge per sweep. Training texts are short, so they need fewer sweeps.
_MOST_SWEEPS = 100
_TRAINING_SWEEPS = 6
_SETTLED = 0.05
_TEXTS_PER_STEP = 100
_STEP_SIZE = 2.0
_DECAY = 0.002
# Feature selection thresholds: the fraction of a feature's nodes that must have one entity type
# (positive weight) or be non-entities (negative weights), and its minimum document frequency.
_SHARE_FOR = 0.95
_SHARE_AGAINST = 0.99
_LEAST_TEXTS = 8


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return (
            _DIGIT
            if category[0] == "N"
            else _UPPER if category in ("Lu", "Lt") else _LOWER
        )
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    return _PUNCTUATION_FLAGS.get(character, _OTHER)


_CHAR_CLASSES = CharacterTable(_classify_char)
_UNACCENTED_LETTERS = CharacterTable(
    lambda char: ord(unicodedata.normalize("NFD", char.lower())[0])
)


class _Tokens(NamedTuple):
    """Alphanumeric tokens. `words` ignores case and accents; each gap precedes its token."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    stems: np.ndarray
    shapes: np.ndarray
    gaps: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "_Tokens":
        parts = [cls._of_slice(*part) for part in iter_word_aligned_slices(texts)]
        tokens = cls(*map(np.concatenate, zip(*parts)))
        tokens.gaps[np.diff(tokens.owners, prepend=-1) > 0] = _TEXT_BORDER
        return tokens

    @staticmethod
    def _of_slice(offsets: np.ndarray, characters: Ragged) -> tuple:
        classes = np.append(_CHAR_CLASSES(characters.values), np.int32(0))
        letters = Ragged(_UNACCENTED_LETTERS(characters.values), characters.bounds)
        words = Words.split(letters, classes[:-1] & _TOKEN_CHAR_MASK > 0)
        stems = Words(
            letters, words.starts, np.minimum(words.ends, words.starts + _STEM)
        )
        boundaries = np.append(0, np.column_stack([words.starts, words.ends]))
        run_flags = np.bitwise_or.reduceat(classes, boundaries)
        hashes = words.hashes()
        shapes = (run_flags[1::2] << 3 | classes[words.starts]).astype(np.uint8)
        locations = hashes.owners().astype(np.int32), *words.spans(offsets)
        return (
            *locations,
            hashes.values,
            stems.hashes().values,
            shapes,
            run_flags[:-1:2],
        )


class SkipChainGraph:
    """The CRF graph for a batch of texts: nodes, their features, and edge endpoints by edge type.

    `excluded_spans` has one list per text. Tokens that start in these spans do not become nodes.
    """

    def __init__(
        self, texts: Sequence[str], excluded_spans: Sequence[Sequence[Span]] = ()
    ):
        self._tokens = tokens = _Tokens.of(texts)
        is_node = (tokens.shapes >> 3 > _LOWER) | (tokens.gaps & _VALUE_PREFIX_MASK > 0)
        is_node[
            _find_tokens_in_spans(tokens.owners, tokens.starts, excluded_spans)[0]
        ] = False
        self._places = positions = np.flatnonzero(is_node)
        nodes = [values[positions] for values in tokens]
        self.owners, self.starts, self.ends, words, stems, shapes, gaps = nodes

        gap_types = np.where(gaps == _SPACE, 0, np.where(gaps & _SPACE, 2, 1))
        # Punctuation plus a space breaks the chain, unless it follows an initial or a number.
        joinable = (gap_types < 2) | np.roll(
            (self.ends == self.starts + 1) | (shapes & _DIGIT > 0), 1
        )
        is_adjacent = (np.diff(positions, prepend=-2) == 1) & (
            gaps & _NEWLINE + _TEXT_BORDER == 0
        )
        self.continues = is_adjacent & joinable
        targets_by_type = [
            np.flatnonzero(self.continues & (gap_types == i)) for i in range(_N_CHAINS)
        ]
        self.edges = [np.array([targets - 1, targets]) for targets in targets_by_type]
        linkable = np.flatnonzero(self.ends - self.starts >= _SHORTEST_LINKED)
        word_edges = self._successive(linkable, words)
        self.edges += [
            word_edges,
            self._successive(np.setdiff1d(linkable, word_edges[1], True), stems),
        ]

    def __len__(self) -> int:
        return len(self._places)

    def _successive(self, nodes: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Link each node to the next with the same text and key, keeping the edge count linear."""
        nodes = nodes[np.argsort(keys[nodes], kind="stable")]
        a, b = endpoints = np.array([nodes[:-1], nodes[1:]])
        non_adjacent = self._places[b] > self._places[a] + 1
        return endpoints[
            :, (keys[a] == keys[b]) & (self.owners[a] == self.owners[b]) & non_adjacent
        ]

    def features(self) -> Iterator[np.ndarray]:
        """Yield an array per feature template, holding each node's feature hash or 0 if absent."""
        tokens = self._tokens

        def gather(values: np.ndarray, *offsets: int) -> list[np.ndarray]:
            return [
                values.take(self._places + n, mode="clip") * in_text[n] for n in offsets
            ]

        in_text = {
            n: (tokens.owners.take(positions, mode="clip") == self.owners)
            & (positions.view(np.uint64) < len(tokens.owners))
            for n in range(-2, 3)
            for positions in [self._places + n]
        }
        lengths = np.minimum(tokens.ends - tokens.starts, 20)
        digit_shapes = np.where(
            tokens.shapes >> 3 & _DIGIT, lengths << 6 | tokens.shapes, 0
        )
        prev2_word, prev_word, word, next_word, next2_word = gather(
            tokens.words, -2, -1, 0, 1, 2
        )
        prev_shape, shape, next_shape = gather(tokens.shapes, -1, 0, 1)
        prev_digit_shape, digit_shape, next_digit_shape = gather(digit_shapes, -1, 0, 1)
        gap, next_gap = gather(tokens.gaps, 0, 1)
        is_first_mention = np.ones(len(self), bool)
        is_first_mention[np.hstack(self.edges[_N_CHAINS:])[1]] = False
        templates = [
            [shape],
            [shape, is_first_mention],
            [word],
            [digit_shape],
            [digit_shape, gap, prev_digit_shape],
            [digit_shape, next_gap, next_digit_shape],
            [prev_word, gap],
            [prev_word, gap, shape, next_gap],
            [prev2_word, prev_word, gap],
            [prev2_word, prev_shape, gap, shape],
            [next_word, next_gap, shape],
            [next2_word, next_shape, shape],
        ]

        def hash_template(seed: int, template: list[np.ndarray]) -> np.ndarray:
            parts = [part.astype(np.uint64) for part in template]
            return reduce(
                lambda acc, x: mix64(acc + x), parts, mix64(np.uint64([seed]))
            ) * (template[0] > 0)

        return starmap(hash_template, enumerate(templates, start=1))

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Return each node's label: a 1-based index into `kinds`, or 0 if outside all `spans`."""
        nodes, span_ids = _find_tokens_in_spans(self.owners, self.starts, spans)
        span_labels = [
            kinds.index(span.kind) + 1 for text_spans in spans for span in text_spans
        ]
        labels = np.zeros(len(self), np.int64)
        labels[nodes] = np.array(span_labels, np.int64)[span_ids]
        return labels


def _find_tokens_in_spans(
    text_ids: np.ndarray, starts: np.ndarray, spans: Sequence[Sequence[Span]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of tokens that start inside a span, and the matching span indices."""
    bounds = [
        [i << 32 | pos for pos in span[1:]]
        for i, text_spans in enumerate(spans)
        for span in text_spans
    ]
    token_keys = text_ids.astype(np.int64) << 32 | starts
    lows, highs = np.searchsorted(
        token_keys, np.array(bounds, np.int64).reshape(-1, 2).T
    )
    return ranges(lows, highs - lows), np.repeat(np.arange(len(lows)), highs - lows)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


class BeliefPropagation:
    """Sum-product message passing over `scores`, an array of shape (n_labels, n_nodes)."""

    def __init__(
        self, scores: np.ndarray, edges: Sequence[np.ndarray], potentials: np.ndarray
    ):
        self._logs = scores.copy()
        messages = [
            np.zeros((2, len(scores), endpoints.shape[1])) for endpoints in edges
        ]
        self._kinds = list(zip(edges, np.exp(potentials), messages))

    def spread(self, senders: np.ndarray, max_sweeps: int) -> None:
        """Propagate messages from `senders`, then from each node whose belief changed.

        Convergence is tracked per node, so texts in a batch never affect each other.
        """
        for _ in range(max_sweeps):
            changed = np.zeros_like(senders)
            for (endpoints, factor, messages), side in product(self._kinds, (0, 1)):
                if (active := np.flatnonzero(senders[endpoints[side]])).size:
                    sources = endpoints[side, active]
                    targets = endpoints[1 - side, active]
                    beliefs = _softmax(
                        self._logs.take(sources, 1) - messages[1 - side].take(active, 1)
                    )
                    delta = np.log((factor if side else factor.T) @ beliefs) - messages[
                        side
                    ].take(active, 1)
                    messages[side][:, active] += delta
                    self._logs[:, targets] += delta
                    changed[targets[np.ptp(delta, axis=0) > _SETTLED]] = True
            if not (senders := changed).any():
                break

    def marginals(self) -> np.ndarray:
        return _softmax(self._logs)

    def pair_counts(self) -> Iterator[np.ndarray]:
        """Yield the expected label pair counts for each edge type."""
        for endpoints, factor, messages in self._kinds:
            left, right = (
                _softmax(self._logs.take(endpoints[n], 1) - messages[1 - n])
                for n in (0, 1)
            )
            yield factor * (left / (left * (factor @ right)).sum(axis=0) @ right.T)


@dataclass(frozen=True)
class Tagger:
    """A skip-chain CRF entity tagger. Label 0 means no entity; the others correspond to `kinds`.

    `weights` has one row per label and one column per hash in the sorted `features` array, plus a
    final column of zeros for unknown features.
    """

    kinds: list[str]
    features: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.features, hashes)
        is_known = np.append(self.features, np.uint64(0))[indices] == hashes
        return np.where(is_known, indices, len(self.features))

    def spans(self, graph: SkipChainGraph) -> list[tuple[int, Span, float]]:
        """Predict entities as (text index, span, confidence) tuples.

        A span is a run of tokens with the same most likely entity type. Its confidence is the
        lowest marginal probability among those tokens.
        """
        scores = sum(
            self.weights.take(self.columns(hashes), 1) for hashes in graph.features()
        )
        beliefs = BeliefPropagation(scores, graph.edges, self.potentials)
        # If no node favours an entity, the best labelling has none and no messages are needed.
        beliefs.spread(scores.max(axis=0) > 0, _MOST_SWEEPS)
        marginals = beliefs.marginals()
        labels = marginals.argmax(axis=0)
        first_nodes = np.flatnonzero(
            ~graph.continues | (np.diff(labels, prepend=0) != 0)
        )
        last_nodes = np.append(first_nodes, len(graph))[1:] - 1
        confidences = np.minimum.reduceat(marginals.max(axis=0), first_nodes).round(4)
        locations = (
            graph.owners[first_nodes],
            graph.starts[first_nodes],
            graph.ends[last_nodes],
        )
        runs = [
            x[labels[first_nodes] > 0].tolist()
            for x in (*locations, labels[first_nodes], confidences)
        ]
        return [
            (text_id, Span(self.kinds[label - 1], start, end), confidence)
            for text_id, start, end, label, confidence in zip(*runs)
        ]


def train(examples: Sequence[tuple[str, Sequence[Span]]], epochs: int = 6) -> Tagger:
    """Fit a tagger by maximum likelihood with AdaGrad, using `BeliefPropagation` for marginals."""
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    batches = [tuple(zip(*batch)) for batch in batched(examples, _TEXTS_PER_STEP)] or [
        ((), ())
    ]
    graphs = [SkipChainGraph(texts) for texts, _ in batches]
    feature_hashes = [np.array([*graph.features()]) for graph in graphs]
    labels = [graph.labels(spans, kinds) for graph, (_, spans) in zip(graphs, batches)]
    n_labels = len(kinds) + 1
    text_ids = [graph.owners + i * _TEXTS_PER_STEP for i, graph in enumerate(graphs)]
    features, *weight_bounds = _select_features(
        *map(np.hstack, (feature_hashes, labels, text_ids)), n_labels
    )
    weights = np.zeros((n_labels, len(features) + 1))
    tagger = Tagger(
        kinds, features, weights, np.zeros((_N_EDGE_KINDS, n_labels, n_labels))
    )
    steps = [
        (graph.edges, tagger.columns(hashes), np.eye(n_labels)[:, batch_labels])
        for graph, hashes, batch_labels in zip(graphs, feature_hashes, labels)
    ]
    params = (weights, tagger.potentials)
    param_bounds = (weight_bounds, (-np.inf, 0))
    sq_grad_sums = [np.ones_like(param) for param in params]
    for edges, columns, one_hot in steps * epochs:
        scores = weights.take(columns, 1).sum(axis=1)
        beliefs = BeliefPropagation(scores, edges, tagger.potentials)
        favours_entity = scores.max(axis=0) > 0
        for senders in (favours_entity, ~favours_entity):
            beliefs.spread(senders, _TRAINING_SWEEPS)
        errors = np.tile(one_hot - beliefs.marginals(), len(columns))
        weight_grad = np.array(
            [np.bincount(columns.ravel(), e, len(features) + 1) for e in errors]
        )
        pair_grad = np.array([one_hot[:, a] @ one_hot[:, b].T for a, b in edges])
        pair_grad = (pair_grad - [*beliefs.pair_counts()]) * (1 - np.eye(n_labels))
        for param, grad, sq_grad_sum, bounds in zip(
            params, (weight_grad, pair_grad), sq_grad_sums, param_bounds
        ):
            grad = grad - _DECAY * param
            sq_grad_sum += grad**2
            np.clip(
                param + _STEP_SIZE * grad / np.sqrt(sq_grad_sum), *bounds, out=param
            )
    return tagger


def _select_features(
    hashes: np.ndarray, labels: np.ndarray, text_ids: np.ndarray, n_labels: int
) -> list:
    """Return the selected feature hashes and the lower and upper bounds on their weights."""
    features, inverse = np.unique(hashes, return_inverse=True)
    counts = np.zeros((n_labels, len(features)))
    np.add.at(counts, (labels, inverse), 1)
    label_fractions = counts / counts.sum(axis=0)
    doc_freq = np.bincount(np.unique(inverse << 32 | text_ids) >> 32)
    allow_positive = (label_fractions >= _SHARE_FOR) & (doc_freq >= _LEAST_TEXTS)
    allow_negative = (label_fractions[0] >= _SHARE_AGAINST) & (doc_freq >= _LEAST_TEXTS)
    allow_negative = np.tile(
        allow_negative | np.isin(features, hashes[:_N_PLAIN_VIEWS]), (n_labels, 1)
    )
    allow_positive[0] = allow_negative[0] = False
    selected = (allow_positive | allow_negative).any(axis=0) & (features > 0)
    bounds = np.where(allow_negative, -np.inf, 0), np.where(allow_positive, np.inf, 0)
    return [
        features[selected],
        *(np.pad(bound[:, selected], [(0, 0), (0, 1)]) for bound in bounds),
    ]
