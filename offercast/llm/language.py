"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. Each bit splits the languages into two classes,
which a naive Bayes classifier separates using character n-grams. Codewords differ in many bits, so
some classifier errors are tolerated. Decoding is loss-weighted (Escalera, Pujol and Radeva, 2010):
each bit is weighted per language by its classifier's accuracy on that language's training texts.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from offercast.errors import require_columns
from offercast.llm.arrays import CharacterTable, to_code_points, decode_strings
from offercast.llm.tasks import (
    Columns,
    select_id_and_text,
    map_blocks,
    spread,
    sum_vectors,
)
from offercast.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_BITS = 64

_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# Odd multipliers for hashing character unigrams, bigrams and trigrams.
_HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_PADDING = " " * (len(_HASH_MULTIPLIERS) - 1)
# Additive smoothing: the minimum frequency of any n-gram in any language.
_MIN_FREQUENCY = 1e-6
# Target margin for a long, typical text. Margins of texts with few n-grams shrink towards zero.
_TYPICAL_MARGIN, _FEW_GRAMS = 6.0, 20


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


_NORMALIZED_LETTERS = CharacterTable(_normalize_letter)


class _HashedNgrams:
    """Hashed n-grams for a batch of texts. N-grams without letters map to the ignored bucket 0."""

    def __init__(self, texts: Sequence[str]):
        self._characters = to_code_points(
            [*(_PADDING + text + _PADDING for text in texts), _PADDING]
        )

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each slice's text indices, start offsets and buckets (one row per n-gram size)."""
        for _, chunk in self._characters.slices(len(_PADDING)):
            letters = _NORMALIZED_LETTERS(chunk.values).view(np.uint32)
            n = len(chunk.values) - len(_PADDING)
            buckets = np.empty((len(_HASH_MULTIPLIERS), n), np.intp)
            hashes = np.zeros(n, np.uint32)
            for shift, multiplier in enumerate(_HASH_MULTIPLIERS):
                hashes = (hashes + letters[shift : shift + n]) * multiplier
                buckets[shift] = hashes >> 32 - _BUCKET_BITS
            text_indices = np.flatnonzero(np.diff(chunk.bounds.clip(max=n)))
            yield text_indices, chunk.bounds[text_indices], buckets

    def counts(self) -> np.ndarray:
        return sum(
            np.bincount(buckets.ravel(), minlength=_BUCKETS)
            for *_, buckets in self._slices()
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's smoothed mean n-gram weight for each row of `weights`."""
        sums = np.zeros((1 + len(weights), len(self._characters) - 1))
        for text_indices, starts, buckets in self._slices():
            ngram_weights = (row.take(buckets) for row in weights)
            for total, values in zip(sums, chain([buckets > 0], ngram_weights)):
                position_sums = values.sum(axis=0, dtype=np.float32)
                total[text_indices] += np.add.reduceat(
                    position_sums, starts, dtype=float
                )
        return (sums[1:] / (sums[0] + _FEW_GRAMS)).T


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. `codewords` and `trust` have one row per language; `weights` has one per bit."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return text-to-codeword distances in [0, 1]. Each bit adds at most its `trust` weight."""
        return 0.5 - 0.5 * np.tanh(margins / 2) @ (self.trust * self.codewords).T

    def predict(self, docs: DataFrame, min_gap: float = 0.25) -> DataFrame:
        """Return `doc_id`, `lang_pred`, `score`, `runner_up` and `ambiguous` for each row.

        The score is one minus the distance to the nearest codeword. A prediction is ambiguous if
        the runner-up is less than `min_gap` farther away. Ties are broken by language sort order.
        Texts without letters, including null and empty ones, are labelled `und` with score 0 and
        marked ambiguous, as are all texts if the model has no languages. Duplicate rows are kept.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def predict_batch(batch: pa.RecordBatch) -> Columns:
            return batch["doc_id"], *broadcast_model.value._decode(
                decode_strings(batch["text"]), min_gap
            )

        schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
        return map_blocks(
            spread(select_id_and_text(docs)), predict_batch, f"doc_id bigint, {schema}"
        )

    def _decode(self, texts: Sequence[str], min_gap: float) -> Columns:
        predictions = []
        for text, distances in zip(
            texts, self.distances(_HashedNgrams(texts).margins(self.weights)).tolist()
        ):
            if self.languages and any(map(str.isalpha, text)):
                ranked = [*sorted(zip(distances, self.languages)), (np.inf, None)]
                (best_dist, language), (second_dist, runner_up) = ranked[:2]
                score = min(1.0, round(1 - best_dist, 6))
                predictions.append(
                    (language, score, runner_up, second_dist - best_dist < min_gap)
                )
            else:
                predictions.append((UNDETERMINED, 0.0, None, True))
        return list(zip(*predictions))


def fit_language_model(
    labelled: DataFrame, n_bits: int = 31, seed: int = 42
) -> LanguageModel:
    """Fit a model on the full text of every row with a non-null `lang` and at least one letter.

    Two passes aggregate fixed-size arrays: n-gram counts per language, then correct predictions
    per classifier. Rows are not deduplicated. Codewords have at most `n_bits` bits.
    Raises an error if `lang` has more than `MAX_LANGUAGES` distinct values.
    """
    require_columns(labelled.columns, ["lang"], "the table of labelled documents")
    if not 8 <= n_bits <= MAX_BITS:
        raise ValueError(f"n_bits must lie between 8 and {MAX_BITS}")
    texts = select_id_and_text(
        labelled, col("lang").cast("string").alias("lang")
    ).dropna()
    label_rows = collect_bounded(
        texts.select("lang").distinct(), MAX_LANGUAGES, "languages"
    )
    labels = sorted(label for (label,) in label_rows)
    texts = spread(texts)

    def count_ngrams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        return (
            (lang_idx, ngrams.counts())
            for lang_idx, ngrams in _iter_ngrams_by_language(batch, labels)
        )

    counts = sum_vectors(texts, count_ngrams, (len(labels), _BUCKETS))
    counts[:, 0] = 0
    has_ngrams = counts.any(axis=1)
    languages = [label for label, has_letters in zip(labels, has_ngrams) if has_letters]
    codes = codewords(len(languages), n_bits, seed)
    if len(languages) < 2:
        return LanguageModel(
            languages, codes, np.zeros((1, _BUCKETS), np.float32), abs(codes)
        )
    weights = _fit_bit_classifiers(counts[has_ngrams], codes)
    broadcast_weights = labelled.sparkSession.sparkContext.broadcast(weights)

    def count_correct_bits(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for lang_idx, ngrams in _iter_ngrams_by_language(batch, languages):
            yield lang_idx, (
                ngrams.margins(broadcast_weights.value) * codes[lang_idx] > 0
            ).sum(axis=0)

    n_correct = sum_vectors(texts, count_correct_bits, codes.shape) + 1
    broadcast_weights.destroy()
    return LanguageModel(
        languages, codes, weights, n_correct / n_correct.sum(axis=1, keepdims=True)
    )


def _iter_ngrams_by_language(
    batch: pa.RecordBatch, languages: list[str]
) -> Iterator[tuple[int, _HashedNgrams]]:
    for language in set(batch["lang"].to_pylist()) & set(languages):
        texts = batch["text"].filter(pc.equal(batch["lang"], language))
        yield languages.index(language), _HashedNgrams(decode_strings(texts))


def codewords(n_languages: int, n_bits: int, seed: int = 42) -> np.ndarray:
    """Return an exhaustive code if it fits in `n_bits`, otherwise the best random balanced code."""
    if n_languages < 2:
        return np.ones((n_languages, 1))
    if (n_splits := 2 ** (n_languages - 1) - 1) <= n_bits:
        return (
            2.0 * (np.arange(1, n_splits + 1) >> np.arange(n_languages)[:, None] & 1)
            - 1
        )
    rng = np.random.default_rng(seed)
    balanced_codes = np.tile(2.0 * (np.arange(n_languages)[:, None] % 2) - 1, n_bits)
    candidates = (rng.permuted(balanced_codes, axis=0) for _ in range(500))
    return min(
        candidates,
        key=lambda codes: (codes @ codes.T)[np.triu_indices(n_languages, 1)].max(),
    )


def _fit_bit_classifiers(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Compute scaled n-gram log-likelihood ratios for each bit, weighting languages equally."""
    frequencies = counts / counts.sum(axis=1, keepdims=True)
    pos_freqs, neg_freqs = (
        (mask / mask.sum(axis=0)).T @ frequencies for mask in (codes > 0, codes < 0)
    )
    weights = np.log((pos_freqs + _MIN_FREQUENCY) / (neg_freqs + _MIN_FREQUENCY))
    expected_margin = ((pos_freqs - neg_freqs) * weights).sum(axis=1, keepdims=True) / 2
    return (
        weights * _TYPICAL_MARGIN / np.maximum(expected_margin, _MIN_FREQUENCY)
    ).astype(np.float32)
