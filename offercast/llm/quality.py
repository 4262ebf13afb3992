"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size
linear model. Its normal equations are sums over rows, so they are aggregated per partition and
solved as one small system. Isotonic regression then calibrates the ridge scores to probabilities.
"""

import math
import unicodedata
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, count, lit, stddev_pop

from offercast.errors import require_columns
from offercast.llm.arrays import (
    CharacterTable,
    Ragged,
    Words,
    find_run_starts,
    decode_strings,
    iter_word_aligned_slices,
)
from offercast.llm.tasks import (
    Columns,
    select_id_and_text,
    map_blocks,
    spread,
    sum_vectors,
)
from offercast.runtime import scratch_scope, stage

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "repeated_words",
    "commonest_word",
    "upper_case",
    "digits",
    "sentence_ends",
    "pauses",
    "symbols",
    "spaces",
)

_LETTER, _UPPER, _DIGIT, _END, _PAUSE, _SYMBOL, _SPACE, _NEWLINE = _KINDS = range(8)
# Pseudocounts that smooth the ratios, so very short texts do not produce extreme values.
_EXTRA_WORDS, _EXTRA_CHARS = 5, 30
# Floor the scale to avoid amplifying low-variance statistics, and clip the resulting z-scores.
_LEAST_SCALE, _MOST_DEVIATIONS = 0.05, 5.0
# For calibration, ridge scores in [-1, 2] are quantised to this many bins per unit.
_STEPS = 500


def _classify_char(character: str) -> int:
    if character.isspace():
        return _NEWLINE if character == "\n" else _SPACE
    if character in ".!?。":
        return _END
    if character in ",;:、，":
        return _PAUSE
    if character.isupper():
        return _UPPER
    class_by_category = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}
    return class_by_category.get(unicodedata.category(character)[0], _SYMBOL)


_CHAR_CLASSES = CharacterTable(_classify_char, np.int8)


def compute_text_statistics(texts: Sequence[str]) -> list[np.ndarray]:
    """Return one array per entry in `STATISTICS`, each with one value per text."""
    n_texts, hash_chunks = len(texts), []
    class_counts, n_short = np.zeros((len(_KINDS), n_texts), np.int64), np.zeros(
        n_texts, np.int64
    )
    for _, characters in iter_word_aligned_slices(texts):
        classes = Ragged(_CHAR_CLASSES(characters.values), characters.bounds)
        class_counts += np.array(
            [np.bincount(row, minlength=len(_KINDS)) for row in classes.rows()]
        ).T
        words = Words.split(characters, classes.values < _SPACE)
        hash_chunks.append(words.hashes())
        n_short += np.bincount(
            hash_chunks[-1].owners()[words.ends - words.starts <= 3], minlength=n_texts
        )
    hashes = Ragged.joined(hash_chunks)
    n_chars = class_counts.sum(axis=0)
    for row in hashes.rows():
        row.sort()
    text_idx, n_words = hashes.owners(), hashes.sizes
    run_starts = find_run_starts(text_idx, hashes.values)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_repeats, text_idx[run_starts], np.diff(run_starts, append=len(text_idx)) - 1
    )
    word_counts = [
        n_short,
        n_words - np.bincount(text_idx[run_starts], minlength=n_texts),
        max_repeats,
    ]
    return [
        np.log1p(n_words),
        np.log((n_chars + _EXTRA_CHARS) / (n_words + _EXTRA_WORDS)),
        np.log1p(n_words / (class_counts[_NEWLINE] + 1)),
        *(counts / (n_words + _EXTRA_WORDS) for counts in word_counts),
        *(
            counts / (n_chars + _EXTRA_CHARS)
            for counts in class_counts[_UPPER:_NEWLINE]
        ),
    ]


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `STATISTICS` of the full text for each row."""

    def compute_block_statistics(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], *compute_text_statistics(decode_strings(block["text"]))

    schema = ", ".join(["doc_id bigint", *[f"{name} double" for name in STATISTICS]])
    return map_blocks(
        spread(select_id_and_text(docs)), compute_block_statistics, schema
    )


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters. `bandwidth` is the kernel width in standard deviations of the statistics."""

    n_frequencies: int = 128
    bandwidth: float = 5.0
    ridge: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.n_frequencies, self.bandwidth, self.ridge) <= 0:
            raise ValueError("n_frequencies, bandwidth and ridge must be positive")


@dataclass(frozen=True)
class FourierFeatures:
    """Features whose inner product approximates a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray

    def __call__(self, block: pa.RecordBatch) -> np.ndarray:
        statistics = np.column_stack([block[name].to_numpy() for name in STATISTICS])
        scaled = ((statistics - self.centre) / self.scale).clip(
            -_MOST_DEVIATIONS, _MOST_DEVIATIONS
        )
        angles = scaled @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A ridge model whose score, `prior` plus the weighted features, is calibrated to [0, 1]."""

    features: FourierFeatures
    weights: np.ndarray
    prior: float
    calibration: tuple[list[float], list[float]]

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` per row of `compute_document_statistics`."""

        def score_block(block: pa.RecordBatch) -> Columns:
            raw_scores = self.prior + self.features(block) @ self.weights
            scores = np.interp(raw_scores, *self.calibration).round(9)
            return block["doc_id"], scores, (scores >= 0.5).astype(np.int32)

        return map_blocks(
            statistics, score_block, "doc_id bigint, score double, predicted int"
        )


def score_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Train on the documents in `labels` (`doc_id`, `quality`) and score every row of `docs`.

    Returns `doc_id`, `score` (the probability that quality is 1) and `predicted` (1 if the score
    is at least 0.5). A score depends only on the text. A null or empty text is scored as having no
    words, and duplicate rows are scored separately. Texts are read once and not shuffled.
    """
    statistics = stage(compute_document_statistics(docs), "statistics")
    return fit_quality_model(statistics, labels, settings).score(statistics)


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit on all rows of `compute_document_statistics` with a `quality` of 0 or 1 in `labels`.

    Labels are deduplicated, but conflicting labels are both kept. If all labels belong to one
    class, every score equals that class. If there are no labels, every score is 0.5.
    """
    require_columns(labels.columns, ["doc_id", "quality"], "the table of labels")
    valid_labels = labels.selectExpr(
        "doc_id", "CAST(quality AS double) AS label"
    ).filter("label IN (0, 1)")
    with scratch_scope():
        training = stage(statistics.join(valid_labels.distinct(), "doc_id"), "training")
        prior, feature_map = _fit_prior_and_features(training, settings)
        n_features = 2 * settings.n_frequencies

        def compute_normal_equations(
            block: pa.RecordBatch,
        ) -> Iterable[tuple[int, np.ndarray]]:
            features = feature_map(block)
            return enumerate(
                features.T
                @ np.column_stack([features, block["label"].to_numpy() - prior])
            )

        system = sum_vectors(
            training, compute_normal_equations, (n_features, n_features + 1)
        )
        # Invert by eigendecomposition: some BLAS builds hang in LU factorisation after a fork.
        inverse = np.linalg.pinv(
            system[:, :-1] + settings.ridge * np.eye(n_features), hermitian=True
        )
        weights = inverse @ system[:, -1]

        def score_leave_one_out(block: pa.RecordBatch) -> Columns:
            """Compute each row's binned leave-one-out score in closed form, without refitting."""
            features = feature_map(block)
            label = block["label"].to_numpy()
            leverage = (features @ inverse * features).sum(axis=1)
            scores = prior + (features @ weights - leverage * (label - prior)) / (
                1 - leverage
            )
            return np.rint(scores.clip(-1, 2) * _STEPS).astype(np.int32), label

        score_bins = map_blocks(
            training, score_leave_one_out, "step int, label double"
        ).groupBy("step")
        bin_counts = sorted(score_bins.agg(F.sum("label"), count("*")).collect())
    points = [
        (step / _STEPS, n_positive, n_rows) for step, n_positive, n_rows in bin_counts
    ]
    return QualityModel(
        feature_map,
        weights,
        prior,
        fit_isotonic_regression(points or [(prior, prior, 1)]),
    )


def _fit_prior_and_features(
    training: DataFrame, settings: QualitySettings
) -> tuple[float, FourierFeatures]:
    prior, means, stddevs = training.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*[coalesce(avg(name), lit(0.0)) for name in STATISTICS]),
        array(*[coalesce(stddev_pop(name), lit(0.0)) for name in STATISTICS]),
    ).first()
    shape = len(STATISTICS), settings.n_frequencies
    frequencies = np.random.default_rng(settings.seed).normal(
        0, 1 / settings.bandwidth, shape
    )
    scale = np.maximum(stddevs, _LEAST_SCALE)
    return prior, FourierFeatures(np.array(means), scale, frequencies)


def fit_isotonic_regression(
    points: Iterable[tuple[float, float, int]],
) -> tuple[list[float], list[float]]:
    """Fit a non-decreasing curve and return the scores and positive rates at its knots.

    `points` are (score, positive count, row count) tuples in ascending score order. Uses the pool
    adjacent violators algorithm. The curve is constant within a pool and linear between pools.
    """
    pools: list[tuple[float, float, float, int]] = []
    for score, n_positive, n_rows in points:
        min_score = score
        while pools and pools[-1][2] / pools[-1][3] >= n_positive / n_rows:
            min_score, _, prev_positive, prev_rows = pools.pop()
            n_positive, n_rows = n_positive + prev_positive, n_rows + prev_rows
        pools.append((min_score, score, n_positive, n_rows))
    knots = {
        score: n_positive / n_rows
        for *bounds, n_positive, n_rows in pools
        for score in bounds
    }
    return list(knots), list(knots.values())
