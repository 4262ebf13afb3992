"""Tests for the quality and language models on held-out rows. Texts and languages are synthetic."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from offercast.llm import queries
from offercast.llm.language import LanguageModel, codewords, fit_language_model
from offercast.llm.quality import (
    STATISTICS,
    FourierFeatures,
    QualitySettings,
    compute_document_statistics,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    compute_text_statistics,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import assert_same_rows, make_df, rows

LABEL_SCHEMA = "doc_id bigint, quality int"


def make_low_quality_text(n):
    tokens = words(n, 20 + n)
    return [
        " | ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * len(tokens)),
    ][n % 3]


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(
            STATISTICS,
            np.array(compute_text_statistics(["", "No no no,\nno 12 #tags."]))[:, 1],
        )
    )
    assert stats["log_words"] == np.log(7) and stats["log_words_per_line"] == np.log(4)
    assert [stats[name] * 11 for name in STATISTICS[3:6]] == pytest.approx([5, 1, 1])
    assert [stats[name] * 52 for name in STATISTICS[6:]] == pytest.approx(
        [1, 2, 1, 1, 1, 4]
    )


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(1)
    n_dims = len(STATISTICS)
    points = rng.normal(size=(30, n_dims))
    feature_map = FourierFeatures(
        np.zeros(n_dims), np.ones(n_dims), rng.normal(0, 1 / 4, (n_dims, 4000))
    )
    features = feature_map(pa.record_batch(dict(zip(STATISTICS, points.T))))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 4**2))
    assert np.abs(features @ features.T - kernel).max() < 0.05


def test_isotonic_regression_pools_adjacent_violators():
    points = [(0.0, 0, 2), (0.2, 3, 4), (0.5, 1, 4), (0.9, 5, 5)]
    assert fit_isotonic_regression(points) == ([0.0, 0.2, 0.5, 0.9], [0, 0.5, 0.5, 1])


def test_quality_model_generalizes_and_scores_every_document(spark):
    texts = [prose(n, 5 + n) if n % 4 else make_low_quality_text(n) for n in range(300)]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=400),
        (500, prose(0, 90_000)),
        (1, texts[1]),
        (None, "x"),
    ]
    train_labels = [(n, int(n % 4 > 0)) for n in range(300) if n % 5]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [*train_labels, (1, 1), (5, None), (10, 7), (None, 0), (999, 0)],
    )
    scored = rows(
        score_quality(documents(spark, [*enumerate(texts), *edge_cases]), labels_df)
    )
    assert len(scored) == len(texts) + len(edge_cases) - 1
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.5)
        for _, score, prediction in scored
    )
    predictions = {doc_id: prediction for doc_id, _, prediction in scored}
    assert [predictions[n] for n in range(0, 300, 5)] == [
        n % 4 > 0 for n in range(0, 300, 5)
    ]
    assert len({score for doc_id, score, _ in scored if doc_id in (400, 401)}) == 1


@pytest.mark.parametrize(
    "texts, labels, expected",
    [
        (["a b", None], [], [(0, 0.5, 1), (1, 0.5, 1)]),
        (["a b", None], [(0, 0)], [(0, 0.0, 0), (1, 0.0, 0)]),
        ([], [(0, 1)], []),
    ],
    ids=["no labels", "one class", "no documents"],
)
def test_quality_model_handles_degenerate_training_data(spark, texts, labels, expected):
    docs_df = documents(spark, enumerate(texts))
    assert (
        rows(score_quality(docs_df, make_df(spark, LABEL_SCHEMA, labels))) == expected
    )


def make_language_text(language, seed, count=60):
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("abcdefghiklmnoprstuäé", k=2)) for _ in range(14)
    ]
    return " ".join(
        "".join(text_rng.choices(syllables, k=text_rng.randint(1, 3)))
        for _ in range(count)
    )


@pytest.mark.parametrize("n_languages, n_wrong", [(4, 1), (6, 7), (40, 3)])
def test_codewords_correct_bit_errors(n_languages, n_wrong):
    codes = codewords(n_languages, 31)
    model = LanguageModel(
        [], codes, np.empty(0), np.full(codes.shape, 1 / codes.shape[1])
    )
    margins = 6 * codes
    margins[:, :n_wrong] *= -100
    assert model.distances(margins).argmin(axis=1).tolist() == list(range(n_languages))


def test_decoding_weights_bits_by_reliability():
    codes = np.array([[1.0, 1, 1], [-1, -1, -1]])
    model = LanguageModel([], codes, np.empty(0), np.array([[0.8, 0.1, 0.1]] * 2))
    assert model.distances(np.array([[6.0, -6, -6]])).argmin() == 0


def test_language_model_generalizes_and_flags_ambiguous_texts(spark):
    train_rows = [(n, make_language_text(n % 9, n), f"l{n % 9}") for n in range(180)]
    train_rows += [
        (200, None, "l1"),
        (201, "123", "digits"),
        (202, make_language_text(1, 0), None),
        train_rows[0],
    ]
    model = fit_language_model(documents(spark, train_rows, "lang"))
    assert model.languages == [f"l{n}" for n in range(9)]

    test_rows = [
        (n, make_language_text(n % 9, 1000 + n, 60 if n else 50_000)) for n in range(45)
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, start=50),
        (60, f"{make_language_text(1, 7)} {make_language_text(2, 8)}"),
        (None, "x"),
    ]
    predictions = model.predict(
        documents(spark, [*test_rows, *edge_cases, test_rows[1]])
    ).collect()
    assert len(predictions) == len(test_rows) + len(edge_cases) and all(
        0 <= row.score <= 1 for row in predictions
    )
    by_id = {row.doc_id: row for row in predictions}
    assert all(
        by_id[n].lang_pred == f"l{n % 9}" and not by_id[n].ambiguous for n in range(45)
    )
    assert [n for n in sorted(by_id) if by_id[n].lang_pred == "und"] == [50, 51, 52, 54]
    assert by_id[56].ambiguous and by_id[60].ambiguous


def test_language_model_handles_degenerate_training_data(spark):
    single_doc_df = documents(spark, [(1, "abc", "xx")], "lang")
    empty_df = documents(spark, [], "lang")
    assert rows(fit_language_model(empty_df).predict(single_doc_df)) == [
        (1, "und", 0, None, True)
    ]
    model = fit_language_model(single_doc_df)
    assert rows(model.predict(single_doc_df)) == [(1, "xx", 0.5, None, False)]
    assert model.predict(empty_df).isEmpty()


def test_distributed_fit_and_calibration_match_dense_ridge_reference(spark):
    texts = [prose(n, 5 + n) if n % 3 else make_low_quality_text(n) for n in range(60)]
    labels = np.array([n % 3 > 0 and n % 10 > 0 for n in range(60)], int)
    stats_df = compute_document_statistics(
        documents(spark, enumerate(texts)).repartition(5)
    )
    labels_df = make_df(spark, LABEL_SCHEMA, enumerate(labels.tolist()))
    model = fit_quality_model(stats_df, labels_df, QualitySettings(n_frequencies=8))
    x = model.features(
        pa.record_batch(dict(zip(STATISTICS, compute_text_statistics(texts))))
    )

    def fit_ridge(mask):
        augmented_x = np.vstack([x[mask], np.sqrt(0.1) * np.eye(16)])
        return np.linalg.lstsq(
            augmented_x, np.append(labels[mask] - labels.mean(), np.zeros(16))
        )[0]

    assert model.weights == pytest.approx(fit_ridge(np.ones(60, bool)), abs=1e-9)
    leave_one_out_scores = [
        labels.mean() + x[n] @ fit_ridge(np.arange(60) != n) for n in range(60)
    ]
    binned = np.rint(np.array(leave_one_out_scores) * 500) / 500
    points = [
        (score, labels[binned == score].sum(), sum(binned == score))
        for score in np.unique(binned)
    ]
    assert np.array(model.calibration) == pytest.approx(
        np.array(fit_isotonic_regression(points))
    )


def test_decoding_matches_ngram_count_reference(spark):
    def count_ngrams(text):
        padded = f"  {text}  "
        ngrams = [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) + 1 - n)
        ]
        return Counter(ngram for ngram in ngrams if ngram.strip())

    train_texts = ["ab abba b", "bcc cb c", "ca aac a"]
    test_texts = ["ab", "cb ca", "abc cab"]
    train_df = documents(
        spark, [(n, text, f"l{n}") for n, text in enumerate(train_texts)], "lang"
    )
    vocab = sorted(set().union(*map(count_ngrams, train_texts + test_texts)))
    x_train, x_test = np.split(
        np.array(
            [
                [count_ngrams(t)[ngram] for ngram in vocab]
                for t in train_texts + test_texts
            ]
        ),
        2,
    )
    codes = codewords(3, 31)
    freqs = x_train / x_train.sum(axis=1, keepdims=True)
    votes = []
    for bit in codes.T:
        pos_freqs = freqs[bit > 0].mean(axis=0)
        neg_freqs = freqs[bit < 0].mean(axis=0)
        log_odds = np.log((pos_freqs + 1e-6) / (neg_freqs + 1e-6))
        votes.append(
            np.tanh(
                6
                * x_test
                @ log_odds
                / ((pos_freqs - neg_freqs) @ log_odds)
                / (x_test.sum(axis=1) + 20)
            )
        )
    expected_scores = 0.5 + codes @ votes / 6
    predictions = rows(
        fit_language_model(train_df).predict(documents(spark, enumerate(test_texts)))
    )
    assert [row[1] for row in predictions] == [
        f"l{n}" for n in expected_scores.argmax(axis=0)
    ]
    assert [row[2] for row in predictions] == pytest.approx(
        expected_scores.max(axis=0), abs=1e-5
    )


def test_language_ties_are_broken_alphabetically(spark):
    same_text_df = documents(
        spark, [(1, "same words", "zz"), (2, "same words", "aa")], "lang"
    )
    assert rows(fit_language_model(same_text_df).predict(same_text_df))[0] == (
        1,
        "aa",
        0.5,
        "zz",
        True,
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def compute_scores(folder, flip_held_out):
        id_hashes = [zlib.crc32(str(n).encode()) for n in range(90)]
        langs = [
            f"l{(n + (flip_held_out and id_hash % 4 == 2)) % 2}"
            for n, id_hash in enumerate(id_hashes)
        ]
        labels = [
            (n + (flip_held_out and id_hash % 3 == 1)) % 2
            for n, id_hash in enumerate(id_hashes)
        ]
        doc_rows = [
            (n, make_language_text(n % 2, n, 10 + n % 2 * 50), lang)
            for n, lang in enumerate(langs)
        ]
        documents(spark, doc_rows, "lang").write.parquet(f"{folder}/documents.parquet")
        make_df(spark, LABEL_SCHEMA, enumerate(labels)).write.parquet(
            f"{folder}/labels.parquet"
        )
        return queries.quality_classifier(spark, folder), queries.language_id(
            spark, folder
        )

    for baseline_df, flipped_df in zip(
        compute_scores(f"{tmp_path}/true", False),
        compute_scores(f"{tmp_path}/flip", True),
    ):
        assert_same_rows(flipped_df, baseline_df.collect())
