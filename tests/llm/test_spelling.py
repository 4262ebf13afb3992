"""Test spelling variants against a brute-force all-pairs reference, using synthetic words."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from offercast.llm import queries, spelling, statements
from offercast.llm.fm_index import WordIndex
from offercast.llm.spelling import spelling_variants, extract_word_occurrences
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_matches_sql, data_folder, make_df, rows


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(map(str.__ne__, a, b)) == 1
    shorter, longer = sorted([a, b], key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_variants(counts, min_count_ratio):
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    canonical_forms = {
        w: form
        for w, form in top_neighbors.items()
        if form and counts[form] >= min_count_ratio * counts[w]
    }
    for word in sorted(counts):
        root = word
        while root in canonical_forms:
            root = canonical_forms[root]
        form = canonical_forms.get(word)
        yield word, form, root, counts[word], len(neighbors[word]), counts.get(form)


def make_random_words(seed, alphabet, count, max_length):
    rng = random.Random(seed)
    samples = (
        rng.choices(alphabet, k=rng.randint(1, max_length)) for _ in range(count)
    )
    return sorted(set(map("".join, samples)))


@pytest.mark.parametrize(
    "letters, longest", [("a", 9), ("abé", 7), ("abcdefghi😀\0", 3)]
)
def test_index_finds_each_one_edit_pair_once_for_any_word_split(letters, longest):
    words = make_random_words(1, letters, 400, longest)
    rng = random.Random(2)
    split_points = [
        sorted({0, len(word), *rng.choices(range(len(word)), k=2)}) for word in words
    ]
    query_spans = np.array(
        [
            (n, *span)
            for n, offsets in enumerate(split_points)
            for span in pairwise(offsets)
        ]
    )
    actual = np.hstack(
        [np.sort(pair, axis=0) for pair in WordIndex(words).near_pairs(*query_spans.T)]
    )
    pairs = combinations(range(len(words)), 2)
    assert sorted(zip(*actual)) == [
        (a, b) for a, b in pairs if is_one_edit_apart(words[a], words[b])
    ]


@pytest.mark.parametrize("cell_chars", [2**15, 20], ids=["plain", "crowded"])
def test_variants_match_brute_force(spark, at_scale, cell_chars):
    rng = random.Random(3)
    counts = {
        word: rng.choice([1, 2, 2, 4, 8, 16, 32])
        for word in make_random_words(4, "abÉ", 500, 7)
    }
    occurrences = make_df(spark, "word string", [*Counter(counts).elements(), None])
    filtered_counts = {
        word: n for word, n in counts.items() if n >= 2 and len(word) >= 3
    }
    actual = rows(spelling_variants(occurrences, 3, 2, 2, cell_chars))
    assert actual == list(reference_variants(filtered_counts, 2))
    assert any(form and form != root for _, form, root, *_ in actual)


def test_words_with_a_common_prefix_are_split_across_cells(spark):
    words = [f"samebeginning{n:013}" for n in range(3000)]
    vocabulary = make_df(spark, "word string, n bigint", [(word, 5) for word in words])
    cell_sizes = (
        spelling._build_bounded_cells(vocabulary, cell_chars=26 * 150)
        .groupBy("cell")
        .count()
    )
    assert max(n for _, n in rows(cell_sizes)) <= 150


def test_extracts_words_from_edge_case_and_long_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_PASSAGE_CHARS", 7)
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "ÉCOLE×Ab 12straße😀x'Y œuf\n" * 3),
        (None, "unnamed"),
    ]
    actual = Counter(
        rows(extract_word_occurrences(documents(spark, [*input_rows, (3, "x")])))
    )
    repeated_counts = {(20, word): 3 for word in ("École×ab", "straße", "x", "y", "uf")}
    assert actual == {
        (3, "x"): 2,
        (5, "a"): 1,
        (5, "b"): 1,
        (7, "é" * 300): 1,
        **repeated_counts,
    }


def test_very_long_words_and_empty_input(spark):
    long_word = "ab" * 700
    docs = documents(
        spark,
        [(1, f"{long_word} " * 25), (2, f"{long_word[:900]}{long_word[901:]} " * 5)],
    )
    actual = rows(spelling_variants(extract_word_occurrences(docs)).drop("word"))
    assert actual == [(None, long_word, 25, 1, None), (long_word, long_word, 5, 1, 25)]
    assert spelling_variants(extract_word_occurrences(docs.limit(0))).isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = data_folder("sf0.01")
    actual = queries.spelling_variants(spark, data_dir)
    assert_matches_sql(actual, data_dir, statements.SPELLING_VARIANTS, ["documents"])
