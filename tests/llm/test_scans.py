"""Test license detection and benchmark matching, using synthetic texts and benchmark items."""

import random
from collections import Counter
from importlib import resources
from itertools import combinations, pairwise

import numpy as np
import pytest

from offercast.llm import decontamination, pieces, queries
from offercast.llm.arrays import PlainWords
from offercast.llm.decontamination import benchmark_matches
from offercast.llm.license_templates import FULL_TEXTS, LicenseTemplate
from offercast.llm.licenses import scan_licenses
from offercast.llm.pieces import PieceIndex, find_best_match, find_min_cost_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import make_df, rows

ITEM_SCHEMA = "item_id bigint, text string"


def apply_random_edits(rng, tokens, n_edits, vocabulary):
    edited = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited) + 1)
        edited[pos : pos + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(0, 1)
        )
    return edited


def test_detects_licenses_at_any_position(spark):
    notices = {
        f"{prose(1, 90_000)}\nReleased under the MIT License.": "MIT",
        f"{prose(2, 9)} LICENCED under the Apache\n Licence version 2.0; and so on": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "(c) 2020 Nobody. All rights reserved.": "All-Rights-Reserved",
        "She was released under the bridge, and lost the license.": None,
        "All rights": None,
        "reserved": None,
        **{
            f"All rights reserved.\n{text}{prose(4, 50)}": key
            for key, text in FULL_TEXTS.items()
        },
        FULL_TEXTS["MIT"].replace("THE AUTHORS", "THE EXAMPLE COMPANY"): "MIT",
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    texts = list(notices)
    docs = documents(spark, [*enumerate(texts), (99, ""), (99, ""), (None, texts[2])])
    actual = sorted(scan_licenses(docs).collect(), key=lambda row: row.doc_id)
    assert [row.license for row in actual] == [*notices.values(), None, None]
    [match] = actual[0].matches
    assert (texts[0][match.start : match.end], match.dice) == (
        "Released under the MIT License",
        1,
    )
    assert actual[3].terms == "non_commercial"
    assert scan_licenses(documents(spark, [])).isEmpty()
    assert scan_licenses(docs, []).filter("license IS NOT NULL").isEmpty()


def test_size_bounds_do_not_prune_matching_templates(spark):
    def dice(left, right):
        a = Counter(pairwise(left))
        b = Counter(pairwise(right))
        return 2 * (a & b).total() / (a.total() + b.total())

    rng = random.Random(1)
    template_tokens = [words(n, 4 + 3 * n) for n in range(12)]
    texts = [
        apply_random_edits(rng, rng.choice(template_tokens), n % 9, ["zz"])
        for n in range(200)
    ]
    templates = [
        LicenseTemplate(str(n), "any", " ".join(text))
        for n, text in enumerate(template_tokens)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    for row in scan_licenses(docs, templates, threshold=0.8).collect():
        text = texts[row.doc_id]
        assert (
            row.matches or max(dice(text, tokens) for tokens in template_tokens) < 0.8
        )
        for match in row.matches:
            passage = " ".join(text)[match.start : match.end].split()
            assert (
                0.8
                <= match.dice
                == pytest.approx(dice(passage, template_tokens[int(match.license)]))
            )
            assert match.dice == pytest.approx(
                max(dice(passage, tokens) for tokens in template_tokens)
            )


def test_selects_most_similar_template_and_breaks_ties_by_order(spark):
    rng = random.Random(4)
    base = [f"w{n}" for n in range(40)]
    variants = [["w", *apply_random_edits(rng, base, 3, base), "w"] for _ in range(90)]
    template_tokens = [*variants[:30], *variants[:30]]
    texts = variants[20:]
    templates = [
        LicenseTemplate(str(n), "any", " ".join(text))
        for n, text in enumerate(template_tokens)
    ]
    template_bigrams = [Counter(pairwise(tokens)) for tokens in template_tokens]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    for row in scan_licenses(docs, templates, threshold=0.7).collect():
        [match] = row.matches
        bigrams = Counter(
            pairwise(" ".join(texts[row.doc_id])[match.start : match.end].split())
        )
        ranks = [
            (-(bigrams & b).total() / (bigrams.total() + b.total()), b.total())
            for b in template_bigrams
        ]
        assert int(row.license) == ranks.index(min(ranks))


def test_identifies_full_license_texts_and_versions(spark):
    def add_crawl_noise(text):
        return f"{prose(1, 3000)} {' '.join(apply_random_edits(random.Random(1), text.split(), 9, ['zz']))}"

    files = (resources.files("offercast.llm") / "license_texts").iterdir()
    license_texts = {file.name.removesuffix(".txt"): file.read_text() for file in files}
    header = FULL_TEXTS["LGPL-3.0"].replace("program", "library")
    prefix = "The code is licensed under"
    cc_by_nc = "a Creative Commons Attribution-NonCommercial"
    expected = {
        **{add_crawl_noise(text): name for name, text in license_texts.items()},
        license_texts["GPL-3.0"].replace("Version 3", "Version 4"): "GPL",
        header.replace("version 3", "version 2.1"): "LGPL-2.1",
        header.replace("version 3", "version 7"): "LGPL",
        f"{prefix} the GNU Lesser General Public License, version 2.1.": "LGPL-2.1",
        f"{prefix} the GNU General Public License, version 2.5.": "GPL",
        f"{prefix} the GNU General Public License and in the hope of the best.": "GPL",
        f"{prefix} the Mozilla Public License, version 1.1, as is.": "MPL-1.1",
        f"{prefix} the Mozilla Public License, version 9.1.": "MPL",
        f"{prefix} {cc_by_nc}-ShareAlike 3.0 Unported License.": "CC-BY-NC-SA-3.0",
        f"{prefix} {cc_by_nc}-NoDerivs 2.5 License.": "CC-BY-NC-ND-2.5",
        f"{prefix} the MIT License and all of the rest is not.": "MIT",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "# SPDX-License-Identifier: Unheard-Of": None,
    }
    actual = scan_licenses(documents(spark, enumerate(expected))).select(
        "doc_id", "license"
    )
    assert rows(actual) == list(enumerate(expected.values()))


def reference_edit_distance(pattern, text):
    prev_row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, start=1):
        curr_row = [i]
        for diagonal, up, text_token in zip(prev_row, prev_row[1:], text):
            curr_row.append(
                min(diagonal + (pattern_token != text_token), up + 1, curr_row[-1] + 1)
            )
        prev_row = curr_row
    return min(prev_row), prev_row.index(min(prev_row))


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(2)
    for size in range(1, 150):
        pattern = rng.choices(range(3), k=size)
        text = rng.choices(range(3), k=size * 7 % 90)
        assert find_best_match(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("block_chars", [10**6, 100], ids=["broadcast", "in shards"])
def test_benchmark_matches_agree_with_brute_force(spark, block_chars, monkeypatch):
    monkeypatch.setattr(decontamination, "_DOCUMENTS_PER_TILE", 50)
    rng, vocabulary = random.Random(3), list("abcdef")
    items = [rng.choices(vocabulary, k=size) for size in (4, 5, 9, 10, 16, 30, 75)]
    texts = []
    for n in range(140):
        prefix, suffix = (
            rng.choices(vocabulary, k=rng.choice([0, 8])) for _ in range(2)
        )
        texts.append(
            prefix + apply_random_edits(rng, items[n % 7], n // 14, vocabulary) + suffix
        )
    expected = [
        (doc_id, item_id, distance, len(item))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)[0]) <= len(item) // 5
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    items_df = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    actual = rows(benchmark_matches(docs, items_df, block_chars=block_chars))
    assert [row[:4] for row in actual] == expected
    for doc_id, item_id, distance, _, start, end in actual:
        passage = " ".join(texts[doc_id])[start:end].split()
        assert reference_edit_distance(items[item_id], passage)[0] == distance


def test_excerpts_match_partial_quotes_at_any_offset(spark):
    passage = [f"w{n}" for n in range(207)]
    quotes = [
        f"{prose(n, 9)} {' '.join(passage[n : n + 30])} {prose(n, 7)}"
        for n in range(178)
    ]
    extra_rows = [(200, " ".join(passage[50:65])), (201, "A short item."), (202, None)]
    docs = documents(spark, [*enumerate(quotes), *extra_rows])
    items = make_df(
        spark, ITEM_SCHEMA, [(1, " ".join(passage)), (2, "short item"), (3, "")]
    )
    assert [row[:2] for row in rows(benchmark_matches(docs, items))] == [(201, 2)]
    matches = benchmark_matches(docs, items, excerpt_words=20)
    min_distances = matches.groupBy("doc_id", "item_id", "item_words").min("distance")
    assert rows(min_distances) == [*[(n, 1, 20, 0) for n in range(178)], (201, 2, 2, 0)]


def test_edge_case_documents_and_items(spark):
    question = "Which planet is closest to the Sun?"
    item_rows = [
        (1, question),
        (1, question),
        (2, "テキスト"),
        (3, None),
        (4, "?!"),
        (None, "x"),
    ]
    long_text = f"{prose(1, 90_000)} “WHICH planet\nis nearest to the sun”"
    docs = documents(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, long_text),
            (20, long_text),
            (None, question),
        ],
    )
    items = make_df(spark, ITEM_SCHEMA, item_rows)
    assert rows(benchmark_matches(docs, items)) == [
        (6, 2, 0, 4, 4, 8),
        (20, 1, 1, 7, long_text.index("WHICH"), len(long_text) - 1),
    ]
    assert benchmark_matches(docs, items.limit(0)).isEmpty()
    assert benchmark_matches(docs.limit(0), items).isEmpty()


def test_min_cost_pieces_match_brute_force():
    costs = np.random.default_rng(1).random((3, 20, 7))
    spans = [(start, n) for start in range(7) for n in (1, 2, 3) if start + n <= 7]
    disjoint_triples = [
        (a, b, c)
        for a, b, c in combinations(spans, 3)
        if sum(a) <= b[0] and sum(b) <= c[0]
    ]
    for segment, (starts, lengths) in enumerate(zip(*find_min_cost_pieces(costs, 3))):
        totals = [
            sum(costs[n - 1, segment, start] for start, n in triple)
            for triple in disjoint_triples
        ]
        assert tuple(zip(starts, lengths)) == disjoint_triples[np.argmin(totals)]


def test_matches_for_resplit_items_agree_with_brute_force(monkeypatch):
    monkeypatch.setattr(pieces, "_PIECES_PER_STRETCH", 3)
    monkeypatch.setattr(pieces, "_WORDS_AT_ONCE", 60)
    rng = random.Random(5)
    vocabulary = list("abcdefghij")
    items = [[*"opening", *rng.choices(vocabulary, k=n % 25)] for n in range(50)]
    texts = [
        apply_random_edits(rng, [*items[n % 50], *"opening"], n % 7, vocabulary)
        for n in range(100)
    ]
    index = PieceIndex(range(50), [*map(" ".join, items)], 0.2, None)
    assert sorted(row[:3] for row in index.matches([*map(" ".join, texts)])) == [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text)[0]) <= len(item) // 5
    ]


def test_common_item_prefix_does_not_generate_candidates():
    items = [
        f"Which of the following is {prose(n, 10 + n % 20)}" for n in range(10_000)
    ]
    index = PieceIndex(range(len(items)), items, 0.2, None)
    text = f"{prose(20_000, 200)} Which of the following is it? {items[77]}"
    assert (
        sum(
            windows.shape[1] for windows in index._windows(PlainWords.of([text]).hashes)
        )
        < 30
    )
    assert [row[:3] for row in index.matches([text])] == [(0, 77, 0)]


def test_short_items_are_reported_but_not_flagged_as_contamination(spark, tmp_path):
    question = "Which planet is closest to the Sun?"
    texts = ["The end.", f"Say: {question.replace('closest', 'nearest')}", None]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, ITEM_SCHEMA, [(1, "The"), (2, question)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert rows(queries.decontamination(spark, str(tmp_path))) == [
        (0, False, [], None, [1]),
        (1, True, [2], 1, [1]),
        (2, False, [], None, []),
    ]
