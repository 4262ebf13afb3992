"""Test PII detection. All names, addresses, numbers and passwords are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pytest

from offercast.llm import arrays, queries
from offercast.llm.personal_data import (
    find_rule_based_spans,
    detect_pii,
    fit_tagger,
    fit_tagger_on_synthetic_data,
)
from offercast.llm.planted_examples import generate_synthetic_examples
from offercast.llm.saved_models import load_model, save_model
from offercast.llm.skip_chain import BeliefPropagation, SkipChainGraph
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, words
from tests.support import get_physical_plan, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in reversed(re.findall("[0-9]", match))]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    candidates = [
        (kind, m)
        for kind, pattern in PATTERNS.items()
        for m in re.finditer(pattern, text)
    ]
    return sorted(
        [(kind, *m.span()) for kind, m in candidates if is_valid(kind, m[0])],
        key=lambda s: s[1],
    )


def extract_tagged_spans(tagger, text):
    return [
        (span.kind, text[span.start : span.end])
        for _, span, _ in tagger.spans(SkipChainGraph([text]))
    ]


def without_skip_edges(tagger):
    return replace(
        tagger, potentials=tagger.potentials * np.reshape([1, 1, 1, 0, 0], (5, 1, 1))
    )


@pytest.fixture(scope="module")
def tagger(spark, sample):
    return fit_tagger_on_synthetic_data(queries.read_table(spark, sample, "documents"))


def test_rule_based_spans_match_reference_patterns():
    rng, kinds = random.Random(1), set()
    fragments = "a,.,.,@,@,-,_,+,+1,(,),é,😀,0,1,25,255,256,0007,1.2,.9,b.c,42,4242,424242, ".split(
        ","
    )
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert find_rule_based_spans(text) == reference_spans(text), text
        kinds |= {span.kind for span in find_rule_based_spans(text)}
    assert kinds == set(PATTERNS)


def test_long_runs_avoid_quadratic_time():
    text = " x ".join(run * 300_000 for run in ("a", "1", "a.", "@a", "+1", "1 "))
    assert find_rule_based_spans(f"{'0' * 9000}1.2.3.4 x {text}") == [("ip", 0, 9007)]


def test_belief_propagation_on_a_tree_matches_exact_marginals():
    rng = np.random.default_rng(1)
    scores = 3 * rng.normal(size=(3, 5))
    potentials = 3 * rng.normal(size=(2, 3, 3))
    edges = [np.array([[0, 1, 3], [1, 2, 4]]), np.array([[1], [4]])]
    assignments = np.array(list(product(range(3), repeat=5)))
    log_scores = scores[assignments, range(5)].sum(axis=1)
    for (a, b), potential in zip(edges, potentials):
        log_scores += potential[assignments[:, a], assignments[:, b]].sum(axis=1)
    probs = np.exp(log_scores) / np.exp(log_scores).sum()
    beliefs = BeliefPropagation(scores, edges, potentials)
    beliefs.spread(np.ones(5, bool), 20)
    marginals = np.array([probs @ (assignments == label) for label in range(3)])
    assert beliefs.marginals() == pytest.approx(marginals, abs=0.01)
    pair_marginals = np.bincount(
        3 * assignments[:, 1] + assignments[:, 4], probs
    ).reshape(3, 3)
    assert list(beliefs.pair_counts())[1] == pytest.approx(pair_marginals, abs=0.01)


def test_skip_edges_propagate_labels_to_distant_mentions(tagger):
    filler = prose(1, 3000).lower()
    ambiguous_text = (
        f"Kowalski flew to Paris {filler} so KOWALSKI and the Kowalskis stayed in Paris"
    )
    text = f"{ambiguous_text} {filler} we thank Dr. Kowalski for it"
    names = ["Kowalski", "KOWALSKI", "Kowalskis", "Kowalski"]
    assert extract_tagged_spans(tagger, text) == [("name", name) for name in names]
    assert extract_tagged_spans(without_skip_edges(tagger), text) == [
        ("name", "Kowalski")
    ]
    assert {
        doc_index
        for doc_index, *_ in tagger.spans(
            SkipChainGraph([ambiguous_text, text, ambiguous_text])
        )
    } == {1}


def test_skip_edges_improve_recall_on_held_out_examples(tagger):
    texts, spans = zip(
        *generate_synthetic_examples([prose(n, 80) for n in range(200)], 200, seed=7)
    )
    graph = SkipChainGraph(texts)
    y_true = graph.labels(spans, tagger.kinds)

    def compute_precision_recall(model):
        predicted_spans = [[] for _ in texts]
        for doc_index, span, _ in model.spans(graph):
            predicted_spans[doc_index].append(span)
        y_pred = graph.labels(predicted_spans, tagger.kinds)
        return (y_pred == y_true)[y_pred > 0].mean(), (y_pred == y_true)[
            y_true > 0
        ].mean()

    precision, recall = compute_precision_recall(tagger)
    assert precision > 0.95 and recall > 0.85
    assert compute_precision_recall(without_skip_edges(tagger))[1] < recall - 0.2


def test_spans_are_independent_of_slice_size(tagger, monkeypatch):
    texts = [text for text, _ in generate_synthetic_examples([prose(1, 50)], 20)]
    expected = tagger.spans(SkipChainGraph(texts))
    monkeypatch.setattr(arrays, "SLICE", 30)
    assert tagger.spans(SkipChainGraph(texts)) == expected != []


def test_saved_tagger_tags_and_masks_edge_case_rows(spark, tagger, tmp_path):
    save_model(spark, tagger, f"{tmp_path}/tagger")
    letter = "😀 Dear Mrs. Okafor, mail a@1.2.3.4 from 221 Baker Street with password: hunter2 now"
    long_text = f"{prose(1, 200_000)} +1 (555) 010-0199"
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, letter),
        (20, letter),
        (21, long_text),
        (None, letter),
    ]
    loaded_tagger = load_model(spark, f"{tmp_path}/tagger")
    actual = detect_pii(documents(spark, input_rows), loaded_tagger, masked=True)
    masked = (
        "😀 Dear Mrs. [NAME], mail [EMAIL] from [ADDRESS] with password: [SECRET] now"
    )
    assert rows(actual.select("doc_id", "spans.kind", "text")) == [
        *[(n, [], text or "") for n, text in enumerate(EDGE_CASE_TEXTS)],
        *[(20, ["name", "email", "ip", "address", "secret"], masked)] * 2,
        (21, ["phone"], f"{prose(1, 200_000)} [PHONE]"),
    ]
    empty_docs = documents(spark, [])
    assert detect_pii(
        empty_docs, fit_tagger_on_synthetic_data(empty_docs, 50)
    ).isEmpty()
    assert "Exchange" not in get_physical_plan(
        detect_pii(documents(spark, input_rows[:3]), tagger)
    )


def test_tagger_learns_custom_entity_types_from_labels(spark):
    def make_labelled_row(n):
        vessel_name = words(n, 1)[0].upper() + "XQ"
        text = f"{prose(n, n).lower()} ship {vessel_name} sailed to {vessel_name[::-1]} again"
        start = text.index(vessel_name)
        return (
            n,
            text,
            [("vessel", start, start + len(vessel_name)), None, (None, 0, 1)],
        )

    schema = "doc_id bigint, text string, spans array<struct<kind: string, start: int, end: int>>"
    docs = spark.createDataFrame(
        [*map(make_labelled_row, range(300)), (300, None, None)], schema
    )
    text = "the ship NAUTILUS left HAVRE and so NAUTILUS sank"
    assert extract_tagged_spans(fit_tagger(docs, max_chars=1500), text)[0] == (
        "vessel",
        "NAUTILUS",
    )
    assert extract_tagged_spans(fit_tagger(docs.limit(0)), text) == []


def test_query_preserves_rule_based_spans_and_leaves_clean_texts_untagged(
    spark, sample
):
    texts = dict(
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = rows(queries.personal_data(spark, sample))
    assert [row[0] for row in actual] == sorted(texts)
    for doc_id, *counts, digest, spans in actual:
        rule_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id] or "")
        ]
        assert counts == [
            sum(span.startswith(kind) for span in rule_spans) for kind in PATTERNS
        ]
        assert digest == sha256(",".join(rule_spans).encode()).hexdigest()
        assert [span for span in spans.split(",") if span in rule_spans] == rule_spans
        assert not spans or re.search("[0-9]", texts[doc_id])
    assert any(sum(row[1:5]) for row in actual)
