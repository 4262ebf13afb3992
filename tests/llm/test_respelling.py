"""Test spelling correction against word-by-word replacement, using synthetic texts and typos."""

import random

from offercast.llm.cli import main
from offercast.llm.respelling import respell
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, words
from tests.support import make_df, rows

VARIANT_SCHEMA = "word string, root string"


def test_respell_matches_word_by_word_replacement(spark, at_scale):
    rng = random.Random(1)
    corrections = {
        word: f"{word}x" for word in rng.sample(sorted(set(words(0, 3000))), 300)
    }
    texts = [words(n, n) for n in range(40)] + [words(99, 30)] * 20 + [words(7, 80_000)]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    assert rows(respell(docs, make_df(spark, VARIANT_SCHEMA, corrections.items()))) == [
        (
            n,
            " ".join(corrections.get(word, word) for word in text),
            sum(word in corrections for word in text),
        )
        for n, text in enumerate(texts)
    ]


def test_respell_preserves_case_and_handles_edge_case_rows(spark):
    variants = [
        ("recive", "revive"),
        ("recive", "receive"),
        ("x", "x"),
        ("a", None),
        (None, "b"),
    ]
    edge_case_rows = [
        (20, "Recive, RECIVE\n😀recive2 recives éRecive"),
        (20, "recive"),
        (20, "recive"),
    ]
    docs = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), *edge_case_rows, (None, "recive")]
    )
    assert rows(respell(docs, make_df(spark, VARIANT_SCHEMA, variants))) == [
        *[(n, text or "", 0) for n, text in enumerate(EDGE_CASE_TEXTS)],
        (20, "Receive, RECEIVE\n😀receive2 recives éRecive", 3),
        *[(20, "receive", 1)] * 2,
    ]
    assert respell(documents(spark, []), make_df(spark, VARIANT_SCHEMA, [])).isEmpty()


def test_cli_detects_and_corrects_a_typo(spark, tmp_path):
    docs = documents(spark, [(1, "receive " * 25), (2, "Recive it. " * 5)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    variants_path = f"{tmp_path}/variants"
    corrected_path = f"{tmp_path}/mended"
    main(
        [
            "run",
            "spelling_variants",
            "--input",
            str(tmp_path),
            "--output",
            variants_path,
        ]
    )
    main(
        [
            "respell",
            "--variants",
            variants_path,
            "--input",
            str(tmp_path),
            "--output",
            corrected_path,
        ]
    )
    expected = [(1, "receive " * 25, 0), (2, "Receive it. " * 5, 5)]
    assert rows(spark.read.parquet(corrected_path)) == expected
