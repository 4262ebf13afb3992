"""Test truncation to a token budget against brute-force prefix encoding on synthetic text."""

import pytest
from tokenizers import Tokenizer

from offercast.llm.queries import resolve_tokenizer_path
from offercast.llm.token_counts import truncate_texts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import rows


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("budget", [0, 1, 12])
def test_keeps_longest_prefix_within_budget(spark, count, budget):
    def truncate_brute_force(text):
        prefix = [text[:n] for n in range(len(text) + 1) if count(text[:n]) <= budget][
            -1
        ]
        return prefix, count(prefix), prefix != text

    texts = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 30), "<|endoftext|> understanding"])
    ]
    texts.append(texts[-1])
    truncated_df = truncate_texts(
        documents(spark, [*texts, (None, "x")]), resolve_tokenizer_path(), budget
    )
    assert rows(truncated_df) == [
        (doc_id, *truncate_brute_force(text or "")) for doc_id, text in texts
    ]


def test_handles_very_long_text_and_empty_input(spark, count):
    long_text = prose(1, 90_000)
    [row] = truncate_texts(
        documents(spark, [(1, long_text)]), resolve_tokenizer_path(), 100_000
    ).collect()
    assert row.truncated and long_text.startswith(row.text)
    assert (
        count(row.text)
        == row.n_tokens
        <= 100_000
        < count(long_text[: len(row.text) + 1])
    )
    assert truncate_texts(documents(spark, []), resolve_tokenizer_path(), 5).isEmpty()
