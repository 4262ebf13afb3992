"""Test prefix token counts and sequence packing against the tokenizers library on synthetic text."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offercast.errors import InputError
from offercast.llm import byte_pairs, queries
from offercast.llm.packing import (
    partition_by_differencing,
    pack_into_windows,
    pack_documents,
    assemble_sequences,
)
from offercast.llm.queries import resolve_tokenizer_path
from offercast.llm.token_counts import (
    count_tokens,
    max_prefix_length,
    count_prefix_tokens,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import get_physical_plan, rows, settings

FRAGMENTS = [
    *"a aa the ing l e ' 's 're 'll 1 23 é 日本 😀 ! ... = <| |> <|endoftext|>".split(),
    *[" ", "  ", "\n", "\n\n", "\t", "\xa0", " ", "\x1c", "\x85", "\x00"],
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    "block_bytes", [2**20, 6], ids=["side by side", "cut into parts"]
)
def test_prefix_counts_match_reference_tokenizer(library, monkeypatch, block_bytes):
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", block_bytes)
    with open(resolve_tokenizer_path(), "rb") as file:
        encoder = byte_pairs.encoder_of(file.read())
    rng = random.Random(block_bytes)
    texts = ["".join(rng.choices(FRAGMENTS, k=n % 15)) for n in range(300)] + [
        "a" * 150,
        "=" * 90,
    ]
    for text, ids, counts in zip(
        texts, encoder.encode(texts), encoder.prefix_counts(texts)
    ):
        assert ids.tolist() == library(text)
        assert counts.tolist() == [len(library(text[:n])) for n in range(len(text) + 1)]


def test_count_tokens_handles_edge_cases_long_texts_and_duplicate_ids(spark, library):
    texts = [*enumerate([*EDGE_CASE_TEXTS, prose(1, 30_000), "ab" * 20_000]), (3, "x")]
    counts_df = count_tokens(
        documents(spark, [*texts, (None, "no id")]), resolve_tokenizer_path()
    )
    expected = [
        (n, len((text or "").encode()), len(library(text)), []) for n, text in texts
    ]
    assert rows(counts_df) == sorted(expected)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(), [5], keep_table=True
    ).isEmpty()


def test_saved_prefix_counts_support_token_budget_queries(spark, library, tmp_path):
    text = "information  about  tokenization's rules"
    budgets = [0, 1, 4, 99]
    counts = [len(library(text[:n])) for n in range(len(text) + 1)]
    max_lengths = [
        max(n for n, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    assert max_lengths[1] == len("information") and max(counts[: max_lengths[1]]) > 1

    counts_df = count_tokens(
        documents(spark, [(1, text)]), resolve_tokenizer_path(), budgets, True
    )
    counts_df.write.parquet(f"{tmp_path}/counts")
    loaded_df = spark.read.parquet(f"{tmp_path}/counts")
    assert loaded_df.first().truncations == [
        (b, n, counts[n]) for b, n in zip(budgets, max_lengths)
    ]
    exprs = [max_prefix_length("prefix_counts", budget) for budget in budgets]
    exprs += [count_prefix_tokens("prefix_counts", n) for n in (13, 999)]
    assert list(loaded_df.select(*exprs).first()) == [
        *max_lengths,
        counts[13],
        counts[-1],
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(spark, name):
    with pytest.raises(InputError):
        count_tokens(
            documents(spark, []),
            os.path.join(os.path.dirname(resolve_tokenizer_path()), name),
        )


def test_differencing_on_a_worked_example():
    assert sorted(
        load for load, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert len(pack_into_windows([8, 7, 6, 5, 4], 16, 9)) == 2
    assert sorted(load for load, _ in pack_into_windows([8, 7, 6, 5, 4], 15, 9)) == [
        8,
        11,
        11,
    ]
    assert pack_into_windows([8, 7, 6, 5, 4], 15, 2) is None


@given(st.lists(st.integers(1, 50), min_size=8, max_size=80), st.integers(1, 8))
def test_differencing_assigns_every_item_and_balances_loads(sizes, n_windows):
    loads, members = zip(*partition_by_differencing(sizes, n_windows))
    assert sorted(item for items in members for item in items) == list(
        range(len(sizes))
    )
    assert list(loads) == [sum(sizes[item] for item in items) for items in members]
    assert len(loads) == n_windows and max(loads) - min(loads) <= max(sizes)


def test_documents_round_trip_through_packed_sequences(spark, library):
    duplicates = [prose(0, 17)] * 150
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 127,
        prose(1, 20_000),
        *duplicates,
        *map(prose, range(200), range(200)),
    ]
    docs_df = documents(spark, enumerate(texts))
    chunks_df = pack_documents(
        docs_df, resolve_tokenizer_path(), 128, separator_id=7, group_size=100
    )
    assert get_physical_plan(chunks_df).count("Exchange") == 1
    sequences = {
        key: np.frombuffer(ids, "<u4")
        for key, _, ids in assemble_sequences(chunks_df).collect()
    }

    restored = defaultdict(list)
    for chunk in sorted(chunks_df.collect()):
        assert chunk.start == len(restored[chunk.doc_id]) < chunk.doc_tokens
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        restored[chunk.doc_id] += ids.tolist()
    assert restored == {n: [*library(text), 7] for n, text in enumerate(texts)}
    lengths = list(map(len, sequences.values()))
    assert max(lengths) == 128 and sum(lengths) == sum(map(len, restored.values()))
    assert sum(lengths) > 0.98 * 128 * len(lengths)


def test_packing_handles_duplicate_rows_and_empty_input(spark):
    chunks_df = pack_documents(
        documents(spark, [(1, None), (1, None), (None, "x")]), resolve_tokenizer_path()
    )
    assert rows(chunks_df.drop("ids")) == [(1, 0, 1, 1, 0, 0), (1, 0, 1, 1, 0, 1)]
    assert pack_documents(documents(spark, []), resolve_tokenizer_path()).isEmpty()


def test_differencing_matches_reference_implementation():
    def compute_reference_loads(sizes, n_windows):
        partials = [[0] * (n_windows - 1) + [size] for size in sizes]
        while len(partials) > 1:
            partials.sort(key=lambda loads: loads[-1] - loads[0])
            partials.append(
                sorted(map(sum, zip(partials.pop(), reversed(partials.pop()))))
            )
        return partials[0]

    rng = random.Random(1)
    for n_windows in range(2, 12):
        sizes = rng.sample(range(1, 10**9), 4 * n_windows + 1)
        loads = sorted(load for load, _ in partition_by_differencing(sizes, n_windows))
        assert loads == compute_reference_loads(sizes, n_windows)
    assert sorted(partition_by_differencing([5, 5, 5, 5], 2)) == [
        (10, [0, 3]),
        (10, [1, 2]),
    ]


def test_packing_is_independent_of_partitioning(spark):
    docs_df = documents(
        spark, [*[(n, prose(n, n)) for n in range(300)], *[(7, "again")] * 150]
    )
    expected = rows(
        pack_documents(
            docs_df.coalesce(1), resolve_tokenizer_path(), 128, group_size=40
        )
    )
    with settings(
        spark, {"spark.sql.shuffle.partitions": 7, "spark.sql.adaptive.enabled": False}
    ):
        repartitioned_df = docs_df.repartition(5, "text")
        assert (
            rows(
                pack_documents(
                    repartitioned_df, resolve_tokenizer_path(), 128, group_size=40
                )
            )
            == expected
        )


def test_query_counts_and_checksums_match_reference_tokenizer(spark, sample, library):
    docs_df = queries.read_table(spark, sample, "documents").select("doc_id", "text")
    token_ids = {doc_id: library(text) for doc_id, text in docs_df.collect()}
    counts_df = queries.token_counts(spark, sample).select(
        "doc_id", "n_tokens", "over_limit"
    )
    assert rows(counts_df) == [
        (n, len(token_ids[n]), len(token_ids[n]) > 512) for n in sorted(token_ids)
    ]
    chunks = queries.packing(spark, sample).collect()
    assert sum(chunk.length for chunk in chunks) == sum(
        len(ids) + 1 for ids in token_ids.values()
    )
    for chunk in chunks:
        expected_ids = [*token_ids[chunk.doc_id], 0][
            chunk.start : chunk.start + chunk.length
        ]
        assert chunk.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
