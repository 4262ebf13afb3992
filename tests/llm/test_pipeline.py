"""Test the queries and the corpus pipeline. The small corpus defined here is synthetic."""

import pytest

import corpus_pipeline
from offercast.llm import queries, statements
from offercast.runtime import stage
from tests.llm.corpus import documents, prose
from tests.support import assert_matches_sql, data_folder, make_df, rows

QUESTION = "Which of the nine rivers of Tolmar flows uphill in the month of frost?"
FOOTER = "Subscribe to our letter."


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a corpus with clean texts (0-29), low-quality texts (30-39) and one case per later stage."""
    path = tmp_path_factory.mktemp("corpus")
    texts = [f"{prose(n, 90 + 5 * n)}\n{FOOTER}" for n in range(30)]
    texts += [prose(n, 100).upper().replace(" ", "!! ") for n in range(30, 40)]
    texts += [prose(1, 95), prose(2, 100) + " Again.", f"{prose(42, 120)} {QUESTION}"]
    texts += [prose(43, 120)] * 12
    tables = {
        "documents": make_df(
            spark,
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            [
                (n, text, None, f"site{n % 12}", len(text))
                for n, text in enumerate(texts)
            ],
        ),
        "labels": make_df(
            spark, "doc_id bigint, quality int", [(n, int(n < 30)) for n in range(37)]
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, QUESTION), (2, "Ta")]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    token_counts = rows(pieces.groupBy("doc_id", "doc_tokens").sum("length"))
    assert [doc_id for doc_id, *_ in token_counts] == [*range(30), 43]
    assert all(n_tokens == n_packed for _, n_tokens, n_packed in token_counts)


def test_strip_boilerplate_deduplicates_lines_and_updates_n_chars(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    stripped = corpus_pipeline.strip_boilerplate(spark, docs, folder)
    assert stripped.dtypes == docs.dtypes
    actual = sorted(stripped.collect())
    assert [row.doc_id for row in actual] == list(range(44))
    assert [row.doc_id for row in actual if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in actual)


def test_near_duplicate_rows_with_the_same_id_are_dropped_together(spark, folder):
    docs = documents(
        spark, [(1, "a"), (2, "b"), (3, "a"), (3, "b"), (4, "c"), (4, "d")]
    )
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, folder).select(
        "doc_id", "text"
    )
    assert rows(deduplicated) == [(1, "a"), (2, "b"), (4, "c"), (4, "d")]


@pytest.mark.parametrize("filled", [True, False], ids=["odd rows", "no rows"])
def test_stages_preserve_edge_case_rows_and_extra_columns(spark, folder, filled):
    edge_case_rows = [
        (100, None, None),
        (101, "", "a"),
        (102, prose(0, 50_000), "a"),
        (103, "twice", None),
    ]
    docs = input_docs = documents(
        spark,
        [*edge_case_rows, edge_case_rows[-1], (None, "x", "a")] * filled,
        "source",
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, transform in filters:
        docs = stage(transform(spark, docs, folder), name)
        assert docs.dtypes == input_docs.dtypes
    assert rows(docs) == rows(documents(spark, edge_case_rows * filled, "source"))
    assert (
        pack(spark, docs, folder).select("doc_id").distinct().count()
        == len(edge_case_rows) * filled
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_dedup, statements.EXACT_DEDUP),
        (queries.line_dedup, statements.LINE_DEDUP),
        (queries.jaccard_join, statements.JACCARD_JOIN),
    ],
    ids=["exact_dedup", "line_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(query(spark, data_dir), data_dir, statement, ["documents"])


@pytest.mark.parametrize(
    "query, table, is_right",
    [
        (queries.quality_classifier, "labels", "predicted = quality"),
        (queries.language_id, "documents", "lang_pred = lang"),
    ],
)
def test_model_accuracy_on_held_out_documents(spark, query, table, is_right):
    data_dir = data_folder("sf0.01")
    predictions = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, table), "doc_id"
    )
    held_out = predictions.filter("held_out")
    n_rows, accuracy = held_out.selectExpr("count(*)", f"avg(int({is_right}))").first()
    assert n_rows > 100 and accuracy > 0.97
