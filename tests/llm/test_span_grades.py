"""Test span evaluation metrics against hand-computed values. All addresses are synthetic."""

from offercast.llm.cli import main
from offercast.llm.personal_data import fit_tagger
from offercast.llm.saved_models import save_model
from offercast.llm.span_grades import evaluate_spans
from tests.support import assert_same_rows, rows

SPAN_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: int, end: int>>"


def test_true_positive_requires_matching_document_kind_and_offsets(spark):
    predicted_row = (1, [("name", 0, 4), ("name", 9, 12), ("ip", 20, 27)])
    edge_case_rows = [
        (3, None),
        (4, []),
        (5, [None, (None, 0, 1)]),
        (None, [("name", 0, 4)]),
    ]
    predictions = spark.createDataFrame(
        [predicted_row, predicted_row, (2, [("name", 0, 4)]), *edge_case_rows],
        SPAN_SCHEMA,
    )
    label_row = (1, [("name", 0, 4), ("name", 9, 13), ("phone", 20, 27)])
    labels = spark.createDataFrame(
        [label_row, *edge_case_rows], SPAN_SCHEMA
    ).selectExpr("*", "1 kind", "2 span")
    assert_same_rows(
        evaluate_spans(predictions, labels),
        [
            ("ip", 1, 0, 0, 0.0, None, 0.0),
            ("name", 3, 2, 1, 1 / 3, 0.5, 0.4),
            ("phone", 0, 1, 0, None, 0.0, 0.0),
        ],
    )
    assert evaluate_spans(predictions.limit(0), labels.limit(0)).isEmpty()


def test_cli_evaluates_a_saved_tagger(spark, tmp_path):
    input_rows = [
        (1, [("email", 0, 13)], "a@example.org"),
        (2, [("email", 0, 16)], "b at example.org"),
    ]
    docs = spark.createDataFrame(input_rows, f"{SPAN_SCHEMA}, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    model_path = f"{tmp_path}/tagger.npz"
    metrics_path = f"{tmp_path}/grades"
    save_model(spark, fit_tagger(docs.limit(0)), model_path)
    main(
        [
            "grade",
            "--model",
            model_path,
            "--input",
            str(tmp_path),
            "--output",
            metrics_path,
        ]
    )
    assert rows(spark.read.parquet(metrics_path)) == [
        ("email", 1, 2, 1, 1.0, 0.5, 2 / 3)
    ]
