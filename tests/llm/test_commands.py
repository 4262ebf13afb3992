"""Tests for model persistence and the CLI. The small corpus used here is synthetic."""

import pytest

from offercast.errors import InputError
from offercast.llm import queries
from offercast.llm.cli import main
from offercast.llm.language import fit_language_model
from offercast.llm.quality import compute_document_statistics, fit_quality_model
from offercast.llm.saved_models import load_model, save_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_same_rows, rows


@pytest.mark.parametrize("kind", ["quality", "language"])
def test_saved_model_matches_refitted_model_on_new_corpus(
    spark, sample, tmp_path, kind
):
    new_docs_df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, prose(1, 200), prose(2, 80).upper()])
    )
    new_docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    model_path = f"{tmp_path}/models/{kind}.npz"
    scores_path = f"{tmp_path}/scores"
    main(["fit", kind, "--input", sample, "--output", model_path])
    main(
        [
            "score",
            "--model",
            model_path,
            "--input",
            str(tmp_path),
            "--output",
            scores_path,
        ]
    )

    docs_df, labels_df = (
        queries.read_table(spark, sample, name) for name in ("documents", "labels")
    )
    if kind == "language":
        expected_df = fit_language_model(docs_df).predict(new_docs_df)
    else:
        refitted_model = fit_quality_model(
            compute_document_statistics(docs_df), labels_df
        )
        expected_df = refitted_model.score(compute_document_statistics(new_docs_df))
    assert_same_rows(spark.read.parquet(scores_path), expected_df.collect())


def test_empty_model_round_trips_and_is_not_overwritten(spark, tmp_path):
    model = fit_language_model(documents(spark, [], "lang"))
    path = f"{tmp_path}/model.npz"
    save_model(spark, model, path)
    predictions_df = load_model(spark, path).predict(documents(spark, [(1, "abc")]))
    assert rows(predictions_df) == [(1, "und", 0, None, True)]
    with pytest.raises(FileExistsError):
        save_model(spark, model, path)


@pytest.mark.parametrize("name", ["notes.txt", "missing.npz"])
def test_load_model_rejects_invalid_or_missing_files(spark, tmp_path, name):
    (tmp_path / "notes.txt").write_text("not a model")
    with pytest.raises(InputError, match=name):
        load_model(spark, f"{tmp_path}/{name}")


def test_run_command_writes_output_and_refuses_to_overwrite(spark, sample, tmp_path):
    arguments = [
        "run",
        "license_scan",
        "--input",
        sample,
        "--output",
        f"{tmp_path}/out",
    ]
    main(arguments)
    with pytest.raises(SystemExit, match="exists already"):
        main(arguments)
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(
        queries.license_scan(spark, sample)
    )
