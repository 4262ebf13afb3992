"""Tests for tuning a preprocessing and classifier pipeline, using a small synthetic dataset."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression

from offercast import schemas as s
from offercast.jobs import model_selection
from offercast.ml.preprocessing import Preprocessor
from tests.support import rows
from tests.test_models import make_training_df


def test_candidates_share_one_preprocessor_per_fold(spark, tmp_path, monkeypatch):
    column_exprs = [f"key AS {s.LINE_NO}", f"outcome AS {s.LABEL}", f"0L AS {s.WINDOW}"]
    training_df = make_training_df(spark, 1).selectExpr(*column_exprs, "x", "word")
    tuning_args = LogisticRegression(maxIter=3), {"regParam": (0.01, 10.0)}
    original_fit, fit_calls = Preprocessor.fit, []
    monkeypatch.setattr(
        Preprocessor, "fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    shared_results = rows(
        model_selection.select_model(training_df, f"{tmp_path}/shared", *tuning_args)
    )
    assert len(fit_calls) == model_selection.N_FOLDS + 1

    monkeypatch.setattr(model_selection, "_SharedPreprocessing", Pipeline)
    assert shared_results == rows(
        model_selection.select_model(training_df, f"{tmp_path}/apart", *tuning_args)
    )
