"""Predict using a decision threshold tuned on the validation split instead of the default 0.5."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offercast import schemas as s
from offercast.errors import DataError
from offercast.jobs.scoring import PREDICTIONS, write_answer
from offercast.jobs.training import MODEL_DIR, REPORTS_FILE, fit_on_train_split
from offercast.ml.classifier import DEFAULT_THRESHOLD_PCT
from offercast.ml.trees import Boosted, ModelSettings
from offercast.operators.metrics import confusion_by_threshold
from offercast.operators.sampling import VALIDATION
from offercast.plans.answers import answer_targets
from offercast.plans.modelling import build_holdout_reports, part, split_training
from offercast.runtime import run_in_parallel, written
from offercast.sources.book import write_table
from offercast.sources.outputs import Output

THRESHOLDS_FILE = "cut_offs.parquet"


def select_best_threshold(f1_by_threshold: dict[int, float]) -> int:
    """Return the highest-scoring threshold percentage. Ties go to the closest to 50, then the lower."""
    return min(
        f1_by_threshold,
        key=lambda pct: (-f1_by_threshold[pct], abs(pct - DEFAULT_THRESHOLD_PCT), pct),
    )


def predict_with_tuned_threshold(
    training: DataFrame,
    scoring: DataFrame,
    targets: DataFrame,
    output: str,
    settings: ModelSettings = Boosted(),
) -> DataFrame:
    """Fit once, select the threshold by validation macro-F1, and use it to classify every target.

    Publishes the metrics for all 99 thresholds, the model with the selected threshold, its
    validation and test reports, and the submission file in one version of `output`.
    """
    spark = training.sparkSession
    split_rows = split_training(training)
    [base_model] = fit_on_train_split(split_rows, settings)
    validation_df = base_model.predict(part(split_rows, VALIDATION), [s.LABEL])
    with Output(spark, output).publish() as version:
        metrics_df = confusion_by_threshold(
            validation_df, s.LABEL, s.PROBABILITY, exceeding=True
        )
        metrics_df = written(metrics_df, f"{version.path}/{THRESHOLDS_FILE}")
        f1_by_threshold = dict(metrics_df.select("threshold_pct", "macro_f1").collect())
        if f1_by_threshold[DEFAULT_THRESHOLD_PCT] is None:
            raise DataError("there are no validation rows to choose a cut-off on")
        tuned_model = replace(
            base_model, threshold_pct=select_best_threshold(f1_by_threshold)
        )
        predictions = written(
            tuned_model.predict(scoring, s.PAIR_COLUMNS),
            f"{version.path}/{PREDICTIONS}",
        )
        submission = answer_targets(targets, predictions, also=[s.PROBABILITY])
        run_in_parallel(
            spark,
            partial(write_answer, submission, version.path),
            partial(tuned_model.save, spark, f"{version.path}/{MODEL_DIR}"),
            partial(
                write_table,
                build_holdout_reports(tuned_model, split_rows),
                f"{version.path}/{REPORTS_FILE}",
            ),
        )
    return submission.withColumns(
        {
            "threshold_pct": lit(tuned_model.threshold_pct).cast("bigint"),
            "tuned_f1": lit(f1_by_threshold[tuned_model.threshold_pct]),
            "default_f1": lit(f1_by_threshold[DEFAULT_THRESHOLD_PCT]),
        }
    )
