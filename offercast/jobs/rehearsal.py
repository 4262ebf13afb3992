"""Backtest the full pipeline on a month with known outcomes, and evaluate submission files."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when

from offercast import schemas as s
from offercast.config import FeatureConfig
from offercast.errors import DataError
from offercast.functions.dates import make_year_month
from offercast.jobs.scoring import ANSWER, write_answer
from offercast.jobs.training import MODEL_DIR, REPORTS_FILE, fit_on_train_split
from offercast.ml.trees import Boosted, ModelSettings
from offercast.operators.metrics import classification_report, macro_f1
from offercast.operators.skew import salted_join
from offercast.plans.answers import DEFAULT_CLASS, answer_id, answer_targets
from offercast.plans.features import FeatureTables
from offercast.plans.modelling import split_training
from offercast.plans.responses import binarize_score
from offercast.runtime import run_in_parallel, stage
from offercast.sources.book import Book, write_table
from offercast.sources.csv_files import read_csv
from offercast.sources.outputs import Output, resolve_latest_path


def evaluate_predictions(
    submission_path: str, outcomes: DataFrame, report_path: str
) -> DataFrame:
    """Join `outcomes` to a submission file, adding `id` and the submitted class as `prediction`.

    Writes the classification report to the new directory `report_path`. Raises `DataError` if an
    outcome has no prediction, conflicting predictions, or a prediction other than 0 or 1.
    """
    spark = outcomes.sparkSession
    submission = read_csv(
        spark, resolve_latest_path(spark, submission_path), s.SUBMISSION_SCHEMA
    ).toDF("id", "class")
    is_valid_sql = "bool_and(nvl(class IN (0, 1), false)) AND min(class) = max(class)"
    predictions = submission.groupBy("id").agg(
        when(expr(is_valid_sql), F.min("class")).alias(s.PREDICTION)
    )
    evaluated_df = stage(
        salted_join(outcomes.withColumn("id", answer_id()), predictions, ["id"]),
        "graded",
    )
    if invalid_row := evaluated_df.filter(isnull(s.PREDICTION)).first():
        raise DataError(
            f"{submission_path} does not give {invalid_row.id} one class, 0 or 1"
        )
    write_table(classification_report(evaluated_df, s.LABEL, s.PREDICTION), report_path)
    return evaluated_df


def run_backtest(
    book: Book,
    output: str,
    month: int,
    settings: ModelSettings = Boosted(),
    config: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Predict the outcomes of the offers in `month` using only earlier data, and evaluate them.

    The calendar ends in the preceding month. Returns each offer with its label and `prediction`,
    plus the macro-F1 of the submission and of the existing propensity score as a baseline.
    Publishes the model, the submission file and its report in one version of `output`.
    """
    spark = book.spark
    labelled, snapshots = book.open(s.LABELLED, s.SNAPSHOTS)
    offers = labelled.filter(col(s.RESPONSE_MONTH) == month)
    as_of_tables = {
        s.TARGETS: offers.select(*s.TABLE_SCHEMAS[s.TARGETS]),
        s.LABELLED: labelled.filter(col(s.RESPONSE_MONTH) < month),
        s.SNAPSHOTS: snapshots.filter(
            make_year_month(col("year"), col("month")) < month
        ),
    }
    as_of_config = replace(config, calendar=config.calendar.ending_before(month))
    training, scoring = FeatureTables.build(
        book.replacing(as_of_tables), as_of_config
    ).staged()
    [classifier] = fit_on_train_split(split_training(training), settings)

    with Output(spark, output).publish(month=month) as version:
        classifier.save(spark, f"{version.path}/{MODEL_DIR}")
        write_answer(
            answer_targets(offers, classifier.predict(scoring, s.PAIR_COLUMNS)),
            version.path,
        )
        evaluated_df = evaluate_predictions(
            f"{version.path}/{ANSWER}", offers, f"{version.path}/{REPORTS_FILE}"
        )

    baseline_col = binarize_score(col(f"{s.PROPENSITY}_0")).alias("baseline")
    baseline_df = scoring.select(
        *s.PAIR_COLUMNS, baseline_col, lit(True).alias("scored")
    )
    comparison_df = salted_join(evaluated_df, baseline_df, s.PAIR_KEY)
    comparison_df = comparison_df.fillna({"baseline": DEFAULT_CLASS, "scored": False})
    scores = run_in_parallel(
        spark,
        *[
            partial(macro_f1, comparison_df, s.LABEL, pred_col)
            for pred_col in (s.PREDICTION, "baseline")
        ],
    )
    submission_f1, baseline_f1 = (lit(score).cast("double") for score in scores)
    return comparison_df.select(
        s.LINE_NO, "id", "scored", s.LABEL, s.PREDICTION
    ).withColumns({"answer_f1": submission_f1, "baseline_f1": baseline_f1})
