"""Model training, hyperparameter tuning and the end-to-end train-and-score job.

`training` should be a materialized table, since these jobs scan it several times. Only its train
split is used to fit the preprocessing, build folds and fit trees. Models are saved at
`<output>/latest/model`. Grid searches checkpoint to `<output>/search` and resume on restart.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.functions.charsets import UTF_8
from offercast.jobs.scoring import PREDICTIONS, write_answer
from offercast.ml.classifier import (
    Classifier,
    max_concurrent_models,
    build_training_set,
)
from offercast.ml.search import Search, grid_search
from offercast.ml.trees import ModelSettings, grid
from offercast.operators.sampling import TRAIN
from offercast.plans.answers import answer_targets
from offercast.plans.modelling import (
    infer_column_roles,
    build_holdout_reports,
    part,
    split_training,
)
from offercast.runtime import run_in_parallel, written
from offercast.sources.book import read_table, write_table
from offercast.sources.outputs import Output

MODEL_DIR = "model"
CANDIDATES_FILE = "candidates.parquet"
REPORTS_FILE = "reports.csv"
FOLD_RESULTS_FILE = "fold_results.parquet"
SEARCH = "search"
N_FOLDS = 3

ParamGrid = str | Sequence[ModelSettings]


def fit_on_train_split(
    split_rows: DataFrame, *settings: ModelSettings
) -> list[Classifier]:
    """Fit one classifier per entry in `settings` on the train split, sharing the preprocessing."""
    training_set = build_training_set(
        part(split_rows, TRAIN), infer_column_roles(split_rows)
    )
    fit_tasks = [
        partial(training_set.fit, model_settings) for model_settings in settings
    ]
    spark = split_rows.sparkSession
    return run_in_parallel(
        spark,
        *fit_tasks,
        workers=max_concurrent_models(spark, settings, training_set.n_rows),
    )


def fit_and_save(training: DataFrame, output: str, settings: ModelSettings) -> str:
    """Fit and publish a single model, and return its path."""
    [classifier] = fit_on_train_split(split_training(training), settings)
    with Output(training.sparkSession, output).publish() as version:
        classifier.save(training.sparkSession, f"{version.path}/{MODEL_DIR}")
    return f"{version.path}/{MODEL_DIR}"


def write_reports(classifier: Classifier, split_rows: DataFrame, folder: str) -> None:
    write_table(
        build_holdout_reports(classifier, split_rows), f"{folder}/{REPORTS_FILE}"
    )


def run_grid_search(
    training: DataFrame,
    output: str,
    candidates: ParamGrid,
    stop_after: int | None = None,
) -> Search:
    """Run a grid search and publish the best model, its reports, and all candidate and fold scores.

    `candidates` is a list of settings, or 'forest' or 'boosted' for that model type's full grid. Use
    `stop_after` to split a long search across multiple runs: see `grid_search`.
    """
    split_rows = split_training(training)
    search = _search(split_rows, candidates, output, stop_after)
    with Output(training.sparkSession, output).publish() as version:
        _save_search_results(search, split_rows, version.path)
    return search


def tune(training: DataFrame, output: str, candidates: ParamGrid) -> DataFrame:
    """Call `run_grid_search` and return one row per candidate."""
    return run_grid_search(training, output, candidates).table(training.sparkSession)


def train_and_score(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    targets_path: str,
    output: str,
    candidates: ParamGrid,
    *,
    window_size: int = 3,
    targets_charset: str = UTF_8,
    single_file: bool = False,
    fingerprint: str | None = None,
) -> DataFrame:
    """Split, preprocess, tune, report and score; return each target's `id`, `scored` and class.

    Publishes the submission file, the predictions, the validation and test reports, the scores of
    all `candidates` (see `run_grid_search`) and the refitted model in one version of `output`.
    """
    training, scoring, targets = run_in_parallel(
        spark,
        partial(read_table, spark, training_path, s.training_schema(window_size)),
        partial(read_table, spark, scoring_path, s.scoring_schema(window_size)),
        partial(
            read_table, spark, targets_path, s.TABLE_SCHEMAS[s.TARGETS], targets_charset
        ),
    )
    split_rows = split_training(training)
    search = _search(split_rows, candidates, output)

    def score_and_write(folder: str) -> DataFrame:
        predictions = written(
            search.best.predict(scoring, s.PAIR_COLUMNS), f"{folder}/{PREDICTIONS}"
        )
        submission = answer_targets(targets, predictions)
        write_answer(submission, folder, single_file)
        return submission

    with Output(spark, output).publish(fingerprint=fingerprint) as version:
        tasks = (score_and_write, partial(_save_search_results, search, split_rows))
        return run_in_parallel(spark, *[partial(task, version.path) for task in tasks])[
            0
        ]


def _search(
    split_rows: DataFrame,
    candidates: ParamGrid,
    output: str,
    stop_after: int | None = None,
) -> Search:
    training_set = build_training_set(
        part(split_rows, TRAIN), infer_column_roles(split_rows), N_FOLDS
    )
    param_grid = grid(candidates) if isinstance(candidates, str) else candidates
    return grid_search(training_set, param_grid, f"{output}/{SEARCH}", stop_after)


def _save_search_results(search: Search, split_rows: DataFrame, folder: str) -> None:
    spark = split_rows.sparkSession
    run_in_parallel(
        spark,
        partial(search.best.save, spark, f"{folder}/{MODEL_DIR}"),
        partial(write_reports, search.best, split_rows, folder),
        partial(
            write_table, search.table(spark).coalesce(1), f"{folder}/{CANDIDATES_FILE}"
        ),
        partial(
            write_table,
            search.fold_table(spark).coalesce(1),
            f"{folder}/{FOLD_RESULTS_FILE}",
        ),
    )
