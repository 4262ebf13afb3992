"""Command-line interface. Run with `python -m offercast <command>` or through spark-submit."""

import argparse
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.config import Calendar, FeatureConfig, ProfileConfig
from offercast.errors import DataError, InputError, Paused
from offercast.functions.charsets import UTF_8
from offercast.jobs import (
    cross_validation,
    deliveries,
    end_to_end,
    explaining,
    extracts,
    features,
    forests,
    model_selection,
    promotion,
    rehearsal,
    scoring,
    thresholds,
    training,
)
from offercast.jobs.training_store import TrainingStore
from offercast.ml import stages, trees
from offercast.plans import bucketed
from offercast.plans.features import FeatureTables
from offercast.queries import catalog
from offercast.session import build_session
from offercast.sources.book import FORMATS, Book, read_table, write_table
from offercast.sources.outputs import LATEST, Output, resolve_latest_path
from offercast.sources.pair_buckets import BucketedBook
from offercast.streaming import aggregates, appends, windows
from offercast.streaming.feeds import read_feed

OptionAdder = Callable[[ArgumentParser], None]
Command = Callable[[SparkSession, Namespace], str | None]

_COMMANDS: list[tuple[Command, Sequence[OptionAdder]]] = []
_ESTIMATORS = {
    "linear": LogisticRegression,
    "forest": stages.ForestClassifier,
    "boosted": stages.BoostedClassifier,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path."""
    parser = ArgumentParser(
        prog="offercast", description=sys.modules["offercast"].__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_adders in _COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for add_option in (*option_adders, _SPARK_CONF_OPTION):
            add_option(subparser)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(settings=dict(args.conf))
    try:
        message = args.run(spark, args)
    except (InputError, DataError) as error:
        parser.exit(1, f"offercast: {error}\n")
    except Paused as paused:
        message = str(paused)
    if message:
        print(message)


def _register_command(*option_adders: OptionAdder) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS.append((command, option_adders))
        return command

    return register


def _option(name: str, text: str, **settings: object) -> OptionAdder:
    return lambda parser: parser.add_argument(name, help=text, **settings)


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


_KEY_VALUE_KWARGS = {"type": _assignment, "action": "append", "default": []}
_FLAG_KWARGS = {"action": "store_true"}
_EMPTY_TABLE_KWARGS = {"dest": "empty", "action": "append_const", "default": []}

_SPARK_CONF_OPTION = _option(
    "--conf", "a Spark setting", metavar="KEY=VALUE", **_KEY_VALUE_KWARGS
)
_OUTPUT_OPTION = _option("--output", "where the result goes", required=True)
_STORE_OPTION = _option("--store", "the folder of the stored tables", required=True)
_SINGLE_FILE_OPTION = _option(
    "--single-file", "write the answer as one file", **_FLAG_KWARGS
)
_WINDOW_SIZE_OPTION = _option(
    "--window-size", "entries per lag window", type=int, default=Calendar.window_size
)
_TRAINING_OPTION = _option("--training", "the training table", required=True)
_CHARSET_OPTION = _option(
    "--charset",
    "for CSV that is not UTF-8",
    metavar="NAME=CHARSET",
    **_KEY_VALUE_KWARGS,
)
_SCORING_OPTION = _option("--scoring", "the scoring table", required=True)
_SAVED_MODEL_OPTION = _option(
    "--saved-model", "the folder of a saved model", required=True
)
_INPUT_OPTIONS = (
    _option("--input", "the folder of <table>.parquet or <table>.csv", required=True),
    _option(
        "--table",
        "read one table from elsewhere",
        metavar="NAME=PATH",
        **_KEY_VALUE_KWARGS,
    ),
    _CHARSET_OPTION,
    _option(
        "--no-rules", "recode nothing", const=s.RECODE_RULES, **_EMPTY_TABLE_KWARGS
    ),
    _option(
        "--nobody-denied",
        "leave no customer out",
        const=s.DENYLIST,
        **_EMPTY_TABLE_KWARGS,
    ),
)
_CALENDAR_OPTIONS = (
    _option(
        "--first-month", "the calendar's first month", type=int, default=Calendar.first
    ),
    _option(
        "--last-month", "the calendar's last month", type=int, default=Calendar.last
    ),
    _WINDOW_SIZE_OPTION,
)
_FEATURE_OPTIONS = (
    *_CALENDAR_OPTIONS,
    _option("--approximate", "sketch the profile's quantiles", **_FLAG_KWARGS),
    _option(
        "--label-months", "pin these months to windows 0, 1, ...", type=int, nargs="+"
    ),
    _option(
        "--forbid-repeated-months",
        "fail if a target has two lines in a month",
        **_FLAG_KWARGS,
    ),
)
_MODEL_TYPE_OPTION = _option(
    "--model", "the kind of model", choices=trees.SETTINGS_BY_KIND, default="boosted"
)
_HYPERPARAM_OPTION = _option(
    "--set", "replace one default setting", metavar="NAME=A", **_KEY_VALUE_KWARGS
)
_MODEL_OPTIONS = (_MODEL_TYPE_OPTION, _HYPERPARAM_OPTION)
_GRID_OPTIONS = (
    _MODEL_TYPE_OPTION,
    _option(
        "--grid",
        "replace one list of the full grid",
        metavar="NAME=A,B",
        **_KEY_VALUE_KWARGS,
    ),
    _option("--short", "try only two small candidates", **_FLAG_KWARGS),
)
_STREAM_OPTIONS = (
    _option(
        "--landing",
        "the folder in which <table>/ receives Parquet files",
        required=True,
    ),
    _option("--every", "keep running, with this interval; otherwise catch up and stop"),
    _option("--files-per-batch", "the most files in one batch", type=int, default=1000),
    _OUTPUT_OPTION,
)


def _build_source_tables(spark: SparkSession, args: Namespace) -> Book:
    locations = dict(args.table)
    charsets = dict(args.charset)
    return Book(
        spark, args.input, locations=locations, empty=args.empty, charsets=charsets
    )


def _build_calendar(args: Namespace) -> Calendar:
    return Calendar(args.first_month, args.last_month, args.window_size)


def _build_feature_config(args: Namespace) -> FeatureConfig:
    return FeatureConfig(
        _build_calendar(args),
        ProfileConfig(exact_quantiles=not args.approximate),
        label_months=tuple(args.label_months) if args.label_months else None,
        forbid_repeated_months=args.forbid_repeated_months,
    )


def _grid(args: Namespace) -> list[trees.ModelSettings]:
    if args.short:
        return trees.QUICK_GRIDS[args.model]
    return trees.grid(
        args.model, **{name: json.loads(f"[{values}]") for name, values in args.grid}
    )


def _settings(args: Namespace, model_type: str | None = None) -> trees.ModelSettings:
    return trees.SETTINGS_BY_KIND[model_type or args.model](
        **{name: json.loads(value) for name, value in args.set}
    )


def _read_training_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.training, s.training_schema(args.window_size))


def _read_scoring_table(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.scoring, s.scoring_schema(args.window_size))


def _read_landing_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    return read_feed(spark, f"{args.landing}/{table}", table, args.files_per_batch)


def _resolve_latest_path(spark: SparkSession, output_dir: str) -> str:
    return resolve_latest_path(spark, f"{output_dir}/{LATEST}")


@_register_command(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_FEATURE_OPTIONS,
    *_GRID_OPTIONS,
    _SINGLE_FILE_OPTION,
)
def run(spark: SparkSession, args: Namespace) -> str:
    """Run the full pipeline from extracts to predictions, reusing completed stages."""
    end_to_end.run_end_to_end(
        spark,
        args.input,
        args.output,
        _grid(args),
        _build_feature_config(args),
        locations=dict(args.table),
        empty=args.empty,
        charsets=dict(args.charset),
        single_file=args.single_file,
    )
    return _resolve_latest_path(spark, f"{args.output}/{end_to_end.ANSWER}")


@_register_command(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_FEATURE_OPTIONS,
    _option("--format", "the format of the tables", choices=FORMATS, default="parquet"),
)
def build_features(spark: SparkSession, args: Namespace) -> str:
    """Write the training and scoring tables and their data quality checks."""
    sources = _build_source_tables(spark, args)
    features.build_feature_tables(
        sources, args.output, _build_feature_config(args), file_format=args.format
    )
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _TRAINING_OPTION,
    _SCORING_OPTION,
    _option("--targets", "the obligations to answer for", required=True),
    _OUTPUT_OPTION,
    _WINDOW_SIZE_OPTION,
    *_GRID_OPTIONS,
    _SINGLE_FILE_OPTION,
)
def train(spark: SparkSession, args: Namespace) -> str:
    """Tune a model, evaluate it on a holdout set and write the predictions file."""
    training.train_and_score(
        spark,
        args.training,
        args.scoring,
        args.targets,
        args.output,
        _grid(args),
        window_size=args.window_size,
        single_file=args.single_file,
    )
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _TRAINING_OPTION,
    _OUTPUT_OPTION,
    _WINDOW_SIZE_OPTION,
    *_GRID_OPTIONS,
    _option("--stop-after", "pause once this many more results are recorded", type=int),
)
def search(spark: SparkSession, args: Namespace) -> str:
    """Run a grid search, resuming any earlier run with this output, and save the best model."""
    training.run_grid_search(
        _read_training_table(spark, args), args.output, _grid(args), args.stop_after
    )
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _TRAINING_OPTION,
    _option("--trees", "the number of trees to reach", type=int, required=True),
    _option("--saved-model", "the forest to extend; otherwise a new one is started"),
    _OUTPUT_OPTION,
    _WINDOW_SIZE_OPTION,
    _HYPERPARAM_OPTION,
)
def grow_forest(spark: SparkSession, args: Namespace) -> str:
    """Fit a random forest of any size, or add trees to a saved one."""
    training_df = _read_training_table(spark, args)
    if not args.saved_model:
        settings = replace(_settings(args, trees.Forest.kind), n_trees=args.trees)
        return forests.start_forest(training_df, args.output, settings).path
    if args.set:
        raise InputError("a saved forest keeps its settings")
    return forests.extend_forest(
        training_df, args.saved_model, args.trees, args.output
    ).path


@_register_command(
    _TRAINING_OPTION, _OUTPUT_OPTION, _WINDOW_SIZE_OPTION, *_MODEL_OPTIONS
)
def cross_validate(spark: SparkSession, args: Namespace) -> str:
    """Write out-of-fold predictions, refitting the preprocessing and model for each fold."""
    cross_validation.cross_validate(
        _read_training_table(spark, args), args.output, _settings(args)
    )
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _TRAINING_OPTION,
    _OUTPUT_OPTION,
    _WINDOW_SIZE_OPTION,
    _option("--model", "the kind of model", choices=_ESTIMATORS, default="linear"),
    _option(
        "--grid",
        "the values of one MLlib Param",
        metavar="NAME=A,B",
        **_KEY_VALUE_KWARGS,
    ),
)
def select_model(spark: SparkSession, args: Namespace) -> str:
    """Tune the preprocessing and classifier as one MLlib pipeline, and save the best model."""
    param_grid = {name: json.loads(f"[{values}]") for name, values in args.grid}
    training_df = _read_training_table(spark, args)
    classifier = _ESTIMATORS[args.model]()
    model_selection.select_model(training_df, args.output, classifier, param_grid)
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _TRAINING_OPTION, _SCORING_OPTION, _OUTPUT_OPTION, _WINDOW_SIZE_OPTION
)
def encode(spark: SparkSession, args: Namespace) -> str:
    """Write the feature dictionary and the scoring table's feature vectors."""
    tables = _read_training_table(spark, args), _read_scoring_table(spark, args)
    explaining.publish_feature_dictionary(*tables, args.output)
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _TRAINING_OPTION, _OUTPUT_OPTION, _WINDOW_SIZE_OPTION, _HYPERPARAM_OPTION
)
def fit_explainable(spark: SparkSession, args: Namespace) -> str:
    """Fit boosted trees and save them with the artifacts that `explain` requires."""
    settings = _settings(args, trees.Boosted.kind)
    return explaining.fit_explainable(
        _read_training_table(spark, args), args.output, settings
    )


@_register_command(
    _SAVED_MODEL_OPTION, _SCORING_OPTION, _OUTPUT_OPTION, _WINDOW_SIZE_OPTION
)
def explain(spark: SparkSession, args: Namespace) -> str:
    """Write each feature's contribution to every row's predicted odds."""
    explaining.explain(_read_scoring_table(spark, args), args.saved_model, args.output)
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _SAVED_MODEL_OPTION,
    _SCORING_OPTION,
    _option("--targets", "also answer for these"),
    _OUTPUT_OPTION,
    _WINDOW_SIZE_OPTION,
)
def score(spark: SparkSession, args: Namespace) -> str:
    """Score a table with a saved model."""
    targets = (
        read_table(spark, args.targets, s.TABLE_SCHEMAS[s.TARGETS])
        if args.targets
        else None
    )
    scoring_df = _read_scoring_table(spark, args)
    scoring.score_with_saved_model(scoring_df, args.saved_model, args.output, targets)
    return _resolve_latest_path(spark, args.output)


@_register_command(*_INPUT_OPTIONS, _OUTPUT_OPTION, *_FEATURE_OPTIONS, *_MODEL_OPTIONS)
def tune_cut_off(spark: SparkSession, args: Namespace) -> str:
    """Fit a model and write predictions using the threshold with the best validation score."""
    sources = _build_source_tables(spark, args)
    tables = FeatureTables.build(sources, _build_feature_config(args)).staged()
    thresholds.predict_with_tuned_threshold(
        *tables, sources[s.TARGETS], args.output, _settings(args)
    )
    return _resolve_latest_path(spark, args.output)


@_register_command(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    *_FEATURE_OPTIONS,
    *_MODEL_OPTIONS,
    _option("--month", "the labelled month to answer for", type=int, required=True),
)
def rehearse(spark: SparkSession, args: Namespace) -> str:
    """Backtest a past month using only earlier data, and evaluate the predictions."""
    rehearsal.run_backtest(
        _build_source_tables(spark, args),
        args.output,
        args.month,
        _settings(args),
        _build_feature_config(args),
    )
    return _resolve_latest_path(spark, args.output)


@_register_command(
    _option("--answer", "the answer file", required=True),
    _option("--outcomes", "a table of the three ids and the outcome", required=True),
    _OUTPUT_OPTION,
)
def grade(spark: SparkSession, args: Namespace) -> str:
    """Write the classification report for a predictions file."""
    schema = s.uniform_schema(
        "bigint", (*s.PAIR_COLUMNS, s.ORIGINAL_OBLIGATION, s.LABEL)
    )
    rehearsal.evaluate_predictions(
        args.answer, read_table(spark, args.outcomes, schema), args.output
    )
    return args.output


@_register_command(*_INPUT_OPTIONS, _STORE_OPTION, *_FEATURE_OPTIONS, *_MODEL_OPTIONS)
def retrain(spark: SparkSession, args: Namespace) -> str:
    """Retrain with a delivery, and promote the better of the current and new models."""
    promotion.retrain_and_promote(
        _build_source_tables(spark, args),
        args.store,
        _settings(args),
        _build_feature_config(args),
    )
    return promotion.model_in_use(spark, args.store)


@_register_command(
    *_INPUT_OPTIONS, _OUTPUT_OPTION, *_CALENDAR_OPTIONS, _SINGLE_FILE_OPTION
)
def baseline(spark: SparkSession, args: Namespace) -> str:
    """Write baseline predictions from the existing propensity score."""
    sources = _build_source_tables(spark, args)
    scoring.answer_from_latest_scores(
        sources, args.output, _build_calendar(args), args.single_file
    )
    return _resolve_latest_path(spark, args.output)


@_register_command(
    *_INPUT_OPTIONS,
    _STORE_OPTION,
    _option("--feed", "the feed to load", choices=s.FEED_TABLES, required=True),
)
def load_feed(spark: SparkSession, args: Namespace) -> str:
    """Load one feed of a delivery into a typed table, quarantining invalid records."""
    deliveries.load_feed(
        _build_source_tables(spark, args).delivery(), args.feed, args.store
    )
    return args.store


@_register_command(*_INPUT_OPTIONS, _STORE_OPTION)
def upsert_customers(spark: SparkSession, args: Namespace) -> str:
    """Upsert a delivery into the stored table of latest customer records."""
    sources = _build_source_tables(spark, args)
    deliveries.upsert_latest_customers(
        sources[s.SNAPSHOTS], sources.delivery(), args.store
    )
    return args.store


@_register_command(*_INPUT_OPTIONS, _STORE_OPTION, *_CALENDAR_OPTIONS)
def merge_payments(spark: SparkSession, args: Namespace) -> str:
    """Merge a delivery's late-arriving payments into the stored lag windows."""
    deliveries.merge_late_payments(
        _build_source_tables(spark, args), args.store, _build_calendar(args)
    )
    return args.store


@_register_command(
    *_INPUT_OPTIONS,
    _STORE_OPTION,
    *_FEATURE_OPTIONS,
    _option("--to-month", "the calendar's new last month", type=int, required=True),
)
def roll_forward(spark: SparkSession, args: Namespace) -> str:
    """Append a delivery to the stored inputs and build the next scoring table."""
    deliveries.roll_forward(
        _build_source_tables(spark, args),
        args.store,
        args.to_month,
        _build_feature_config(args),
    )
    return _resolve_latest_path(spark, f"{args.store}/scoring_table")


@_register_command(*_INPUT_OPTIONS, _STORE_OPTION, *_FEATURE_OPTIONS)
def update_training(spark: SparkSession, args: Namespace) -> str:
    """Apply a delivery to the stored training table (created on first run) and log the changes."""
    sources = _build_source_tables(spark, args)
    store = TrainingStore(spark, args.store)
    if not store.exists():
        store.start(sources, _build_feature_config(args))
    store.apply(sources.delivery())
    return _resolve_latest_path(spark, f"{args.store}/training")


@_register_command(
    _option(
        "--feed",
        "the table that the extracts hold",
        choices=s.EXTRACT_TABLES,
        required=True,
    ),
    _option(
        "--extract", "a CSV file or folder", metavar="NAME=PATH", **_KEY_VALUE_KWARGS
    ),
    _CHARSET_OPTION,
    _STORE_OPTION,
)
def load_extracts(spark: SparkSession, args: Namespace) -> str:
    """Idempotently load extracts into a typed table, rejecting any with encoding errors."""
    charsets = dict(args.charset)
    extract_specs = [
        extracts.Extract(name, path, charsets.get(name, UTF_8))
        for name, path in args.extract
    ]
    if rejected := extracts.load_extracts(spark, extract_specs, args.feed, args.store):
        reasons = [
            f"{name} is refused: {file} is not valid {charset}"
            for name, charset, file in rejected
        ]
        raise DataError("; ".join(reasons))
    return f"{args.store}/{args.feed}"


@_register_command(
    *_INPUT_OPTIONS,
    _OUTPUT_OPTION,
    _option("--buckets", "how many; by default, by size", type=int),
)
def store_by_pair(spark: SparkSession, args: Namespace) -> str:
    """Write the source tables bucketed by pair key, for `build-from-buckets`."""
    BucketedBook.store(_build_source_tables(spark, args), args.output, args.buckets)
    return args.output


@_register_command(
    _option("--input", "the output of `store-by-pair`", required=True),
    _OUTPUT_OPTION,
    *_FEATURE_OPTIONS,
)
def build_from_buckets(spark: SparkSession, args: Namespace) -> str:
    """Write the training and scoring tables from bucketed sources, avoiding a pair key shuffle."""
    tables = bucketed.feature_tables(
        BucketedBook.open(spark, args.input), _build_feature_config(args)
    )
    with Output(spark, args.output).publish() as version:
        paths = features.FeatureFiles.under(version.path, "parquet")
        for table, path in zip(tables, (paths.training_table, paths.scoring_table)):
            write_table(table, path)
    return version.path


@_register_command(*_STREAM_OPTIONS)
def stream_payment_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest incoming payment files into a table partitioned by month."""
    appends.payment_files(
        _read_landing_stream(spark, args, s.DELIVERED_FILES), args.output, args.every
    ).wait()


@_register_command(*_STREAM_OPTIONS)
def stream_customers(spark: SparkSession, args: Namespace) -> None:
    """Maintain each customer's latest record from the snapshot stream."""
    aggregates.latest_customers(
        _read_landing_stream(spark, args, s.SNAPSHOTS), args.output, args.every
    ).wait()


@_register_command(*_INPUT_OPTIONS, *_STREAM_OPTIONS)
def stream_responses(spark: SparkSession, args: Namespace) -> None:
    """Monitor the existing score's monthly macro-F1 against the response stream."""
    labelled = _read_landing_stream(spark, args, s.LABELLED)
    scores = _build_source_tables(spark, args)[s.SCORES]
    aggregates.start_response_monitor(labelled, scores, args.output, args.every).wait()


@_register_command(*_INPUT_OPTIONS, *_STREAM_OPTIONS, *_CALENDAR_OPTIONS)
def stream_payment_windows(spark: SparkSession, args: Namespace) -> None:
    """Maintain the payment lag windows from the payment stream."""
    payments = _read_landing_stream(spark, args, s.PAYMENTS)
    sources = _build_source_tables(spark, args)
    windows.payment_windows(
        payments, sources, args.output, _build_calendar(args), args.every
    ).wait()


@_register_command(*_INPUT_OPTIONS, *_STREAM_OPTIONS, *_FEATURE_OPTIONS)
def stream_scoring_table(spark: SparkSession, args: Namespace) -> None:
    """Maintain the scoring table from the score and payment streams."""
    sources = _build_source_tables(spark, args)
    streams = [
        _read_landing_stream(spark, args, table) for table in (s.SCORES, s.PAYMENTS)
    ]
    windows.scoring_table(
        *streams, sources, args.output, _build_feature_config(args), args.every
    ).wait()


@_register_command(
    *_STREAM_OPTIONS, _SAVED_MODEL_OPTION, _SCORING_OPTION, _WINDOW_SIZE_OPTION
)
def stream_answers(spark: SparkSession, args: Namespace) -> None:
    """Score incoming targets with a saved model."""
    targets = _read_landing_stream(spark, args, s.TARGETS)
    scoring_df = _read_scoring_table(spark, args)
    appends.start_target_scoring(
        targets, scoring_df, args.saved_model, args.output, args.every
    ).wait()


@_register_command(
    _option("name", "the query; without one, all are listed", nargs="?"),
    _option("--input", "the folder of the input tables", default="."),
    _option(
        "--output",
        "a new folder for the whole result; otherwise its first rows are shown",
    ),
    _option("--short", "fit small models instead of the full ones", **_FLAG_KWARGS),
)
def query(spark: SparkSession, args: Namespace) -> str | None:
    """Run a named audit, report or table query."""
    queries = catalog(args.short)
    if args.name is None:
        return "\n".join(f"{name}: {queries[name].__doc__}" for name in sorted(queries))
    if args.name not in queries:
        raise InputError(f"there is no query {args.name}")
    result = queries[args.name](spark, args.input)
    if args.output:
        write_table(result, args.output)
    else:
        result.show(100, truncate=40)
    return args.output
