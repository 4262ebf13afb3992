"""End-to-end pipeline from extracts to predictions, in two stages that are reusable on restart."""

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from offercast import schemas as s
from offercast.config import FeatureConfig
from offercast.jobs.features import FeatureFiles, build_feature_tables
from offercast.jobs.scoring import read_answer
from offercast.jobs.training import ParamGrid, train_and_score
from offercast.plans.features import INPUT_TABLES
from offercast.sources import files
from offercast.sources.book import Book
from offercast.sources.outputs import Output

FEATURES, ANSWER = "features", "answer"


def run_end_to_end(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    model: ParamGrid = "boosted",
    config: FeatureConfig = FeatureConfig(),
    *,
    locations: Mapping[str, str] | None = None,
    empty: Collection[str] = (),
    charsets: Mapping[str, str] | None = None,
    single_file: bool = False,
    features_only: bool = False,
) -> DataFrame | None:
    """Build CSV feature tables from the inputs, train a model on them and return its predictions.

    `model` is 'forest' or 'boosted' for that model type's full grid, or a list of candidates. A
    stage is skipped if its current version was built from the same files and settings. Interrupted
    stages are never published, so they are rerun. `features_only` stops after the feature stage.
    `empty` lists tables with no rows and no file, such as the recode rules or the denylist.
    `charsets` gives the character set of each table that is not UTF-8.
    """
    output_folder = output_folder.rstrip("/")
    sources = Book(
        spark, input_folder, locations=locations, empty=empty, charsets=charsets
    )
    features_output = Output(spark, f"{output_folder}/{FEATURES}")
    source_paths = [sources.path(table) for table in INPUT_TABLES if table not in empty]
    file_stats = files.list_files(spark, *source_paths).selectExpr(
        "count(*)", "bit_xor(xxhash64(*))"
    )
    fingerprint = _compute_fingerprint(
        config,
        source_paths,
        [*map(sources.charset, INPUT_TABLES)],
        tuple(file_stats.first()),
    )
    if not _is_finished(features_output, fingerprint):
        build_feature_tables(
            sources,
            features_output.location,
            config,
            file_format="csv",
            fingerprint=fingerprint,
        )
    if features_only:
        return None

    predictions_output = Output(spark, f"{output_folder}/{ANSWER}")
    feature_paths = FeatureFiles.under(features_output.current().path, "csv")
    fingerprint = _compute_fingerprint(feature_paths, model, single_file)
    if not _is_finished(predictions_output, fingerprint):
        train_and_score(
            spark,
            feature_paths.training_table,
            feature_paths.scoring_table,
            sources.path(s.TARGETS),
            predictions_output.location,
            model,
            window_size=config.calendar.window_size,
            targets_charset=sources.charset(s.TARGETS),
            single_file=single_file,
            fingerprint=fingerprint,
        )
    return read_answer(spark, predictions_output.location)


def _compute_fingerprint(*parts: object) -> str:
    return hashlib.sha256(repr(parts).encode()).hexdigest()


def _is_finished(output: Output, fingerprint: str) -> bool:
    version = output.current()
    return version is not None and version.notes.get("fingerprint") == fingerprint
