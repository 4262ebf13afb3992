"""Bundles a fitted preprocessor and tree model for prediction, saving and loading."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, try_divide, unwrap_udt, xxhash64

from offercast.errors import DataError, InputError
from offercast.ml.boosting import fit_boosted_in_blocks, should_train_in_blocks
from offercast.ml.forest import ShardedForest, get_shard_ranges, max_concurrent_shards
from offercast.ml.node_tables import apply_model, load_boosted
from offercast.ml.preprocessing import Preprocessor
from offercast.ml.stands import SharedTrainingData
from offercast.ml.trees import (
    KEY,
    Boosted,
    Forest,
    ModelSettings,
    settings_to_dict,
    fits_at_once,
    settings_from_dict,
    laid_out,
    require_heap,
)
from offercast.operators.metrics import MIN_PROBABILITY
from offercast.operators.sampling import FOLD, stratified_folds
from offercast.runtime import run_in_parallel, create_scratch_folder, scratch_scope
from offercast.schemas import PREDICTION, PROBABILITY
from offercast.sources import files
from offercast.sources.outputs import resolve_latest_path

DEFAULT_THRESHOLD_PCT = 50
TREES, DICTIONARY = "trees", "dictionary.parquet"

# Compute each batch's losses for this many trees at a time to keep task arrays small.
_TREES_PER_PASS = 25

type Trees = ShardedForest | GBTClassificationModel


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles in a training table. `key` is a unique BIGINT and `label` is 0 or 1."""

    key: str
    label: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    logged: Sequence[str]

    def fit_preprocessor(self, rows: DataFrame) -> Preprocessor:
        return Preprocessor.fit(rows, self.numeric, self.categorical, self.logged)


def fit_trees(
    settings: ModelSettings, vectors: DataFrame, counts: Mapping[int, int]
) -> Trees:
    """Fit a random forest or boosted trees on vectors prepared by `laid_out`."""
    if isinstance(settings, Forest):
        return ShardedForest(vectors.sparkSession).grown(settings, vectors, counts)
    return fit_boosted(settings, SharedTrainingData(vectors, counts))


def fit_boosted(settings: Boosted, rows: SharedTrainingData) -> GBTClassificationModel:
    """Fit boosted trees, failing fast if the model would exceed the available heap."""
    n_rows = sum(rows.counts.values())
    require_heap(rows.vectors.sparkSession, settings, n_rows)
    if should_train_in_blocks(settings, n_rows):
        return fit_boosted_in_blocks(settings, rows)
    return settings.fit(rows.vectors, rows.counts)


def max_concurrent_models(
    spark: SparkSession, candidates: Sequence[ModelSettings], n_rows: int
) -> int:
    """Return how many `fit_trees` calls can run concurrently within the available heap.

    A forest with many shards uses the whole forest memory budget, but boosting can run alongside.
    """
    n_boosted = sum(not isinstance(settings, Forest) for settings in candidates)

    def get_concurrency_limit(settings: ModelSettings) -> int:
        if not isinstance(settings, Forest):
            return fits_at_once(spark, settings.estimated_nodes(n_rows))
        n_forests = max_concurrent_shards(spark, settings, n_rows) // len(
            get_shard_ranges(settings, n_rows)
        )
        return max(1, n_forests) + n_boosted

    return min(map(get_concurrency_limit, candidates))


def save_trees(spark: SparkSession, model: Trees, folder: str) -> None:
    if isinstance(model, ShardedForest):
        model.save(spark, folder)
    else:
        model.write().save(folder)


def load_trees(spark: SparkSession, kind: str, folder: str) -> Trees:
    if kind == Forest.kind:
        return ShardedForest.load(spark, folder)
    return load_boosted(spark, folder)


@scratch_scope()
def _compute_leaf_log_odds(
    spark: SparkSession, model: GBTClassificationModel
) -> list[np.ndarray]:
    """Return each tree's leaf offset and each leaf's log-odds contribution, left to right."""
    folder = f"{create_scratch_folder(spark, 'leaves')}/{TREES}"
    save_trees(spark, model, folder)
    leaves_df = spark.read.parquet(f"{folder}/data").filter("nodeData.leftChild < 0")
    leaves = leaves_df.select("treeID", "nodeData.id", "nodeData.prediction").toArrow()
    sorted_leaves = leaves.sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_ids, _, values = (column.to_numpy() for column in sorted_leaves.columns)
    # MLlib's margin is half the log odds of class 1.
    weights = 2 * np.array(model.treeWeights)
    return [
        np.searchsorted(tree_ids, np.arange(len(weights))),
        weights[tree_ids] * values,
    ]


def predicted_class(
    probability_col: str, threshold_pct: int = DEFAULT_THRESHOLD_PCT
) -> Column:
    """Return 1 if the probability exceeds the threshold, otherwise 0."""
    return (col(probability_col) > threshold_pct / 100).cast("bigint")


def classify(
    model: Trees,
    vectors: DataFrame,
    keep_cols: Sequence[str],
    threshold_pct: int = DEFAULT_THRESHOLD_PCT,
) -> DataFrame:
    """Return `keep_cols`, the class 1 `probability`, and `prediction` (1 above the threshold)."""
    if isinstance(model, ShardedForest):
        scored_df = model.probabilities(
            vectors, keep_cols, {PROBABILITY: len(model.tree_shapes())}
        )
    else:
        scored_df = apply_model(model, vectors).select(*keep_cols, PROBABILITY)
    return scored_df.withColumn(PREDICTION, predicted_class(PROBABILITY, threshold_pct))


@dataclass(frozen=True)
class Classifier:
    """A fitted preprocessor and model. `fitted_on` is the checksum of the training data."""

    preprocessor: Preprocessor
    settings: ModelSettings
    model: Trees
    fitted_on: str
    threshold_pct: int = DEFAULT_THRESHOLD_PCT

    def predict(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Classify each row independently. A missing predictor column raises an error naming it."""
        return classify(
            self.model,
            self.preprocessor.vectors(rows, keep_cols),
            keep_cols,
            self.threshold_pct,
        )

    def tree_shapes(self) -> list[tuple[int, int]]:
        """Return the depth and leaf count of each tree."""
        if isinstance(self.model, ShardedForest):
            return self.model.tree_shapes()
        return [
            (tree.depth(), (tree.numNodes() + 1) // 2)
            for tree in self.model._java_obj.trees()
        ]

    def importances(self) -> dict[str, float]:
        """Return each predictor's share of the impurity gain, summed over its encoded features."""
        if isinstance(self.model, ShardedForest):
            by_feature = self.model.importances()
        else:
            gains = self.model.featureImportances
            by_feature = dict(zip(gains.indices.tolist(), gains.values.tolist()))
        totals = dict.fromkeys(self.preprocessor.predictors, 0.0)
        for feature, predictor in zip(
            by_feature, self.preprocessor.sources(list(by_feature))
        ):
            totals[predictor] += by_feature[feature]
        return totals

    def loss_by_round(self, rows: DataFrame, label: str) -> list[float]:
        """Return the unweighted mean `negative_log_likelihood` on `rows` after each boosting round.

        A single pass finds each row's leaves and sums the losses per partition, so the query plan
        does not grow with the number of trees.
        """
        leaf_offsets, leaf_log_odds = _compute_leaf_log_odds(
            rows.sparkSession, self.model
        )
        n_trees = len(leaf_offsets)
        chunk_size = _TREES_PER_PASS
        max_loss = -math.log(MIN_PROBABILITY)

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, n_rows = np.zeros(n_trees), 0
            for labels, leaves in (batch.columns for batch in batches):
                leaf_ids = leaves.flatten().to_numpy().reshape(-1, n_trees)
                loss_sign = 1 - 2 * labels.to_numpy()[:, None]
                prev_log_odds = 0.0
                for trees in (
                    slice(start, start + chunk_size)
                    for start in range(0, n_trees, chunk_size)
                ):
                    deltas = leaf_log_odds[
                        leaf_ids[:, trees].astype(int) + leaf_offsets[trees]
                    ]
                    log_odds = prev_log_odds + deltas.cumsum(1)
                    losses = np.logaddexp(0, loss_sign * log_odds)
                    sums[trees] += np.minimum(losses, max_loss).sum(0)
                    prev_log_odds = log_odds[:, -1:]
                n_rows += len(labels)
            yield pa.record_batch(
                {"tree": range(n_trees), "loss": sums, "n": [n_rows] * n_trees}
            )

        model = self.model
        labelled_df = rows.filter(col(label).isNotNull())
        unused_outputs = [
            model.predictionCol,
            model.rawPredictionCol,
            model.probabilityCol,
        ]
        output_params = dict.fromkeys(unused_outputs, "") | {model.leafCol: "leaves"}
        transformed_df = model.transform(
            self.preprocessor.vectors(labelled_df, [label]), output_params
        )
        leaves_df = transformed_df.select(
            col(label).cast("double"), vector_to_array("leaves").alias("at")
        )
        sums_df = leaves_df.mapInArrow(sum_losses, "tree bigint, loss double, n bigint")
        means_df = sums_df.groupBy("tree").agg(try_divide(F.sum("loss"), F.sum("n")))
        return [loss for _, loss in sorted(means_df.collect())]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a new folder. The settings file is written last as a completion marker."""
        run_in_parallel(
            spark,
            partial(save_trees, spark, self.model, f"{folder}/{TREES}"),
            partial(self.preprocessor.save, spark, f"{folder}/{DICTIONARY}"),
        )
        metadata = {"fitted_on": self.fitted_on, "threshold_pct": self.threshold_pct}
        files.write_json(
            spark, f"{folder}/settings.json", settings_to_dict(self.settings) | metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Classifier":
        folder = resolve_latest_path(spark, folder)
        if not files.exists(spark, f"{folder}/settings.json"):
            raise InputError(f"there is no saved model at {folder}")
        settings_dict = files.read_json(spark, f"{folder}/settings.json")
        metadata = [settings_dict.pop(name) for name in ("fitted_on", "threshold_pct")]
        settings = settings_from_dict(settings_dict)
        preprocessor, model = run_in_parallel(
            spark,
            partial(Preprocessor.load, spark, f"{folder}/{DICTIONARY}"),
            partial(load_trees, spark, settings.kind, f"{folder}/{TREES}"),
        )
        return cls(preprocessor, settings, model, *metadata)


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is preprocessed once and reused across fits.

    `vectors` has `key`, `features`, `label` and `fold`; `sizes` has row counts by fold and label.
    """

    preprocessor: Preprocessor
    vectors: DataFrame
    n_folds: int
    sizes: Mapping[tuple[int, int], int]

    @property
    def n_rows(self) -> int:
        return sum(self.sizes.values())

    @cached_property
    def checksums(self) -> tuple[str, str]:
        """Checksums of the training rows and of their fold assignments."""
        hashes = xxhash64(KEY, unwrap_udt("features"), "label"), xxhash64(KEY, FOLD)
        digests = self.vectors.agg(
            *[F.hex(bit_xor(row_hash)) for row_hash in hashes]
        ).first()
        return f"{self.n_rows}-{digests[0]}", f"{self.n_folds}-{digests[1]}"

    def class_counts(self, excluded_fold: int | None = None) -> Counter:
        counts = Counter()
        for (fold, label), size in self.sizes.items():
            if fold != excluded_fold:
                counts[label] += size
        return counts

    def fits_at_once(self, candidates: Sequence[ModelSettings]) -> int:
        """Return how many boosted models or forest shards can train concurrently in the heap."""
        spark = self.vectors.sparkSession
        return min(
            (
                max_concurrent_shards(spark, settings, self.n_rows)
                if isinstance(settings, Forest)
                else max_concurrent_models(spark, [settings], self.n_rows)
            )
            for settings in candidates
        )

    def fit(self, settings: ModelSettings) -> Classifier:
        model = fit_trees(settings, self.vectors, self.class_counts())
        return Classifier(self.preprocessor, settings, model, self.checksums[0])

    def extend(
        self, classifier: Classifier, n_trees: int, work_folder: str
    ) -> Classifier:
        """Add trees to a forest fitted on this training set, leaving existing trees unchanged.

        New shards are persisted under `work_folder`, so an interrupted call can resume.
        """
        if not isinstance(classifier.model, ShardedForest):
            raise InputError("only a forest can be extended")
        if n_trees < len(classifier.tree_shapes()):
            raise InputError(f"the forest has more than {n_trees} trees already")
        if classifier.fitted_on != self.checksums[0]:
            raise DataError("the forest was fitted on other rows than these")
        settings = replace(classifier.settings, n_trees=n_trees)
        folder = f"{work_folder}/{classifier.fitted_on}/{settings.family().label()}"
        model = classifier.model.grown(
            settings, self.vectors, self.class_counts(), folder
        )
        return replace(classifier, settings=settings, model=model)

    def bare_forest(self, settings: Forest) -> Classifier:
        """Create an empty forest for this training set, to be grown with `extend`."""
        empty_forest = ShardedForest(self.vectors.sparkSession)
        return Classifier(
            self.preprocessor, settings.family(), empty_forest, self.checksums[0]
        )


def build_training_set(
    rows: DataFrame,
    roles: ColumnRoles,
    n_folds: int = 1,
    preprocessor: Preprocessor | None = None,
) -> TrainingSet:
    """Fit a preprocessor on `rows` unless one is given, then vectorize and partition the rows."""

    def assign_folds() -> tuple[DataFrame, dict[tuple[int, int], int]]:
        if n_folds > 1:
            folds_df = stratified_folds(rows, roles.label, roles.key, n_folds)
        else:
            folds_df = rows.withColumn(FOLD, lit(0))
        counts = folds_df.groupBy(FOLD, roles.label).count().collect()
        return folds_df, {(fold, label): size for fold, label, size in counts}

    fitted_preprocessor, (folds_df, sizes) = run_in_parallel(
        rows.sparkSession,
        lambda: preprocessor or roles.fit_preprocessor(rows).settled(),
        assign_folds,
    )
    vectors = fitted_preprocessor.vectors(folds_df, [roles.key, roles.label, FOLD])
    training_df = laid_out(
        vectors.toDF(KEY, "label", FOLD, "features"), sum(sizes.values())
    )
    return TrainingSet(fitted_preprocessor, training_df, n_folds, sizes)
