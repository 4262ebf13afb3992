"""`pyspark.ml` wrappers for the preprocessing steps, both classifiers and the macro-F1 metric.

They can be combined with built-in MLlib stages in a `Pipeline`, tuned with `CrossValidator`, and
saved and loaded as part of a `PipelineModel`:

    pipeline = Pipeline(stages=[
        FeatureAssembler(numericCols=["income"], categoricalCols=["region"]),
        BoostedClassifier(labelCol="accepted", keyCol="offer_id", maxDepth=4),
    ])

Each stage retains all input columns. A missing input column raises an error that names it.
"""

import re
from collections.abc import Callable
from dataclasses import asdict, fields
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCols,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasSeed,
    HasThreshold,
)
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from offercast.errors import DataError, require_columns
from offercast.ml.classifier import (
    ColumnRoles,
    classify,
    fit_trees,
    load_trees,
    save_trees,
)
from offercast.ml.preprocessing import (
    ModeImputer,
    Preprocessor,
    Standardizer,
    sparse_vector,
)
from offercast.ml.trees import KEY, Boosted, Forest, ModelSettings, laid_out
from offercast.ml.vocabulary import OneHot
from offercast.operators.metrics import macro_f1
from offercast.operators.sampling import class_counts
from offercast.schemas import PROBABILITY


def _make_param(name: str, doc: str, converter: Callable) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _PersistableStage(Params, MLWritable, MLReadable):
    """Accepts Params as keyword arguments and persists them, plus `learned` for fitted stages."""

    defaults: ClassVar[dict[str, Any]] = {}

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(**self.defaults)
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _FittedStage(_PersistableStage, Model):
    step: ClassVar[type]
    learned: Any

    @classmethod
    def of(cls, estimator: Estimator, fitted_state: Any) -> Self:
        model = estimator._copyValues(cls())._resetUid(estimator.uid)
        model.learned = fitted_state
        return model

    def save_learned(self, spark: SparkSession, path: str) -> None:
        self.learned.save(spark, path)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.learned = self.step.load(spark, path)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        if isinstance(self.instance, _FittedStage):
            self.instance.save_learned(self.sparkSession, f"{path}/learned")
        super().saveImpl(path)


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> _PersistableStage:
        if isinstance(stage := super().load(path), _FittedStage):
            stage.load_learned(self.sparkSession, f"{path}/learned")
        return stage


def _validate_columns(dataset: DataFrame, *columns: str) -> DataFrame:
    require_columns(dataset.columns, columns, "the table")
    return dataset


class _InPlaceModel(_FittedStage, HasInputCols):
    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.learned.transform(_validate_columns(dataset, *self.getInputCols()))


class _ColumnEstimator(_PersistableStage, Estimator, HasInputCols):
    fitted: ClassVar[type[_FittedStage]]

    def _fit(self, dataset: DataFrame) -> _FittedStage:
        columns = self.getInputCols()
        return self.fitted.of(
            self, self.fitted.step.fit(_validate_columns(dataset, *columns), columns)
        )


class MostFrequentImputerModel(_InPlaceModel):
    step = ModeImputer


class MostFrequentImputer(_ColumnEstimator):
    """Imputes missing values in numeric or string `inputCols` in place, using their exact modes."""

    fitted = MostFrequentImputerModel


class PopulationScalerModel(_InPlaceModel):
    step = Standardizer


class PopulationScaler(_ColumnEstimator):
    """Standardizes `inputCols` in place, using their means and population standard deviations."""

    fitted = PopulationScalerModel


class CategoryEncoderModel(_FittedStage, HasInputCols, HasOutputCol):
    step = OneHot

    def _transform(self, dataset: DataFrame) -> DataFrame:
        entries = [(col(name), lit(1.0)) for name in self.learned.slot_columns]
        vector = sparse_vector(self.getOutputCol(), self.learned.width, entries)
        indexed_df = self.learned.indexed(
            _validate_columns(dataset, *self.getInputCols())
        )
        return indexed_df.select(*dataset.columns, vector)


class CategoryEncoder(_ColumnEstimator, HasOutputCol):
    """One-hot encodes string `inputCols` of any cardinality into a single sparse vector."""

    fitted = CategoryEncoderModel


class _AssemblerParams(_PersistableStage, HasOutputCol):
    numericCols = _make_param(
        "numericCols", "columns to scale", TypeConverters.toListString
    )
    categoricalCols = _make_param(
        "categoricalCols", "columns to encode", TypeConverters.toListString
    )
    loggedCols = _make_param(
        "loggedCols", "columns to take ln(1 + x) of", TypeConverters.toListString
    )
    defaults = {
        "numericCols": [],
        "categoricalCols": [],
        "loggedCols": [],
        "outputCol": "features",
    }


class FeatureAssemblerModel(_FittedStage, _AssemblerParams):
    step = Preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.learned.vectors(dataset, dataset.columns, self.getOutputCol())


class FeatureAssembler(_AssemblerParams, Estimator):
    """Combines imputation, scaling, encoding and log transforms to build one feature vector."""

    def _fit(self, dataset: DataFrame) -> FeatureAssemblerModel:
        column_params = [self.numericCols, self.categoricalCols, self.loggedCols]
        numeric, categorical, logged = map(self.getOrDefault, column_params)
        train_df = _validate_columns(dataset, *numeric, *categorical, *logged)
        preprocessor = Preprocessor.fit(train_df, numeric, categorical, logged)
        return FeatureAssemblerModel.of(self, preprocessor.settled())


def settings_to_params(settings: ModelSettings) -> dict[str, Any]:
    """Convert model settings to a dict keyed by camelCase Param name."""
    return {_to_param_name(name): value for name, value in asdict(settings).items()}


def _to_param_name(setting: str) -> str:
    return re.sub("_(.)", lambda match: match[1].upper(), setting)


class _TreeParams(
    _PersistableStage,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasProbabilityCol,
    HasThreshold,
    HasSeed,
):
    kind: ClassVar[type[ModelSettings]]

    keyCol = _make_param(
        "keyCol", "a unique BIGINT that orders the rows", TypeConverters.toString
    )
    maxDepth = _make_param(
        "maxDepth", "the most splits on a path", TypeConverters.toInt
    )
    maxBins = _make_param(
        "maxBins", "the most thresholds tried per feature", TypeConverters.toInt
    )

    def settings(self) -> ModelSettings:
        names = [field.name for field in fields(self.kind)]
        return self.kind(
            **{name: self.getOrDefault(_to_param_name(name)) for name in names}
        )


class _ForestParams(_TreeParams):
    kind, defaults = Forest, settings_to_params(Forest())

    nTrees = _make_param("nTrees", "the number of trees", TypeConverters.toInt)
    minSplit = _make_param(
        "minSplit", "nodes with fewer rows stay unsplit", TypeConverters.toInt
    )


class _BoostedParams(_TreeParams):
    kind, defaults = Boosted, settings_to_params(Boosted())

    nRounds = _make_param("nRounds", "the number of trees", TypeConverters.toInt)
    learningRate = _make_param(
        "learningRate", "the weight of each later tree", TypeConverters.toFloat
    )
    rowShare = _make_param(
        "rowShare", "the share of rows that a tree sees", TypeConverters.toFloat
    )
    featureShare = _make_param(
        "featureShare", "the share of features per node", TypeConverters.toFloat
    )
    minGain = _make_param(
        "minGain", "the least drop in loss of a split", TypeConverters.toFloat
    )
    positiveWeight = _make_param(
        "positiveWeight", "the weight of class 1", TypeConverters.toFloat
    )


class _TreeModel(_FittedStage, _TreeParams):
    """Appends a class probability vector and a prediction column, as MLlib classifiers do."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = col(self.getFeaturesCol()).alias("features")
        input_df = _validate_columns(dataset, self.getFeaturesCol()).select(
            struct("*").alias("row"), features
        )
        p = col(PROBABILITY)
        return classify(self.learned, input_df, ["row"]).select(
            "row.*",
            sparse_vector(self.getProbabilityCol(), 2, [(lit(0), 1 - p), (lit(1), p)]),
            (p > self.getThreshold()).cast("double").alias(self.getPredictionCol()),
        )

    def save_learned(self, spark: SparkSession, path: str) -> None:
        save_trees(spark, self.learned, path)

    def load_learned(self, spark: SparkSession, path: str) -> None:
        self.learned = load_trees(spark, self.kind.kind, path)


class _TreeClassifier(_TreeParams, Estimator):
    """Base tree estimator. With `keyCol`, training is independent of row order and partitioning."""

    fitted: ClassVar[type[_TreeModel]]

    def _fit(self, dataset: DataFrame) -> _TreeModel:
        features = self.getFeaturesCol()
        label = self.getLabelCol()
        counts = class_counts(_validate_columns(dataset, features, label), label)
        if not counts or not counts.keys() <= {0, 1}:
            raise DataError(
                f"there must be rows to fit on, and {label} must be 0 or 1 in all"
            )
        if self.isDefined(self.keyCol):
            key = col(self.getOrDefault(self.keyCol))
        else:
            key = monotonically_increasing_id()
        train_df = dataset.select(key, label, features).toDF(KEY, "label", "features")
        vectors = laid_out(train_df, sum(counts.values()))
        return self.fitted.of(self, fit_trees(self.settings(), vectors, counts))


class ForestModel(_TreeModel, _ForestParams):
    """A fitted `ForestClassifier`."""


class ForestClassifier(_TreeClassifier, _ForestParams):
    """Sharded, class-balanced random forest for binary (0/1) labels."""

    fitted = ForestModel


class BoostedModel(_TreeModel, _BoostedParams):
    """A fitted `BoostedClassifier`."""


class BoostedClassifier(_TreeClassifier, _BoostedParams):
    """Gradient-boosted trees for binary (0/1) labels, with the positive class upweighted."""

    fitted = BoostedModel


class MacroF1Evaluator(_PersistableStage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes the unweighted mean F1 of both classes. MLlib's `f1` weights classes by support."""

    def _evaluate(self, dataset: DataFrame) -> float:
        columns = self.getLabelCol(), self.getPredictionCol()
        if (score := macro_f1(_validate_columns(dataset, *columns), *columns)) is None:
            raise DataError("there is no row with a label and a prediction of 0 or 1")
        return score


def build_assembler(roles: ColumnRoles) -> FeatureAssembler:
    return FeatureAssembler(
        numericCols=roles.numeric,
        categoricalCols=roles.categorical,
        loggedCols=roles.logged,
    )


def build_pipeline(roles: ColumnRoles, settings: ModelSettings) -> Pipeline:
    """Build a Pipeline for raw rows with the same preprocessing and classifier as the model jobs."""
    estimator_cls = (
        ForestClassifier if isinstance(settings, Forest) else BoostedClassifier
    )
    classifier = estimator_cls(
        labelCol=roles.label, keyCol=roles.key, **settings_to_params(settings)
    )
    return Pipeline(stages=[build_assembler(roles), classifier])
