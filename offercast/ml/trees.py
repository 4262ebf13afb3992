"""Random forest and gradient boosting hyperparameters, and their mapping to MLlib.

Settings sort by their fields in declaration order, which breaks ties in a hyperparameter search.
`fit` takes rows with a `features` vector and a 0/1 `label`, plus the row count of each class.
MLlib evaluates at most `max_bins` thresholds per feature.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, fields, replace
from itertools import product
from typing import Any, ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offercast.errors import DataError
from offercast.operators.sampling import compute_balanced_weights, class_weight
from offercast.runtime import checkpoint

MAX_TREE_DEPTH = 30
KEY = "key"
# Fixed-point scale for forest votes: the vote of a tree that predicts class 1 with probability 1.
VOTE_SCALE = 2**40

# MLlib builds trees on the driver heap. These set the usable fraction and estimated bytes per node.
_HEAP_SHARE, _NODE_BYTES = 0.6, 300
_MAX_CONCURRENT_FITS = 8
# Per-task histogram memory budget, which limits how many nodes a forest splits in one pass.
_HISTOGRAM_MEMORY_MB = 48
# MLlib seeds its sampling per partition, so the partition count depends only on the row count,
# never on the cluster: small tables get a few partitions, large ones one per _MOST_ROWS rows.
_FEW_PARTITIONS = 8
_FEWEST_ROWS = 8_000
_MOST_ROWS = 250_000
# Declaring the two classes saves MLlib a pass over the rows.
_BINARY_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}

# Beyond this depth, caching each row's node ID is cheaper than sending the trees to every task.
_SHALLOW_DEPTH = 10
# Sums of multiples of this are exact, so they do not depend on the order in which tasks finish.
_WEIGHT_QUANTIZATION_STEP = 2.0**-12
# Near p = 0.5, the ratio of MLlib's reduction in summed squared residuals to that in log loss.
_VARIANCE_PER_LOSS = 8
# Near p = 0.5, the reduction in total log loss for each row split off into a pure node.
_LOSS_PER_ROW = 0.5


def laid_out(vectors: DataFrame, n_rows: int) -> DataFrame:
    """Checkpoint `n_rows` labelled vectors, partitioned and sorted by their unique `key`.

    This makes training deterministic regardless of storage layout or executor loss.
    """
    min_partitions = min(_FEW_PARTITIONS, math.ceil(n_rows / _FEWEST_ROWS))
    n_partitions = max(1, min_partitions, math.ceil(n_rows / _MOST_ROWS))
    sorted_df = vectors.repartition(n_partitions, KEY).sortWithinPartitions(KEY)
    labelled_df = sorted_df.withColumn("label", col("label").cast("double"))
    return checkpoint(labelled_df.withMetadata("label", _BINARY_METADATA))


def heap_bytes(spark: SparkSession) -> int:
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def fits_at_once(spark: SparkSession, n_nodes: int) -> int:
    """Return how many concurrent fits of `n_nodes` nodes the driver heap allows (at least one)."""
    bytes_per_fit = n_nodes * _NODE_BYTES + 2 * _HISTOGRAM_MEMORY_MB * 2**20
    return max(
        1,
        min(_MAX_CONCURRENT_FITS, int(heap_bytes(spark) * _HEAP_SHARE / bytes_per_fit)),
    )


def require_heap(spark: SparkSession, settings: "Boosted", n_rows: int) -> None:
    """Fail fast if the driver heap cannot hold the model."""
    required_bytes = settings.estimated_nodes(n_rows) * _NODE_BYTES / _HEAP_SHARE
    if required_bytes > heap_bytes(spark):
        raise DataError(
            f"{settings} on {n_rows:,} rows needs a heap of about {required_bytes / 2**30:,.1f} GiB;"
            " raise spark.driver.memory, or ask for fewer or smaller trees"
        )


def _get_scala_class(name: str) -> Any:
    """Look up a JVM model class. Only the Scala API can build a model from existing trees."""
    return getattr(
        SparkSession.active()._jvm, f"org.apache.spark.ml.classification.{name}"
    )


class _NamedSettings:
    def label(self) -> str:
        """Return a directory name that uniquely identifies these setting values."""
        values = [field.type(getattr(self, field.name)) for field in fields(self)]
        return "_".join(map(str, [self.kind, *values]))


@dataclass(frozen=True, order=True, kw_only=True)
class Forest(_NamedSettings):
    """Settings for a random forest with balanced class weights and no bootstrap sampling.

    `fit` trains the trees as one MLlib model. `offercast.ml.forest` calls it once per shard, and
    delegates large trees to `offercast.ml.stands`.
    """

    min_split: int = 10
    n_trees: int = 300
    max_depth: int = MAX_TREE_DEPTH
    max_bins: int = 32
    seed: int = 42

    kind: ClassVar = "forest"
    full_grid: ClassVar = {
        "n_trees": (300, 400, 500),
        "min_split": (10, 20, 30),
        "max_depth": (MAX_TREE_DEPTH,),
    }

    def fit(
        self, rows: DataFrame, counts: Mapping[int, int]
    ) -> RandomForestClassificationModel:
        return self._fitted(RandomForestClassifier, rows, counts)

    def fit_crown(
        self, rows: DataFrame, counts: Mapping[int, int]
    ) -> RandomForestRegressionModel:
        """Fit the same splits as `fit` without pruning, for a top tree to be extended later.

        MLlib merges sibling leaves that predict the same class, even if deeper splits could
        separate the classes. The variance of a 0/1 label is half its Gini impurity, so a
        regressor chooses the same splits.
        """
        return self._fitted(RandomForestRegressor, rows, counts)

    @property
    def min_child(self) -> int:
        """Minimum rows per child: half of `min_split`, since MLlib only constrains child size."""
        return math.ceil(self.min_split / 2)

    @staticmethod
    def class_weights(counts: Mapping[int, int]) -> dict[int, float]:
        return {
            label: round(weight / _WEIGHT_QUANTIZATION_STEP) * _WEIGHT_QUANTIZATION_STEP
            for label, weight in compute_balanced_weights(counts).items()
        }

    def _fitted(
        self, estimator_cls: type, rows: DataFrame, counts: Mapping[int, int]
    ) -> Any:
        weights = self.class_weights(counts)
        return estimator_cls(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_child,
            bootstrap=False,
            featureSubsetStrategy="sqrt",
            cacheNodeIds=self.max_depth > _SHALLOW_DEPTH,
            maxMemoryInMB=_HISTOGRAM_MEMORY_MB,
            maxBins=self.max_bins,
            weightCol="weight",
            seed=self.seed,
        ).fit(rows.withColumn("weight", class_weight("label", weights)))

    def estimated_nodes(self, n_rows: int) -> int:
        return self.n_trees * min(
            2 ** (self.max_depth + 1), 2 * n_rows // self.min_split + 1
        )

    @property
    def length(self) -> int:
        return self.n_trees

    def family(self) -> "Forest":
        """Return a grouping key. Forests that differ only in `n_trees` share their first shards."""
        return replace(self, n_trees=0)


@dataclass(frozen=True, order=True, kw_only=True)
class Boosted(_NamedSettings):
    """Settings for gradient-boosted trees with logistic loss and an upweighted positive class.

    `min_gain` is the minimum reduction in total loss required to split. MLlib has no equivalent,
    so two of its parameters approximate it: `minInfoGain` is the mean reduction that `min_gain`
    implies at the root, and `minInstancesPerNode` exceeds the number of rows whose isolation would
    yield `min_gain`. MLlib also resamples the `feature_share` of features at each node, and gives
    the first tree weight 1 regardless of the learning rate.

    `fit` uses MLlib. Large datasets go to `offercast.ml.boosting`, which follows the same rules.
    """

    feature_share: float = 0.8
    min_gain: float = 0.0
    learning_rate: float = 0.1
    max_depth: int = 6
    n_rounds: int = 300
    row_share: float = 0.8
    positive_weight: float = 1.5
    max_bins: int = 32
    seed: int = 42

    kind: ClassVar = "boosted"
    model_class: ClassVar = GBTClassificationModel
    full_grid: ClassVar = {
        "feature_share": (0.8, 1.0),
        "min_gain": (0.0, 1.0),
        "learning_rate": (0.01, 0.05, 0.1),
        "max_depth": (6, 8, 10),
        "n_rounds": (300, 400, 500),
        "row_share": (0.8, 1.0),
    }

    def params(self, counts: Mapping[int, int]) -> dict[str, Any]:
        total_weight = counts.get(0, 0) + self.positive_weight * counts.get(1, 0)
        return {
            "maxIter": self.n_rounds,
            "maxDepth": self.max_depth,
            "stepSize": float(self.learning_rate),
            "subsamplingRate": float(self.row_share),
            "featureSubsetStrategy": str(float(self.feature_share)),
            "minInstancesPerNode": 1 + int(self.min_gain / _LOSS_PER_ROW),
            "minInfoGain": _VARIANCE_PER_LOSS * self.min_gain / total_weight,
            "maxBins": self.max_bins,
            "weightCol": "weight",
            "seed": self.seed,
        }

    def fit(self, rows: DataFrame, counts: Mapping[int, int]) -> GBTClassificationModel:
        weighted_df = rows.withColumn(
            "weight", class_weight("label", {1: self.positive_weight})
        )
        return GBTClassifier(**self.params(counts)).fit(weighted_df)

    def estimated_nodes(self, n_rows: int) -> int:
        return self.n_rounds * min(2 ** (self.max_depth + 1), 2 * n_rows + 1)

    @property
    def length(self) -> int:
        return self.n_rounds

    def family(self) -> "Boosted":
        """Return a grouping key. Models that differ only in `n_rounds` are prefixes of one fit."""
        return replace(self, n_rounds=0)

    def taken_from(self, model: GBTClassificationModel) -> GBTClassificationModel:
        """Return `model` truncated to its first `n_rounds` trees."""
        java_model, n = model._java_obj, self.n_rounds
        scala_cls = _get_scala_class("GBTClassificationModel")
        return self.model_class(
            scala_cls(model.uid, java_model.trees()[:n], java_model.treeWeights()[:n])
        )


ModelSettings = Forest | Boosted
SETTINGS_BY_KIND: dict[str, type[ModelSettings]] = {
    Forest.kind: Forest,
    Boosted.kind: Boosted,
}


def grid(kind: str, **values: Sequence) -> list[ModelSettings]:
    """Expand the full parameter grid for `kind`, with `values` overriding the named entries."""
    param_grid = {**SETTINGS_BY_KIND[kind].full_grid, **values}
    return [
        SETTINGS_BY_KIND[kind](**dict(zip(param_grid, combination)))
        for combination in product(*param_grid.values())
    ]


def settings_to_dict(settings: ModelSettings) -> dict[str, Any]:
    return {"kind": settings.kind, **asdict(settings)}


def settings_from_dict(description: Mapping[str, Any]) -> ModelSettings:
    values = dict(description)
    return SETTINGS_BY_KIND[values.pop("kind")](**values)


# A quick run differs from the defaults only in having fewer candidates and fewer, shallower trees.
QUICK_SETTINGS = {
    Forest.kind: Forest(n_trees=20, max_depth=6),
    Boosted.kind: Boosted(n_rounds=10, max_depth=3),
}
QUICK_GRIDS = {
    Forest.kind: [
        replace(QUICK_SETTINGS[Forest.kind], min_split=min_split)
        for min_split in (10, 30)
    ],
    Boosted.kind: [
        replace(QUICK_SETTINGS[Boosted.kind], max_depth=depth) for depth in (2, 3)
    ],
}
