"""Gradient-boosted tree training for large datasets, using MLlib's semantics and model format.

Feature vectors are binned once into cached blocks of a few bytes per row. Each tree level takes one
pass: tasks aggregate residuals per partition, and splits are chosen from the merged histograms.
Only the smaller child of a split is aggregated; its sibling is derived by histogram subtraction.

Sampling depends only on the seed, the tree index and the row keys, and all sums are integers, so
the trees are deterministic regardless of partitioning or cluster size.
"""

import json
import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from functools import partial
from itertools import batched
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from offercast.ml.binned import MAX_BINS, Binning
from offercast.ml.node_tables import BATCH_INFERENCE_PREFIX, load_boosted
from offercast.ml.residuals import (
    BLOCK_ROWS,
    QUANTIZATION_STEP,
    advanced,
    encode_block,
    merged,
    build_routing_table,
    summed,
    total,
)
from offercast.ml.stands import SharedTrainingData, pack_blocks, estimate_bin_edges
from offercast.ml.trees import KEY, Boosted
from offercast.runtime import (
    run_in_parallel,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
    create_small_dataframe,
)

# MLlib's built-in trainer is fast enough up to this row count.
MANY_ROWS = 2**17

_FEWEST_TASK_ROWS, _MOST_TASK_ROWS = 2**16, 2**22
_BATCHES_PER_BLOCK = 6
# Maximum histogram cells per pass, and maximum task results to collect without a treeReduce.
_PASS_CELLS, _FEW_TASKS = 2**18, 32
# Trees applied per update of the cached margins, and the checkpoint interval in updates.
_TREES_PER_UPDATE, _UPDATES_PER_CHECKPOINT = 2, 16
# Node fields needed by tasks. The right child is stored at index `left + 1`.
_ROUTING_FIELDS = [
    ("slot", "<i8"),
    ("cut", "u1"),
    ("left", "<i8"),
    ("depth", "<i8"),
    ("step", "<f4"),
]
_NODE_DTYPE = np.dtype(
    [
        *_ROUTING_FIELDS,
        ("n", "<i8"),
        ("weight", "<f8"),
        ("mean", "<f8"),
        ("gain", "<f8"),
    ]
)


def should_train_in_blocks(settings: Boosted, n_rows: int) -> bool:
    return n_rows > MANY_ROWS and settings.max_bins <= MAX_BINS


def fit_boosted_in_blocks(
    settings: Boosted, fitting: SharedTrainingData
) -> GBTClassificationModel:
    """Fit boosted trees on labelled vectors with a unique `key` and any partitioning."""
    params = settings.params(fitting.counts)
    cache_key = (settings.max_bins, settings.seed)
    edges, batches = fitting.once(
        cache_key, partial(_bin_training_rows, settings, fitting)
    )
    splitter = _Splitter(settings, params, edges)
    trees = []
    with closing(
        _TrainingBlocks(_blocks(batches, edges, splitter.first_cells))
    ) as blocks:
        for tree_id in range(settings.n_rounds):
            rng = np.random.default_rng([settings.seed % 2**64, tree_id])
            round_config = SimpleNamespace(
                pending=blocks.pending,
                is_first=not tree_id,
                salt=rng.integers(2**32, dtype=np.uint32),
                last_draw=math.ceil(settings.row_share * 2**32) - 1,
                weights=splitter.weights / splitter.weights.max(),
                n_cells=splitter.n_cells,
            )
            tree = splitter.tree(partial(blocks.sums, round_config), rng)
            tree["step"] = tree["mean"] * _get_tree_weight(
                tree_id, settings.learning_rate
            )
            trees.append(tree)
            blocks.add(tree)
    return _build_mllib_model(fitting.vectors.sparkSession, trees, edges, params)


def _bin_training_rows(
    settings: Boosted, fitting: SharedTrainingData
) -> tuple[list[list[float]], RDD]:
    """Return bin edges and packed rows, evenly repartitioned for one wave of tasks if possible."""
    vectors = fitting.vectors
    n_rows = sum(fitting.counts.values())
    edges = estimate_bin_edges(settings, vectors, n_rows)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(cores, n_rows // _FEWEST_TASK_ROWS), math.ceil(n_rows / _MOST_TASK_ROWS), 2
    )
    tag = expr(f"int(shiftright(xxhash64({KEY}), 33)) * 2 + int(label)")
    shared_folder(vectors.sparkSession)
    batches = pack_blocks(vectors.withColumn("tag", tag), "tag", "int", Binning(edges))
    return edges, batches.repartition(n_tasks).rdd


def _blocks(
    batches: RDD, edges: Sequence[Sequence[float]], first_cells: np.ndarray
) -> RDD:
    """Encode batches of packed rows as training blocks."""
    binning = Binning(edges)
    n_batches = _BATCHES_PER_BLOCK
    max_rows = BLOCK_ROWS

    def encode_partition(records: Iterable[Row]) -> Iterator[SimpleNamespace]:
        for chunk in batched(records, n_batches):
            parts = [np.frombuffer(record.packed, np.uint8) for record in chunk]
            packed = np.hstack([part.reshape(binning.n_bytes, -1) for part in parts])
            tags = np.frombuffer(b"".join(record.tags for record in chunk), np.uint32)
            for start in range(0, len(tags), max_rows):
                rows = slice(start, start + max_rows)
                yield encode_block(
                    binning.unpacked(packed[:, rows]), tags[rows], first_cells
                )

    return batches.mapPartitions(encode_partition)


class _PrePickledFunction:
    """A task function pickled once, since pickling it per pass can take as long as running it."""

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class _TrainingBlocks:
    """Cached training blocks and the `pending` trees not yet applied to their margins.

    Uses an RDD because training makes thousands of passes, none of which needs a query plan. Blocks
    are cached deserialized, since deserializing them would take longer than the pass itself.
    """

    def __init__(self, blocks: RDD) -> None:
        self.pending, self._n_updates = [], 0
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._has_few_tasks = blocks.getNumPartitions() <= _FEW_TASKS
        self._summed = _PrePickledFunction(summed)
        self._advanced = _PrePickledFunction(advanced)

    def sums(
        self, round_config: SimpleNamespace, tree: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        partial_sums = self._cached[-1].mapPartitions(
            partial(self._summed, round_config, build_routing_table(tree), nodes)
        )
        totals = total(
            partial_sums.collect()
            if self._has_few_tasks
            else [partial_sums.treeReduce(merged)]
        )
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        return totals

    def add(self, tree: np.ndarray) -> None:
        self.pending = [*self.pending, (build_routing_table(tree), tree["step"].copy())]
        if len(self.pending) == _TREES_PER_UPDATE:
            blocks = self._cached[-1].mapPartitions(
                partial(self._advanced, self.pending)
            )
            self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            self.pending, self._n_updates = [], self._n_updates + 1
            if self._n_updates % _UPDATES_PER_CHECKPOINT == 0:
                blocks.checkpoint()

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()


class _Splitter:
    """Selects the split that most reduces residual variance among each node's sampled features."""

    def __init__(
        self, settings: Boosted, params: Mapping, edges: Sequence[Sequence[float]]
    ) -> None:
        sizes = [len(feature_edges) for feature_edges in edges]
        self.first_cells = np.cumsum([0, *sizes])
        self.n_cells = sum(sizes) + 1
        self.weights = np.array([1.0, settings.positive_weight])
        self._settings, self._width = settings, len(edges)
        self._min_child = params["minInstancesPerNode"]
        self._min_gain = params["minInfoGain"]
        self._slots = np.arange(len(edges)).repeat(sizes)
        self._last_cells = self.first_cells[self._slots + 1] - 1

    def tree(
        self,
        compute_sums: Callable[[np.ndarray, np.ndarray], np.ndarray],
        draw: np.random.Generator,
    ) -> np.ndarray:
        """Grow a tree. `compute_sums` aggregates rows for the given leaves of a partial tree."""
        root = np.zeros(1, int)
        max_nodes = max(1, _PASS_CELLS // self.n_cells)
        sums = compute_sums(np.zeros(1, _NODE_DTYPE), root)
        tree = self._leaves(root, sums[..., -1], 0)
        stack = [(root, sums)] if self._settings.max_depth and len(self._slots) else []
        while stack:
            nodes, sums = stack.pop()
            gains, cells, child_sums = self._best(sums, draw)
            to_split = np.flatnonzero(gains)
            parents, cells = nodes[to_split], cells[to_split]
            child_ids = len(tree) + np.arange(2 * len(to_split)).reshape(-1, 2)
            tree["slot"][parents], tree["gain"][parents] = (
                self._slots[cells],
                gains[to_split],
            )
            tree["cut"][parents] = cells - self.first_cells[self._slots[cells]]
            tree["left"][parents], depths = child_ids[:, 0], tree["depth"][parents] + 1
            children = self._leaves(
                child_ids.ravel(),
                child_sums[:, to_split].reshape(3, -1),
                depths.repeat(2),
            )
            tree = np.concatenate([tree, children])

            sizes = tree["n"][child_ids]
            can_split = (depths < self._settings.max_depth) & (
                sizes >= 2 * self._min_child
            ).any(1)
            if can_split.any():
                smaller, larger = np.take_along_axis(
                    child_ids, sizes.argsort(1, "stable"), 1
                )[can_split].T
                smaller_sums = compute_sums(tree, smaller)
                nodes = np.append(smaller, larger)
                sums = np.hstack(
                    [smaller_sums, sums.take(to_split[can_split], 1) - smaller_sums]
                )
                groups = [
                    slice(start, start + max_nodes)
                    for start in range(0, len(nodes), max_nodes)
                ]
                stack += [(nodes[group], sums[:, group]) for group in groups]
        return tree

    def _best(
        self, sums: np.ndarray, draw: np.random.Generator
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best gain (0 if none), threshold cell, and left and right sums."""
        n_nodes = sums.shape[1]
        cumulative = sums.cumsum(2).reshape(3, -1)
        cell_sums = sums.reshape(3, -1)
        node_totals = sums[..., -1].copy()

        def compute_child_sums(
            nodes: np.ndarray, cells: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            current, last = nodes * self.n_cells + [cells, self._last_cells.take(cells)]
            right = (
                cumulative.take(last, 1)
                - cumulative.take(current, 1)
                + cell_sums.take(current, 1)
            )
            return node_totals.take(nodes, 1) - right, right

        # Skip a threshold above an empty bin: it gives the same split as the previous threshold.
        is_distinct = np.ones((n_nodes, self.n_cells - 1), bool)
        is_distinct[:, 1:] = ((sums[0] | sums[1])[:, :-2] > 0) | (
            np.diff(self._slots) > 0
        )
        ranks = draw.random((self._width, n_nodes)).argsort(0)
        is_sampled = (ranks < math.ceil(self._settings.feature_share * self._width))[
            self._slots
        ]
        nodes, cells = np.divmod(
            np.flatnonzero(is_distinct & is_sampled.T), self.n_cells - 1
        )
        left, right = map(self._moments, compute_child_sums(nodes, cells))
        (n_left, w_left, left_mean), (n_right, w_right, right_mean) = left, right
        mean_diff = left_mean - right_mean
        weight = w_left + w_right
        raw_gains = (
            mean_diff**2 * w_left * w_right / np.where(weight > 0, weight, 1) ** 2
        )

        is_valid = (np.minimum(n_left, n_right) >= self._min_child) & (
            raw_gains >= self._min_gain
        )
        gains = np.zeros(is_distinct.shape)
        gains[nodes, cells] = raw_gains * (
            is_valid & (np.abs(mean_diff) >= QUANTIZATION_STEP)
        )
        nodes, best = np.arange(n_nodes), gains.argmax(1)
        return gains[nodes, best], best, np.dstack(compute_child_sums(nodes, best))

    def _moments(self, sums: np.ndarray) -> tuple[np.ndarray, ...]:
        """Compute the row count, total weight and mean residual from `sums`."""
        weight = sums[0] + self.weights[1] * sums[1]
        mean = (
            sums[2]
            * (QUANTIZATION_STEP * self.weights.max())
            / np.where(weight > 0, weight, 1)
        )
        return sums[0] + sums[1], weight, mean

    def _leaves(
        self, node_ids: np.ndarray, sums: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        leaves = np.zeros(len(node_ids), _NODE_DTYPE)
        leaves["left"], leaves["cut"], leaves["depth"] = node_ids, MAX_BINS - 1, depths
        leaves["n"], leaves["weight"], leaves["mean"] = self._moments(sums)
        return leaves


def _get_tree_weight(tree_id: int, learning_rate: float) -> float:
    return float(learning_rate) if tree_id else 1.0


@scratch_scope()
def _build_mllib_model(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    edges: Sequence[Sequence[float]],
    params: Mapping,
) -> GBTClassificationModel:
    """Write the trees in MLlib's format and load the model. Impurities are unused and left NaN."""

    def build_metadata(class_name: str, **overrides: object) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "sparkVersion": spark.version,
        }
        defaults = {
            "uid": BATCH_INFERENCE_PREFIX + uuid.uuid4().hex,
            "timestamp": 0,
            "paramMap": {},
        }
        return json.dumps(
            header
            | defaults
            | {"defaultParamMap": {"impurity": "variance"}}
            | overrides
        )

    nodes = np.concatenate(trees)
    sizes = [len(tree) for tree in trees]
    columns = {name: nodes[name].copy() for name in _NODE_DTYPE.names if name != "cut"}
    columns["tree"] = np.arange(len(trees)).repeat(sizes)
    columns["id"] = np.concatenate([np.arange(size) for size in sizes])
    splits = nodes[["slot", "cut", "gain"]].tolist()
    columns["edge"] = [
        edges[feature][cut] if gain else 0.0 for feature, cut, gain in splits
    ]
    nodes_df = spark.createDataFrame(pa.table(columns)).selectExpr(
        "int(tree) AS treeID",
        """struct(
            int(id) AS id, mean AS prediction, double('NaN') AS impurity,
            array(weight, weight * mean, double('NaN')) AS impurityStats, n AS rawCount,
            if(gain > 0, gain, -1) AS gain,
            int(if(gain > 0, `left`, -1)) AS leftChild,
            int(if(gain > 0, `left` + 1, -1)) AS rightChild,
            struct(
                int(if(gain > 0, slot, -1)) AS featureIndex,
                array(edge) AS leftCategoriesOrThreshold, -1 AS numCategories
            ) AS split
        ) AS nodeData""",
    )
    tree_metadata = [
        (
            n,
            build_metadata("regression.DecisionTreeRegressionModel"),
            _get_tree_weight(n, params["stepSize"]),
        )
        for n in range(len(trees))
    ]
    tree_metadata_df = create_small_dataframe(
        spark,
        tree_metadata,
        {"treeID": "int", "metadata": "string", "weights": "double"},
    )
    model_fields = {
        "paramMap": params,
        "numFeatures": len(edges),
        "numTrees": len(trees),
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", **model_fields
    )
    folder = create_scratch_folder(spark, "boosted")
    run_in_parallel(
        spark,
        partial(nodes_df.write.parquet, f"{folder}/data"),
        partial(tree_metadata_df.coalesce(1).write.parquet, f"{folder}/treesMetadata"),
        partial(
            create_small_dataframe(
                spark, [[model_metadata]], {"json": "string"}
            ).write.text,
            f"{folder}/metadata",
        ),
    )
    return load_boosted(spark, folder)
