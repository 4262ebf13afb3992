"""Vectorized batch inference for gradient-boosted trees, which MLlib evaluates row by row.

Probabilities can differ from MLlib's in the least significant bits. The inference path therefore
depends only on what is saved with the model, so a reloaded model reproduces its results exactly.
"""

import sys
from collections.abc import Iterator
from types import SimpleNamespace
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, unwrap_udt

from offercast.ml.binned import to_dense_matrix, picked
from offercast.schemas import PROBABILITY

# UID prefix for models trained on large datasets, which are likely to score large datasets too.
BATCH_INFERENCE_PREFIX = "blocks_"
# With fewer trees or wider feature vectors, materializing a batch is not worth the overhead.
FEWEST_TREES, MOST_SLOTS = 16, 2**10

# Feature values per chunk, sized to stay in the CPU cache while all trees are evaluated.
_CACHED_VALUES = 2**18
# Down to _TOP_DEPTH, every split is evaluated on every row as a bitmask, and trees are traversed
# in batches of _TREES_AT_ONCE.
_TOP_DEPTH, _TREES_AT_ONCE = 6, 32
_tables = WeakKeyDictionary()

# Pickle the helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def load_boosted(spark: SparkSession, folder: str) -> GBTClassificationModel:
    """Load a model and broadcast its node table if it qualifies for batch inference."""
    model = GBTClassificationModel.load(folder)
    benefits_from_batching = (
        model.getNumTrees >= FEWEST_TREES and model.numFeatures <= MOST_SLOTS
    )
    if benefits_from_batching and model.uid.startswith(BATCH_INFERENCE_PREFIX):
        table = _build_node_table(
            spark.read.parquet(f"{folder}/data"), np.array(model.treeWeights)
        )
        _tables[model] = spark.sparkContext.broadcast(table)
    return model


def apply_model(
    model: GBTClassificationModel, vectors: DataFrame, leaves: bool = False
) -> DataFrame:
    """Add the class 1 `probability` and, optionally, `leaves` (left-to-right leaf indices)."""
    if (table := _tables.get(model)) is None:
        scored_df = model.transform(
            vectors, {model.leafCol: "leaves"} if leaves else None
        )
        probability = vector_to_array("probability")[1]
        leaf_indices = vector_to_array("leaves").cast("array<int>")
    else:

        @arrow_udf("probability double, leaves array<int>")
        def predict(batch: pa.Array) -> pa.Array:
            return _predict_batch(table.value, batch, leaves)

        scored_df = vectors.withColumn("_outcome", predict(unwrap_udt("features")))
        probability = F.col("_outcome.probability")
        leaf_indices = F.col("_outcome.leaves")
    output_cols = {PROBABILITY: probability} | (
        {"leaves": leaf_indices} if leaves else {}
    )
    return scored_df.withColumns(output_cols).drop("_outcome")


def _build_node_table(model_df: DataFrame, weights: np.ndarray) -> SimpleNamespace:
    """Flatten all nodes into arrays ordered by tree, using less memory than the MLlib model.

    Both child pointers of a leaf refer to the leaf itself.
    """
    nodes_df = model_df.select("treeID", "nodeData.*").selectExpr(
        "treeID",
        "id",
        "if(leftChild < 0, id, leftChild) AS lower",
        "if(leftChild < 0, id, rightChild) AS upper",
        "bigint(greatest(split.featureIndex, 0)) AS slot",
        "nvl(get(split.leftCategoriesOrThreshold, 0), 0) AS edge",
        "prediction",
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    tree_ids, node_ids, left_ids, right_ids, slots, thresholds, predictions = (
        col.to_numpy() for col in sorted_nodes.columns
    )
    roots = np.flatnonzero(node_ids == 0)
    depths = np.zeros(len(weights), int)
    children = np.stack([right_ids, left_ids], 1) + roots[tree_ids, None]
    leaf_numbers = np.zeros(len(node_ids), np.int32)
    for tree, root in enumerate(roots.tolist()):
        stack, n_leaves = [(root, 0)], 0
        while stack:
            node, depth = stack.pop()
            right, left = children[node].tolist()
            if left == node:
                leaf_numbers[node], n_leaves = n_leaves, n_leaves + 1
                depths[tree] = max(depths[tree], depth)
            else:
                stack += [(right, depth + 1), (left, depth + 1)]
    return SimpleNamespace(
        roots=roots,
        depths=depths,
        children=children.ravel(),
        slots=slots,
        edges=thresholds,
        steps=weights[tree_ids] * predictions,
        leaf_numbers=leaf_numbers,
        tops=_tops(roots, children, slots, thresholds, min(_TOP_DEPTH, depths.max())),
    )


def _tops(
    roots: np.ndarray,
    children: np.ndarray,
    slots: np.ndarray,
    edges: np.ndarray,
    depth: int,
) -> SimpleNamespace:
    """Build lookup tables for the top levels of all trees.

    Returns the deduplicated splits (`slots`, `edges`), the split index at each position (`levels`)
    and the nodes directly `below` those levels. Each level lists the previous level's right
    children, followed by its left children.
    """
    levels = [roots[:, None]]
    for _ in range(max(1, depth)):
        levels.append(np.hstack([children[levels[-1], side] for side in (0, 1)]))
    nodes = np.hstack(levels[:-1])
    splits = np.stack([slots[nodes].ravel(), edges[nodes].ravel()], 1)
    unique_splits, split_indices = np.unique(splits, axis=0, return_inverse=True)
    return SimpleNamespace(
        slots=unique_splits[:, 0].astype(int),
        edges=unique_splits[:, 1].copy(),
        levels=np.hsplit(
            split_indices.reshape(nodes.shape), 2 ** np.arange(1, depth) - 1
        ),
        below=levels[-1],
    )


def _predict_batch(
    table: SimpleNamespace, vectors: pa.StructArray, with_leaves: bool
) -> pa.Array:
    margins = np.zeros(len(vectors))
    leaves = np.zeros((len(table.roots) * with_leaves, len(vectors)), np.int32)
    chunk_size = _CACHED_VALUES // max(1, to_dense_matrix(vectors[:1]).size)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(vectors), chunk_size)
    ):
        for tree, leaf_nodes in enumerate(
            _find_leaf_nodes(table, to_dense_matrix(vectors[chunk]))
        ):
            margins[chunk] += picked(table.steps, leaf_nodes)
            if with_leaves:
                leaves[tree, chunk] = picked(table.leaf_numbers, leaf_nodes)
    with np.errstate(over="ignore"):
        probabilities = 1 - 1 / (1 + np.exp(2 * margins))
    list_offsets = np.arange(len(vectors) + 1, dtype=np.int32) * len(leaves)
    columns = [
        pa.array(probabilities),
        pa.ListArray.from_arrays(list_offsets, leaves.T.ravel()),
    ]
    return pa.StructArray.from_arrays(columns, ["probability", "leaves"])


def _find_leaf_nodes(
    table: SimpleNamespace, values: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree, yield the leaf node reached by each row of `values`."""
    if values.shape[1] <= table.slots.max():
        raise ValueError("the vectors have fewer slots than the trees were fitted on")
    row_offsets = np.arange(len(values)) * values.shape[1]
    for nodes, depth in zip(_traverse_top_levels(table.tops, values), table.depths):
        for _ in range(len(table.tops.levels), depth):
            goes_left = picked(
                values, picked(table.slots, nodes) + row_offsets
            ) <= picked(table.edges, nodes)
            nodes = picked(table.children, nodes + nodes + goes_left)
        yield nodes


def _traverse_top_levels(
    tops: SimpleNamespace, values: np.ndarray
) -> Iterator[np.ndarray]:
    """For each tree, yield the node each row reaches after traversing the top levels.

    Each distinct split is evaluated once and its result is shared across trees.
    """
    by_slot = values.T.copy()
    splits = zip(tops.slots, tops.edges)
    goes_left = np.stack(
        [np.packbits(by_slot[slot] <= threshold) for slot, threshold in splits]
    )
    for start in range(0, len(tops.below), _TREES_AT_ONCE):
        trees = slice(start, start + _TREES_AT_ONCE)
        frontier = tops.below[trees]
        node_masks = np.full((len(frontier), 1, goes_left.shape[1]), 0xFF, np.uint8)
        positions = np.zeros((len(frontier), len(values)), np.uint8)
        for depth, level in enumerate(tops.levels):
            left_masks = node_masks & goes_left.take(level[trees], 0)
            left_bits = np.unpackbits(
                np.bitwise_or.reduce(left_masks, 1), axis=1, count=len(values)
            )
            positions += left_bits * np.uint8(2**depth)
            node_masks = np.concatenate([node_masks ^ left_masks, left_masks], 1)
        yield from map(picked, frontier, positions)
