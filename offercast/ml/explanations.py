"""Explain gradient-boosted tree predictions as per-predictor contributions to the log odds.

A node's value is its tree's mean contribution to the log odds over the training rows that reach
it. Each split on a row's decision path attributes the change in value from parent to child to the
split's predictor. The contributions along a path therefore sum to the leaf value minus the root
value, and a row's contributions plus the mean log odds equal its predicted log odds.

Each leaf identifies a unique path, so contributions are precomputed per leaf and saved with the
model. Explaining a row then takes one lookup per tree.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    lit,
    transform,
)

from offercast.errors import InputError
from offercast.functions.scalars import collection_literal
from offercast.ml.classifier import TREES, Classifier
from offercast.ml.node_tables import apply_model
from offercast.ml.trees import Boosted
from offercast.operators.ordering import index_in
from offercast.schemas import PROBABILITY
from offercast.sources import files
from offercast.sources.outputs import resolve_latest_path

LEAF_CONTRIBUTIONS_FILE = "leaf_credits.parquet"


def _predict_with_leaves(
    classifier: Classifier, df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols`, `probability` and `leaves` (each tree's left-to-right leaf index)."""
    vectors = classifier.preprocessor.vectors(df, keep_cols)
    return apply_model(classifier.model, vectors, leaves=True).select(
        *keep_cols, PROBABILITY, "leaves"
    )


def _count_rows_per_leaf(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Return the row `count` per `tree` and `leaf`, pre-aggregating within each partition."""
    n_trees = classifier.model.getNumTrees
    max_leaves = max(n_leaves for _, n_leaves in classifier.tree_shapes())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_trees * max_leaves, np.int64)
        for batch in batches:
            leaves = batch["leaves"].flatten().to_numpy().reshape(-1, n_trees)
            np.add.at(counts, (leaves + np.arange(n_trees) * max_leaves).ravel(), 1)
        tree, leaf = np.divmod(np.flatnonzero(counts), max_leaves)
        yield pa.record_batch({"tree": tree, "leaf": leaf, "n": counts[counts > 0]})

    leaves_df = _predict_with_leaves(classifier, df, []).select("leaves")
    partial_counts = leaves_df.mapInArrow(
        count_partition, "tree bigint, leaf bigint, n bigint"
    )
    by_leaf = partial_counts.groupBy(col("tree").cast("int").alias("tree"), "leaf")
    return by_leaf.agg(F.sum("n").alias("count"))


def save_explainable_model(
    classifier: Classifier, train_df: DataFrame, folder: str
) -> None:
    """Save a boosted model along with its leaf contributions, computed from `train_df`."""
    if not isinstance(classifier.settings, Boosted):
        raise InputError("only boosted trees add up in log odds, and can be explained")
    spark = train_df.sparkSession
    predictors = classifier.preprocessor.predictors
    classifier.save(spark, folder)

    counts_df = _count_rows_per_leaf(classifier, train_df)
    # MLlib's margin is half the log odds of class 1.
    weight = (
        2
        * collection_literal(classifier.model.treeWeights, "array<double>")[
            col("treeID")
        ]
    )
    nodes_df = spark.read.parquet(f"{folder}/{TREES}/data").select(
        col("treeID").alias("tree"),
        *[f"nodeData.{name}" for name in ("id", "leftChild", "rightChild")],
        (weight * col("nodeData.prediction")).alias("value"),
        col("nodeData.split.featureIndex").alias("slot_no"),
    )
    slots = classifier.preprocessor.dictionary()
    slot_lookup = slots.select(
        "slot_no", index_in(predictors, slots, "predictor").alias("source")
    )

    def compute_leaf_contributions(tree: pa.Table, leaf_counts: pa.Table) -> pa.Table:
        # Node IDs are assigned in preorder, so parents precede their children.
        nodes = tree.sort_by("id").to_pylist()
        splits = [node for node in nodes if node["leftChild"] >= 0]
        leaves = np.array([node["id"] for node in nodes if node["leftChild"] < 0])
        values = np.array([node["value"] for node in nodes])
        n_rows = np.zeros(len(nodes))
        n_rows[leaves[leaf_counts["leaf"].to_numpy()]] = leaf_counts["count"].to_numpy()
        for node in reversed(splits):
            children = [node["leftChild"], node["rightChild"]]
            n_rows[node["id"]] = total = n_rows[children].sum()
            child_weights = n_rows[children] if total else None
            values[node["id"]] = np.average(values[children], weights=child_weights)
        contributions = np.zeros((len(nodes), len(predictors)))
        for node in splits:
            children = [node["leftChild"], node["rightChild"]]
            contributions[children] = contributions[node["id"]]
            contributions[children, node["source"]] += (
                values[children] - values[node["id"]]
            )
        return pa.table(
            {
                "tree": np.full(len(leaves), nodes[0]["tree"]),
                "leaf": np.arange(len(leaves)),
                "root_value": np.full(len(leaves), values[0]),
                "credits": contributions[leaves].tolist(),
            }
        )

    by_tree = (
        nodes_df.join(slot_lookup, "slot_no", "left")
        .groupBy("tree")
        .cogroup(counts_df.groupBy("tree"))
    )
    schema = "tree bigint, leaf bigint, root_value double, credits array<double>"
    by_tree.applyInArrow(compute_leaf_contributions, schema).write.parquet(
        f"{folder}/{LEAF_CONTRIBUTIONS_FILE}"
    )


@dataclass(frozen=True)
class Explainer:
    """Explains predictions using precomputed leaf contributions.

    `credits` holds one row of contributions per leaf, ordered by tree. `first_leaves` holds each
    tree's starting row offset.
    """

    classifier: Classifier
    base_log_odds: float
    first_leaves: np.ndarray
    credits: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Explainer":
        """Load a saved model and collect its leaf contributions to the driver.

        The contributions use less memory than the trees, whose size was checked before training.
        """
        folder = resolve_latest_path(spark, folder)
        if not files.exists(spark, f"{folder}/{LEAF_CONTRIBUTIONS_FILE}"):
            raise InputError(f"there is no model with saved credits at {folder}")
        leaves = spark.read.parquet(f"{folder}/{LEAF_CONTRIBUTIONS_FILE}").toArrow()
        leaves = leaves.sort_by([("tree", "ascending"), ("leaf", "ascending")])
        tree_offsets = np.flatnonzero(leaves["leaf"].to_numpy() == 0)
        contributions = (
            leaves["credits"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(leaves), -1)
        )
        base_log_odds = math.fsum(leaves["root_value"].to_numpy()[tree_offsets])
        return cls(
            Classifier.load(spark, folder), base_log_odds, tree_offsets, contributions
        )

    def explain(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score and explain each row without a shuffle.

        Returns `keep_cols`, `probability`, `base_log_odds`, `contributions` and `main_predictor`.
        Contributions are in the same order as the predictor names. The main predictor has the
        largest absolute contribution, with ties going to the first.
        """
        lookup = df.sparkSession.sparkContext.broadcast(
            (self.first_leaves, self.credits)
        )

        @arrow_udf("array<double>")
        def sum_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tree_offsets, contributions = lookup.value
            for leaves in batches:
                indices = (
                    leaves.flatten().to_numpy().reshape(-1, len(tree_offsets))
                    + tree_offsets
                )
                sums = sum(contributions[leaf_indices] for leaf_indices in indices.T)
                list_offsets = np.arange(
                    0, sums.size + 1, sums.shape[1], dtype=np.int32
                )
                yield pa.ListArray.from_arrays(list_offsets, sums.ravel())

        explained_df = _predict_with_leaves(self.classifier, df, keep_cols).select(
            *keep_cols,
            PROBABILITY,
            lit(self.base_log_odds).alias("base_log_odds"),
            sum_contributions("leaves").alias("contributions"),
        )
        magnitudes = transform("contributions", lambda x: F.abs(x))
        max_position = array_position(magnitudes, array_max(magnitudes)).cast("int")
        names = collection_literal(
            self.classifier.preprocessor.predictors, "array<string>"
        )
        return explained_df.withColumn(
            "main_predictor", element_at(names, max_position)
        )
