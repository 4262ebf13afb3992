"""Distributed training and scoring of large trees, in groups, on the executors.

Feature vectors are binned once. The top trees (upper levels) of a tree group are then trained
together, with one pass over the data per level: each task computes histograms, which are summed
by tree. A node with few enough rows becomes a subtree root. A single shuffle co-locates each
subtree's rows so that one task can train it. Subtrees stay in a table, so the driver holds only
the top trees.

A node's random feature subset is determined by the seed, the tree ID and the node's path, and all
counts are integers. Trees are therefore independent of partitioning and available memory.
"""

import math
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, batched, groupby
from operator import itemgetter
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offercast.functions.scalars import collection_literal
from offercast.ml.binned import (
    LEAF,
    NODE_DTYPE,
    SAVED_NODE_DTYPE,
    Binning,
    TreeRouter,
    SplitRule,
    root,
    compute_bin_thresholds,
)
from offercast.ml.trees import VOTE_SCALE, KEY, Forest, ModelSettings
from offercast.runtime import checkpoint, create_small_dataframe
from offercast.schemas import Schema, to_ddl
from offercast.sources import files

# Maximum rows and cells (rows x features) for a subtree trained in a single task.
BRANCH_ROWS, BRANCH_CELLS = 2**16, 2**26
# Approximate number of tree nodes per scoring task.
LOT_NODES = 2**19
# Approximate sample size for bin thresholds, as in MLlib. Splits are still chosen using all rows.
THRESHOLD_SAMPLE_ROWS = 10_000

# Divisors of 100, so forests whose sizes differ by a multiple of 100 share all earlier groups.
_TREE_GROUP_SIZES = (100, 50, 25, 20, 10, 5, 4, 2, 1)
# Maximum rows x trees per group, which bounds the size of its top trees and their histograms.
_MAX_TREE_GROUP_ROWS = 2**28
# Target work per task: rows x trees for training, blocks x trees for scoring.
_TASK_ROWS, _TASK_BLOCKS = 2**20, 2**10
_BLOCKS_PER_MERGE = 8
_TOP_TREE_ID = -1
# One row per saved top tree or subtree. `branch` is the index of a subtree's root in its top tree,
# and `gains` is aligned with the feature indices in `used`.
_SUBTREE_SCHEMA = {
    "tree": "int",
    "branch": "int",
    "depth": "int",
    "n_splits": "bigint",
    "used": "array<int>",
    "gains": "array<double>",
    "nodes": "binary",
}
_TILE_KEY = ["lot", "part", "share"]

# Pickle the task helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Stand:
    """A saved tree group starting at ID `first_tree`, with each tree's depth and leaf count."""

    folder: str
    shapes: Sequence[tuple[int, int]]
    first_tree: int

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    def record(self) -> dict[str, Any]:
        return {"name": self.name, "shapes": self.shapes, "first_tree": self.first_tree}

    @classmethod
    def from_record(cls, parent_dir: str, record: Mapping[str, Any]) -> "Stand":
        shapes = [*map(tuple, record["shapes"])]
        return cls(f"{parent_dir}/{record['name']}", shapes, record["first_tree"])

    def edges(self, spark: SparkSession) -> list[list[float]]:
        return files.read_json(spark, f"{self.folder}/edges.json")

    def table(self, spark: SparkSession) -> DataFrame:
        return _read_subtrees(spark, self.folder)

    def gains(self, spark: SparkSession) -> DataFrame:
        """Return partial impurity gains. Sum `gain` by `tree` and `feature` to get totals."""
        gains_df = self.table(spark).select("tree", inline(arrays_zip("used", "gains")))
        return gains_df.toDF("tree", "feature", "gain")

    def copy(self, spark: SparkSession, folder: str) -> None:
        self.table(spark).write.parquet(f"{folder}/pieces")
        files.write_json(spark, f"{folder}/edges.json", self.edges(spark))


def get_tree_group_size(n_rows: int) -> int:
    return next(
        (size for size in _TREE_GROUP_SIZES if size * n_rows <= _MAX_TREE_GROUP_ROWS), 1
    )


class TreeGroupTrainer:
    """Trains tree groups on `laid_out` vectors, binned once with given or estimated `edges`."""

    def __init__(
        self,
        settings: Forest,
        vectors: DataFrame,
        counts: Mapping[int, int],
        edges: Sequence[Sequence[float]] | None = None,
    ) -> None:
        self._spark = vectors.sparkSession
        self._seed = settings.seed
        self._n_rows = sum(counts.values())
        weights = settings.class_weights(counts)
        edges = edges or estimate_bin_edges(settings, vectors, self._n_rows)
        self._binning = Binning(edges)
        self._blocks = _blocks(vectors, "label", "tinyint", self._binning)
        self._branch_rows = min(BRANCH_ROWS, BRANCH_CELLS // len(edges))
        limits = settings.max_bins, settings.max_depth, settings.min_child
        self._rule = SplitRule(
            len(edges), *limits, (weights.get(0, 1.0), weights.get(1, 1.0))
        )

    def stand(self, trees: range, folder: str) -> Stand:
        """Train the trees with the given IDs and save them to a new `folder`."""
        top_trees = self._crowns(trees)
        subtree_roots = {
            tree: self._buds(top_tree) for tree, top_tree in top_trees.items()
        }
        self._branches(top_trees, subtree_roots).write.parquet(f"{folder}/pieces")
        top_rows = [
            _build_subtree_row(
                self._rule, tree, _TOP_TREE_ID, top_trees[tree], subtree_roots[tree]
            )
            for tree in trees
        ]
        top_rows = create_small_dataframe(
            self._spark, top_rows, _SUBTREE_SCHEMA
        ).coalesce(1)
        top_rows.write.parquet(f"{folder}/pieces", mode="append")
        files.write_json(self._spark, f"{folder}/edges.json", self._binning.edges)
        by_tree = _read_subtrees(self._spark, folder).groupBy("tree")
        shapes = sorted(by_tree.agg(F.max("depth"), F.sum("n_splits") + 1).collect())
        return Stand(folder, [row[1:] for row in shapes], trees.start)

    def _crowns(self, trees: range) -> dict[int, np.ndarray]:
        """Train the top trees by splitting each root and every node too large for one task."""
        top_trees = {tree: root(self._seed, tree) for tree in trees}
        frontier = dict.fromkeys(trees, np.zeros(1, int))
        while frontier:
            for tree, parents, children in self._next_level(
                top_trees, frontier
            ).collect():
                top_tree = top_trees[tree]
                children = np.frombuffer(children, NODE_DTYPE)
                top_tree[frontier.pop(tree)] = np.frombuffer(parents, NODE_DTYPE)
                top_trees[tree] = np.concatenate([top_tree, children])
                if (
                    needs_split := self._rule.may_split(children)
                    & self._is_large(children)
                ).any():
                    frontier[tree] = len(top_tree) + np.flatnonzero(needs_split)
        return top_trees

    def _is_large(self, nodes: np.ndarray) -> np.ndarray:
        return (nodes["depth"] == 0) | (nodes["counts"].sum(1) > self._branch_rows)

    def _buds(self, top_tree: np.ndarray) -> np.ndarray:
        is_leaf = top_tree["slot"] == LEAF
        return np.flatnonzero(
            is_leaf & self._rule.may_split(top_tree) & ~self._is_large(top_tree)
        )

    def _next_level(
        self, top_trees: Mapping[int, np.ndarray], frontier: Mapping[int, np.ndarray]
    ) -> DataFrame:
        """Return each tree's `frontier` nodes with their best splits, and their children."""
        rule, binning = self._rule, self._binning
        feature_subsets = {
            tree: rule.drawn(top_trees[tree][node_ids])
            for tree, node_ids in frontier.items()
        }

        def compute_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = {}
            for packed in _iter_labelled_blocks(batches, binning):
                block = binning.by_row(packed)
                for tree, node_ids in frontier.items():
                    frontier_index = np.full(len(top_trees[tree]), -1)
                    frontier_index[node_ids] = np.arange(len(node_ids))
                    nodes = frontier_index.take(TreeRouter(top_trees[tree]).ends(block))
                    rows = np.flatnonzero(nodes >= 0)
                    histograms = rule.histograms(
                        feature_subsets[tree], block, packed[-1], rows, nodes.take(rows)
                    )
                    totals[tree] = totals.get(tree, 0) + histograms
            for tree, total in totals.items():
                yield pa.record_batch({"tree": [tree], "counts": [total.tobytes()]})

        def find_best_splits(partial_counts: pa.Table) -> pa.Table:
            tree = partial_counts["tree"][0].as_py()
            parents = top_trees[tree][frontier[tree]]
            total = sum(
                np.frombuffer(blob.as_buffer(), np.int64)
                for blob in partial_counts["counts"]
            )
            histograms = total.reshape(2, len(parents), -1, rule.n_bins)
            children = rule.split(parents, feature_subsets[tree], histograms)
            nodes = {"parents": [parents.tobytes()], "children": [children.tobytes()]}
            return pa.table({"tree": [tree], **nodes})

        by_tree = self._blocks.mapInArrow(
            compute_histograms, "tree bigint, counts binary"
        ).groupBy("tree")
        return by_tree.applyInArrow(
            find_best_splits, "tree bigint, parents binary, children binary"
        )

    def _branches(
        self,
        top_trees: Mapping[int, np.ndarray],
        subtree_roots: Mapping[int, np.ndarray],
    ) -> DataFrame:
        """Train a subtree from each of `subtree_roots` and return rows of `_SUBTREE_SCHEMA`."""
        rule, binning = self._rule, self._binning
        routed_schema = {"tree": "int", "branch": "int", "packed": "binary"}
        routed_arrow_schema = _build_arrow_schema(routed_schema)
        subtree_arrow_schema = _build_arrow_schema(_SUBTREE_SCHEMA)

        def route_to_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in _iter_labelled_blocks(batches, binning):
                block = binning.by_row(packed)
                for tree, top_tree in top_trees.items():
                    groups = _group_indices_by_value(
                        TreeRouter(top_tree).ends(block), subtree_roots[tree]
                    )
                    chunks = [
                        (tree, root_id, packed.take(rows, 1).tobytes())
                        for root_id, rows in groups
                    ]
                    yield _to_record_batch(chunks, routed_arrow_schema)

        def train_subtree(chunks: pa.Table) -> pa.Table:
            tree = chunks["tree"][0].as_py()
            root_id = chunks["branch"][0].as_py()
            n_lines = binning.n_bytes + 1
            packed = np.hstack(
                [
                    _bytes_to_matrix(blob.as_buffer(), n_lines)
                    for blob in chunks["packed"]
                ]
            )
            nodes = rule.branch(
                top_trees[tree][root_id : root_id + 1],
                binning.by_row(packed),
                packed[-1],
            )
            return pa.Table.from_batches(
                [
                    _to_record_batch(
                        [_build_subtree_row(rule, tree, root_id, nodes, [])],
                        subtree_arrow_schema,
                    )
                ]
            )

        n_tasks = math.ceil(self._n_rows * len(top_trees) / _TASK_ROWS)
        n_tasks = max(n_tasks, self._spark.sparkContext.defaultParallelism)
        routed_df = self._blocks.mapInArrow(
            route_to_subtrees, to_ddl(routed_schema)
        ).repartition(n_tasks, "tree", "branch")
        return routed_df.groupBy("tree", "branch").applyInArrow(
            train_subtree, to_ddl(_SUBTREE_SCHEMA)
        )


class SharedTrainingData:
    """Vectors and class counts shared across fits. Fits with the same bins reuse binned data."""

    def __init__(self, vectors: DataFrame, counts: Mapping[int, int]) -> None:
        self.vectors, self.counts = vectors, counts
        self._made, self._lock = {}, Lock()

    def once(self, key: Hashable, factory: Callable[[], Any]) -> Any:
        """Return the cached value for `key`, calling `factory` on first access."""
        with self._lock:
            if key not in self._made:
                self._made[key] = factory()
            return self._made[key]

    def grower(self, settings: Forest) -> TreeGroupTrainer:
        return self.once(
            settings, partial(TreeGroupTrainer, settings, self.vectors, self.counts)
        )


def compute_tree_group_votes(
    vectors: DataFrame, key: str, tree_groups: Sequence[Stand], sizes: Mapping[str, int]
) -> DataFrame:
    """Return the unique BIGINT `key` and a column of vote totals per named forest size in `sizes`.

    Each total covers the tree groups below that size. All groups must use the same bin edges.
    Trees are split into batches (`lot`) that fit in one task, and each tile pairs a batch with a
    shard of the blocks (`share`). A tree too large for one batch is split into parts, and its top
    tree routes each row to exactly one of them.
    """
    spark = vectors.sparkSession
    binning = Binning(tree_groups[0].edges(spark))
    blocks_df = _blocks(vectors, key, "bigint", binning)
    n_blocks = blocks_df.count()
    tree_batches = {}
    subtree_dfs = []
    for group in tree_groups:
        n_nodes = max(2 * n_leaves - 1 for _, n_leaves in group.shapes)
        n_trees = max(1, min(len(group.shapes), LOT_NODES // n_nodes))
        n_parts = math.ceil(n_nodes / LOT_NODES)
        n_shards = max(2, math.ceil(n_blocks * n_trees / n_parts / _TASK_BLOCKS))
        group_df = group.table(spark)
        first_tree = group.first_tree
        top_trees_df = group_df.where(f"branch = {_TOP_TREE_ID}").select(
            "tree", "nodes"
        )
        top_trees = dict(top_trees_df.collect()) if n_parts > 1 else {}
        for batch_id in range(first_tree, first_tree + len(group.shapes), n_trees):
            tree_batches[batch_id] = n_parts, n_shards, top_trees.get(batch_id)
        parts_expr = f"if(branch = {_TOP_TREE_ID}, sequence(0, {n_parts - 1}), array(branch % {n_parts}))"
        subtree_dfs.append(
            group_df.selectExpr(
                "tree", "branch", "nodes", f"explode({parts_expr}) AS part"
            )
            .withColumn("share", explode(sequence(lit(0), lit(n_shards - 1))))
            .withColumn("lot", expr(f"tree - (tree - {first_tree}) % {n_trees}"))
        )
    routed_schema = dict.fromkeys(_TILE_KEY, "int") | {
        "block": "bigint",
        "rows": "binary",
        "packed": "binary",
    }
    votes_schema = {
        "block": "bigint",
        "lot": "int",
        "rows": "binary",
        "votes": "binary",
    }
    routed_arrow_schema = _build_arrow_schema(routed_schema)
    votes_arrow_schema = _build_arrow_schema(votes_schema)

    def route_to_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in _iter_records(batches):
            packed = _bytes_to_matrix(record["packed"], binning.n_bytes)
            block = binning.by_row(packed)
            for batch_id, (n_parts, n_shards, top_tree) in tree_batches.items():
                block_key = record["draw"] % n_shards, record["block"]
                if n_parts == 1:
                    yield _to_record_batch(
                        [(batch_id, 0, *block_key, None, record["packed"])],
                        routed_arrow_schema,
                    )
                    continue
                leaf_ids = TreeRouter(np.frombuffer(top_tree, SAVED_NODE_DTYPE)).ends(
                    block
                )
                chunks = [
                    (
                        batch_id,
                        part,
                        *block_key,
                        np.int32(rows).tobytes(),
                        packed.take(rows, 1).tobytes(),
                    )
                    for part, rows in _group_indices_by_value(
                        leaf_ids % n_parts, np.arange(n_parts)
                    )
                ]
                yield _to_record_batch(chunks, routed_arrow_schema)

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (batch_id, *_), tile in groupby(
            _iter_records(batches), itemgetter(*_TILE_KEY)
        ):
            routers = []
            for tree, records in groupby(tile, itemgetter("tree")):
                if tree is not None:
                    nodes = {
                        r["branch"]: np.frombuffer(r["nodes"], SAVED_NODE_DTYPE)
                        for r in records
                    }
                    routers.append(TreeRouter(nodes.pop(_TOP_TREE_ID), nodes))
                    continue
                for record in records:
                    block = binning.by_row(
                        _bytes_to_matrix(record["packed"], binning.n_bytes)
                    )
                    votes = sum(
                        router.nodes["vote"][router.ends(block)] for router in routers
                    ).tobytes()
                    yield _to_record_batch(
                        [(record["block"], batch_id, record["rows"], votes)],
                        votes_arrow_schema,
                    )

    def sum_votes(block: pa.Table, partial_votes: pa.Table) -> pa.Table:
        keys = np.frombuffer(block["tags"][0].as_buffer(), np.int64)
        totals = {name: np.zeros(len(keys), np.int64) for name in sizes}
        for record in _iter_records(partial_votes.to_batches()):
            rows = (
                slice(None)
                if record["rows"] is None
                else np.frombuffer(record["rows"], np.int32)
            )
            for name, size in sizes.items():
                if record["lot"] < size:
                    totals[name][rows] += np.frombuffer(record["votes"], np.int64)
        return pa.table({key: keys, **totals})

    hashed_df = blocks_df.select("block", "packed", xxhash64("block").alias("draw"))
    routed_df = hashed_df.mapInArrow(route_to_tiles, to_ddl(routed_schema))
    combined_df = reduce(DataFrame.union, subtree_dfs).unionByName(
        routed_df, allowMissingColumns=True
    )
    tiles_df = _partition_by_tile(combined_df, tree_batches).sortWithinPartitions(
        *_TILE_KEY, asc_nulls_last("tree")
    )
    votes = tiles_df.mapInArrow(score_tiles, to_ddl(votes_schema)).groupBy("block")
    by_block = blocks_df.select(col("block").alias("number"), "tags").groupBy("number")
    return by_block.cogroup(votes).applyInArrow(
        sum_votes, to_ddl(dict.fromkeys([key, *sizes], "bigint"))
    )


def _partition_by_tile(
    rows: DataFrame, tree_batches: Mapping[int, Sequence]
) -> DataFrame:
    """Assign each tile its own partition. Hash partitioning would spread tiles unevenly."""
    *offsets, n_tiles = accumulate(
        (n_parts * n_shards for n_parts, n_shards, _ in tree_batches.values()),
        initial=0,
    )
    layouts = {
        batch_id: [offset, tree_batches[batch_id][1]]
        for batch_id, offset in zip(tree_batches, offsets)
    }
    layout = collection_literal(layouts, "map<string, array<int>>")[
        col("lot").cast("string")
    ]
    return rows.repartitionById(
        n_tiles, layout[0] + col("part") * layout[1] + col("share")
    )


def estimate_bin_edges(
    settings: ModelSettings, vectors: DataFrame, n_rows: int
) -> list[list[float]]:
    """Estimate each feature's bin edges from rows sampled by a seeded hash of their key."""
    n_bins = settings.max_bins
    n_features = len(vectors.select("features").first()[0])

    def compute_feature_edges(value_counts: pa.Table) -> pa.Table:
        sorted_counts = value_counts.sort_by("value")
        thresholds = compute_bin_thresholds(
            sorted_counts["value"].to_numpy(), sorted_counts["count"].to_numpy(), n_bins
        )
        edges = pa.array([thresholds], pa.list_(pa.float64()))
        return pa.table({"slot": value_counts["slot"][:1], "edges": edges})

    sample_df = vectors.where(
        pmod(xxhash64(lit(settings.seed), KEY), n_rows) < THRESHOLD_SAMPLE_ROWS
    )
    values_df = sample_df.select(
        posexplode(vector_to_array("features")).alias("slot", "value")
    )
    counts_df = (
        values_df.where(F.abs("value") < math.inf).groupBy("slot", "value").count()
    )
    edges_df = counts_df.groupBy("slot").applyInArrow(
        compute_feature_edges, "slot int, edges array<double>"
    )
    edges_by_feature = dict(edges_df.collect())
    return [edges_by_feature.get(feature, []) for feature in range(n_features)]


def pack_blocks(
    vectors: DataFrame, tag_col: str, kind: str, binning: Binning
) -> DataFrame:
    """Bin the vectors into `packed` blocks, storing `tag_col` cast to `kind` in `tags`."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tags, arrays in (batch.columns for batch in batches if len(batch)):
            packed = binning.packed(
                arrays.flatten().to_numpy().reshape(len(tags), -1)
            ).tobytes()
            yield pa.record_batch(
                {"tags": [tags.to_numpy().tobytes()], "packed": [packed]}
            )

    features_df = vectors.select(
        col(tag_col).cast(kind), vector_to_array("features").alias("values")
    )
    return features_df.mapInArrow(pack_batches, "tags binary, packed binary")


def _blocks(vectors: DataFrame, tag_col: str, kind: str, binning: Binning) -> DataFrame:
    """Add a unique block ID to the output of `pack_blocks` and checkpoint it."""
    blocks_df = pack_blocks(vectors, tag_col, kind, binning)
    return checkpoint(blocks_df.withColumn("block", monotonically_increasing_id()))


def _iter_labelled_blocks(
    batches: Iterable[pa.RecordBatch], binning: Binning
) -> Iterator[np.ndarray]:
    """Merge packed blocks a few at a time, yielding matrices whose last row holds the labels."""
    for records in batched(_iter_records(batches), _BLOCKS_PER_MERGE):
        yield np.hstack(
            [
                _bytes_to_matrix(record["packed"] + record["tags"], binning.n_bytes + 1)
                for record in records
            ]
        )


def _group_indices_by_value(
    values: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (value, indices) for each integer in `targets` that occurs in `values`."""
    order = np.argsort(values.astype(np.min_scalar_type(values.max())), kind="stable")
    starts, stops = np.searchsorted(values.take(order), [targets, targets + 1])
    for i in np.flatnonzero(starts < stops):
        yield int(targets[i]), order[starts[i] : stops[i]]


def _build_subtree_row(
    rule: SplitRule, tree: int, branch: int, nodes: np.ndarray, subtree_roots: Sequence
) -> tuple:
    """Build a `_SUBTREE_SCHEMA` row. `subtree_roots` get zero votes, as their subtrees vote."""
    saved_nodes = np.zeros(len(nodes), SAVED_NODE_DTYPE)
    splits = nodes[nodes["slot"] != LEAF]
    saved_nodes["slot"], saved_nodes["cut"] = nodes["slot"], nodes["cut"]
    saved_nodes["vote"] = np.rint(rule.probabilities(nodes) * VOTE_SCALE) * (
        nodes["slot"] == LEAF
    )
    saved_nodes["vote"][subtree_roots] = 0
    used_features, inverse_indices = np.unique(splits["slot"], return_inverse=True)
    gains = np.bincount(inverse_indices, splits["gain"])
    depth = int(nodes["depth"].max())
    return (
        tree,
        branch,
        depth,
        len(splits),
        used_features.tolist(),
        gains.tolist(),
        saved_nodes.tobytes(),
    )


def _read_subtrees(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(to_ddl(_SUBTREE_SCHEMA)).parquet(f"{folder}/pieces")


def _bytes_to_matrix(content: bytes, n_lines: int) -> np.ndarray:
    return np.frombuffer(content, np.uint8).reshape(n_lines, -1)


def _build_arrow_schema(schema: Schema) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    names = schema.names
    return pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], schema)


def _iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    """Convert rows to dicts one at a time, since each can be large."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
