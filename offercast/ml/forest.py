"""A random forest of arbitrary size, stored as shards that each fit in a single process.

MLlib trains and applies a model as a single object on the heap. To bound memory use, trees are
trained a few at a time, each shard is saved and released, and scoring sums the votes across shards.
If a single tree is too large, only its top levels (the top tree) are trained first. The rows are
then partitioned by the top tree's leaves, and the subtree under each leaf is trained as its own
shard. Like shards, top trees and subtrees are checkpointed on completion, so an interruption loses
only the fits in progress, regardless of tree size.

Each fit scans all rows once per level, which is too slow when a shard holds only a few trees. Such
large trees are instead trained in tree groups (`offercast.ml.stands.Stand`), unless they exceed the
bin limit for tree groups. A tree group takes the place of a shard.

Shard boundaries and seeds depend only on the settings and the row count, and votes are integers.
Results are therefore independent of available memory and of the order in which shards finish.
"""

import math
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property, partial, reduce
from itertools import accumulate, pairwise
from threading import Lock
from typing import Any

from pyspark.ml import Model
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, rint

from offercast.ml.binned import MAX_BINS
from offercast.ml.stands import (
    SharedTrainingData,
    TreeGroupTrainer,
    Stand,
    get_tree_group_size,
    compute_tree_group_votes,
)
from offercast.ml.trees import VOTE_SCALE, KEY, Forest, fits_at_once, laid_out
from offercast.runtime import (
    run_in_parallel,
    create_scratch_folder,
    scratch_scope,
    create_small_dataframe,
    stage,
)
from offercast.sources import files

# Node limits for a multi-tree shard, for the shards in one scoring pass,
# and for a single tree trained in one fit.
SHARD_NODES = 2**16
PASS_NODES = 2**17
TREE_NODES = 2**18
CROWN_DEPTH = 4
# Trees that may exceed this node count are trained in tree groups.
LARGE_TREE_NODES = 2**13

# Divisors of 100, so forests whose sizes differ by a multiple of 100 share all earlier shards.
_SHARD_SIZES = (50, 25, 20, 10, 5, 4, 2, 1)
_SHARDS_PER_PASS = 16
_MAX_CONCURRENT_TREE_GROUPS = 3
# MLlib saves a model through a local table, which uses this multiple of the model's memory.
_SAVE_MEMORY_FACTOR = 6
_ROW, _VOTES, _LEAF = "_row", "_votes", "leaf_no"

type Counts = Mapping[int, int]


@dataclass(frozen=True)
class Shard:
    """A set of saved trees, with the depth and leaf count of each.

    If `branches` is non-empty, the saved model is a top tree and `branches` holds the subtree
    under each of its leaves.
    """

    folder: str
    shapes: Sequence[tuple[int, int]]
    branches: Sequence["Shard"] = ()
    resident: RandomForestClassificationModel | None = field(
        default=None, compare=False
    )

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]

    @property
    def n_nodes(self) -> int:
        return sum(2 * n_leaves - 1 for _, n_leaves in self.shapes)

    def model(self) -> RandomForestClassificationModel | RandomForestRegressionModel:
        model_cls = (
            RandomForestRegressionModel
            if self.branches
            else RandomForestClassificationModel
        )
        return self.resident or model_cls.load(self.folder)

    def pieces(self) -> Iterator["Shard"]:
        yield self
        for subtree in self.branches:
            yield from subtree.pieces()

    def record(self) -> dict[str, Any]:
        subtrees = [subtree.record() for subtree in self.branches]
        return {"name": self.name, "shapes": self.shapes, "branches": subtrees}

    @classmethod
    def from_record(cls, parent_folder: str, record: Mapping[str, Any]) -> "Shard":
        subtrees = [
            cls.from_record(parent_folder, subtree) for subtree in record["branches"]
        ]
        return cls(
            f"{parent_folder}/{record['name']}",
            [*map(tuple, record["shapes"])],
            subtrees,
        )


@dataclass(frozen=True)
class ShardedForest:
    spark: SparkSession
    shards: Sequence[Shard | Stand] = ()

    def tree_shapes(self) -> list[tuple[int, int]]:
        return [shape for shard in self.shards for shape in shard.shapes]

    def grown(
        self,
        settings: Forest,
        vectors: DataFrame,
        counts: Counts,
        folder: str | None = None,
    ) -> "ShardedForest":
        """Return this forest extended to `settings.n_trees`, checkpointing new shards in `folder`.

        Shards, top trees and subtrees checkpointed by an earlier call are reused, so `folder` must
        be specific to this training data and these settings. It defaults to a scratch folder.
        """
        folder, n_rows = folder or create_scratch_folder(self.spark, "forest"), sum(
            counts.values()
        )
        if _should_use_tree_groups(settings, n_rows):
            return self._with_stands(settings, vectors, counts, folder)
        keep_in_memory = settings.estimated_nodes(n_rows) <= TREE_NODES

        def fit_shard(trees: range) -> Shard:
            workspace = _ShardWorkspace(
                self.spark, folder, f"trees-{trees.start}-{trees.stop}", counts
            )
            shard = workspace.shard(
                _get_shard_settings(settings, trees), lambda: vectors, n_rows
            )
            return shard if keep_in_memory else replace(shard, resident=None)

        pending_ranges = get_shard_ranges(settings, n_rows, len(self.tree_shapes()))
        workers = max_concurrent_shards(self.spark, settings, n_rows)
        new_shards = run_in_parallel(
            self.spark,
            *[partial(fit_shard, trees) for trees in pending_ranges],
            workers=workers,
        )
        return ShardedForest(self.spark, [*self.shards, *new_shards])

    def _with_stands(
        self, settings: Forest, vectors: DataFrame, counts: Counts, folder: str
    ) -> "ShardedForest":
        bin_edges = self._stands[0].edges(self.spark) if self._stands else None
        get_trainer = cache(
            partial(TreeGroupTrainer, settings, vectors, counts, bin_edges)
        )
        lock = Lock()

        def fit_tree_group(trees: range) -> Stand:
            checkpoint_path = f"{folder}/stand-{trees.start}-{trees.stop}.json"
            if files.exists(self.spark, checkpoint_path):
                return Stand.from_record(
                    folder, files.read_json(self.spark, checkpoint_path)
                )
            with lock:
                trainer = get_trainer()
            group = trainer.stand(trees, f"{folder}/{uuid.uuid4().hex}")
            files.write_json(self.spark, checkpoint_path, group.record())
            return group

        pending_ranges = get_training_ranges(
            settings, sum(counts.values()), len(self.tree_shapes())
        )
        fit_tasks = [partial(fit_tree_group, trees) for trees in pending_ranges]
        new_groups = run_in_parallel(
            self.spark, *fit_tasks, workers=_MAX_CONCURRENT_TREE_GROUPS
        )
        return ShardedForest(self.spark, [*self.shards, *new_groups])

    @property
    def _stands(self) -> list[Stand]:
        return [shard for shard in self.shards if isinstance(shard, Stand)]

    @property
    def _models(self) -> dict[int, Shard]:
        """The shards backed by MLlib models, keyed by shard index."""
        return {
            index: shard
            for index, shard in enumerate(self.shards)
            if isinstance(shard, Shard)
        }

    def probabilities(
        self, vectors: DataFrame, keep_cols: Sequence[str], sizes: Mapping[str, int]
    ) -> DataFrame:
        """Return `keep_cols` and one probability column per entry in `sizes`.

        `sizes` maps each column name to N, and the column is the mean over the first N trees. Each
        tree is evaluated once. A forest that fits in a single pass is scored lazily, row by row.
        """
        shard_ends = list(accumulate(len(shard.shapes) for shard in self.shards))
        if invalid_sizes := set(sizes.values()) - set(shard_ends):
            raise ValueError(
                f"the forest can be cut after {shard_ends} trees, not {min(invalid_sizes)}"
            )
        batches = _batch_shards(self._models)

        def sum_votes(
            rows: DataFrame, shards: Mapping[int, Shard], cols: Sequence[str]
        ) -> DataFrame:
            for index, shard in shards.items():
                rows = _add_shard_votes(rows, shard).withColumnRenamed(
                    _VOTES, f"{_VOTES}_{index}"
                )
            sum_exprs = [
                " + ".join(
                    ["0L", *[f"{_VOTES}_{i}" for i in shards if shard_ends[i] <= size]]
                )
                for size in sizes.values()
            ]
            return rows.select(*cols, *map(expr, sum_exprs)).toDF(*cols, *sizes)

        if len(batches) == 1 and not self._stands and not self.shards[0].branches:
            votes_df = sum_votes(vectors, dict(enumerate(self._loaded)), keep_cols)
        else:
            indexed_df = stage(
                vectors.withColumn(_ROW, monotonically_increasing_id()), "vectors"
            )
            folder = create_scratch_folder(self.spark, "votes")
            for batch_index, shards in enumerate(batches):
                with scratch_scope():
                    partial_votes = sum_votes(
                        indexed_df.select(_ROW, "features"), shards, [_ROW]
                    )
                    partial_votes.write.parquet(f"{folder}/{batch_index}")
            if self._stands:
                partial_votes = compute_tree_group_votes(
                    indexed_df, _ROW, self._stands, sizes
                )
                partial_votes.write.parquet(f"{folder}/stands")
            by_row = _read_parquet_recursive(folder, partial_votes).groupBy(_ROW)
            votes_df = indexed_df.join(
                by_row.agg(*[F.sum(name).alias(name) for name in sizes]), _ROW
            )
        means = [
            (col(name) / (size * VOTE_SCALE)).alias(name)
            for name, size in sizes.items()
        ]
        return votes_df.select(*keep_cols, *means)

    @cached_property
    def _loaded(self) -> list[Shard]:
        models = run_in_parallel(self.spark, *[shard.model for shard in self.shards])
        return [
            replace(shard, resident=model) for shard, model in zip(self.shards, models)
        ]

    def importances(self) -> dict[int, float]:
        """Return each used feature's mean share of per-tree impurity gain, from the saved nodes."""
        # Tree groups use forest-wide tree IDs, so they can be treated as a single shard.
        split_dfs = [
            group.gains(self.spark).withColumn("shard", lit(-1))
            for group in self._stands
        ]
        if self._models:
            split_dfs.append(self._gains_of_models())
        by_feature = reduce(DataFrame.unionByName, split_dfs).groupBy(
            "shard", "tree", "feature"
        )
        gains = by_feature.agg(F.sum("gain").alias("gain"))
        share = col("gain") / F.sum("gain").over(Window.partitionBy("shard", "tree"))
        shares = dict(
            gains.withColumn("gain", share).groupBy("feature").sum("gain").collect()
        )
        total = math.fsum(shares.values())
        return {feature: value / total for feature, value in shares.items()}

    def _gains_of_models(self) -> DataFrame:
        submodels = [
            (i, submodel)
            for i, shard in self._models.items()
            for submodel in shard.pieces()
        ]
        lookup_rows = [(index, submodel.name) for index, submodel in submodels]
        shard_lookup = create_small_dataframe(
            self.spark, lookup_rows, {"shard": "int", "name": "string"}
        )
        nodes = self.spark.read.parquet(
            *[f"{submodel.folder}/data" for _, submodel in submodels]
        )
        # Classifier nodes store two class weights. Top tree (regression) nodes store three sums,
        # and their gain is half the Gini gain.
        stats_col = "nodeData.impurityStats"
        weight = f"if(size({stats_col}) = 2, {stats_col}[0] + {stats_col}[1], 2 * {stats_col}[0])"
        splits = nodes.filter("nodeData.leftChild >= 0").selectExpr(
            "element_at(split(_metadata.file_path, '/'), -3) AS name",
            "treeID AS tree",
            "nodeData.split.featureIndex AS feature",
            f"nodeData.gain * {weight} AS gain",
        )
        return splits.join(shard_lookup, "name").drop("name")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write a self-contained copy of the forest to `folder`."""
        submodels = [
            submodel for shard in self._models.values() for submodel in shard.pieces()
        ]
        copy_tasks = [
            partial(files.copy, spark, submodel.folder, f"{folder}/{submodel.name}")
            for submodel in submodels
        ]
        copy_tasks += [
            partial(group.copy, spark, f"{folder}/{group.name}")
            for group in self._stands
        ]
        run_in_parallel(spark, *copy_tasks)
        files.write_json(
            spark, f"{folder}/shards.json", [shard.record() for shard in self.shards]
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ShardedForest":
        """Load the shard manifest without reading any trees."""
        records = files.read_json(spark, f"{folder}/shards.json")
        shard_classes = [
            Stand if "first_tree" in record else Shard for record in records
        ]
        return cls(
            spark,
            [
                shard_cls.from_record(folder, record)
                for shard_cls, record in zip(shard_classes, records)
            ],
        )


def _should_use_tree_groups(settings: Forest, n_rows: int) -> bool:
    nodes_per_tree = replace(settings, n_trees=1).estimated_nodes(n_rows)
    return nodes_per_tree > LARGE_TREE_NODES and settings.max_bins <= MAX_BINS


def get_training_ranges(settings: Forest, n_rows: int, start: int = 0) -> list[range]:
    """Split the tree indices from `start` onward into one range per shard or tree group."""
    if _should_use_tree_groups(settings, n_rows):
        return _split_tree_ranges(settings, get_tree_group_size(n_rows), start)
    return get_shard_ranges(settings, n_rows, start)


def get_shard_ranges(settings: Forest, n_rows: int, start: int = 0) -> list[range]:
    """Split the tree indices from `start` onward into one range per shard."""
    nodes_per_tree = replace(settings, n_trees=1).estimated_nodes(n_rows)
    size = next((n for n in _SHARD_SIZES if n * nodes_per_tree <= SHARD_NODES), 1)
    return _split_tree_ranges(settings, size, start)


def _split_tree_ranges(settings: Forest, size: int, start: int) -> list[range]:
    bounds = [
        start,
        *range(start - start % size + size, settings.n_trees, size),
        settings.n_trees,
    ]
    return [range(lower, upper) for lower, upper in pairwise(bounds) if lower < upper]


def max_concurrent_shards(spark: SparkSession, settings: Forest, n_rows: int) -> int:
    """Return how many shards can be trained and saved concurrently within the available heap."""
    shard_settings = replace(
        settings, n_trees=max(map(len, get_shard_ranges(settings, n_rows)), default=0)
    )
    return fits_at_once(
        spark,
        _SAVE_MEMORY_FACTOR * min(TREE_NODES, shard_settings.estimated_nodes(n_rows)),
    )


def fit_and_score_shard(
    settings: Forest, trees: range, rows: SharedTrainingData, eval_df: DataFrame
) -> DataFrame:
    """Fit a temporary shard or tree group on `rows` and add its `votes` to `eval_df`."""
    vectors = rows.vectors
    counts = rows.counts
    n_rows = sum(rows.counts.values())
    if _should_use_tree_groups(settings, n_rows):
        folder = create_scratch_folder(eval_df.sparkSession, "stand")
        group = rows.grower(settings).stand(trees, folder)
        indexed_df = stage(
            eval_df.withColumn(_ROW, monotonically_increasing_id()), "vectors"
        )
        votes_df = compute_tree_group_votes(
            indexed_df, _ROW, [group], {"votes": trees.stop}
        )
        return indexed_df.join(votes_df, _ROW).drop(_ROW)
    settings = _get_shard_settings(settings, trees)
    if _can_fit_whole_trees(settings, n_rows):
        return _add_model_votes(
            eval_df, settings.fit(vectors, counts)
        ).withColumnRenamed(_VOTES, "votes")
    workspace = _ShardWorkspace(
        eval_df.sparkSession,
        create_scratch_folder(eval_df.sparkSession, "tree"),
        "tree",
        counts,
    )
    shard = workspace.shard(settings, lambda: vectors, n_rows)
    return _add_shard_votes(eval_df, shard).withColumnRenamed(_VOTES, "votes")


def _get_shard_settings(settings: Forest, trees: range) -> Forest:
    seed = (
        _derive_seed(settings.seed, f"tree {trees.start}")
        if trees.start
        else settings.seed
    )
    return replace(settings, n_trees=len(trees), seed=seed)


def _derive_seed(seed: int, salt: str) -> int:
    return zlib.crc32(f"{seed} {salt}".encode())


def _can_fit_whole_trees(settings: Forest, n_rows: int) -> bool:
    return (
        settings.estimated_nodes(n_rows) <= TREE_NODES
        or settings.max_depth <= CROWN_DEPTH
    )


@dataclass(frozen=True)
class _ShardWorkspace:
    """Trains one shard or subtree and checkpoints it as `name` in `folder`, next to its models.

    `counts` holds the class counts of the full training set.
    """

    spark: SparkSession
    folder: str
    name: str
    counts: Counts

    def shard(
        self, settings: Forest, vectors: Callable[[], DataFrame], n_rows: int
    ) -> Shard:
        """Return the checkpointed shard if present; otherwise build the vectors and train it."""
        checkpoint_path = f"{self.folder}/{self.name}.json"
        if files.exists(self.spark, checkpoint_path):
            return Shard.from_record(
                self.folder, files.read_json(self.spark, checkpoint_path)
            )
        shard = self._grow(settings, vectors(), n_rows)
        files.write_json(self.spark, checkpoint_path, shard.record())
        return shard

    def _grow(self, settings: Forest, vectors: DataFrame, n_rows: int) -> Shard:
        if _can_fit_whole_trees(settings, n_rows):
            return self._whole(settings, vectors)
        path, top_tree = self._crown(settings, vectors)
        if top_tree.totalNumNodes == 1:
            return self._whole(replace(settings, max_depth=0), vectors)
        leaf_depths = list(_iter_leaf_depths(top_tree._java_obj.trees()[0].rootNode()))
        with scratch_scope():
            partitioned_df = _partition_by_leaf(
                vectors.select(KEY, "features", "label"), top_tree
            )
            rows_per_leaf = dict(partitioned_df.groupBy(_LEAF).count().collect())
            subtrees = [
                self._branch(settings, partitioned_df, leaf, depth, rows_per_leaf[leaf])
                for leaf, depth in enumerate(leaf_depths)
            ]
        shapes = [subtree.shapes[0] for subtree in subtrees]
        max_depth = max(
            leaf_depth + depth for leaf_depth, (depth, _) in zip(leaf_depths, shapes)
        )
        return Shard(
            path, [(max_depth, sum(n_leaves for _, n_leaves in shapes))], subtrees
        )

    def _whole(self, settings: Forest, vectors: DataFrame) -> Shard:
        model = settings.fit(vectors, self.counts)
        shapes = [
            (tree.depth(), (tree.numNodes() + 1) // 2)
            for tree in model._java_obj.trees()
        ]
        return Shard(f"{self.folder}/{self._saved(model)}", shapes, resident=model)

    def _crown(
        self, settings: Forest, rows: DataFrame
    ) -> tuple[str, RandomForestRegressionModel]:
        """Load or train the top tree and return its path and model.

        Checkpointed subtrees are valid only for the top tree they were trained under.
        """
        checkpoint_path = f"{self.folder}/{self.name}-crown.json"
        if files.exists(self.spark, checkpoint_path):
            path = (
                f"{self.folder}/{files.read_json(self.spark, checkpoint_path)['name']}"
            )
            return path, RandomForestRegressionModel.load(path)
        top_tree = replace(settings, max_depth=CROWN_DEPTH).fit_crown(rows, self.counts)
        name = self._saved(top_tree)
        files.write_json(self.spark, checkpoint_path, {"name": name})
        return f"{self.folder}/{name}", top_tree

    def _branch(
        self,
        settings: Forest,
        partitioned_df: DataFrame,
        leaf: int,
        depth: int,
        n_rows: int,
    ) -> Shard:
        get_vectors = partial(
            laid_out, partitioned_df.filter(f"{_LEAF} = {leaf}").drop(_LEAF), n_rows
        )
        seed = _derive_seed(settings.seed, f"leaf {leaf}")
        subtree_settings = replace(
            settings, max_depth=settings.max_depth - depth, seed=seed
        )
        workspace = replace(self, name=f"{self.name}-leaf-{leaf}")
        return replace(
            workspace.shard(subtree_settings, get_vectors, n_rows), resident=None
        )

    def _saved(self, model: Model) -> str:
        """Save under a unique name to avoid colliding with an interrupted run's partial write."""
        name = uuid.uuid4().hex
        model.write().save(f"{self.folder}/{name}")
        return name


def _iter_leaf_depths(node: Any, depth: int = 0) -> Iterator[int]:
    """Yield leaf depths from left to right, matching MLlib's leaf numbering."""
    if node.numDescendants():
        yield from _iter_leaf_depths(node.leftChild(), depth + 1)
        yield from _iter_leaf_depths(node.rightChild(), depth + 1)
    else:
        yield depth


def _apply_model(rows: DataFrame, model: Model, **output: str) -> DataFrame:
    """Apply `model` to `rows`, adding only the columns requested in `output`."""
    default_outputs = filter(
        model.hasParam, ("predictionCol", "rawPredictionCol", "probabilityCol")
    )
    col_names = dict.fromkeys(default_outputs, "") | output
    return model.transform(
        rows, {model.getParam(param): name for param, name in col_names.items()}
    )


def _partition_by_leaf(
    rows: DataFrame, top_tree: RandomForestRegressionModel
) -> DataFrame:
    """Write `rows` to a scratch folder partitioned by `top_tree` leaf, and read them back."""
    leaf_df = _apply_model(rows, top_tree, leafCol=_LEAF)
    leaf_df = leaf_df.withColumn(_LEAF, vector_to_array(_LEAF)[0].cast("int"))
    path = f"{create_scratch_folder(rows.sparkSession, 'branches')}/rows"
    leaf_df.write.partitionBy(_LEAF).parquet(path)
    return rows.sparkSession.read.schema(leaf_df.schema).parquet(path)


def _add_model_votes(
    rows: DataFrame, model: RandomForestClassificationModel
) -> DataFrame:
    votes: Column = vector_to_array(_VOTES)[1] * (model.getNumTrees * VOTE_SCALE)
    scored_df = _apply_model(rows, model, probabilityCol=_VOTES)
    return scored_df.withColumn(_VOTES, rint(votes).cast("bigint"))


def _add_shard_votes(rows: DataFrame, shard: Shard) -> DataFrame:
    """Add the shard's votes. Subtrees are loaded one at a time and read only their partition."""
    if not shard.branches:
        return _add_model_votes(rows, shard.model())
    folder = create_scratch_folder(rows.sparkSession, "votes")
    with scratch_scope():
        partitioned_df = _partition_by_leaf(rows, shard.model())
        for leaf, subtree in enumerate(shard.branches):
            leaf_df = partitioned_df.filter(f"{_LEAF} = {leaf}").drop(_LEAF)
            scored_df = _add_shard_votes(leaf_df, subtree).drop("features")
            scored_df.write.parquet(f"{folder}/{leaf}")
    return _read_parquet_recursive(folder, scored_df)


def _read_parquet_recursive(folder: str, template_df: DataFrame) -> DataFrame:
    return template_df.sparkSession.read.schema(template_df.schema).parquet(
        folder, recursiveFileLookup=True
    )


def _batch_shards(shards: Mapping[int, Shard]) -> list[dict[int, Shard]]:
    """Group shards, keyed by index, into batches that fit in a single task's memory."""
    batches, remaining_capacity = [], 0
    for index, shard in shards.items():
        required_nodes = PASS_NODES if shard.branches else shard.n_nodes
        if required_nodes > remaining_capacity or len(batches[-1]) == _SHARDS_PER_PASS:
            batches.append({})
            remaining_capacity = PASS_NODES
        batches[-1][index] = shard
        remaining_capacity -= required_nodes
    return batches
