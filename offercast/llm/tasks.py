"""How the text operators run: in blocks of bounded size inside tasks, with few files left over."""

import io
import math
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, wraps
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import offercast
from offercast.errors import require_columns
from offercast.llm.arrays import to_utf8_bytes
from offercast.runtime import (
    SKETCH_GROUP,
    collect_bounded,
    create_scratch_folder,
    scratch_scope,
    shared_folder,
    stage,
    with_sketch_group,
    written,
)
from offercast.sources import files

BLOCK_BYTES = 2**18
BLOCK_ROWS = 2**14
ROW_KEY = ["doc_id", "version"]

_MIN_BYTES_PER_TASK = 2**19
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package: WeakSet = WeakSet()
# For each session with steps under way: how many, and its own value of `_FREE_SHUFFLES`.
_running_steps: dict[str, tuple[int, str]] = {}
_running_steps_lock = Lock()

type Batches = Iterator[pa.RecordBatch]
type Columns = Sequence[pa.Array | np.ndarray | list]


def select_id_and_text(docs: DataFrame, *more: Column) -> DataFrame:
    """The columns that every operator reads, without nulls, followed by `more`."""
    require_columns(docs.columns, ["doc_id", "text"], "the table of documents")
    doc_id = col("doc_id").cast("bigint")
    text = coalesce("text", lit(""))
    return docs.where(doc_id.isNotNull()).select(
        doc_id.alias("doc_id"), text.alias("text"), *more
    )


def text_version_hash(text: Column) -> Column:
    """What tells apart the texts under one id. Null and empty are the same text."""
    return xxhash64(coalesce(text, lit("")))


def with_version(texts: DataFrame) -> DataFrame:
    """Add the rest of `ROW_KEY`, so that findings reach the right text even if ids repeat."""
    return texts.withColumn("version", text_version_hash(col("text")))


def deduplicate_rows(docs: DataFrame) -> DataFrame:
    """Any one of the rows that agree in `doc_id` and `text`, with all its columns.

    Ids are counted first, so where none repeats, no text is read or shuffled for this.
    """
    counts = docs.groupBy("doc_id").agg(count("doc_id").alias("n_rows"))
    repeated = stage(counts.where("n_rows > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return docs
    same_id = docs["doc_id"] == repeated["doc_id"]
    once = docs.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, same_id, "left_anti").union(once)


def estimate_num_tasks(df: DataFrame) -> int:
    """The most tasks that would each have enough to do, by Spark's estimate of the size."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(1, math.ceil(min(size, 2**49) / _MIN_BYTES_PER_TASK))


def spread(df: DataFrame) -> DataFrame:
    """Deal out a small table that lies in fewer partitions than it could keep cores busy."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    useful = estimate_num_tasks(df)
    wanted = min(cores, useful)
    if wanted == 1 or useful > 64 * cores or df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted, "doc_id")


def iter_blocks(batches: Batches, size: int = BLOCK_BYTES) -> Batches:
    """Cut batches into blocks with at most `size` bytes of `text`. A longer text comes alone."""
    for batch in batches:
        has_text = "text" in batch.schema.names
        bounds = (
            to_utf8_bytes(batch["text"]).bounds
            if has_text
            else np.zeros(len(batch) + 1)
        )
        start = 0
        while start < len(batch):
            end = int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
            end = min(max(end, start + 1), start + BLOCK_ROWS)
            yield batch[start:end]
            start = end


def iter_grouped_blocks(batches: Batches, key: str) -> Batches:
    """Like `blocks`, for rows sorted by `key`: rows with one key stay in one block."""
    held: list[pa.RecordBatch] = []
    for block in iter_blocks(batches):
        keys = block[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*held, block[:last_group]])
            held = []
        held.append(block[last_group:])
    if held:
        yield pa.concat_batches(held)


def map_partitions(
    df: DataFrame, work: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run `work` over the batches of each partition. It yields the columns of `schema`."""
    _ship_package(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = to_arrow_schema(struct)

    def as_arrow(values: pa.Array | np.ndarray | list, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    def run(batches: Batches) -> Batches:
        for columns in work(batches):
            yield pa.record_batch(
                list(map(as_arrow, columns, fields.types)), schema=fields
            )
        pa.default_memory_pool().release_unused()

    run.__name__ = work.__name__
    return df.mapInArrow(run, struct)


def map_blocks(
    df: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = BLOCK_BYTES,
) -> DataFrame:
    """Run `work` on every block of rows. It returns the columns of `schema`."""

    def run(batches: Batches) -> Iterable[Columns]:
        return map(work, iter_blocks(batches, size))

    run.__name__ = work.__name__
    return map_partitions(df, run, schema)


def sum_vectors(
    df: DataFrame,
    terms: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
    shape: tuple[int, int],
) -> np.ndarray:
    """Add up a matrix of fixed `shape` from the (row number, vector) `terms` of every block.

    Each partition is summed by its own task. Those sums are added by row number, first within
    groups of partitions and then over the groups. So no task gets a vector from every partition,
    and the application receives the matrix once.
    """

    def added(pairs: Iterable[tuple[int, np.ndarray]]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for row, vector in pairs:
            sums[row] = sums.get(row, 0.0) + vector
        yield list(sums), [
            vector.astype(np.float64).tobytes() for vector in sums.values()
        ]

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        return added(term for block in iter_blocks(batches) for term in terms(block))

    def sum_rows(batches: Batches) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(batch["row"], batch["vector"]))
        return added(
            (row.as_py(), np.frombuffer(vector.as_buffer())) for row, vector in rows
        )

    schema = "row int, vector binary"
    sums = with_sketch_group(map_partitions(df, sum_partition, schema))
    for keys in (["row", SKETCH_GROUP], ["row"]):
        sums = map_partitions(sums.repartition(*keys), sum_rows, schema)
    matrix = np.zeros(shape)
    for row, vector in collect_bounded(sums, shape[0], "rows in a summed matrix"):
        matrix[row] = np.frombuffer(vector)
    return matrix


def materialize_step(
    spark: SparkSession, name: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Run `step`, write its result to a scratch table, and return it as read from there.

    The table lies in the shared folder, so it outlives any executor. The step's own scratch tables
    and shuffle files are then of no use and are freed: a chain of steps needs the disk space of
    its largest step, not of all together.
    """
    folder = create_scratch_folder(spark, name)
    with scratch_scope(), _enable_shuffle_cleanup(spark):
        return written(step(), f"{folder}/rows")


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function, whose first argument is a DataFrame, return a `stored_table`."""

    @wraps(step)
    def run(df: DataFrame, *arguments: object, **options: object) -> DataFrame:
        call = partial(step, df, *arguments, **options)
        return materialize_step(df.sparkSession, step.__name__.strip("_"), call)

    return run


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """The setting is the whole session's, so only the last step to end, in any thread, resets it.

    Another query that ends meanwhile loses its shuffle files too, and remakes them if run again.
    """
    session = spark._jsparkSession.sessionUUID()
    with _running_steps_lock:
        n_steps, before = _running_steps.get(
            session, (0, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _running_steps[session] = n_steps + 1, before
    try:
        yield
    finally:
        with _running_steps_lock:
            n_steps, _ = _running_steps.pop(session)
            if n_steps > 1:
                _running_steps[session] = n_steps - 1, before
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, before)


def _ship_package(spark: SparkSession) -> None:
    """Hand this package to the executors, once, so that it need not be installed on them."""
    if spark.sparkContext in _contexts_with_package:
        return
    package = Path(offercast.__file__).parent
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = files.TemporaryFolder(spark, shared_folder(spark), "offercast-code").path
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, content.getvalue())
    spark.sparkContext.addPyFile(path)
    _contexts_with_package.add(spark.sparkContext)
