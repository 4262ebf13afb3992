"""Helpers for materializing intermediate results, running concurrent actions and small DataFrames.

Intermediate data is written to the shared storage configured in `spark.checkpoint.dir`, so
losing an executor only requires retrying its tasks.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import floor, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offercast.errors import DataError
from offercast.schemas import Schema, to_ddl
from offercast.sources import files

SHARED_FOLDER_CONF = "spark.checkpoint.dir"
SKETCH_GROUP = "_sketch_group"
SKETCHES_PER_MERGE = 1024

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF, None)
    if sc.getCheckpointDir() is None:
        if not folder and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _create_local_temp_folder())
    return (folder or sc.getCheckpointDir()).rstrip("/")


def _create_local_temp_folder() -> str:
    """Create a local temporary folder that is deleted when the application exits."""
    folder = tempfile.mkdtemp(prefix="offercast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty scratch folder under the shared folder.

    It is deleted when the enclosing `scratch_scope` exits, or at application exit if there is none.
    """
    folder = files.TemporaryFolder(spark, shared_folder(spark), f"offercast-{name}")
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def written(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write `df` to a new Parquet folder and read it back."""
    (df.write.option("compression", compression) if compression else df.write).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialize `df` as a scratch Parquet table, so downstream reads can prune columns."""
    return written(df, f"{create_scratch_folder(df.sparkSession, name)}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to truncate its lineage. Unlike `stage`, this keeps partitions and order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` in executor memory and on disk for the duration of the block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition a batch DataFrame by `key` if it has fewer partitions than cores.

    Intended for scans whose rows are expensive to process.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, key)


def with_sketch_group(df: DataFrame) -> DataFrame:
    """Add `SKETCH_GROUP`. Pre-aggregate sketches by it so no single task has to merge them all."""
    return df.withColumn(SKETCH_GROUP, floor(spark_partition_id() / SKETCHES_PER_MERGE))


def run_in_parallel(
    spark: SparkSession, *calls: Callable[[], object], workers: int = 8
) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    if len(calls) < 2:
        return [call() for call in calls]
    pool = ThreadPoolExecutor(workers)
    try:
        targets = [inheritable_thread_target(spark)(call) for call in calls]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of `df`, raising `DataError` if there are more than `limit`."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DataError(f"there are more than {limit:,} {description}")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so it has a known size and needs no tasks."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
