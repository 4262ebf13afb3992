"""File listing and small-file I/O via the Hadoop FileSystem API, for any path Spark can read."""

import json
import re
import uuid
from contextlib import closing
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, as required by a catalog."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def literally(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list non-hidden files with their `path`, `length` and `modificationTime`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([*map(literally, paths)]).select(
        "path", "length", "modificationTime"
    )


class TemporaryFolder:
    """A uniquely named temporary folder, deleted by `remove` or when the JVM exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder to a new path."""
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    delete_source = False
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        delete_source,
        hadoop_conf,
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file atomically. Raise `FileExistsError` if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} exists already")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, json.dumps(content, indent=2, ensure_ascii=False).encode())
