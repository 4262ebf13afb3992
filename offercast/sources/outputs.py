"""Versioned outputs with atomic commits, so an interrupted run never exposes partial data.

A run writes to a new folder under its output location, then commits by adding a small numbered
manifest that points to that folder. Readers follow the highest-numbered manifest, so a rerun
replaces the output atomically and nothing is ever overwritten or deleted:

    answer/_versions/00000002.json
    answer/v00000001-5f0c2a1e/...
    answer/v00000002-b7d94c03/...

The path segment `latest` resolves to the current folder. A location supports one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from offercast.errors import InputError
from offercast.operators.skew import HotKeys, find_hot_keys, salted_join
from offercast.runtime import written
from offercast.schemas import to_ddl
from offercast.sources import files
from offercast.sources.clustering import BucketFolders, TouchedPairs

LATEST = "latest"
LAYERS_PER_MERGE = 8


@dataclass
class Version:
    """The output folder and metadata of a single run."""

    number: int
    path: str
    notes: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class Output:
    """An output location that holds numbered versions."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._number = 0

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        if not self._number:
            names = files.children(self.spark, f"{self.location}/_versions")
            numbers = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._number = max(numbers, default=0)
        # Streams call this in every micro-batch, so probe for newer versions instead of relisting.
        while files.exists(self.spark, self._record(self._number + 1)):
            self._number += 1
        if not self._number:
            return None
        manifest = files.read_json(self.spark, self._record(self._number))
        return Version(
            self._number, f"{self.location}/{manifest['folder']}", manifest["notes"]
        )

    @contextmanager
    def publish(self, **notes: Any) -> Iterator[Version]:
        """Yield a new version and commit it only if the block succeeds."""
        previous = self.current()
        number = previous.number + 1 if previous else 1
        version = Version(
            number, f"{self.location}/v{number:08d}-{uuid.uuid4().hex[:8]}", notes
        )
        yield version
        manifest = {"folder": version.name, "notes": version.notes}
        files.write_json(self.spark, self._record(number), manifest)

    def _record(self, number: int) -> str:
        return f"{self.location}/_versions/{number:08d}.json"


def resolve_latest_path(spark: SparkSession, path: str) -> str:
    """Replace the `latest` segment of `path` with the current version's folder."""
    location, separator, suffix = f"{path}/".rpartition(f"/{LATEST}/")
    version = Output(spark, location).current() if separator and location else None
    return f"{version.path}/{suffix}".rstrip("/") if version else path


def pin_settings(spark: SparkSession, folder: str, settings: object) -> None:
    """Save an incremental table's settings on the first run and reject different ones later."""
    path = f"{folder}/_settings.json"
    if not files.exists(spark, path):
        files.write_json(spark, path, repr(settings))
    elif (pinned := files.read_json(spark, path)) != repr(settings):
        raise InputError(
            f"{folder} was built with {pinned}; other settings need a new folder"
        )


class StoredTable:
    """A Parquet table whose appends and upserts are atomic and write only the changed rows.

    Each version lists the table's layers: a base followed by deltas. In a table with `keys`, a
    layer supersedes earlier rows with the same keys. `LAYERS_PER_MERGE` layers of the same tier are
    compacted into one of the next tier, which keeps the layer count low without rewriting the base.

    A write may carry a `mark`, an increasing number such as a batch id. An append or upsert is
    skipped if the table has already reached its mark, which makes retries idempotent. With
    `bucketed_by`, layers are stored as `BucketFolders`. The distinct values of the `ledger` column
    are stored in a sidecar folder next to each layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        *,
        bucketed_by: str | None = None,
        ledger: str | None = None,
    ) -> None:
        self._output = Output(spark, location)
        self._keys = list(keys)
        self._bucketed_by = bucketed_by
        self._ledger = ledger
        self._listed: dict[str, BucketFolders] = {}

    def exists(self) -> bool:
        return "layers" in self._notes()

    def read(self, near: TouchedPairs | None = None) -> DataFrame:
        """Read the table without triggering a job, optionally pruned to the buckets of `near`."""
        if not self.exists():
            raise InputError(f"there is no stored table at {self._output.location}")
        notes = self._notes()
        return self._rows(notes, notes["layers"], near)

    def read_ledger(self) -> DataFrame:
        """Read the `ledger` column's values from the sidecars without scanning the table."""
        folders = [f"{self._folder(layer)}-ledger" for layer in self._notes()["layers"]]
        schema = self.read().select(self._ledger).schema
        return self._output.spark.read.schema(schema).parquet(*folders)

    def unused_folders(self) -> list[str]:
        """List folders that are no longer referenced. They can be deleted once no one reads them."""
        version = self._output.current()
        referenced = {layer["folder"] for layer in version.notes["layers"]}
        names = files.children(self._output.spark, self._output.location)
        matches = filter(
            None, (re.fullmatch(r"(v(\d{8})-\w{8})(-ledger)?", name) for name in names)
        )
        return [
            f"{self._output.location}/{match[0]}"
            for match in matches
            if match[1] not in referenced and int(match[2]) <= version.number
        ]

    def has_reached(self, mark: int) -> bool:
        committed_mark = self._notes().get("mark")
        return committed_mark is not None and committed_mark >= mark

    def replace(self, df: DataFrame, mark: int | None = None) -> None:
        """Replace the table's contents with `df`."""
        self._publish([], df, 0, mark)

    def append(
        self, df: DataFrame, mark: int | None = None, max_rows: int | None = None
    ) -> None:
        """Append `df` to a table without keys. Pass `max_rows` to size buckets without a count."""
        if self._keys:
            raise ValueError("a table with keys takes upserts, not appends")
        self._add(df, mark, max_rows)

    def upsert(self, df: DataFrame, mark: int | None = None) -> None:
        """Upsert `df`, replacing all existing rows with matching keys. Keys must not be null."""
        if not self._keys:
            raise ValueError("an upsert needs a table with keys")
        self._add(df, mark)

    def _add(
        self, df: DataFrame, mark: int | None, max_rows: int | None = None
    ) -> None:
        notes = self._notes()
        if mark is not None and self.has_reached(mark):
            return
        if notes and (to_ddl(dict(df.dtypes)), self._keys) != (
            notes["schema"],
            notes["keys"],
        ):
            layout = f"the keys {notes['keys']} and the columns {notes['schema']}"
            raise InputError(f"{self._output.location} has {layout}")
        notes = self._publish(notes["layers"] if notes else [], df, 0, mark, max_rows)
        while len(layers := notes["layers"]) > LAYERS_PER_MERGE:
            older_layers = layers[:-LAYERS_PER_MERGE]
            to_compact = layers[-LAYERS_PER_MERGE:]
            if to_compact[0]["tier"] != to_compact[-1]["tier"]:
                break
            compacted_df = self._rows(notes, to_compact).hint("rebalance")
            notes = self._publish(
                older_layers, compacted_df, to_compact[0]["tier"] + 1, None
            )
            for layer in to_compact:
                self._listed.pop(layer["folder"], None)

    def _publish(
        self,
        below: list[dict],
        df: DataFrame,
        tier: int,
        mark: int | None,
        max_rows: int | None = None,
    ) -> dict:
        """Commit a version that adds `df` as a new layer on top of the layers in `below`."""
        mark = self._notes().get("mark") if mark is None else mark
        schema = to_ddl(dict(df.dtypes))
        with self._output.publish(schema=schema, keys=self._keys, mark=mark) as version:
            layer = {"folder": version.name, "tier": tier}
            if self._bucketed_by:
                folders = BucketFolders.write(
                    df, version.path, self._bucketed_by, max_rows
                )
                self._listed[version.name] = folders
                layer_df, layer["buckets"] = folders.read(), [
                    folders.column,
                    folders.n_buckets,
                ]
            else:
                layer_df = written(df, version.path)
            if self._ledger:
                layer_df.select(self._ledger).distinct().write.parquet(
                    f"{version.path}-ledger"
                )
            hot_slots = (
                find_hot_keys(layer_df, self._keys).slots_by_pieces
                if self._keys
                else {}
            )
            version.notes["layers"] = [*below, layer | {"hot": list(hot_slots.items())}]
        return version.notes

    def _rows(
        self,
        notes: dict[str, Any],
        layers: list[dict],
        near: TouchedPairs | None = None,
    ) -> DataFrame:
        layer_dfs = [self._layer_rows(layer, notes["schema"], near) for layer in layers]
        if not (keys := notes["keys"]) or len(layers) == 1:
            return reduce(DataFrame.union, layer_dfs)
        hot_slots: dict[int, list[int]] = {}
        for n_salts, slots in (entry for layer in layers for entry in layer["hot"]):
            hot_slots.setdefault(n_salts, []).extend(slots)
        base_df, *delta_dfs = [
            df.withColumn("_layer", lit(n)) for n, df in enumerate(layer_dfs)
        ]
        changes_df = reduce(DataFrame.unionByName, delta_dfs)
        latest_layer_df = changes_df.groupBy(keys).agg(F.max("_layer").alias("_newest"))
        hot_keys = HotKeys(tuple(keys), hot_slots)
        joined_df = salted_join(
            base_df.unionByName(changes_df), latest_layer_df, keys, "left", hot_keys
        )
        return joined_df.filter("_layer = nvl(_newest, 0)").select(
            *base_df.columns[:-1]
        )

    def _layer_rows(
        self, layer: dict, schema: str, near: TouchedPairs | None
    ) -> DataFrame:
        spark = self._output.spark
        name = layer["folder"]
        folder = self._folder(layer)
        if "buckets" not in layer:
            return spark.read.schema(schema).parquet(folder)
        # Layers are immutable, so cache the folder listing across micro-batches.
        if name not in self._listed:
            self._listed[name] = BucketFolders.open(
                spark, folder, schema, *layer["buckets"]
            )
        return self._listed[name].read(near)

    def _folder(self, layer: dict) -> str:
        return f"{self._output.location}/{layer['folder']}"

    def _notes(self) -> dict[str, Any]:
        version = self._output.current()
        return version.notes if version else {}
