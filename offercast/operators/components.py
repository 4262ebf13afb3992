"""Connected components by randomised contraction.

Each iteration contracts the nodes that are connected within one task, then adds edges between
groups that share a node. The contracted graph is the next iteration's input. Each group is
represented by its member with the lowest random priority, which shrinks both chains and hubs by a
constant fraction per iteration (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020).
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lit, row_number, xxhash64

from offercast.operators.cleaning import drop_nulls
from offercast.operators.skew import salted_join
from offercast.runtime import stage

EDGES_PER_CHUNK = 2_000_000

# Pickle the task helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    df: DataFrame, src_col: str, dst_col: str, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each BIGINT `node` with its `component` (smallest node id) and component `size`."""
    edges = drop_nulls(df, [src_col, dst_col]).select(
        col(src_col).alias("a"), col(dst_col).alias("b")
    )
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        members = _merge_within_partitions(edges, len(mappings), edges_per_chunk)
        mappings.append(members.filter("is_home").select("node", "home"))
        edges = members.filter("group != home").selectExpr("group AS a", "home AS b")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.selectExpr("node AS home", "home AS top")
        labels = salted_join(mapping, parent_labels, ["home"]).selectExpr(
            "node", "nvl(top, home) AS home"
        )
        labels = stage(labels, "labels")

    component_stats = labels.groupBy("home").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(labels, component_stats, ["home"], "inner").select(
        "node", "component", "size"
    )


def _merge_within_partitions(
    edges: DataFrame, iteration: int, edges_per_chunk: int
) -> DataFrame:
    """Return one row per node and local `group`, choosing one group as the node's `home`."""

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, edges_per_chunk):
            yield _find_local_components(chunk)

    prioritised = edges.select(
        "a", "b", *[xxhash64(lit(iteration), endpoint) for endpoint in "ab"]
    )
    members = prioritised.mapInArrow(merge_chunks, "node bigint, group bigint")
    # Each chunk emits a node once regardless of its degree, so window partitions stay small.
    window = Window.partitionBy("node").orderBy(xxhash64(lit(iteration), "group"))
    home_cols = {
        "home": first("group").over(window),
        "is_home": row_number().over(window) == 1,
    }
    return stage(members.withColumns(home_cols), "groups")


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += batch.num_rows
        if n_rows >= chunk_size:
            yield pa.Table.from_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(buffer)


def _find_local_components(chunk: pa.Table) -> pa.RecordBatch:
    """Find the components in a chunk of edges, labelling each by its lowest-priority node."""
    src, dst, src_priority, dst_priority = (
        column.to_numpy() for column in chunk.columns
    )
    priorities = np.concatenate([src_priority, dst_priority])
    _, first_indices, ranks = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    nodes = np.concatenate([src, dst])[first_indices]
    roots = np.arange(len(nodes))
    endpoints = ranks.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        endpoints = roots[endpoints]
    return pa.record_batch({"node": nodes, "group": nodes[roots]})
