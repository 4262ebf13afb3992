"""Boilerplate removal: drop lines that appear on many distinct sites.

Raw line frequency is a weak signal, since a single site can repeat a line any number of times.
Distinct sites are counted instead, using HyperLogLog sketches, which merge before the shuffle and
stay small regardless of frequency. Only lines with estimates near the threshold get an exact count.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from offercast.errors import require_columns
from offercast.llm.tasks import (
    ROW_KEY,
    select_id_and_text,
    spread,
    stored,
    with_version,
)
from offercast.operators.skew import HotKeys, find_hot_keys, salted_join
from offercast.runtime import stage

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str = "source",
    min_sites: int = 10,
    keep_first: bool = False,
    sketch_bits: int = 12,
    carry: Column | None = None,
    max_broadcast_lines: int = 2**19,
) -> DataFrame:
    """Remove lines that occur across at least `min_sites` distinct values of the `site` column.

    Returns each row's `doc_id`, cleaned `text`, original `n_lines` and zero-based `removed_lines`.
    If given, `carry` is passed through as `carried`. With `keep_first`, each line is retained in
    the lowest-id document containing it, so one copy of a widely mirrored text is preserved.

    Lines are split on LF and compared after trimming spaces, tabs and CR. Blank lines are always
    kept. Null and empty texts have no lines and are returned empty. All null sites count as one
    site. Duplicate rows are kept and do not increase the site count.

    Up to `max_broadcast_lines` boilerplate lines are broadcast as hashes to avoid shuffling text.
    Above that limit they are joined to the documents, with identical results.
    """
    require_columns(docs.columns, [site], "the table of documents")
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    line_hashes = hashed_lines(docs, site)
    hot_keys = find_hot_keys(line_hashes, ["line_hash"])
    boilerplate = widespread_lines(line_hashes, min_sites, sketch_bits, hot_keys)
    passthrough_cols = [] if carry is None else [carry.alias("carried")]
    texts = select_id_and_text(docs, *passthrough_cols)
    if boilerplate.count() <= max_broadcast_lines:
        texts = texts.withColumn(
            "removed", _lookup_boilerplate_lines(boilerplate, keep_first)
        )
    else:
        removals = _removals(line_hashes, boilerplate, keep_first, hot_keys)
        texts = with_version(texts).join(removals, ROW_KEY, "left")

    lines, removed = col("lines"), col("removed")
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
    cleaned_text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
    return texts.withColumn("lines", split("text", "\n")).select(
        "doc_id",
        when(removed.isNull(), col("text")).otherwise(cleaned_text).alias("text"),
        when(col("text") == "", 0)
        .otherwise(size(lines))
        .cast("bigint")
        .alias("n_lines"),
        coalesce(removed, array()).alias("removed_lines"),
        *["carried" for _ in passthrough_cols],
    )


@stored
def hashed_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return one narrow row per non-blank line with its `number`, `line_hash` and hashed `site`."""
    texts = with_version(spread(select_id_and_text(docs, xxhash64(site).alias("site"))))
    exploded = posexplode(split("text", "\n")).alias("number", "line")
    lines = texts.select(*ROW_KEY, "site", exploded)
    non_blank = lines.filter(col("line").rlike(r"[^ \t\r]"))
    return non_blank.select(
        *ROW_KEY, "site", "number", _hash_line(col("line")).alias("line_hash")
    )


def _hash_line(line: Column) -> Column:
    return unhex(md5(btrim(line, lit(" \t\r"))))


@stored
def widespread_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int = 12, hot: HotKeys | None = None
) -> DataFrame:
    """Return each `line_hash` from `hashed_lines` that appears on at least `min_sites` sites.

    Each row includes `first_doc_id`, `n_sites` and `is_exact` (false if `n_sites` is an estimate).
    """
    margin = max(1.0, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(
        F.min("doc_id").alias("first_doc_id"), estimate.alias("n_sites")
    )
    candidates = stage(
        approx_counts.filter(col("n_sites") >= min_sites - margin), "spreads"
    )

    above_margin = col("n_sites") > min_sites + margin
    borderline = salted_join(
        lines, candidates.filter(~above_margin), ["line_hash"], "inner", hot
    )
    exact_counts = borderline.groupBy("line_hash", "first_doc_id").agg(
        count_distinct("site").alias("n_sites")
    )
    verified = exact_counts.filter(col("n_sites") >= min_sites).withColumn(
        "is_exact", lit(True)
    )
    return verified.unionByName(
        candidates.filter(above_margin).withColumn("is_exact", lit(False))
    )


def _lookup_boilerplate_lines(boilerplate: DataFrame, keep_first: bool) -> Column:
    """Return the line numbers to remove. Broadcasts `boilerplate`, so check its size first."""
    table = boilerplate.select("line_hash", "first_doc_id").toArrow()
    broadcast_table = boilerplate.sparkSession.sparkContext.broadcast(table)

    @arrow_udf("array<int>")
    def match_lines(doc_ids: pa.Array, hashes: pa.Array) -> pa.Array:
        lookup = broadcast_table.value
        offsets = np.append(0, np.cumsum(hashes.value_lengths()))
        first_doc_ids = lookup["first_doc_id"].take(
            pc.index_in(hashes.flatten(), lookup["line_hash"])
        )
        row_indices = np.repeat(np.arange(len(hashes)), np.diff(offsets))
        should_remove = (
            pc.not_equal(first_doc_ids, doc_ids.take(row_indices))
            if keep_first
            else first_doc_ids.is_valid()
        )
        positions = np.flatnonzero(should_remove.fill_null(False))
        line_numbers = (positions - offsets[row_indices[positions]]).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, offsets).astype(np.int32), line_numbers
        )

    # Mark the UDF nondeterministic so filter pushdown does not evaluate the lookup twice.
    return match_lines.asNondeterministic()(
        "doc_id", transform(split("text", "\n"), _hash_line)
    )


@stored
def _removals(
    lines: DataFrame, boilerplate: DataFrame, keep_first: bool, hot: HotKeys
) -> DataFrame:
    matched = salted_join(lines, boilerplate, ["line_hash"], "inner", hot)
    if keep_first:
        matched = matched.filter("doc_id != first_doc_id")
    return matched.groupBy(ROW_KEY).agg(
        sort_array(collect_set("number")).alias("removed")
    )
