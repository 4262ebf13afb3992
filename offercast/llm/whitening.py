"""PCA whitening of embeddings, based on their exact covariance matrix.

Vectors are quantised to integers. Within a block, each dimension is shifted to start at zero and
split into bit planes, packed 64 rows per machine word. The dot product of two dimensions is then a
weighted sum of AND-popcounts. These sums are exact, so neither row order nor a large mean causes
precision loss: they are centred as integers and only rounded when passed to `eigh`.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, forall, lit, posexplode

from offercast.errors import DataError, require_columns
from offercast.functions.scalars import collection_literal
from offercast.llm.tasks import (
    Batches,
    Columns,
    iter_blocks,
    map_blocks,
    map_partitions,
    sum_vectors,
)
from offercast.runtime import stage

MAX_DIMENSIONS = 4096
# This bound keeps sums over 10^13 rows within Spark's maximum decimal precision.
MAX_ENTRY = 2**40


def quantise_embeddings(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Return `vec_id` and an integer `vector`, computed element-wise as `floor(embedding * scale)`.

    Rows are dropped if the embedding is null, empty, or contains a null, NaN or infinity. Duplicate
    rows and null IDs are kept. Other columns are ignored.
    """
    require_columns(
        embeddings.columns, ["vec_id", "embedding"], "the table of embeddings"
    )
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: F.abs(x) < math.inf)
    quantised = F.transform(values, lambda x: floor(x * scale))
    return embeddings.filter(is_finite & (F.size(values) > 0)).select(
        "vec_id", quantised.alias("vector")
    )


@dataclass(frozen=True)
class Whitener:
    """A PCA whitening model fitted on `n` vectors with per-dimension `sums`.

    Each column of `axes` is a principal axis, with its variance at the same index in `variances`.
    """

    n: int
    sums: list[int]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return `vec_id`, `deviation` and the `whitened` array for each quantised vector.

        `deviation` is the squared distance from the mean times n squared, as an exact decimal. The
        vectors may differ from the training data but must match its length. No shuffle is required.
        """
        broadcast_model = vectors.sparkSession.sparkContext.broadcast(self)

        def project(block: pa.RecordBatch) -> Columns:
            return block["vec_id"], *broadcast_model.value._project(
                _lists_to_matrix(block["vector"])
            )

        schema = "vec_id bigint, deviation decimal(38, 0), whitened array<double>"
        return map_blocks(vectors.select("vec_id", "vector"), project, schema)

    def _project(self, rows: np.ndarray) -> Columns:
        if rows.shape[1] != len(self.sums):
            raise DataError(f"the whitening takes vectors of {len(self.sums)} entries")
        floor_means, remainders = zip(*[divmod(total, self.n) for total in self.sums])
        deltas, remainders = rows - np.array(floor_means), np.array(remainders)
        whitened = (deltas - remainders / self.n) @ (
            self.axes / np.sqrt(self.variances)
        )

        # n * x - sums = n * deltas - remainders. Expanding its square keeps sums over dimensions small.
        max_delta = int(np.abs(deltas).max())
        if len(remainders) * max_delta * max(max_delta, self.n) >= 2**63:
            deltas = deltas.astype(object)
        squares = (deltas * deltas).sum(axis=1)
        products = deltas @ remainders.astype(deltas.dtype)
        deviations = self.n**2 * squares.astype(
            object
        ) - 2 * self.n * products.astype(object)
        deviations += sum(remainder * remainder for remainder in remainders.tolist())
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * whitened.shape[1]
        return deviations.tolist(), pa.ListArray.from_arrays(offsets, whitened.ravel())


def fit_whitener(vectors: DataFrame, n_components: int = 32) -> Whitener:
    """Fit a `Whitener` on all quantised vectors, keeping the top `n_components` principal axes.

    Zero-variance directions cannot be whitened and are dropped, so empty input, a single row or
    identical rows yield no axes. Duplicate rows count once per occurrence. Tied variances get
    arbitrary but deterministic orthogonal axes. Each axis has its largest-magnitude entry positive.

    Raises `DataError` if vectors differ in length or exceed `MAX_DIMENSIONS` or `MAX_ENTRY`.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    scatter = compute_scatter_matrix(vectors)
    n, sums = scatter[-1, -1], scatter[-1, :-1]
    centred = n * scatter[:-1, :-1] - np.outer(sums, sums)
    covariance = (centred / max(n, 1) ** 2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = variances.max(initial=0) * len(sums) * np.finfo(np.float64).eps
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:n_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[top_indices]]
    return Whitener(
        n,
        sums.tolist(),
        axes[:, top_indices] * signs,
        variances[top_indices],
        covariance.trace(),
    )


def compute_scatter_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute the exact uncentred scatter matrix (`X.T @ X`) as Python integers.

    A column of ones is appended, so the last row holds the per-dimension sums followed by the count.
    Each partition emits its upper triangle, and the cells are summed in a distributed aggregation.
    """
    size = _validate_vector_length(vectors) + 1

    def scatter_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(
            compute_block_scatter_matrix(_lists_to_matrix(block["vector"]))
            for block in iter_blocks(batches)
        )
        if np.ndim(total):
            upper_indices = np.triu_indices(size)
            yield *upper_indices, total[upper_indices].tolist()

    cells = map_partitions(
        vectors.select("vector"), scatter_partition, "i int, j int, x decimal(38, 0)"
    )
    i, j, totals = cells.groupBy("i", "j").sum("x").toArrow().to_pydict().values()
    scatter = np.zeros((size, size), object)
    scatter[i, j] = scatter[j, i] = np.array([*map(int, totals)], object)
    return scatter


def compute_block_scatter_matrix(rows: np.ndarray) -> np.ndarray:
    """Compute the scatter matrix of one block of rows. See `compute_scatter_matrix`."""
    minima = np.append(rows.min(axis=0), 0)
    shifted = np.zeros((len(minima), -(-len(rows) // 64) * 64), np.int64)
    shifted[:-1, : len(rows)], shifted[-1, : len(rows)] = (rows - minima[:-1]).T, 1
    bits = np.arange(int(shifted.max()).bit_length())
    planes = [
        np.packbits(shifted & 1 << bit > 0, axis=1).view(np.uint64) for bit in bits
    ]
    planes = np.stack(planes, axis=1)

    scatter = np.zeros((len(minima), len(minima)), object)
    for dimension, dimension_planes in enumerate(planes):
        for bit, plane in enumerate(dimension_planes):
            popcounts = np.bitwise_count(planes[dimension:] & plane).sum(
                axis=2, dtype=np.int64
            )
            scatter[dimension, dimension:] += (popcounts << bits).sum(axis=1).astype(
                object
            ) << bit
        scatter[dimension:, dimension] = scatter[dimension, dimension:]
    minima = minima.astype(object)
    shift_correction = np.outer(minima, scatter[-1])
    return (
        scatter
        + shift_correction
        + shift_correction.T
        + len(rows) * np.outer(minima, minima)
    )


def compute_whitened_components(
    vectors: DataFrame, n_components: int = 32
) -> DataFrame:
    """Fit and apply whitening to quantised vectors, returning one row per vector and component.

    Returns `vec_id`, the one-based `component`, `n`, `deviation`, the `whitened` value, the
    component's `explained` variance ratio, and the `identity_error` of the whole result.
    """
    whitener = fit_whitener(vectors, n_components)
    whitened = stage(whitener.transform(vectors), "whitened")
    exploded = whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "x")
    )
    return exploded.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitener.n).cast("bigint").alias("n"),
        "deviation",
        col("x").alias("whitened"),
        collection_literal(whitener.explained, "array<double>")[col("place")].alias(
            "explained"
        ),
        lit(identity_error(whitened, len(whitener.variances))).alias("identity_error"),
    )


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity."""

    def compute_moments(block: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        rows = np.column_stack(
            [_lists_to_matrix(block["whitened"]), np.ones(len(block))]
        )
        return enumerate(rows.T @ rows)

    sums = sum_vectors(
        whitened.select("whitened"), compute_moments, (n_components + 1,) * 2
    )
    means = sums / max(sums[-1, -1], 1)
    covariance = (means - np.outer(means[-1], means[-1]))[:-1, :-1]
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _validate_vector_length(vectors: DataFrame) -> int:
    require_columns(vectors.columns, ["vec_id", "vector"], "the table of vectors")
    in_range = f"array_min(vector) >= -{MAX_ENTRY} AND array_max(vector) <= {MAX_ENTRY}"
    agg_exprs = "min(size(vector))", "max(size(vector))", f"count_if(NOT ({in_range}))"
    min_length, max_length, n_out_of_range = vectors.selectExpr(*agg_exprs).first()
    if min_length != max_length:
        raise DataError(
            f"vectors have from {min_length} to {max_length} entries, not one length"
        )
    if n_out_of_range or (max_length or 0) > MAX_DIMENSIONS:
        raise DataError(
            f"a vector has over {MAX_DIMENSIONS:,} entries or one beyond {MAX_ENTRY:,}"
        )
    return max_length or 0


def _lists_to_matrix(lists: pa.Array) -> np.ndarray:
    if len(lists.value_lengths().unique()) > 1:
        raise DataError("vectors must all have one length")
    return lists.flatten().to_numpy().reshape(len(lists), len(lists[0]))
