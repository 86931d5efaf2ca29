"""Arithmetic on `array<double>` columns and MLlib vectors.

Distances to centres are computed with NumPy on Arrow batches. Spark interprets its higher-order
functions, which is fine for one pass over a short array but far too slow for one pass per centre.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from newsloom.functions.expressions import bind

Centres = Sequence[Sequence[float]]

_NEAREST_CENTRE_SCHEMA = "prediction int, distance double"
# Compute products in batches small enough to fit in the CPU cache.
_PRODUCTS_PER_BATCH = 2**16


def squared_norm(array: Column | str) -> Column:
    """Return the squared L2 norm of a numeric array."""
    return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + x * x)


def is_nonzero(array: Column | str) -> Column:
    """Check whether an array has a nonzero element, as required for cosine similarity."""
    return F.exists(array, lambda x: x != 0)


def l2_normalise(array: Column) -> Column:
    """Scale an array to unit L2 norm in double precision. Zero vectors are unchanged."""

    def normalise(values: Column) -> Column:
        return bind(
            F.sqrt(squared_norm(values)),
            lambda norm: F.when(
                norm > 0, F.transform(values, lambda x: x / norm)
            ).otherwise(values),
        )

    return bind(array.cast("array<double>"), normalise)


def elementwise_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two numeric arrays element-wise."""
    return F.zip_with(left, right, lambda x, y: x * y)


def sum_arrays(column: str, size: int) -> Column:
    """Sum an array column element-wise across rows, returning zeros if all arrays are null."""
    sums = ", ".join(f"coalesce(sum(`{column}`[{i}]), 0)" for i in range(size))
    return F.expr(f"cast(array({sums}) AS array<double>)")


def vector_distances(vector: Column | str, centres: Centres) -> Column:
    """Compute the squared Euclidean distance from an MLlib vector to each centre."""
    centres_by_bucket = np.array(centres).T.copy()

    @F.arrow_udf("array<double>")
    def compute_distances(buckets: pa.Array, values: pa.Array) -> pa.Array:
        return as_rows(_sparse_distances(buckets, values, centres_by_bucket))

    return compute_distances(*_active_entries(vector, len(centres_by_bucket)))


def nearest_centre(vector: Column | str, centres: Centres) -> Column:
    """Return `(prediction, distance)` for an MLlib vector's nearest centre (the first on ties)."""
    centres_by_bucket = np.array(centres).T.copy()

    @F.arrow_udf(_NEAREST_CENTRE_SCHEMA)
    def find_nearest(buckets: pa.Array, values: pa.Array) -> pa.Array:
        return _argmin_with_distance(
            _sparse_distances(buckets, values, centres_by_bucket)
        )

    return find_nearest(*_active_entries(vector, len(centres_by_bucket)))


def nearest_centre_per_row(array: Column | str, centres: Column | str) -> Column:
    """Like `nearest_centre`, but for a numeric array and a column of per-row centres."""

    @F.arrow_udf(_NEAREST_CENTRE_SCHEMA)
    def find_nearest(points: pa.Array, row_centres: pa.Array) -> pa.Array:
        n_centres = row_centres.value_lengths().to_numpy()
        diffs = as_matrix(points).repeat(n_centres, axis=0) - as_matrix(
            row_centres.flatten()
        )
        valid_mask = np.arange(n_centres.max()) < n_centres[:, None]
        distances = np.full(valid_mask.shape, np.inf)
        distances[valid_mask] = np.einsum("ij,ij->i", diffs, diffs)
        return _argmin_with_distance(distances)

    return find_nearest(array, centres)


def as_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a NumPy matrix for use within a task."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy().reshape(len(arrays), -1 if len(arrays) else 0)


def as_lists(lengths: np.ndarray, values: np.ndarray) -> pa.Array:
    """Split flat `values` into an Arrow list array with the given row lengths."""
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)


def as_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return as_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def _active_entries(vector: Column | str, size: int) -> tuple[Column, Column]:
    struct = F.unwrap_udt(vector)
    return (
        F.coalesce(struct["indices"], F.sequence(F.lit(0), F.lit(size - 1))),
        struct["values"],
    )


def _sparse_distances(
    buckets: pa.Array, values: pa.Array, centres_by_bucket: np.ndarray
) -> np.ndarray:
    """Compute `|x - c|^2 = |x|^2 + |c|^2 - 2 dot(x, c)` as an `(n_vectors, n_centres)` matrix.

    Only active entries are visited, so the cost per sparse vector is independent of its dimension.
    Each row is summed independently and in order, so identical vectors get identical distances
    regardless of their position in the batch.
    """
    lengths = values.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    flat_values = values.flatten().to_numpy()
    indices = buckets.flatten().to_numpy()
    result = np.tile((centres_by_bucket**2).sum(axis=0), (len(lengths), 1))
    for length in np.unique(lengths[lengths > 0]).tolist():
        same_length_rows = np.flatnonzero(lengths == length)
        batch_size = max(1, _PRODUCTS_PER_BATCH // (length * result.shape[1]))
        for rows in np.split(
            same_length_rows, range(batch_size, len(same_length_rows), batch_size)
        ):
            entries = starts[rows, None] + np.arange(length)
            x = flat_values[entries]
            products = centres_by_bucket.take(indices[entries], axis=0)
            products *= x[:, :, None]
            result[rows] += (x * x).sum(axis=1, keepdims=True) - 2 * products.sum(
                axis=1
            )
    return result.clip(0)


def _argmin_with_distance(distances: np.ndarray) -> pa.Array:
    columns = [distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)]
    return pa.StructArray.from_arrays(columns, ["prediction", "distance"])
