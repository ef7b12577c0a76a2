"""Column expressions for embeddings, and executor-side NumPy conversion and distance helpers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, xxhash64

# Matrix multiplications with fewer rows are limited by memory bandwidth.
_MIN_PRODUCT_ROWS = 128


def is_valid_vector(embedding: str, dimension: int) -> Column:
    """Check that the vector has ``dimension`` elements, none null, NaN or infinite. The result is never null."""
    # NaN sorts above infinity, and array_contains returns null instead of false if the array has a null element.
    return expr(f"""(size({embedding}) = {dimension}
             AND NOT array_contains({embedding}, float('-inf'))
             AND array_max({embedding}) < double('inf')) IS TRUE""")


def is_zero(embedding: str) -> Column:
    return expr(f"array_min({embedding}) = 0 AND array_max({embedding}) = 0")


def vector_key(embedding: str, *extra_columns: str) -> Column:
    """Return a 128-bit hash of the vector and ``extra_columns`` as a string key."""
    return concat_ws(
        "/",
        *(F.hex(xxhash64(lit(seed), embedding, *extra_columns)) for seed in range(2)),
    )


def squared_distance(left: str, right: str) -> Column:
    """Compute the squared Euclidean distance in double precision, summing in element order."""
    return expr(
        f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) - double(b)), 0D, (s, d) -> s + d * d)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length, non-null Arrow lists to a float64 matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = (
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    )
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def paired_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute squared distances for the given row pairs in bounded memory, bit-identical to ``squared_distance``."""
    distances = np.empty(len(left_rows))
    batch_size = max(1, 2**16 // left.shape[1])
    for start in range(0, len(distances), batch_size):
        batch = slice(start, start + batch_size)
        diffs = left[left_rows[batch]] - right[right_rows[batch]]
        distances[batch] = np.cumsum(diffs * diffs, axis=1)[:, -1]
    return distances


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between all rows of ``left`` and ``right``, up to floating-point rounding error."""
    return squared_norms(left)[:, None] + squared_norms(right) - 2 * (left @ right.T)


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same indices as ``np.nonzero`` for a 2-D mask, several times faster when the mask is sparse."""
    packed = np.packbits(mask)
    byte_indices = np.flatnonzero(packed != 0)
    bit_indices = np.flatnonzero(np.unpackbits(packed[byte_indices]).view(bool))
    return np.divmod(
        byte_indices[bit_indices // 8] * 8 + bit_indices % 8, mask.shape[1]
    )


def row_slices(
    rows: np.ndarray, n_cols: int, size: int = 2**20
) -> Iterator[np.ndarray]:
    """Split row indices into batches of about ``size`` matrix elements, given ``n_cols`` columns per row."""
    batch_size = max(size // max(n_cols, 1), _MIN_PRODUCT_ROWS)
    return (
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    )


class ApproximateDistances:
    """Pairwise squared distances computed with a single matrix multiplication, with error bounds.

    Uses float32 unless the vector norms are too large for it.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self._left_norms = squared_norms(left)
        self._right_norms = squared_norms(right)
        dtype = (
            np.float32
            if self._left_norms.max() + self._right_norms.max() < 1e30
            else np.float64
        )
        self._precision = np.finfo(dtype)
        self._left = np.hstack(
            [left, self._left_norms[:, None], np.ones((len(left), 1))], dtype=dtype
        )
        self._right = np.hstack(
            [right, np.ones((len(right), 1)), self._right_norms[:, None]], dtype=dtype
        )
        self._right[:, :-2] *= -2

    def slices(
        self,
        left_rows: np.ndarray | None = None,
        right_rows: np.ndarray | slice = slice(None),
        size: int = 2**19,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, distances to the right rows, error bounds) for each batch of left rows."""
        left_rows = np.arange(len(self._left)) if left_rows is None else left_rows
        if not len(left_rows):
            return
        right = self._right[right_rows].T
        max_sq_norm = self._right_norms[right_rows].max()
        inner_dim, n_right = right.shape
        for rows in row_slices(left_rows, n_right, size):
            roundoff = float(self._precision.eps) * (
                self._left_norms[rows] + max_sq_norm
            ) + float(self._precision.tiny)
            yield rows, self._left[rows] @ right, 2 * (inner_dim + 4) * roundoff
