"""Conversion of Arrow vector columns to NumPy matrices, and pairwise distances."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]
MatrixReader = Callable[[pa.ChunkedArray], np.ndarray]

# Distances are computed in tiles of this many elements so that each tile fits in the CPU cache.
MAX_TILE_ELEMENTS = 2**18
# Upper bound on the rounding error of a squared distance, relative to the sum of the squared norms.
ROUNDING_TOLERANCE = 1e-13


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector.

    Raises ``ValueError`` if the vectors differ in length or contain null or non-finite values.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (lengths != lengths[:1]).any() or not np.isfinite(values).all():
        raise ValueError(
            "vectors must have the same length and hold only finite numbers"
        )
    return values.astype(np.float64, copy=False).reshape(
        len(vectors), lengths.max(initial=0)
    )


def to_scaled_matrix(
    offsets: Sequence[float], scales: Sequence[float], vectors: pa.ChunkedArray
) -> np.ndarray:
    """Like :func:`to_matrix`, but map values to ``(value - offset) / scale``, or 0 if scale is 0."""
    scaled = to_matrix(vectors) - offsets
    scaled[:, np.equal(scales, 0)] = 0
    scaled /= [scale or 1.0 for scale in scales]
    if not np.isfinite(scaled).all():
        raise ValueError("scaled vectors must hold only finite numbers")
    return scaled


def squared_norms(points: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.square(points).sum(axis=1)


def squared_distance_tiles(
    rows: np.ndarray, columns: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield squared distances from slices of ``rows`` to all ``columns``, using matrix products.

    A result never exceeds the true value, and underestimates it by at most
    ``2 * ROUNDING_TOLERANCE`` times the sum of the two squared norms.
    """
    left = np.column_stack(
        [rows, squared_norms(rows) * (1 - ROUNDING_TOLERANCE), np.ones(len(rows))]
    )
    right = np.vstack(
        [
            -2 * columns.T,
            np.ones(len(columns)),
            squared_norms(columns) * (1 - ROUNDING_TOLERANCE),
        ]
    )
    rows_per_tile = max(64, MAX_TILE_ELEMENTS // len(columns))
    for start in range(0, len(rows), rows_per_tile):
        tile = slice(start, start + rows_per_tile)
        yield tile, left[tile] @ right


def uniform_draws(ids: np.ndarray, seed: int) -> np.ndarray:
    """Return a uniform value in (0, 1) per id: the id-th SplitMix64 output for ``seed``."""
    state = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((state ^ (state >> 31)) >> 12) + 0.5) / 2**52
