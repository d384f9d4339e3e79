"""Executor-side kernels for k-means and silhouette scores."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from touchline.kernels.matrices import (
    Batches,
    squared_distance_tiles,
    to_matrix,
    uniform_draws,
)


def pack_points(batches: Batches) -> Batches:
    """Pack each batch of points into one row of ``ids`` and column-major ``coordinates``."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        matrix = to_matrix(batch["features"])
        yield pa.record_batch(
            {"ids": [ids.tobytes()], "coordinates": [matrix.T.tobytes()]}
        )


def cluster_sums(centre_sets: Sequence[np.ndarray], blocks: Batches) -> Batches:
    """Assign packed points to the nearest centre in each set and yield partial sums per centre.

    Rows follow the order of the sets and their centres. The ``sums`` array holds the point count,
    the sum of each coordinate and the sum of squared distances.
    """
    totals = [np.zeros((len(centres), centres.shape[1] + 2)) for centres in centre_sets]
    for _, points in _unpack_blocks(blocks):
        for centres, total in zip(centre_sets, totals):
            sq_dists = _squared_distances_to_centres(points, centres)
            nearest = sq_dists.argmin(axis=0)
            for column, weights in enumerate([None, *points, sq_dists.min(axis=0)]):
                total[:, column] += np.bincount(nearest, weights, len(centres))
    sums = np.concatenate(totals)
    yield pa.record_batch({"slot": np.arange(len(sums)), "sums": sums.tolist()})


def first_arrivals(centres: np.ndarray, salt: int, blocks: Batches) -> Batches:
    """Sample one point per packed row for k-means++, taking the smallest exponential ``wait``.

    A point's ``rate`` (its sampling weight) is its squared distance to the nearest centre, or 1 if
    there are no centres yet.
    """
    for ids, points in _unpack_blocks(blocks):
        rates = np.ones(len(ids))
        if len(centres):
            rates = _squared_distances_to_centres(points, centres).min(axis=0)
        with np.errstate(divide="ignore"):
            waits = -np.log(uniform_draws(ids, salt)) / rates
        min_idx = [waits.argmin()]
        if rates[min_idx] > 0:
            candidate = {
                "wait": waits[min_idx],
                "id": ids[min_idx],
                "rate": rates[min_idx],
            }
            yield pa.record_batch({**candidate, "features": points.T[min_idx].tolist()})


def distance_sums(
    draw_nos: np.ndarray, probes: np.ndarray, members: Batches
) -> Batches:
    """Yield the ``total`` distance from each probe to the members of each ``group``, per batch."""
    for batch in members:
        groups = batch["group"].dictionary_encode()
        vectors = to_matrix(batch["features"])
        for code, group in enumerate(groups.dictionary):
            points = vectors[groups.indices.to_numpy() == code]
            totals = np.empty(len(probes))
            for tile, sq_dists in squared_distance_tiles(
                probes - points[0], points - points[0]
            ):
                totals[tile] = np.sqrt(
                    np.maximum(sq_dists, 0, out=sq_dists), out=sq_dists
                ).sum(axis=1)
            labels = pa.repeat(group, len(probes))
            yield pa.record_batch(
                {"draw_no": draw_nos, "group": labels, "total": totals}
            )


def _unpack_blocks(blocks: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids of each packed row and a matrix with one column per point."""
    for batch in blocks:
        for packed_ids, coordinates in zip(batch["ids"], batch["coordinates"]):
            ids = np.frombuffer(packed_ids.as_buffer(), dtype=np.int64)
            yield ids, np.frombuffer(coordinates.as_buffer()).reshape(-1, len(ids))


def _squared_distances_to_centres(
    points: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    if len(points) != centres.shape[1]:
        raise ValueError(
            f"points of length {len(points)} meet centres of length {len(centres[0])}"
        )
    differences = (points - centre[:, None] for centre in centres)
    return np.stack(
        [np.einsum("ij,ij->j", difference, difference) for difference in differences]
    )
