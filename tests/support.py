"""Test helpers for comparing results with DuckDB and with brute-force vector algorithms."""

import importlib
import importlib.util
import math
from collections.abc import Callable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from touchline.runtime import create_local_df


def get_reference_sql(job: Callable) -> str | None:
    """Return the reference SQL query for a job, or ``None`` if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(sql: str, root: str) -> pa.Table:
    """Run a query in DuckDB against the Parquet tables under ``root``."""
    with duckdb.connect() as connection:
        for path in Path(root).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table if isinstance(table, pa.Table) else table.toArrow()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted in an order that is robust to floating-point error."""
    arrow_table = _as_arrow(table)

    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_floats), repr(
            [round(value, 5) + 0.0 for value in row if isinstance(value, float)]
        )

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def _close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_close, left, right))
    return left == right


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_table = _as_arrow(actual)
    expected_table = _as_arrow(expected)
    assert actual_table.schema.names == expected_table.schema.names
    assert [dtype.id for dtype in actual_table.schema.types] == [
        dtype.id for dtype in expected_table.schema.types
    ]
    assert len(actual_table) == len(expected_table)
    mismatches = [
        pair
        for pair in zip(rows(actual_table), rows(expected_table))
        if not _close(*pair)
    ]
    assert not mismatches[:3]


def column(df: DataFrame, name: str) -> list:
    """Collect the values of a column into a list, preserving row order."""
    return df.toArrow()[name].to_pylist()


def create_points_df(
    spark: SparkSession, vectors: Sequence, ids: Sequence | None = None
) -> DataFrame:
    """Create an ``(id, features)`` DataFrame from a matrix, or from a list of scalars for 1-D points."""
    matrix = [np.atleast_1d(vector).astype(float).tolist() for vector in vectors]
    records = zip(range(len(matrix)) if ids is None else map(int, ids), matrix)
    return create_local_df(spark, records, "id bigint, features array<double>")


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every row of ``left`` to every row of ``right``."""
    return np.sqrt(
        [np.einsum("ij,ij->i", diff, diff) for diff in (right - row for row in left)]
    )


def brute_force_neighbours(
    queries: np.ndarray,
    candidates: np.ndarray,
    ids: np.ndarray,
    k: int,
    exclude_self: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and distances of the ``k`` nearest candidates for each query."""
    neighbour_indices, neighbour_distances = [], []
    for query_index, query in enumerate(queries):
        (distances,) = pairwise_distances([query], candidates)
        shortlist = np.flatnonzero(distances <= np.sort(distances)[: k + 1][-1] + 1e-6)
        ranked = shortlist[np.lexsort((ids[shortlist], distances[shortlist].round(10)))]
        top_k = (ranked[ranked != query_index] if exclude_self else ranked)[:k]
        neighbour_indices.append(top_k)
        # Recompute with norm: on some CPUs einsum uses fused operations, which round differently.
        neighbour_distances.append(np.linalg.norm(candidates[top_k] - query, axis=1))
    return np.array(neighbour_indices), np.array(neighbour_distances)


def reference_kmeans(
    points: np.ndarray, initial_centres: np.ndarray, max_iterations: int = 20
) -> list[np.ndarray]:
    """Run Lloyd's algorithm and return the centres at each iteration, starting with ``initial_centres``."""
    history = [np.array(initial_centres, dtype=float)]
    while len(history) <= max_iterations:
        centres = history[-1]
        assignments = pairwise_distances(centres, points).argmin(axis=0)
        members = [points[assignments == cluster] for cluster in range(len(centres))]
        history.append(
            np.array(
                [m.mean(axis=0) if len(m) else c for m, c in zip(members, centres)]
            )
        )
        if np.linalg.norm(history[-1] - centres, axis=1).max() < 1e-4:
            break
    return history


def reference_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Compute the mean silhouette score from all pairwise distances."""
    _, labels = np.unique(labels, return_inverse=True)
    sizes, scores = np.bincount(labels), []
    for point, label in zip(points, labels):
        distance_sums = np.bincount(labels, pairwise_distances([point], points)[0])
        a = distance_sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(distance_sums / sizes, label).min()
        scores.append((b - a) / max(a, b) if sizes[label] > 1 and max(a, b) else 0.0)
    return float(np.mean(scores))
