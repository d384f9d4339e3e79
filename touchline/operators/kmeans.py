"""K-means on points ``(id, features)``, with k-means++ seeding, warm starts and a full history.

MLlib's KMeans does not accept initial centres or record history, so Lloyd's algorithm is
implemented here. Each iteration scans the same cached points once: every task aggregates its points
by nearest centre and emits only the partial sums. The query plan does not grow across iterations,
and losing an executor only requires re-reading its partitions.
"""

import random
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_min, array_position, col, expr, lit, sqrt

from touchline.functions.draws import DEFAULT_SEED
from touchline.functions.vectors import Vector, squared_distances
from touchline.kernels.clusters import cluster_sums, first_arrivals, pack_points
from touchline.runtime import cached, create_local_df

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
# Above this task count, partial sums are aggregated with a shuffle before being collected.
MAX_FETCHED_TASKS = 256
# With fewer blocks per task than this, task startup overhead outweighs the extra parallelism.
BLOCKS_PER_TASK = 2


class TooFewPointsError(ValueError):
    """Raised when there are fewer distinct points than clusters."""

    def __init__(self, k: int, n_distinct: int) -> None:
        super().__init__(
            f"{k} clusters need {k} distinct points, but there are only {n_distinct}"
        )


class InitialCentre(NamedTuple):
    """A point chosen as an initial centre, and its squared distance to the nearest earlier one."""

    id: int
    centre: list[float]
    squared_distance: float | None


class KMeansIteration(NamedTuple):
    """The centres after an iteration, with each cluster's size and how far its centre moved."""

    centres: list[list[float]]
    sizes: list[int] | None = None
    shifts: list[float] | None = None


class ClusterSums(NamedTuple):
    """Per-cluster point count, vector sum and within-cluster sum of squares."""

    sizes: np.ndarray
    sums: np.ndarray
    within_ss: np.ndarray


@dataclass
class KMeansRun:
    """The state of a k-means run. The first step holds the initial centres."""

    steps: list[KMeansIteration]
    max_iterations: int = MAX_ITERATIONS
    tolerance: float = TOLERANCE

    @property
    def centres(self) -> list[list[float]]:
        return self.steps[-1].centres

    @property
    def iterations(self) -> int:
        return len(self.steps) - 1

    @property
    def converged(self) -> bool:
        return self.iterations > 0 and max(self.steps[-1].shifts) < self.tolerance

    @property
    def finished(self) -> bool:
        return self.converged or self.iterations >= self.max_iterations

    def advance(self, clusters: ClusterSums) -> None:
        """Update each centre to the mean of its points. An empty cluster keeps its centre."""
        old_centres = np.array(self.centres, dtype=float)
        sizes = clusters.sizes[:, None]
        new_centres = np.divide(
            clusters.sums, sizes, out=old_centres.copy(), where=sizes > 0
        )
        shifts = np.linalg.norm(new_centres - old_centres, axis=1)
        self.steps.append(
            KMeansIteration(
                new_centres.tolist(), clusters.sizes.tolist(), shifts.tolist()
            )
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Return one row per iteration and cluster. ``max_shift`` gives the convergence curve."""
        rows = []
        for iteration, (centres, sizes, shifts) in enumerate(self.steps):
            for cluster, centre in enumerate(centres):
                metrics = (
                    (sizes[cluster], shifts[cluster], max(shifts))
                    if shifts
                    else (None,) * 3
                )
                rows.append((iteration, cluster, centre, *metrics))
        schema = """iteration int, cluster_id int, centroid array<double>, n_points bigint,
            shift double, max_shift double"""
        return create_local_df(spark, rows, schema)


class PackedPoints:
    """Points cached as dense blocks, which are several times faster to scan than rows."""

    def __init__(self, blocks: DataFrame, n_tasks: int) -> None:
        self._blocks = blocks
        self.n_tasks = n_tasks

    def draw_seeds(self, seed: int = DEFAULT_SEED) -> Iterator[InitialCentre]:
        """Yield k-means++ centres one at a time until no distinct points remain.

        Each point draws an exponential waiting time whose rate is its squared distance to the
        nearest centre chosen so far. Taking the minimum samples a point in proportion to those
        rates, with one scan and no shuffle.
        """
        rng, centres = random.Random(seed), []
        while True:
            candidates = self._blocks.mapInArrow(
                partial(first_arrivals, np.array(centres), rng.getrandbits(64)),
                "wait double, id bigint, rate double, features array<double>",
            )
            sampled = candidates.orderBy("wait", "id").first()
            if sampled is None:
                return
            yield InitialCentre(
                sampled.id, sampled.features, sampled.rate if centres else None
            )
            centres.append(sampled.features)

    def seeds(self, k: int, seed: int = DEFAULT_SEED) -> list[InitialCentre]:
        """Select exactly ``k`` initial centres using k-means++."""
        seeds = list(islice(self.draw_seeds(seed), k))
        if len(seeds) < k:
            raise TooFewPointsError(k, len(seeds))
        return seeds

    def measure(self, centre_sets: Sequence[Sequence[Vector]]) -> list[ClusterSums]:
        """Compute the cluster sums for every set of centres in a single scan."""
        matrices = [np.array(centres, dtype=float) for centres in centre_sets]
        totals = np.zeros((sum(map(len, matrices)), matrices[0].shape[1] + 2))
        sums = self._blocks.mapInArrow(
            partial(cluster_sums, matrices), "slot bigint, sums array<double>"
        )
        if self.n_tasks > MAX_FETCHED_TASKS:
            sum_exprs = ", ".join(
                f"sum(sums[{column}])" for column in range(totals.shape[1])
            )
            sums = sums.groupBy("slot").agg(expr(f"array({sum_exprs})"))
        for slot, partial_sums in sums.collect():
            totals[slot] += partial_sums
        return [
            ClusterSums(part[:, 0].astype(np.int64), part[:, 1:-1], part[:, -1])
            for part in np.split(
                totals, np.cumsum([len(centres) for centres in matrices[:-1]])
            )
        ]

    def iterate(
        self,
        runs: Sequence[KMeansRun],
        on_step: Callable[[KMeansRun], None] | None = None,
    ) -> None:
        """Iterate all runs to completion, sharing one scan per iteration."""
        while active_runs := [run for run in runs if not run.finished]:
            for run, clusters in zip(
                active_runs, self.measure([r.centres for r in active_runs])
            ):
                run.advance(clusters)
                if on_step:
                    on_step(run)


@contextmanager
def packed(points: DataFrame) -> Iterator[PackedPoints]:
    """Cache the points as dense blocks for the duration of a ``with`` block.

    Large inputs with few partitions are repartitioned to use more cores, since they are scanned
    repeatedly.
    """
    vectors = points.selectExpr("bigint(id) AS id", "features")
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    with cached(
        vectors.mapInArrow(pack_points, "ids binary, coordinates binary")
    ) as blocks:
        n_tasks = blocks.rdd.getNumPartitions()
        if (
            n_tasks < n_cores
            and (target_partitions := min(n_cores, blocks.count() // BLOCKS_PER_TASK))
            > n_tasks
        ):
            with cached(blocks.repartition(target_partitions)) as repartitioned:
                yield PackedPoints(repartitioned, target_partitions)
        else:
            yield PackedPoints(blocks, n_tasks)


def first_distinct_vectors(points: DataFrame, k: int) -> list[list[float]]:
    """Return the first ``k`` distinct vectors ordered by ``id``, in at most ``k`` top-k scans."""
    vectors: list[list[float]] = []
    while len(vectors) < k:
        remaining = points.filter(
            ~col("features").isin([lit(vector) for vector in vectors])
        )
        candidates = remaining.orderBy("id").take(k)
        if not candidates:
            raise TooFewPointsError(k, len(vectors))
        for candidate in candidates:
            if candidate.features not in vectors:
                vectors.append(candidate.features)
    return vectors[:k]


def kmeans(
    points: DataFrame,
    k: int,
    *,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
    start: Sequence[Vector] | None = None,
) -> KMeansRun:
    """Cluster the points, using ``start`` as the initial centres if given, otherwise k-means++.

    Stops when every centre moves less than ``tolerance``, or after ``max_iterations``.
    """
    if k < 1 or (start is not None and len(start) != k):
        raise ValueError(
            "k must be positive, and the number of starting centres if there are any"
        )
    with packed(points) as packed_points:
        if start is None:
            start = [initial.centre for initial in packed_points.seeds(k, seed)]
        run = KMeansRun(
            [KMeansIteration([list(centre) for centre in start])],
            max_iterations,
            tolerance,
        )
        packed_points.iterate([run])
    return run


def assign_nearest_cluster(points: DataFrame, centres: Sequence[Vector]) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``distance``. Ties resolve to the lowest ID."""
    min_squared_distance = array_min("_squares")
    assignment_cols = {
        "cluster_id": (array_position("_squares", min_squared_distance) - 1).cast(
            "int"
        ),
        "distance": sqrt(min_squared_distance),
    }
    with_distances = points.withColumn(
        "_squares", squared_distances("features", centres)
    )
    return with_distances.withColumns(assignment_cols).drop("_squares")
