"""Standalone k-means clustering jobs for vector files.

``source`` is a text file, a directory of text files, or a directory containing the
``vector_lines`` table. Blank lines are skipped, and vectors are clustered without scaling. With
``keyed``, each line starts with an id, which is used instead of its line number. A ``width`` of 0
selects the most common vector width in the file.
"""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, xxhash64

from touchline.functions.draws import DEFAULT_SEED
from touchline.functions.vectors import Vector
from touchline.operators import kmeans
from touchline.operators.kmeans import (
    MAX_ITERATIONS,
    TOLERANCE,
    KMeansRun,
    KMeansIteration,
)
from touchline.registry import job
from touchline.runtime import create_local_df, run_concurrently
from touchline.sources import storage, vector_files
from touchline.sources.catalog import load_table, parquet_path
from touchline.sources.models import save_clustering

logger = logging.getLogger(__name__)

N_CLUSTERS = 5
VECTOR_WIDTH = 10


def _load_points(
    spark: SparkSession, source: str, width: int, keyed: bool
) -> DataFrame:
    vectors = vector_files.load_vectors(spark, source, width, keyed)
    vectors.report()
    return vector_files.select_valid_points(vectors.lines)


@job
def read_vector_file(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    width: int = VECTOR_WIDTH,
    keyed: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Validate a vector file and quarantine invalid lines, or fail on them if ``strict``.

    Returns one row per non-blank line, with status ``ok``, ``wrong_width`` or ``bad_number``.
    """
    output_dir = storage.resolve_output_folder(spark, source, output)
    vectors = vector_files.load_vectors(spark, source, width, keyed)
    vectors.report(f"{output_dir}/quarantine", strict)
    return vectors.lines.select("line_no", "status", "n_fields", "features")


@job
def kmeans_seed_centres(
    spark: SparkSession,
    source: str,
    *,
    k: int = N_CLUSTERS,
    seed: int = DEFAULT_SEED,
    width: int = VECTOR_WIDTH,
    keyed: bool = False,
) -> DataFrame:
    """Select initial centroids with k-means++ and report the cost after each selection.

    ``cost`` is the sum of squared distances from each point to its nearest centroid chosen so far.
    """
    with kmeans.packed(_load_points(spark, source, width, keyed)) as packed_points:
        seeds = packed_points.seeds(k, seed)
        centres = [seed_point.centre for seed_point in seeds]
        metrics = packed_points.measure(
            [centres[: cluster + 1] for cluster in range(k)]
        )
    rows = [
        (cluster, *seeds[cluster], metrics[cluster].within_ss.sum())
        for cluster in range(k)
    ]
    schema = """cluster_id int, line_no bigint, centroid array<double>, squared_distance double,
        cost double"""
    return create_local_df(spark, rows, schema)


@job
def kmeans_vector_file(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
    width: int = VECTOR_WIDTH,
    keyed: bool = False,
) -> DataFrame:
    """Cluster a vector file and write the assignments, centroids, history and invalid lines."""
    output_dir = storage.resolve_output_folder(spark, source, output)
    vectors = vector_files.load_vectors(spark, source, width, keyed)
    points = vector_files.select_valid_points(vectors.lines)
    _, run = run_concurrently(
        spark,
        lambda: vectors.report(f"{output_dir}/quarantine"),
        lambda: kmeans.kmeans(
            points, k, max_iterations=max_iterations, tolerance=tolerance, seed=seed
        ),
    )
    stop_reason = "converged" if run.converged else "reached the iteration limit"
    logger.info("k-means %s after %d iterations", stop_reason, run.iterations)

    assignments = kmeans.assign_nearest_cluster(points, run.centres).select(
        col("id").alias("line_no"), "cluster_id", "distance"
    )
    run_concurrently(
        spark,
        lambda: storage.write_parquet(assignments, f"{output_dir}/assignments"),
        lambda: save_clustering(spark, run, f"{output_dir}/model"),
    )
    return spark.read.schema(assignments.schema).parquet(f"{output_dir}/assignments")


@job
def kmeans_any_width(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    table: str = "embeddings",
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster a keyed vector file, inferring the number of dimensions from the data.

    If ``source`` contains a Parquet ``table`` with ``vec_id`` and ``embedding`` columns, it is first
    exported as a keyed vector file. Lines that differ from the most common width are quarantined.
    ``seed_of`` marks the initial centroids. Writes the model and the number of rejected lines.
    """
    output_dir = storage.resolve_output_folder(spark, source, output)
    if storage.exists(spark, parquet_path(source, table)):
        embeddings_df = load_table(spark, source, table)
        source = f"{output_dir}/vectors"
        vector_files.write_array_vectors(embeddings_df, "vec_id", "embedding", source)
    vectors = vector_files.load_vectors(
        spark, source, vector_files.ANY_WIDTH, keyed=True
    )
    summary = {
        "width": vectors.width,
        "lines_left_out": vectors.report(f"{output_dir}/quarantine"),
    }
    storage.write_json(spark, f"{output_dir}/summary.json", summary)

    points = vector_files.select_valid_points(vectors.lines)
    with kmeans.packed(points) as packed_points:
        seeds = packed_points.seeds(k, seed)
        run = KMeansRun(
            [KMeansIteration([point.centre for point in seeds])],
            max_iterations,
            tolerance,
        )
        packed_points.iterate([run])
    save_clustering(spark, run, f"{output_dir}/model")
    seed_cases = [
        when(col("id") == point.id, cluster) for cluster, point in enumerate(seeds)
    ]
    return kmeans.assign_nearest_cluster(points, run.centres).select(
        col("id").alias("vec_id"),
        lit(vectors.width).alias("width"),
        coalesce(*seed_cases).alias("seed_of"),
        "cluster_id",
        "distance",
    )


@job
def kmeans_centroid_history(
    spark: SparkSession,
    source: str,
    *,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
    width: int = VECTOR_WIDTH,
    keyed: bool = False,
) -> DataFrame:
    """Return the centroids after each k-means iteration and how far they moved.

    Iteration 0 holds the initial centroids, and ``max_shift`` tracks convergence.
    """
    points = _load_points(spark, source, width, keyed)
    run = kmeans.kmeans(
        points, k, max_iterations=max_iterations, tolerance=tolerance, seed=seed
    )
    return run.history(spark)


def _load_saved_steps(spark: SparkSession, progress_dir: str) -> list[KMeansIteration]:
    """Load saved iterations, stopping at the first file corrupted by an interrupted write."""
    steps: list[KMeansIteration] = []
    while storage.exists(spark, path := _step_path(progress_dir, len(steps))):
        try:
            steps.append(KMeansIteration(**storage.read_json(spark, path)))
        except json.JSONDecodeError:
            break
    return steps


def _compute_fingerprint(points: DataFrame) -> dict[str, int]:
    """Return the point count and an order-independent checksum of the feature vectors."""
    hashes = xxhash64("features").cast("decimal(28)")
    n_points, checksum = points.agg(count("*"), F.sum(hashes)).first()
    return {"n_points": n_points, "checksum": int(checksum or 0)}


def _step_path(progress_dir: str, iteration: int) -> str:
    return f"{progress_dir}/iteration-{iteration:04d}.json"


@job
def kmeans_warm_start(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    centres: Sequence[Vector] | None = None,
    k: int = N_CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
    width: int = VECTOR_WIDTH,
    keyed: bool = False,
) -> DataFrame:
    """Run k-means from the given centroids, defaulting to the first ``k`` distinct vectors.

    Centroids are saved after every iteration, so a rerun with the same ``output`` resumes from the
    last saved iteration. If the points or the initial centroids have changed, the saved progress
    is invalid and the job raises ``ValueError``; use a different ``output`` in that case.
    """
    output_dir = storage.resolve_output_folder(spark, source, output)
    progress_dir = f"{output_dir}/progress"
    points = _load_points(spark, source, width, keyed)
    if centres is None:
        centres = kmeans.first_distinct_vectors(points, k)
    initial_step = KMeansIteration([list(map(float, centre)) for centre in centres])
    steps = _load_saved_steps(spark, progress_dir)
    fingerprint = _compute_fingerprint(points)
    if not steps:
        steps = [initial_step]
        storage.write_json(spark, f"{progress_dir}/points.json", fingerprint)
    if steps[0] != initial_step:
        raise ValueError(
            f"{progress_dir} holds a run from other centres; choose another output"
        )
    if storage.read_json(spark, f"{progress_dir}/points.json") != fingerprint:
        raise ValueError(
            f"{progress_dir} holds a run on other points; choose another output"
        )

    def save_step(run: KMeansRun) -> None:
        storage.write_json(
            spark, _step_path(progress_dir, run.iterations), run.steps[-1]._asdict()
        )

    run = KMeansRun(steps[: max_iterations + 1], max_iterations, tolerance)
    save_step(run)
    with kmeans.packed(points) as packed_points:
        packed_points.iterate([run], on_step=save_step)
        (final_metrics,) = packed_points.measure([run.centres])
    save_clustering(spark, run, f"{output_dir}/model")

    clusters = zip(
        run.centres, final_metrics.sizes.tolist(), final_metrics.within_ss.tolist()
    )
    rows = [
        (cluster_id, *cluster, run.iterations)
        for cluster_id, cluster in enumerate(clusters)
    ]
    schema = """cluster_id int, centroid array<double>, n_points bigint, within_ss double,
        iterations int"""
    return create_local_df(spark, rows, schema)
