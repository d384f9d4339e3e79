"""Assign a stream of vector lines to the clusters of a saved model."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.kmeans import assign_nearest_cluster
from touchline.plans.vector_clustering import VECTOR_WIDTH, kmeans_warm_start
from touchline.registry import job
from touchline.runtime import cached, run_concurrently
from touchline.sources import vector_files
from touchline.sources.models import load_clustering
from touchline.sources.storage import resolve_output_folder
from touchline.sources.vector_files import LINES_SCHEMA, LINES_TABLE
from touchline.streaming.arrivals import (
    append_batch,
    run_available_now,
    has_started,
    read_batches,
    replay_table,
    stage_files,
)

ASSIGNMENTS_SCHEMA = "line_no bigint, cluster_id int, distance double"


def assign_stream_to_clusters(
    lines: DataFrame, model_path: str, folder: str
) -> DataFrame:
    """Append each line's nearest-centroid assignment to a table and quarantine invalid lines."""
    spark = lines.sparkSession
    target = f"{folder}/assignments"
    quarantine = f"{folder}/quarantine"
    centroids = load_clustering(spark, model_path).centres

    def write_assignments(parsed_df: DataFrame, batch_id: int) -> None:
        assigned_df = assign_nearest_cluster(
            vector_files.select_valid_points(parsed_df), centroids
        )
        output_df = assigned_df.selectExpr("id AS line_no", "cluster_id", "distance")
        append_batch(output_df, target, batch_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            run_concurrently(
                spark,
                lambda: write_assignments(parsed_df, batch_id),
                lambda: append_batch(
                    vector_files.select_invalid_lines(parsed_df), quarantine, batch_id
                ),
            )

    run_available_now(
        vector_files.parse_lines(lines, width=len(centroids[0])), write_batch, folder
    )
    return read_batches(spark, target, ASSIGNMENTS_SCHEMA)


def _read_line_stream(
    spark: SparkSession, source: str, keyed: bool, folder: str
) -> DataFrame:
    """Stream lines from a table or text files. Unkeyed lines are numbered across files."""
    if vector_files.has_lines_table(spark, source):
        return replay_table(spark, source, LINES_TABLE, folder, LINES_SCHEMA)

    def read_files(paths: list[str], staged_df: DataFrame) -> DataFrame:
        if keyed:
            return vector_files.read_keyed_lines(spark, paths)
        return vector_files.read_text_lines(spark, paths, start=staged_df.count() + 1)

    return stage_files(spark, source, read_files, LINES_SCHEMA, folder)


@job
def stream_nearest_centroid(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model: str | None = None,
    width: int = VECTOR_WIDTH,
    keyed: bool = False,
) -> DataFrame:
    """Stream a vector file through a saved clustering model, by default one first fitted on it.

    The model is not refitted when the stream resumes, so all lines are scored against the same
    centroids. If ``model`` is given, its vector width is used instead of ``width``.
    """
    folder = resolve_output_folder(spark, source, output)
    if model is None:
        model = f"{folder}/clustering/model"
        if not has_started(spark, folder):
            clustering_folder = f"{folder}/clustering"
            kmeans_warm_start(
                spark, source, output=clustering_folder, width=width, keyed=keyed
            )
    return assign_stream_to_clusters(
        _read_line_stream(spark, source, keyed, folder), model, folder
    )
