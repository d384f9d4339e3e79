"""File stream sources and helpers for running a streaming job over all available data.

Spark tracks processed files by path, so new rows must arrive as new files.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from touchline.runtime import create_local_df
from touchline.sources import csv_tables, storage
from touchline.sources.catalog import locate_table
from touchline.sources.schemas import SCHEMAS

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3

# Reads new files, given their paths and the previously staged rows.
FileReader = Callable[[list[str], DataFrame], DataFrame]

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    *,
    file_format: str = "parquet",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet or CSV files arriving in a folder as a stream with an explicit schema."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if file_format == "parquet":
        return reader.schema(struct_type).parquet(folder).select(struct_type.names)
    if file_format != "csv":
        raise ValueError(f"arriving files must be parquet or csv, not {file_format}")
    return csv_tables.read_csv_stream(reader, folder, struct_type)


def _compute_files_per_batch(spark: SparkSession, path: str) -> int:
    n_files = storage.count_data_files(spark, path, REPLAY_BATCHES * FILES_PER_BATCH)
    return max(math.ceil(n_files / REPLAY_BATCHES), 1)


def stage_files(
    spark: SparkSession, path: str, read_files: FileReader, schema: str, folder: str
) -> DataFrame:
    """Split unprocessed files at ``path`` into staged part files and stream all staged parts.

    The source files are themselves read as a checkpointed stream, so each is staged exactly once.
    """
    staging_folder = f"{folder}/arrivals/parts"
    parent, _, name = path.rstrip("/").rpartition("/")
    # A file stream can only monitor a single file through a glob pattern.
    source_glob = f"{parent or '.'}/{{{name}}}"
    file_stream = spark.readStream.load(
        source_glob,
        "binaryFile",
        _FILE_SCHEMA,
        maxFilesPerTrigger=FILES_PER_BATCH,
        recursiveFileLookup=True,
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = sorted(row.path for row in batch_df.collect())
        staged_df = read_batches(spark, staging_folder, schema, before=batch_id)
        df = (
            read_files(paths, staged_df).select(staged_df.columns)
            if paths
            else staged_df.limit(0)
        )
        part_size = math.ceil(df.count() / REPLAY_BATCHES)
        storage.write_parquet(
            df, f"{staging_folder}/batch_id={batch_id}", rows_per_file=part_size
        )

    run_available_now(file_stream.select("path"), stage_batch, f"{folder}/arrivals")
    files_per_batch = _compute_files_per_batch(spark, staging_folder)
    return read_file_stream(
        spark, f"{staging_folder}/batch_id=*", schema, files_per_batch=files_per_batch
    )


def replay_table(
    spark: SparkSession, root: str, name: str, folder: str, schema: str | None = None
) -> DataFrame:
    """Replay a table under ``root`` as several micro-batches for the job writing to ``folder``.

    The table's own location is always monitored, so the job's next run picks up new files. If the
    table initially has too few files for several batches, they go through :func:`stage_files`.
    """
    (path, file_format), schema = (
        locate_table(spark, root, name),
        schema or SCHEMAS[name],
    )
    if not has_started(spark, f"{folder}/arrivals") and (
        has_started(spark, folder)
        or storage.count_data_files(spark, path, REPLAY_BATCHES) in (0, REPLAY_BATCHES)
    ):
        options = {
            "file_format": file_format,
            "files_per_batch": _compute_files_per_batch(spark, path),
        }
        return read_file_stream(spark, path, schema, **options)

    def read_files(paths: list[str], _: DataFrame) -> DataFrame:
        if file_format == "csv":
            return csv_tables.read_csv_table(spark, paths, schema)
        base_path = path if storage.is_folder(spark, path) else root
        return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)

    return stage_files(spark, path, read_files, schema, folder)


def has_started(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a checkpoint from a previous complete or partial run."""
    return storage.exists(spark, f"{folder}/checkpoint")


def validate_stream_settings(spark: SparkSession, folder: str, **settings: int) -> None:
    """Save a stream's row filter settings, and raise if it is resumed with different ones.

    Files are read only once, so rows filtered out by a previous run could not be recovered.
    """
    path = f"{folder}/settings.json"
    if not (has_started(spark, folder) and storage.exists(spark, path)):
        storage.write_json(spark, path, settings)
    elif (saved_settings := storage.read_json(spark, path)) != settings:
        raise ValueError(
            f"{folder} was started with {saved_settings}; choose another output"
        )


def run_available_now(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    folder: str,
    mode: str = "append",
) -> None:
    """Process all new data since the checkpoint in ``folder`` in micro-batches, then return.

    On restart, Spark replays the unfinished batch with the same batch id and rows, so
    ``write_batch`` must be idempotent and overwrite its previous output for that id.
    """
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Add a batch to an append-only table, replacing any previous attempt at the same batch."""
    storage.write_parquet(df, f"{folder}/batch_id={batch_id}")


def read_batches(
    spark: SparkSession, folder: str, schema: str, before: int | None = None
) -> DataFrame:
    """Read an append-only table, optionally only the batches with an id less than ``before``."""
    if not storage.exists(spark, folder):
        return create_local_df(spark, [], schema)
    df = spark.read.schema(f"{schema}, batch_id bigint").parquet(folder)
    if before is not None:
        df = df.filter(col("batch_id") < before)
    return df.select(StructType.fromDDL(schema).names)
