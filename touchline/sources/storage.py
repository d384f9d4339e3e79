"""Path and small metadata file utilities for any file system accessible to Spark.

Overwriting output does not delete it: the previous table or file is archived, intact and
readable, under ``_earlier`` next to the new one.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from touchline.runtime import get_shared_folder

logger = logging.getLogger(__name__)

# Table readers skip folders whose names start with an underscore.
ARCHIVE_FOLDER = "_earlier"
# Matches Spark output: marker files, part files, partitions, and a model's data and metadata.
_SPARK_OUTPUT_PATTERN = re.compile(r"[_.].*|part-\d+.*|\w+=.*|data|metadata")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop file system for ``path`` and the fully qualified path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a folder."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`write_parquet` finished writing to ``folder``."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def list_partitions(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> list[str]:
    """Return the partition paths, such as ``a=1/b=2``, of a folder partitioned by ``columns``."""
    file_system, pattern = _resolve(
        spark, "/".join([folder, *(f"{name}=*" for name in columns)])
    )
    paths = (status.getPath().toString() for status in file_system.globStatus(pattern))
    return sorted("/".join(path.split("/")[-len(columns) :]) for path in paths)


def count_data_files(spark: SparkSession, path: str, limit: int) -> int:
    """Recursively count the non-hidden files at ``path``, stopping at ``limit``."""
    file_system, hadoop_path = _resolve(spark, path)
    files = file_system.listFiles(hadoop_path, True)
    count = 0
    while count < limit and files.hasNext():
        count += not files.next().getPath().getName().startswith(("_", "."))
    return count


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def _archive_existing(
    spark: SparkSession,
    file_system: Any,
    hadoop_path: Any,
    archive_folder: str | None = None,
) -> None:
    """Move ``hadoop_path``, if it exists, to ``<archive_folder>/<name>/<timestamp>``."""
    if not file_system.exists(hadoop_path):
        return
    archive_folder = (
        archive_folder or f"{hadoop_path.getParent().toString()}/{ARCHIVE_FOLDER}"
    )
    versions_folder = f"{archive_folder}/{hadoop_path.getName()}"
    _, target = _resolve(
        spark, f"{versions_folder}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    )
    if not (
        file_system.mkdirs(target.getParent())
        and file_system.rename(hadoop_path, target)
    ):
        raise OSError(f"could not keep {hadoop_path.toString()} as {target.toString()}")
    logger.info("kept the earlier output as %s", target.toString())


def prepare_output_folder(
    spark: SparkSession, folder: str, archive_folder: str | None = None
) -> str:
    """Archive any previous output in ``folder`` and return the path, ready for a new table.

    Output is moved to ``archive_folder``, by default ``_earlier`` next to the folder. Raises
    ``FileExistsError`` if the folder contains anything other than Spark output.
    """
    unexpected = [
        name
        for name in list_names(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"will not replace {folder}, which holds other files: {unexpected[:5]}"
        )
    _archive_existing(spark, *_resolve(spark, folder), archive_folder)
    return folder


def write_parquet(
    df: DataFrame, folder: str, *partition_by: str, rows_per_file: int = 0
) -> None:
    """Write ``df`` as Parquet, replacing previous output, and mark the folder as complete."""
    spark = df.sparkSession
    writer = df.write.option("maxRecordsPerFile", rows_per_file)
    writer.parquet(prepare_output_folder(spark, folder), partitionBy=list(partition_by))
    # Some clusters disable Spark's own _SUCCESS marker.
    if not is_complete(spark, folder):
        write_json(spark, f"{folder}/_SUCCESS", {})


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value, such as model parameters, as JSON."""
    file_system, hadoop_path = _resolve(spark, path)
    _archive_existing(spark, file_system, hadoop_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a value written by :func:`write_json`."""
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _generate_output_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/touchline/{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new folder inside the cluster's shared folder and delete it on exit."""
    folder = _generate_output_path(spark)
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, source: str, output: str | None) -> str:
    """Return the output folder for a job that reads ``source``.

    Defaults to a new folder in the cluster's shared folder. An explicit ``output`` must not
    contain the source, since a job replaces its previous results there.
    """
    if output is None:
        return _generate_output_path(spark)
    source_path, output_path = (
        _resolve(spark, str(path))[1].toString().rstrip("/") + "/"
        for path in (source, output)
    )
    if source_path.startswith(output_path):
        raise ValueError(f"the output folder {output} must not hold the input {source}")
    return str(output)
