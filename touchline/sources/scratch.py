"""Intermediate tables for multi-stage jobs, stored in the directory shared by all executors.

Saving an intermediate result makes it survive executor loss, truncates its lineage and gives the
optimizer accurate size statistics. Its shuffle files are cleaned up immediately, so executors only
need enough local disk for the largest step rather than for all steps combined.
"""

import itertools
import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from touchline.runtime import materialize
from touchline.sources import storage

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Both the JVM and Python hold each Arrow batch off-heap, so use a quarter of the default size.
ARROW_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch", "16m"

_conf_lock = threading.Lock()
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str] = {}


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config within a ``with`` block. The last thread to exit restores it."""
    key = spark, name
    with _conf_lock:
        if not _conf_ref_counts[key]:
            _original_conf_values[key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _conf_ref_counts[key] += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_ref_counts[key] -= 1
            if not _conf_ref_counts[key]:
                del _conf_ref_counts[key]
                spark.conf.set(name, _original_conf_values.pop(key))


def checkpoint_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint a result that must outlive the scratch tables, and release its shuffle files."""
    with _override_conf(df.sparkSession, SHUFFLE_CLEANUP_KEY, "true"):
        return materialize(df.select("*"))


class ScratchTableWriter:
    """Writes DataFrames as sequentially numbered Parquet tables under one directory."""

    def __init__(self, scratch_dir: str) -> None:
        self._folder = scratch_dir
        self._numbers = itertools.count()

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new scratch table and return a DataFrame that reads from it."""
        spark = df.sparkSession
        path = f"{self._folder}/{next(self._numbers)}"
        with _override_conf(spark, SHUFFLE_CLEANUP_KEY, "true"), _override_conf(
            spark, *ARROW_BATCH_BYTES_SETTING
        ):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTableWriter]:
    """Yield a writer for temporary tables that are valid until the ``with`` block exits."""
    with storage.temporary_folder(spark) as scratch_dir:
        yield ScratchTableWriter(scratch_dir)
