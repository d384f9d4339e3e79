"""Versioned Parquet tables for streaming jobs, with update cost proportional to a batch's changes.

Rows are hash-bucketed by key. Each batch writes only its own rows to a version directory and reads
only the buckets containing its keys. Rewriting a version overwrites it, so replaying a batch after
a restart is idempotent. A bucket that spans too many version directories is compacted into one.
Each version is committed by writing an index of the active directories; unreferenced directories
are never read again and can be expired.
"""

import json
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from touchline.runtime import create_local_df, get_shuffle_partitions
from touchline.sources import storage

BUCKET = "key_bucket"


@dataclass
class _BucketIndex:
    """The bucket count and a mapping from each bucket path to its active version directories."""

    n_buckets: int
    folders: dict[str, list[str]]


@dataclass(frozen=True)
class BucketedTable:
    """An append-only, hash-bucketed table stored in ``folder``.

    Attributes:
        partition_by: non-null integer partition columns; each partition has its own buckets.
        n_buckets: fixed by the first write; defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    partition_by: Sequence[str] = ()
    n_buckets: int | None = None
    compact_every: int = 16

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        ``keys_of`` filters the result to the keys in that DataFrame and prunes all other buckets.
        """
        index = self._index(before)
        if keys_of is None or not index.folders:
            return self._resolve(self._scan(index, index.folders))
        buckets = (
            self._bucketed(keys_of, index).select(*self._levels).distinct().collect()
        )
        paths = [
            "/".join(map("{}={}".format, self._levels, values)) for values in buckets
        ]
        key = struct(*self.keys)
        keys_df = keys_of.select(key.alias("_wanted")).distinct()
        return self._resolve(
            self._scan(index, paths).join(keys_df, key == col("_wanted"), "semi")
        )

    def append(self, df: DataFrame, version: int) -> None:
        """Append ``df`` as ``version``. Versions must be non-decreasing across calls."""
        index = self._index(before=version)
        delta_dir = f"{version:010d}-changes"
        compacted_dir = f"{version:010d}-whole"
        for path in self._write(df, index, delta_dir):
            index.folders.setdefault(path, []).append(delta_dir)
        to_compact = [
            path
            for path, dirs in index.folders.items()
            if len(dirs) > self.compact_every
        ]
        if to_compact:
            self._write(
                self._resolve(self._scan(index, to_compact)), index, compacted_dir
            )
            index.folders.update({path: [compacted_dir] for path in to_compact})
        storage.write_json(
            self.spark, f"{self.folder}/{delta_dir}/_index.json", asdict(index)
        )

    @property
    def _levels(self) -> list[str]:
        return [*self.partition_by, BUCKET]

    def _resolve(self, scanned_df: DataFrame) -> DataFrame:
        """Return the table's logical rows, given stored rows tagged with their ``_folder``."""
        return scanned_df.drop("_folder")

    def _bucketed(self, df: DataFrame, index: _BucketIndex) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        key_hash = xxhash64(*(col(key).cast(schema[key].dataType) for key in self.keys))
        return df.withColumn(BUCKET, pmod(key_hash, lit(index.n_buckets)))

    def _gathered(self, bucketed_df: DataFrame) -> DataFrame:
        """Repartition by bucket to avoid every task writing a small file to every bucket.

        The rebalance hint also splits skewed buckets, but Spark ignores it without adaptive query
        execution, which is always disabled in the micro-batches of a stateful stream.
        """
        if (
            bucketed_df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower()
            == "true"
        ):
            return bucketed_df.hint("rebalance", *self._levels)
        return bucketed_df.repartition(*self._levels)

    def _write(self, df: DataFrame, index: _BucketIndex, version_dir: str) -> list[str]:
        """Write one version directory and return the paths of its non-empty buckets."""
        bucketed_df = self._bucketed(
            df.select(StructType.fromDDL(self.schema).names), index
        )
        output_dir = f"{self.folder}/{version_dir}"
        storage.write_parquet(self._gathered(bucketed_df), output_dir, *self._levels)
        return storage.list_partitions(self.spark, output_dir, self._levels)

    def _scan(self, index: _BucketIndex, buckets: Iterable[str]) -> DataFrame:
        paths = [
            f"{self.folder}/{name}/{bucket}"
            for bucket in buckets
            for name in index.folders.get(bucket, ())
        ]
        if not paths:
            return create_local_df(self.spark, [], f"{self.schema}, _folder string")
        df = self.spark.read.schema(self.schema).parquet(*paths)
        path = col("_metadata.file_path")
        partition_cols = {
            name: regexp_extract(path, rf".*/{name}=(-?\d+)/", 1).cast(
                df.schema[name].dataType
            )
            for name in self.partition_by
        }
        version_dir = element_at(split(path, "/"), -2 - len(self._levels))
        return df.withColumns({**partition_cols, "_folder": version_dir})

    def _index(self, before: int | None) -> _BucketIndex:
        """Load the index of the latest committed version, earlier than ``before`` if given."""
        for name in reversed(storage.list_names(self.spark, self.folder)):
            version = name.partition("-")[0]
            path = f"{self.folder}/{name}/_index.json"
            is_candidate = version.isdigit() and (
                before is None or int(version) < before
            )
            if is_candidate and storage.exists(self.spark, path):
                with suppress(json.JSONDecodeError):
                    return _BucketIndex(**storage.read_json(self.spark, path))
        return _BucketIndex(self.n_buckets or get_shuffle_partitions(self.spark), {})


class KeyedTable(BucketedTable):
    """A merge-on-read table with upserts: each key is read from the latest version containing it."""

    def upsert(self, df: DataFrame, version: int) -> None:
        """Insert or replace all rows for the keys in ``df``. Versions must be non-decreasing."""
        self.append(df, version)

    def _resolve(self, scanned_df: DataFrame) -> DataFrame:
        latest_version = F.max("_folder").over(Window.partitionBy(*self.keys))
        latest_df = scanned_df.withColumn("_newest", latest_version).filter(
            "_folder = _newest"
        )
        return latest_df.drop("_folder", "_newest")
