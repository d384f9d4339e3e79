"""Cluster runtime helpers: reliable checkpoints, size-checked broadcasts and concurrent actions."""

import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from touchline.session import create_local_shared_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20
MAX_CONCURRENT_ACTIONS = 12
# Estimated size of a fixed-width value, or of the offset of a variable-length value.
SLOT_BYTES = 8

_checkpoint_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine can do without that setting.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        configured_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        shared_dir = configured_dir or create_local_shared_folder(sc.master)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Spark recomputes lost partitions."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and is read without launching tasks."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the in-memory size of a value of the given type, including nested values."""
    match kind:
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                lit(0),
            )
        case MapType():
            key_bytes = _estimate_bytes(map_keys(value), ArrayType(kind.keyType))
            return key_bytes + _estimate_bytes(
                map_values(value), ArrayType(kind.valueType)
            )
        case ArrayType():
            zero = lit(0).cast("long")
            data_bytes = aggregate(
                value, zero, lambda acc, x: acc + _estimate_bytes(x, kind.elementType)
            )
        case StringType() | BinaryType():
            data_bytes = octet_length(value).cast("long")
        case _:
            return lit(SLOT_BYTES)
    return coalesce(data_bytes, lit(0)) + SLOT_BYTES


def try_broadcast(df: DataFrame) -> DataFrame | None:
    """Return a broadcast-hinted copy of ``df``, or None if it exceeds the row or byte limit.

    The first pass collects each row's estimated size, but includes its data only if a table of
    ``MAX_BROADCAST_ROWS`` such rows would fit the byte limit. If any row is larger, the table is
    collected in a second pass, once its total size is known to be within the limit.
    """
    struct_df = df.select(F.struct("*").alias("row"))
    sized_df = struct_df.withColumn("size", _estimate_bytes(col("row"), df.schema))
    row_expr = f"IF(size <= {MAX_BROADCAST_BYTES // MAX_BROADCAST_ROWS}, array(row), NULL) AS sent"
    head = sized_df.selectExpr("size", row_expr).limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if (
        head.num_rows > MAX_BROADCAST_ROWS
        or head["size"].to_numpy().sum() > MAX_BROADCAST_BYTES
    ):
        return None
    small_rows = pa.table({"row": head["sent"].combine_chunks().flatten()}).flatten()
    rows = small_rows if small_rows.num_rows == head.num_rows else df.toArrow()
    return broadcast(
        df.sparkSession.createDataFrame(rows.rename_columns(df.columns), df.schema)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly compute a lookup table: broadcast if small, else checkpointed for a shuffle join."""
    broadcast_df = try_broadcast(df)
    return materialize(df) if broadcast_df is None else broadcast_df


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs can use idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item concurrently and return the results in input order."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
