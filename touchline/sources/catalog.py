"""Catalog of raw tables, looked up by name under a root directory."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from touchline.runtime import map_concurrently, materialize
from touchline.sources import storage
from touchline.sources.csv_tables import read_csv_table, write_csv_table
from touchline.sources.schemas import SCHEMAS, TABLE_NAMES

logger = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 2**20


class MissingTableError(FileNotFoundError):
    """Raised when a required table is not found under the root directory."""


def parquet_path(root: str, name: str) -> str:
    """Return a table's Parquet path, which may be a single file or a directory."""
    return f"{root}/{name}.parquet"


def locate_table(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    """Return a table's path and format: ``<root>/<name>.parquet``, else CSV in ``<root>/<name>/``."""
    for path, file_format in (
        (parquet_path(root, name), "parquet"),
        (f"{root}/{name}", "csv"),
    ):
        if storage.exists(spark, path):
            return path, file_format
    raise MissingTableError(f"table {name} not found under {root}")


def load_table(
    spark: SparkSession, root: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table from the path resolved by :func:`locate_table`.

    CSV columns are cast to ``schema`` or the table's declared schema, so jobs run on either format.
    """
    path, file_format = locate_table(spark, root, name)
    if file_format == "parquet":
        return spark.read.parquet(path)
    return read_csv_table(spark, path, schema or SCHEMAS.get(name))


def load_table_repartitioned(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Like :func:`load_table`, for jobs where per-row compute cost far exceeds shuffle cost.

    If the table has too few files and bytes to use even half of the cores, it is repartitioned
    across all of them. The shuffle is bounded by half a row group per core.
    """
    table, (path, _) = load_table(spark, root, name), locate_table(spark, root, name)
    n_cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        storage.count_data_files(spark, path, n_cores) < n_cores / 2
        and storage.get_size_bytes(spark, path) < ROW_GROUP_BYTES * n_cores / 2
    )
    return table.repartition(n_cores) if needs_repartition else table


def checkpoint_if_csv(table: DataFrame, root: str, name: str) -> DataFrame:
    """Checkpoint a CSV table so multi-pass jobs parse it once. Return Parquet tables unchanged."""
    _, file_format = locate_table(table.sparkSession, root, name)
    return materialize(table) if file_format == "csv" else table


def checkpoint_csv_tables(spark: SparkSession, tables: Tables, root: str) -> Tables:
    """Apply :func:`checkpoint_if_csv` to raw or prepared tables, keyed by source table name."""
    dfs = map_concurrently(
        spark, lambda name: checkpoint_if_csv(tables[name], root, name), tables
    )
    return dict(zip(tables, dfs))


def load_catalog(
    spark: SparkSession,
    root: str,
    names: Iterable[str] = TABLE_NAMES,
    *,
    strict: bool = True,
) -> dict[str, DataFrame]:
    """Load tables by name. A missing table raises, or is logged and skipped if ``strict=False``."""

    def load(name: str) -> tuple[str, DataFrame | None]:
        try:
            return name, load_table(spark, root, name)
        except MissingTableError as error:
            if strict:
                raise
            logger.warning("%s; skipping it", error)
            return name, None

    return {
        name: df for name, df in map_concurrently(spark, load, names) if df is not None
    }


def load_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Load the named tables in argument order, raising if any is missing."""
    return list(load_catalog(spark, root, names).values())


def write_catalog(
    spark: SparkSession, tables: Tables, root: str, archive: str | None = None
) -> None:
    """Write each table as CSV to ``<root>/<name>/``, replacing existing output.

    The previous output is archived under ``archive``, which defaults to ``<root>/_earlier``.
    """

    def write(name: str) -> None:
        write_csv_table(
            tables[name],
            storage.prepare_output_folder(spark, f"{root}/{name}", archive),
        )

    map_concurrently(spark, write, tables)
