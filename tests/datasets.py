"""Helpers for building variants of the sample tables and hand-written test tables."""

from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline.runtime import create_local_df
from touchline.sources.schemas import SCHEMAS

TABLES = (*SCHEMAS, "vector_lines", "embeddings")
KEYED_TABLES = ("player_profiles", "vector_lines", "embeddings")

# Synthetic malformed strings for the tests.
EDGE_CASE_STRINGS = [
    "",
    " \t\N{NO-BREAK SPACE}",
    "N/A",
    " nan",
    'say "hi", \\ then\nbreak',
    "carriage\rreturn\r\n",
    "\N{IDEOGRAPHIC SPACE}Midfield\N{THIN SPACE}",
    "\N{GRINNING FACE}  \N{REPLACEMENT CHARACTER}   z",
    "2024-02-30",
    "2024-02-29",
    "2024-02-01\n",
    "0000-01-01",
    "1500-03-01",
    "9999-12-31",
    "x 2023/2024",
    "1.2.3",
    "-12.",
    "+.5m",
]
EDGE_CASE_NUMBERS = [float("nan"), -3.0, 0.0, 0.25]


def write_transformed_tables(
    source_dir: str,
    output_dir: Path,
    transform: Callable[[str, pa.Table], pa.Table],
    parts: int = 1,
) -> str:
    """Apply ``transform`` to each table in ``source_dir`` and write it to ``output_dir``."""
    for name in TABLES:
        table = transform(name, pq.read_table(f"{source_dir}/{name}.parquet"))
        (output_dir / f"{name}.parquet").mkdir()
        for part, indices in enumerate(np.array_split(np.arange(len(table)), parts)):
            pq.write_table(
                table.take(indices), output_dir / f"{name}.parquet" / f"{part}.parquet"
            )
    return str(output_dir)


def shuffle(name: str, table: pa.Table) -> pa.Table:
    """Return the table with its rows in random order."""
    return table.take(np.random.default_rng(len(name)).permutation(len(table)))


def make_messy(name: str, table: pa.Table) -> pa.Table:
    """Corrupt 10% of values, add duplicate rows and skew a third of fact rows to one player."""
    rng = np.random.default_rng(len(name))
    columns = table.to_pydict()
    for field in list(table.schema)[1:]:
        edge_cases = {
            pa.string(): EDGE_CASE_STRINGS,
            pa.float64(): EDGE_CASE_NUMBERS,
        }.get(field.type, [])
        choices = (
            edge_cases if field.name == "line_text" else [*edge_cases, *[None] * 3]
        )
        for row in np.flatnonzero(rng.random(len(table)) < 0.1):
            columns[field.name][row] = choices[rng.integers(len(choices))]
    if name in KEYED_TABLES:
        return pa.table(columns, schema=table.schema)
    if "player_id" in columns:
        hot_key_mask = rng.random(len(table)) < 1 / 3
        columns["player_id"] = [
            1009 if h else p for h, p in zip(hot_key_mask, columns["player_id"])
        ]
    corrupted = pa.table(columns, schema=table.schema)
    return shuffle(name, pa.concat_tables([corrupted, corrupted[::7], corrupted[::21]]))


def create_raw_table(
    spark: SparkSession, name: str, rows: Sequence[Mapping]
) -> DataFrame:
    """Create a raw football table from ``rows``, filling missing columns with null."""
    column_names = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_df(
        spark, [list(map(row.get, column_names)) for row in rows], SCHEMAS[name]
    )


def write_raw_tables(
    spark: SparkSession, output_dir: Path, **tables: Sequence[Mapping]
) -> str:
    """Write the given rows as raw Parquet tables under ``output_dir``."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_raw_table(spark, name, rows).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
