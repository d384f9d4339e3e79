"""Read and write headerless text files with one tab-separated vector per line.

Lines are rows of ``line_no`` and ``line_text``, whether they come from a text file or a table.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    count,
    desc,
    get,
    greatest,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from touchline.functions.parsing import NUMBER_PATTERN
from touchline.functions.text import strip_whitespace
from touchline.operators.columns import evaluate_once
from touchline.operators.ranking import add_row_numbers
from touchline.runtime import materialize
from touchline.sources import storage
from touchline.sources.catalog import parquet_path

logger = logging.getLogger(__name__)

# Sentinel width: infer the most common width in the file.
ANY_WIDTH = 0
LINES_TABLE = "vector_lines"
LINES_SCHEMA = "line_no bigint, line_text string"
OK = "ok"
WRONG_WIDTH = "wrong_width"
BAD_NUMBER = "bad_number"

_FIELD_PATTERN = f" *+{NUMBER_PATTERN} *+"


class BadLineError(ValueError):
    """Raised when a line of a vector file is not a valid vector."""


class VectorFile(NamedTuple):
    """The checkpointed result of :func:`parse_lines` and the width used to validate the lines."""

    lines: DataFrame
    width: int

    def report(self, quarantine_folder: str | None = None, strict: bool = False) -> int:
        """Log and return the number of invalid lines, quarantining them if a folder is given."""
        invalid_df = select_invalid_lines(self.lines)
        if quarantine_folder:
            storage.write_parquet(invalid_df, quarantine_folder)
        n_invalid, first_line_no = invalid_df.agg(count("*"), F.min("line_no")).first()
        if n_invalid:
            action = (
                f"set aside in {quarantine_folder}" if quarantine_folder else "left out"
            )
            message = f"{n_invalid} bad lines, the first of them line {first_line_no}, {action}"
            if strict:
                raise BadLineError(message)
            logger.warning(message)
        return n_invalid


def load_vectors(
    spark: SparkSession, source: str, width: int, keyed: bool = False
) -> VectorFile:
    """Read and validate a vector file. With ``keyed``, a line's first field is its id."""
    lines = read_keyed_lines(spark, source) if keyed else read_lines(spark, source)
    if width == ANY_WIDTH:
        width = infer_vector_width(lines)
    return VectorFile(materialize(parse_lines(lines, width)), width)


def has_lines_table(spark: SparkSession, source: str) -> bool:
    """Return whether ``source`` is a folder containing the ``vector_lines`` table."""
    return storage.exists(spark, parquet_path(source, LINES_TABLE))


def read_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``vector_lines`` table under ``source`` if present, else read ``source`` as text."""
    if has_lines_table(spark, source):
        return spark.read.parquet(parquet_path(source, LINES_TABLE))
    return read_text_lines(spark, source)


def read_text_lines(
    spark: SparkSession, source: str | list[str], start: int = 1
) -> DataFrame:
    """Read text files and number their lines consecutively across files, ordered by file path."""
    lines = spark.read.text(source, lineSep="\n").select(
        col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place_in_block"),
    )
    numbered_df = add_row_numbers(lines, lines.columns[1:], "line_no", start=start)
    return numbered_df.select("line_no", "line_text")


def _all_finite(numbers: Column | str) -> Column:
    """Check that all elements are finite; a well-formed number like 1e999 overflows a double."""
    return greatest(array_max(numbers), -array_min(numbers)) < float("inf")


def infer_vector_width(lines: DataFrame) -> int:
    """Return the most common width among lines that contain only finite numbers.

    Ties resolve to the smallest width. Returns 1 if there are no such lines.
    """
    text = strip_whitespace("line_text")
    numeric_df = lines.filter(
        text.rlike(rf"\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+\z")
    )
    vectors = evaluate_once(numeric_df, numbers=split(text, "\t").cast("array<double>"))
    widths = (
        vectors.filter(_all_finite("numbers"))
        .groupBy(size("numbers").alias("width"))
        .count()
    )
    most_common = widths.orderBy(desc("count"), "width").first()
    return most_common.width if most_common else 1


def parse_lines(lines: DataFrame, width: int) -> DataFrame:
    """Drop blank lines and add ``status``, ``n_fields`` and ``features``.

    Valid lines get ``features`` and a null ``line_text``; invalid lines keep their text so they
    can be quarantined.
    """
    stripped_df = evaluate_once(lines, _text=strip_whitespace("line_text")).filter(
        "_text != ''"
    )
    is_well_formed = col("_text").rlike(
        rf"\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN}){{{width - 1}}}\z"
    )
    fields = split("_text", "\t")
    numbers = when(is_well_formed, fields.cast("array<double>"))
    is_finite = _all_finite("_numbers")
    n_fields = when(col("_numbers").isNotNull(), width).otherwise(size(fields))
    columns = {
        "status": when(is_finite, OK)
        .when(n_fields == width, BAD_NUMBER)
        .otherwise(WRONG_WIDTH),
        "n_fields": n_fields,
        "features": when(is_finite, col("_numbers")),
        "line_text": when(is_finite, None).otherwise(col("line_text")),
    }
    return (
        evaluate_once(stripped_df, _numbers=numbers)
        .withColumns(columns)
        .drop("_text", "_numbers")
    )


def select_valid_points(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines as ``(id, features)`` points, using the line number as the id."""
    return parsed_df.filter(col("status") == OK).select(
        col("line_no").alias("id"), "features"
    )


def select_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with the reason in ``status``."""
    return parsed_df.filter(col("status") != OK).select(
        "line_no", "status", "n_fields", "line_text"
    )


def write_vectors(df: DataFrame, key: str, columns: Sequence[str], folder: str) -> None:
    """Write each row as a line with its key followed by its vector, replacing previous output.

    The key is included because line position cannot identify a row across part files.
    """
    df.select(key, *columns).write.csv(
        storage.prepare_output_folder(df.sparkSession, folder), sep="\t"
    )


def write_array_vectors(df: DataFrame, key: str, array_col: str, folder: str) -> None:
    """Like :func:`write_vectors`, for an array column of any width.

    Null elements and empty or null arrays are written as NaN so readers flag the line as invalid.
    """
    values = array_join(
        col(array_col).cast("array<double>").cast("array<string>"), "\t", "NaN"
    )
    line = concat_ws("\t", key, when(values != "", values).otherwise("NaN"))
    df.select(line).write.text(storage.prepare_output_folder(df.sparkSession, folder))


def read_keyed_lines(spark: SparkSession, source: str | list[str]) -> DataFrame:
    """Read lines written by :func:`write_vectors`, using each line's key as its ``line_no``."""
    parts = split("value", "\t", limit=2)
    return (
        spark.read.text(source)
        .filter(strip_whitespace("value") != "")
        .select(
            parts[0].cast("bigint").alias("line_no"), get(parts, 1).alias("line_text")
        )
    )
