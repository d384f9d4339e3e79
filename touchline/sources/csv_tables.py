"""Read and write CSV tables with a header, preserving whitespace, quotes and line breaks.

Parsing is strict: a record with the wrong number of fields or an unclosed quote raises an error,
regardless of which columns a job selects.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    replace,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from touchline.functions.parsing import NUMBER_PATTERN
from touchline.functions.sql_text import quoted, string
from touchline.runtime import materialize
from touchline.sources.storage import prepare_output_folder

# Field values that are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")
# Candidate types for schema inference, narrowest first, with the regex their values must match.
INFERRED_TYPES = {
    "bigint": "[+-]?[0-9]{1,18}",
    "double": NUMBER_PATTERN,
    "boolean": "(?i:true|false)",
}
# Unsplittable files above this size are parsed once, then repartitioned across more tasks.
MAX_UNSPLIT_BYTES = 2**27

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    # With column pruning enabled, the parser cannot validate a record's field count.
    "columnPruning": False,
}
WRITE_OPTIONS = {
    **_DIALECT,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    # Part files with quoted line breaks are unsplittable, so keep each small enough for one task.
    "maxRecordsPerFile": 500_000,
}
_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WHOLE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


class MalformedCsvError(ValueError):
    """Raised when a CSV file contains an unclosed quote."""


def write_csv_table(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` as CSV part files, each with a header, replacing existing output."""
    df.write.options(**WRITE_OPTIONS).csv(
        prepare_output_folder(df.sparkSession, output_dir)
    )


def materialize_as_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Write a numeric DataFrame as CSV and read it back with the same schema."""
    write_csv_table(df, output_dir)
    return df.sparkSession.read.csv(output_dir, df.schema, header=True, mode="FAILFAST")


def _get_unsplittable_file_sizes(
    spark: SparkSession, path: str | list[str]
) -> tuple[int, int]:
    """Return the maximum and total size of the files that contain multiline records.

    A multiline record starts and ends on lines with an odd number of quotes. The parser would
    silently close an open quote at EOF, so raise if a file's last such line starts a record.
    """
    line = col("value")
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    unbalanced_df = spark.read.text(path).filter(
        line.contains('"') & (n_quotes % 2 == 1)
    )
    boundary = struct(
        "_metadata.file_block_start",
        monotonically_increasing_id(),
        (~line.rlike(_WHOLE_RECORD)).alias("opens"),
        concat(lit('"'), line).rlike(_WHOLE_RECORD).alias("closes"),
    )
    max_bytes, total_bytes, malformed_path = (
        unbalanced_df.select(
            "_metadata.file_path", "_metadata.file_size", boundary.alias("role")
        )
        .groupBy("file_path", "file_size")
        .agg(
            bool_or("role.opens").alias("multiline"),
            F.max("role").alias("last"),
            count("*").alias("n"),
        )
        .filter("multiline")
        .selectExpr(
            "max(file_size)",
            "sum(file_size)",
            "min(file_path) FILTER (WHERE last.opens AND (NOT last.closes OR n % 2 = 1))",
        )
        .first()
    )
    if malformed_path:
        raise MalformedCsvError(f"{malformed_path} has a quote that is never closed")
    return max_bytes or 0, total_bytes or 0


def read_csv_table(
    spark: SparkSession, path: str | list[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files or a directory of part files, all of which must have the same header.

    Schema fields are matched to the header by name, and undeclared columns remain strings. A value
    that cannot be cast to its type raises an error unless ANSI mode is disabled. Without a schema,
    types are inferred from all rows.

    A pre-scan checks for quoted line breaks. If there are none, large files are split across tasks.
    """
    max_bytes, total_bytes = _get_unsplittable_file_sizes(spark, path)
    raw_df = spark.read.options(**READ_OPTIONS, multiLine=max_bytes > 0).csv(path)
    if max_bytes > MAX_UNSPLIT_BYTES:
        n_tasks = max(
            math.ceil(total_bytes / MAX_UNSPLIT_BYTES), raw_df.rdd.getNumPartitions()
        )
        raw_df = materialize(raw_df.repartition(n_tasks))
    return apply_schema(raw_df, _infer_schema(raw_df) if schema is None else schema)


def read_csv_stream(
    reader: DataStreamReader, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream CSV files from a directory, reading each file in a single task.

    An unclosed quote in the last field does not change the field count. To catch it, the query also
    fails if that field contains a line break followed by as many commas as a full record.
    """
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = (
        reader.schema(string_schema)
        .options(**READ_OPTIONS, multiLine=True)
        .csv(input_dir)
    )
    is_malformed = col(quoted(schema.names[-1])).rlike(
        rf"\n(?:[^,]*+,){{{len(schema) - 1}}}"
    )
    error_expr = raise_error(f"a file in {input_dir} has a quote that is never closed")
    return apply_schema(
        raw_df.filter(when(is_malformed, error_expr).otherwise(True)), schema
    )


def apply_schema(raw_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Cast raw CSV columns to their declared types, converting missing-value tokens to null."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: field.dataType for field in target_schema}
    return raw_df.select(
        *(
            _cast_field(name, types.get(name, StringType())).alias(name)
            for name in raw_df.columns
        )
    )


def _cast_field(name: str, data_type: DataType) -> Column:
    field = value = quoted(name)
    if isinstance(data_type, IntegralType):
        # Tools that store nullable integer columns as floats export the id 12 as 12.0.
        value = (
            f"if(endswith({field}, '.0'), substring_index({field}, '.', 1), {field})"
        )
    tokens = ", ".join(map(string, MISSING_TOKENS))
    return expr(f"if(array_contains(array({tokens}), {field}), NULL, {value})").cast(
        data_type
    )


def _infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the narrowest type that fits all non-null values of each column."""
    string_df = apply_schema(raw_df, StructType())

    def infer_column_type(name: str) -> Column:
        candidates = [
            when(bool_and(col(quoted(name)).rlike(rf"\A{pattern}\z")), dtype)
            for dtype, pattern in INFERRED_TYPES.items()
        ]
        return coalesce(*candidates, lit("string"))

    dtypes = string_df.agg(*map(infer_column_type, string_df.columns)).first()
    return StructType(
        [
            StructField(name, DataType.fromDDL(dtype))
            for name, dtype in zip(string_df.columns, dtypes)
        ]
    )
