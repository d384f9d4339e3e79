"""Type inference and casting for string columns that hold dates, numbers or text."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, posexplode, try_divide, when
from pyspark.sql.types import NumericType

from touchline.functions.parsing import parse_day, parse_number
from touchline.functions.sql_text import quoted
from touchline.functions.text import collapse_whitespace
from touchline.operators.columns import map_columns, name_contains, text_columns
from touchline.runtime import create_local_df

# Matched as substrings of the column name, so "town" is also treated as a date column.
DATE_KEYWORDS = ("date", "day", "dob", "from", "to", "since", "until", "start", "end")
ID_SUFFIX = "id"
# Minimum fraction of all rows, including nulls, that must parse for a column to count as numeric.
MIN_NUMERIC_RATIO = 0.7


def is_date_named(name: str) -> bool:
    """Return whether the column name suggests a date."""
    return name_contains(name, DATE_KEYWORDS)


def is_id(name: str) -> bool:
    """Return whether the name denotes an identifier column, whose values must not be altered."""
    return name.lower().endswith(ID_SUFFIX)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def normalize_whitespace(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Collapse and trim whitespace in the given columns."""
    return map_columns(df, columns, collapse_whitespace)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given string columns as doubles, ignoring currency symbols and units."""
    return map_columns(df, columns, parse_number)


def parse_dates(
    df: DataFrame, columns: Sequence[str] | None = None, formats: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns as dates, defaulting to those with date-like names.

    Each value is parsed as ``yyyy-MM-dd``, falling back to the first match in ``formats``.
    """
    date_cols = filter(is_date_named, text_columns(df)) if columns is None else columns
    return map_columns(df, date_cols, lambda text: parse_day(text, formats))


def profile_inferred_types(
    df: DataFrame, min_numeric_ratio: float = MIN_NUMERIC_RATIO
) -> DataFrame:
    """Profile each string column: parse counts, ``inferred_type``, and values lost by casting."""
    string_cols = text_columns(df)
    columns_df = create_local_df(
        df.sparkSession,
        [
            (position, name, is_date_named(name))
            for position, name in enumerate(string_cols)
        ],
        "position int, column_name string, date_named boolean",
    )
    values = array(*map(quoted, string_cols)).cast("array<string>")
    counts_df = (
        df.select(posexplode(values).alias("position", "text"))
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count("text").alias("n_values"),
            count(parse_number("text")).alias("n_numeric"),
            count(parse_day("text")).alias("n_dates"),
        )
    )
    is_numeric = (col("n_numeric") > 0) & (
        try_divide("n_numeric", "n_rows") >= min_numeric_ratio
    )

    def choose_by_type(
        if_date: Column | str, if_number: Column | str, if_text: Column | str
    ) -> Column:
        return (
            when(col("date_named"), if_date)
            .when(is_numeric, if_number)
            .otherwise(if_text)
        )

    n_valid = choose_by_type(col("n_dates"), col("n_numeric"), col("n_values"))
    return (
        columns_df.join(counts_df, "position", "left")
        .fillna(0)
        .select(
            "column_name",
            "n_rows",
            "n_numeric",
            "n_dates",
            choose_by_type("date", "double", "string").alias("inferred_type"),
            (col("n_values") - n_valid).alias("n_lost"),
        )
    )


def infer_types(
    df: DataFrame,
    min_numeric_ratio: float = MIN_NUMERIC_RATIO,
    exclude_cols: Collection[str] = (),
) -> DataFrame:
    """Cast each string column to its inferred type.

    Columns that remain strings, including ``exclude_cols``, only have their whitespace normalized.
    """
    profiles = profile_inferred_types(
        df.drop(*exclude_cols), min_numeric_ratio
    ).collect()

    def get_columns_of_type(dtype: str) -> list[str]:
        return [row.column_name for row in profiles if row.inferred_type == dtype]

    typed_df = coerce_numeric(
        parse_dates(df, get_columns_of_type("date")), get_columns_of_type("double")
    )
    return normalize_whitespace(typed_df, text_columns(typed_df))
